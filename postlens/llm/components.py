"""Connected components of a link table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import materialize


def _stars(links: DataFrame, centre: str) -> DataFrame:
    """Hang each link's upper end on the smallest neighbour of its ``centre`` end."""
    if centre == "low":
        # smallest neighbour of `low`, itself included
        both = links.select(F.col("low").alias("node"), F.col("low").alias("near")).unionByName(
            links.select(F.col("high").alias("node"), F.col("low").alias("near")))
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        return (links.join(least, links.low == least.node)
                .select("high", F.col("least").alias("low")).distinct())
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    hung = links.join(least, "high").select("high", "low", "least")
    return (hung.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(least.select("high", F.col("least").alias("low"))).distinct())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of the links; component is the smallest node reached.

    Links may repeat, point either way or link a node to itself; links with a
    null end say nothing and are left out. Nodes without a link to another node
    have no row. Each round at least halves the longest way to a smallest node;
    rounds are cut by checkpoints in the shared folder, and only a count and a
    checksum reach the driver.
    """
    links = (links.where(F.col(left) != F.col(right))
             .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct())
    links, before = materialize(links), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = now
        links = materialize(_stars(_stars(links, "low"), "high"))
