"""The star schema: four dimensions and the post fact, built from KPI posts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import date_parts
from postlens.operators.keys import first_appearance_keys
from postlens.schema import CONTENT_ATTRIBUTES, FACT_COLUMNS, ORDER
from postlens.session import stored


#: A dimension with more rows is not broadcast, however small its compressed files are.
MOST_BROADCAST_ROWS = 250_000


@dataclass
class Star:
    """The five tables of the star schema."""

    time_dim: DataFrame
    content_dim: DataFrame
    media_dim: DataFrame
    traffic_dim: DataFrame
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"time_dim": self.time_dim, "content_dim": self.content_dim,
                "media_dim": self.media_dim, "traffic_dim": self.traffic_dim,
                "post_fact": self.fact}


def time_dim(posts: DataFrame, col: str = "upload_date") -> DataFrame:
    """Distinct full timestamps with year, month and day; no surrogate key."""
    return posts.select(col).distinct().withColumns(date_parts(col))


def content_dim(posts: DataFrame, order: str = ORDER) -> DataFrame:
    """Distinct (media type, category, caption length, hashtag count), NULL equal to
    NULL, with ``content_id`` dense from 1 by first appearance."""
    return first_appearance_keys(posts, CONTENT_ATTRIBUTES, "content_id", order).drop("_first")


def media_dim(posts: DataFrame, order: str = ORDER) -> DataFrame:
    """Distinct media types with ``media_id`` dense from 1 by first appearance."""
    return first_appearance_keys(posts, ["media_type"], "media_id", order).drop("_first")


def traffic_dim(posts: DataFrame, order: str = ORDER) -> DataFrame:
    """Distinct traffic sources with ``traffic_id`` dense from 1 by first appearance."""
    return first_appearance_keys(posts, ["traffic_source"], "traffic_id", order).drop("_first")


def lookup_key(posts: DataFrame, dim: DataFrame, attrs: list[str], id_col: str,
               missing: int | None = None) -> DataFrame:
    """Left-join ``dim``'s ``id_col`` onto ``posts`` by ``attrs`` (NULL equal to NULL).

    A post without a match gets ``missing`` (NULL when ``missing`` is None). The
    dimension holds distinct attributes, so no post row is duplicated. It is
    stored first: then Spark knows its size and broadcasts a small one instead of
    shuffling the posts on a few values. For a large one each task hashes its share of
    the dimension, so no task holds all of it or sorts whole posts.
    """
    renamed = stored(dim).select(*[F.col(a).alias(f"_d_{a}") for a in attrs], F.col(id_col))
    if renamed.count() > MOST_BROADCAST_ROWS:
        renamed = renamed.hint("shuffle_hash")
    cond = None
    for a in attrs:
        term = posts[a].eqNullSafe(renamed[f"_d_{a}"])
        cond = term if cond is None else cond & term
    out = posts.join(renamed, cond, "left").drop(*[f"_d_{a}" for a in attrs])
    if missing is not None:
        out = out.withColumn(id_col, F.coalesce(F.col(id_col), F.lit(missing).cast("bigint")))
    return out


def assign_keys(posts: DataFrame, content: DataFrame, media: DataFrame,
                traffic: DataFrame) -> DataFrame:
    """Give each post its content, media and traffic keys.

    A post without a media or traffic row gets key 0; one without a content row
    keeps NULL.
    """
    out = lookup_key(posts, content, CONTENT_ATTRIBUTES, "content_id")
    out = lookup_key(out, media, ["media_type"], "media_id", missing=0)
    return lookup_key(out, traffic, ["traffic_source"], "traffic_id", missing=0)


def build_star(kpi: DataFrame, order: str = ORDER) -> Star:
    """Dimensions and fact from KPI posts; the fact keeps one row per post."""
    content = content_dim(kpi, order)
    media = media_dim(kpi, order)
    traffic = traffic_dim(kpi, order)
    fact = assign_keys(kpi, content, media, traffic).select(*FACT_COLUMNS)
    return Star(time_dim(kpi), content, media, traffic, fact)
