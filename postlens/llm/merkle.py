"""A Merkle manifest of a table: digests of rows, their root, and a proof for every row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.keys import dense_number
from postlens.session import materialize

#: Digests of the siblings before and after a node, joined, level by level towards the root.
PROOF = "array<struct<before: string, after: string>>"
#: Trees (groups) whose table, under 100 bytes each, is sent to every worker instead of shuffling the leaves.
BROADCAST_TREES = 100_000
#: Ancestors whose proofs, a few kilobytes each, are sent to every worker instead of shuffling all links.
BROADCAST_ANCESTORS = 10_000


def row_digest(*columns: Column) -> Column:
    """sha256 of the values in order: ``-`` for a null, else its UTF-8 byte count, a colon and the value."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, side: F.sha2(F.concat(side.before, node, side.after), 256))


def proof_digest(proof: Column) -> Column:
    """sha256 of all sibling digests of a proof, from the leaf's level to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda side: F.concat(side.before, side.after)), ""), 256)


def _side(run: Column, at: Column) -> Column:
    """The siblings before and after place ``at`` (from 0) of a run of digests."""
    before = F.array_join(F.slice(run, F.lit(1), at), "")
    after = F.array_join(F.slice(run, at + 2, F.size(run)), "")
    return F.struct(before.alias("before"), after.alias("after"))


def _together(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _looked_up(rows: DataFrame, by_tree: DataFrame, trees: int) -> DataFrame:
    """Join one row per tree; see ``BROADCAST_TREES``."""
    return rows.join(F.broadcast(by_tree) if trees <= BROADCAST_TREES else by_tree, "tree")


def _runs(nodes: DataFrame, level: int, fanout: int) -> DataFrame:
    """One node for each ``fanout`` consecutive ones of a tree, with the members it was made of.

    ``n`` is the number of nodes that a tree has on the level. A tree's only leaf is its root, as it is.
    """
    digest = F.array_join(F.col("members.digest"), "")
    return (nodes.groupBy("tree", F.floor(F.col("place") / fanout).alias("place"), "n")
            .agg(F.sort_array(F.collect_list(F.struct("place", "digest", "node"))).alias("members"))
            .select("tree", "place", F.ceil(F.col("n") / fanout).alias("n"), "members", F.col("n").alias("among"),
                    F.struct("tree", F.lit(level).alias("level"), "place").alias("node"),
                    F.when(F.col("n") == 1, digest).otherwise(F.sha2(digest, 256)).alias("digest")))


def _climb(nodes: DataFrame, most: int, level: int, fanout: int) -> tuple[DataFrame, list[DataFrame]]:
    """The roots of all trees, and a link (node, ancestor, proof) from each node to the next level.

    A tree ends at the level where one node is left, whatever the others do; ``most`` is the
    largest number of nodes of a tree.
    """
    roots, links = [nodes.where("n = 1")], []
    while most > 1:
        level, most = level + 1, -(-most // fanout)
        runs = materialize(_runs(nodes.where("n > 1"), level, fanout))
        links.append(runs.select(F.posexplode("members").alias("at", "member"), "members", F.col("node").alias("ancestor"))
                     .select("member.node", "ancestor", F.array(_side(F.col("members.digest"), F.col("at"))).alias("proof")))
        nodes = runs.select("tree", "place", "n", "node", "digest")
        roots.append(nodes.where("n = 1"))
    return _together(roots), links


def _reach_root(links: list[DataFrame]) -> DataFrame:
    """Lengthen the link of every node until it ends at the root.

    Each round joins the links with those of the ancestors reached so far, which doubles the
    distance and appends the ancestors' siblings. With each level there are fewer ancestors
    by the fanout, so the side that is looked up shrinks fast; once it is small it is sent to
    every worker, and an ancestor above a large part of the tree is no hot key.
    """
    distance, reached = 1, materialize(_together(links))
    while distance < len(links):
        sought = reached.select("ancestor").distinct()
        further = materialize(reached.toDF("ancestor", "next", "more").join(sought, "ancestor", "left_semi"))
        if further.count() <= BROADCAST_ANCESTORS:
            further = F.broadcast(further)
        reached = materialize(reached.join(further, "ancestor", "left").select(
            "node", F.coalesce("next", "ancestor").alias("ancestor"),
            F.concat("proof", F.coalesce("more", F.array().cast(PROOF))).alias("proof")))
        distance *= 2
    return reached


def with_proofs(rows: DataFrame, leaf_col: str, group_col: str, order_col: str, *, fanout: int = 8) -> DataFrame:
    """(row, subroot, root, proof) for every row; ``row`` holds all its columns, whatever their names.

    Each group's leaves, in order, are joined in runs of ``fanout`` and digested, level by
    level, until one is left: the group's subroot (a lone leaf as it is). The subroots, in
    order of their groups, give the root the same way. Nulls come first in both orders, and
    rows with equal order values follow each other by digest, so repeated rows are leaves of
    their own. An empty table gives an empty one.

    Only digests and what ``rows`` holds beside them travel; leave long texts out.
    """
    leaves = dense_number(
        rows.select(F.col(group_col).alias("of"), F.col(order_col).alias("by"), F.col(leaf_col).alias("digest"),
                    F.struct("*").alias("row")), ["of", "by", "digest"], "number", start=0)
    groups = materialize(leaves.groupBy("of").agg(F.min("number").alias("tree"), F.count("*").alias("n")))
    trees, most = groups.agg(F.count("*"), F.max("n")).first()
    if trees == 0:
        return rows.select(F.struct("*").alias("row"), F.lit("").alias("subroot"), F.lit("").alias("root"),
                           F.array().cast(PROOF).alias("proof"))
    # a tree's number is that of its first leaf, so trees are numbered in order of their groups
    own = groups.select(F.col("of").alias("group"), "tree", "n")
    placed = leaves.join(F.broadcast(own) if trees <= BROADCAST_TREES else own, F.col("of").eqNullSafe(F.col("group")))
    first = materialize(_runs(placed.select(
        "tree", (F.col("number") - F.col("tree")).alias("place"), "n", "digest", F.col("row").alias("node")), 1, fanout))

    subroots, links = _climb(first.select("tree", "place", "n", "node", "digest"), -(-most // fanout), 1, fanout)
    subroots = materialize(subroots.select("tree", "node", "digest"))
    top, top_links = _climb(
        dense_number(subroots, "tree", "place", start=0).select(
            F.lit(-1).cast("bigint").alias("tree"), "place", F.lit(trees).cast("bigint").alias("n"), "node", "digest"),
        trees, 0, fanout)
    root = top.first().digest

    runs = _looked_up(first, subroots.select("tree", F.col("digest").alias("subroot")), trees)
    if links + top_links:
        runs = runs.join(_reach_root(links + top_links).select("node", "proof"), "node", "left")
    else:
        runs = runs.withColumn("proof", F.array().cast(PROOF))
    own_side = F.when(F.col("among") == 1, F.array().cast(PROOF)).otherwise(
        F.array(_side(F.col("members.digest"), F.col("at"))))
    return runs.select("*", F.posexplode("members").alias("at", "member")).select(
        F.col("member.node").alias("row"), "subroot", F.lit(root).alias("root"),
        F.concat(own_side, F.coalesce("proof", F.array().cast(PROOF))).alias("proof"))
