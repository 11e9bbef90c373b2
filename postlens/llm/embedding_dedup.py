"""Near-duplicate embeddings: tiled cosine comparison in the order of the principal components."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import map_texts
from postlens.llm.components import connected_components
from postlens.llm.language import sample_rows
from postlens.session import materialize

#: Vectors in a tile, rows of a tile compared at a time, and leading dimensions accumulated at a time.
TILE, ROWS, STEP = 2048, 256, 8
#: Rounding that a bound may miss; exact products decide.
SLACK = 1e-9


def _usable(vector: str) -> Column:
    """Whether a vector has a direction: all components finite, not all zero."""
    v = F.col(vector)
    sound = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(sound & F.exists(v, lambda x: x != 0), F.lit(False))


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps the squares finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(units: np.ndarray) -> np.ndarray:
    """Orthonormal axes as columns, those of the largest second moment first."""
    return np.linalg.eigh(units.T @ units)[1][:, ::-1]


def _alive(a: np.ndarray, b: np.ndarray, tail_a: np.ndarray, tail_b: np.ndarray, least: float) -> np.ndarray:
    """Pairs that may still reach ``least``, after as few leading dimensions as needed.

    ``tail_x[:, d]`` is the length of what follows dimension d: the rest of a
    product is at most the product of the lengths.
    """
    product = np.zeros((len(a), len(b)))
    for d in range(STEP, a.shape[1] + STEP, STEP):
        product += a[:, d - STEP:d] @ b[:, d - STEP:d].T
        end = min(d, a.shape[1])
        alive = product + np.outer(tail_a[:, end], tail_b[:, end]) >= least - SLACK
        if np.count_nonzero(alive) <= alive.size // 50 or end == a.shape[1]:
            return alive
    return alive


def _tails(rotated: np.ndarray) -> np.ndarray:
    squares = np.cumsum(rotated[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.c_[squares, np.zeros(len(rotated))])


def compare_tiles(a: np.ndarray, b: np.ndarray, copies_a: np.ndarray, copies_b: np.ndarray, axes: np.ndarray,
                  least: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """For the rows of two tiles in a row: how many copies each links with, and a root row of its component.

    No pair leaves the tile: links are counted, and components are merged as
    rows are compared. ``same``: both are one tile, whose rows don't link with themselves.
    """
    n, rotated_a, rotated_b = len(a), a @ axes, b @ axes
    tail_a, tail_b = _tails(rotated_a), _tails(rotated_b)
    links, root = np.zeros(n + len(b), np.int64), np.arange(n + len(b))
    if same:
        root[n:] = root[:n]
    for at in range(0, n, ROWS):
        rows = slice(at, min(n, at + ROWS))
        linked = _alive(rotated_a[rows], rotated_b, tail_a[rows], tail_b, least)
        if np.count_nonzero(linked) > linked.size // 50:
            linked &= a[rows] @ b.T >= least
        else:
            i, j = np.nonzero(linked)
            linked[i, j] = np.einsum("ij,ij->i", a[rows][i], b[j]) >= least
        if same:
            linked[np.arange(linked.shape[0]), np.arange(at, at + linked.shape[0])] = False
        links[rows] += linked @ copies_b
        if not same:
            links[n:] += copies_a[rows] @ linked
        for i in np.flatnonzero(linked.any(axis=1)):
            touched = np.append(root[n:][linked[i]], root[at + i])
            first = touched.min()
            if (touched != first).any():
                root[np.isin(root, touched)] = first
    return links, root


def _tiles(vectors: DataFrame, axes: dict[int, np.ndarray]) -> DataFrame:
    """Rows of up to ``TILE`` vectors of one label and size, near each other on the first axis."""

    def place(batch: pa.RecordBatch):
        units = [_units(np.array([v.as_py()], float))[0] for v in batch.column(2)]
        lead = [float(u @ axes[len(u)][:, 0]) if len(u) in axes else 0.0 for u in units]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(map(len, units), pa.int32()), pa.array(lead, pa.float64()),
             batch.column(3), pa.array([u.tobytes() for u in units], pa.binary())],
            ["node", "label", "size", "lead", "copies", "unit"])

    def cut(batch: pa.RecordBatch):
        group = batch.column(1).to_pylist(), batch.column(2).to_pylist()
        at = 0
        while at < batch.num_rows:
            end = at + 1
            while end < batch.num_rows and end < at + TILE and all(g[end] == g[at] for g in group):
                end += 1
            part, lead = batch.slice(at, end - at), batch.column(3)[at:end].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [part.column(1)[:1], part.column(2)[:1], pa.array([lead.min()]), pa.array([lead.max()]),
                 pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                 pa.array([part.column(4).to_pylist()], pa.list_(pa.int64())),
                 pa.array([b"".join(part.column(5).to_pylist())], pa.binary())],
                ["label", "size", "low", "high", "nodes", "copies", "units"])
            at = end

    label = vectors.schema["label"].dataType.simpleString()
    placed = map_texts(vectors, [F.col(c) for c in ("node", "label", "vector", "copies")],
                       f"node bigint, label {label}, size int, lead double, copies bigint, unit binary", lambda: place)
    ordered = placed.repartitionByRange("label", "size", "lead", "node").sortWithinPartitions("label", "size", "lead", "node")
    return map_texts(ordered, [F.col(c) for c in placed.columns],
                     f"label {label}, size int, low double, high double, nodes array<bigint>, copies array<bigint>, "
                     "units binary", lambda: cut)


def _compared(tiles: DataFrame, axes: dict[int, np.ndarray], least: float) -> DataFrame:
    """(node, links, root) from every two tiles of a label that can hold a link."""
    reach = math.sqrt(max(0.0, 2 - 2 * least)) + SLACK  # how far linked unit vectors lie apart, on any axis too
    edges = tiles.select("tile", "label", "size", "low", "high")
    other = edges.toDF("tile2", "label2", "size2", "low2", "high2")
    pairs = edges.join(other, (F.col("label") == F.col("label2")) & (F.col("size") == F.col("size2"))
                       & (F.col("tile") <= F.col("tile2")) & (F.col("low") <= F.col("high2") + reach)
                       & (F.col("low2") <= F.col("high") + reach)).select("tile", "tile2", "size")
    first = tiles.select("tile", "nodes", "copies", "units")
    second = first.toDF("tile2", "nodes2", "copies2", "units2")

    def compare(batch: pa.RecordBatch):
        for row in range(batch.num_rows):
            tile, tile2, size, nodes, copies, units, nodes2, copies2, units2 = (c[row] for c in batch.columns)
            size = size.as_py()
            a, b = (np.frombuffer(u.as_buffer(), float).reshape(-1, size) for u in (units, units2))
            basis = axes.get(size, np.eye(size))
            links, root = compare_tiles(a, b, copies.values.to_numpy(), copies2.values.to_numpy(), basis, least,
                                        tile.as_py() == tile2.as_py())
            every = np.r_[nodes.values.to_numpy(), nodes2.values.to_numpy()]
            found = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(every[found]), pa.array(links[found]),
                                              pa.array(every[root[found]])], ["node", "links", "root"])

    # every row carries two tiles, so they are dealt one by one
    dealt = pairs.repartition("tile", "tile2").join(first, "tile").join(second, "tile2")
    return map_texts(dealt, [F.col(c) for c in ("tile", "tile2", "size", "nodes", "copies", "units", "nodes2",
                                                "copies2", "units2")],
                     "node bigint, links bigint, root bigint", lambda: compare)


def embedding_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label", *, min_cosine: float = 0.93, axes_sample: int = 4000) -> DataFrame:
    """(id, n_links, component_id) per row: links with cosine >= ``min_cosine`` inside a label.

    ``n_links`` counts the other rows linked directly, equal vectors included;
    ``component_id`` is the smallest id reached by links. Equal vectors are
    compared once. The axes are fitted on about ``axes_sample`` vectors and only
    decide how early a comparison stops. Rows with a null label, and vectors
    that are null, empty, zero or not finite, link with nothing, as do vectors
    of different sizes. A row without links is its own component. Repeated ids
    each keep a row. Other columns are not read.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = rows.where(F.col("label").isNotNull() & _usable("vector"))
    distinct = materialize(usable.groupBy("label", "vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
                           .withColumn("node", F.monotonically_increasing_id()))
    by_size: dict[int, list] = {}
    for r in sample_rows(distinct, "node", axes_sample).select("vector").collect():
        by_size.setdefault(len(r["vector"]), []).append(r["vector"])
    axes = {size: principal_axes(_units(np.array(v, float))) for size, v in sorted(by_size.items())}
    tiles = materialize(_tiles(distinct, axes).withColumn("tile", F.monotonically_increasing_id()))
    found = materialize(_compared(tiles, axes, min_cosine))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(found, "node", "root").withColumnRenamed("component", "part")
    nodes = (distinct.join(links, "node", "left").join(parts, "node", "left")
             .withColumn("part", F.coalesce("part", "node")))
    smallest = nodes.groupBy("part").agg(F.min("first_id").alias("component_id"))
    known = nodes.join(smallest, "part").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return rows.join(known, ["label", "vector"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
