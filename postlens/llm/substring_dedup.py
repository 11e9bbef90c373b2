"""Exact repeats of long word runs across documents, found through fixed-block anchors."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import WordHasher, document_words, map_texts, mix, rolling, slices
from postlens.session import materialize

#: Words of the phrase that stands for a block in the index.
PHRASE_WORDS = 8
#: Windows of a chunk on average.
CHUNK_WINDOWS = 8
#: Ids, 16 bytes each, that are sent to every worker, so that only texts with a hit are shuffled.
BROADCAST_IDS = 2_000_000
RANGES = "array<struct<start: bigint, end: bigint>>"


def _sliding_min(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of every ``n`` consecutive values."""
    size = 1
    while 2 * size <= n:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (n - size)], values[n - size:]) if n > size else values


def _block_keys(words: np.ndarray, block: int) -> np.ndarray:
    """For every run of ``block`` words, the smallest hash of the phrases in it."""
    phrase = min(PHRASE_WORDS, block)
    if len(words) < block:
        return np.empty(0, np.uint64)
    return _sliding_min(rolling(words, phrase), block - phrase + 1)


def _digest(words: list[bytes]) -> bytes:
    return hashlib.sha256(b" ".join(words)).digest()


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: id, digest of its words and their number."""

    def make():
        def apply(batch: pa.RecordBatch):
            found = [(_digest(words), len(words)) for words in map(_words, batch.column(1).to_pylist())]
            digests, counts = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary()), pa.array(counts, pa.int64())],
                                             ["id", "digest", "n_words"])
        return apply

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, [F.col(id_col).alias("id"), F.col(text_col).alias("text")],
                     f"id {id_type}, digest binary, n_words bigint", make)


def _profiles(docs: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Per row: id, digest of its words, their number, and the keys of its runs and blocks."""
    block = (window + 1) // 2

    def make():
        hasher = WordHasher()

        def apply(batch: pa.RecordBatch):
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts):
                _, _, hashes, first = document_words(texts[a:b], hasher)
                keys, blocks = [], []
                for i in range(b - a):
                    own = hashes[first[i]:first[i + 1]]
                    runs = _block_keys(own, block) if len(own) >= window else np.empty(0, np.uint64)
                    changed = np.r_[True, runs[1:] != runs[:-1]][:len(runs)]
                    keys.append(runs[changed].view(np.int64))
                    blocks.append(np.unique(runs[::block]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array([_digest(_words(t)) for t in texts[a:b]], pa.binary()),
                     pa.array(np.diff(first), pa.int64()), pa.array(keys, pa.list_(pa.int64())),
                     pa.array(blocks, pa.list_(pa.int64()))], ["id", "digest", "n_words", "runs", "blocks"])
        return apply

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, [F.col(id_col).alias("id"), F.col(text_col).alias("text")],
                     f"id {id_type}, digest binary, n_words bigint, runs array<bigint>, blocks array<bigint>", make)


def _window_hashes(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of every window."""
    return rolling(words, window), rolling(mix(words ^ np.uint64(0x5851F42D4C957F2D)), window)


def _own_texts(rows: DataFrame, columns: str, schema: str, find: Callable[[np.ndarray, pa.Scalar], list[np.ndarray]]) -> DataFrame:
    """(first_id, text_no, columns) found in each text's word hashes and its ``given`` values."""
    names = ["first_id", "text_no", *columns.split()]

    def make():
        hasher = WordHasher()

        def apply(batch: pa.RecordBatch):
            for i in range(batch.num_rows):
                text = batch.column(2)[i].as_py()
                if _digest(_words(text)) != batch.column(4)[i].as_py():
                    continue  # another row with this id
                found = find(document_words([text], hasher)[2], batch.column(3)[i].values)
                for j in range(0, len(found[0]), 1 << 16):
                    part = [f[j:j + (1 << 16)].astype(np.uint64).view(np.int64) for f in found]
                    row = pa.array(np.full(len(part[0]), i))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(row), batch.column(1).take(row), *map(pa.array, part)], names)
        return apply

    return map_texts(rows, [F.col("first_id"), F.col("text_no"), F.col("text"), F.col("given"), F.col("digest")], schema, make)


def _chunks(suspects: DataFrame, window: int, id_type: str) -> DataFrame:
    """(first_id, text_no, h1, h2, at, n): ``n`` windows from ``at``, whose runs all have keys that another text has.

    Chunks end where the words themselves say so, hence equal passages are cut into equal chunks.
    """
    block, phrase = (window + 1) // 2, min(PHRASE_WORDS, window)

    def find(words: np.ndarray, given: pa.Array) -> list[np.ndarray]:
        held = np.isin(_block_keys(words, block), given.to_numpy().view(np.uint64))
        seen, runs = np.r_[0, np.cumsum(held)], window - block + 1
        at = np.flatnonzero(seen[runs:] - seen[:-runs] == runs)
        if len(at) == 0:
            return [at] * 4
        ends = rolling(words, phrase)[at] % np.uint64(CHUNK_WINDOWS) == 0
        edges = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | ends[1:]])
        sizes = np.diff(np.r_[edges, len(at)])
        place = (np.arange(len(at)) - np.repeat(edges, sizes)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return [*(np.add.reduceat(mix(h[at] + place), edges) for h in _window_hashes(words, window)), at[edges], sizes]

    return _own_texts(suspects.withColumnRenamed("held", "given"), "h1 h2 at n",
                      f"first_id {id_type}, text_no bigint, h1 bigint, h2 bigint, at bigint, n bigint", find)


def _windows(holders: DataFrame, window: int, id_type: str) -> DataFrame:
    """(first_id, text_no, h1, h2, at) for each window of the chunks in ``given``: places and sizes in turn."""

    def find(words: np.ndarray, given: pa.Array) -> list[np.ndarray]:
        at = _spread(given.to_numpy())
        return [*(h[at] for h in _window_hashes(words, window)), at]

    return _own_texts(holders, "h1 h2 at", f"first_id {id_type}, text_no bigint, h1 bigint, h2 bigint, at bigint", find)


def _spread(ranges: np.ndarray) -> np.ndarray:
    """All places of ranges, which are given as a place and a size in turn."""
    at, n = ranges[::2], ranges[1::2]
    return np.repeat(at - np.cumsum(n) + n, n) + np.arange(int(n.sum()))


def _cut(changed: DataFrame, window: int) -> DataFrame:
    """(digest, removed, n_removed, kept_sha256) of texts with repeated windows at ``starts``."""

    def make():
        def apply(batch: pa.RecordBatch):
            removed, counts, digests = [], [], []
            own = []
            for digest, text, starts in zip(*batch.columns, strict=True):
                words = _words(text.as_py())
                if _digest(words) != digest.as_py():
                    continue  # another row with this id
                own.append(digest.as_py())
                at = np.sort(_spread(starts.values.to_numpy()))
                gap = np.flatnonzero(np.diff(at) > window)  # windows that touch make one range
                ranges = list(zip(at[np.r_[0, gap + 1]].tolist(), (at[np.r_[gap, len(at) - 1]] + window).tolist(),
                                  strict=True))
                kept, done = [], 0
                for a, b in ranges:
                    kept += words[done:a]
                    done = b
                kept += words[done:]
                removed.append([{"start": a, "end": b} for a, b in ranges])
                counts.append(len(words) - len(kept))
                digests.append(_digest(kept))
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.binary()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(counts, pa.int64()), pa.array(digests, pa.binary())],
                ["digest", "removed", "n_removed", "kept"])
        return apply

    return map_texts(changed, [F.col("digest"), F.col("text"), F.col("starts")],
                     f"digest binary, removed {RANGES}, n_removed bigint, kept binary", make)


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, window: int = 50) -> DataFrame:
    """(id, n_words, removed, n_removed, kept_sha256) for every row.

    ``removed`` lists word ranges [start, end) covered by windows of ``window``
    words that also start in a row with a smaller id; ``kept_sha256`` is the
    digest of the other words joined by a space.

    Any shared window holds one whole block of half its length that starts at a
    multiple of that length in the row with the smaller id. So blocks that don't
    overlap are indexed, and every rolling run of a block's length probes them.
    A run's key is its smallest phrase hash: neighbouring runs mostly share it
    and are probed once. The shared parts of texts with a hit are cut into chunks at
    places that their words decide. A chunk that an earlier row also has is a repeat as a
    whole; only its first holder is searched window by window, by 128-bit hashes, so a
    passage in a third of all rows is searched once. Touching windows make one maximal
    repeat.

    Equal word sequences are searched once, however many rows hold them. Null
    texts have no words. A row with a null id is never a source and loses
    nothing; rows with equal ids aren't sources of each other. Other columns are
    not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    profiles = _profiles(docs, id_col, text_col, window)
    texts = materialize(profiles.where((F.col("n_words") >= window) & F.col("id").isNotNull()).groupBy("digest").agg(
        F.min("id").alias("first_id"), F.any_value("runs").alias("runs"), F.any_value("blocks").alias("blocks"))
    ).withColumn("text_no", F.monotonically_increasing_id())  # of stored rows; neighbours compress well

    probes = texts.select("text_no", F.explode("runs").alias("key"))
    indexed = texts.select(F.explode("blocks").alias("key")).distinct().withColumn("indexed", F.lit(True))
    held = (probes.groupBy("key").agg(F.min("text_no").alias("a"), F.max("text_no").alias("b")).where("a < b")
            .join(indexed, "key", "left").select("key", "indexed"))
    hits = (probes.join(held, "key").groupBy("text_no").agg(F.collect_set("key").alias("held"),
                                                            F.max("indexed").alias("indexed")).where("indexed"))
    found = materialize(hits.join(texts.select("text_no", "first_id", "digest"), "text_no"))
    source = docs.select(F.col(id_col).alias("first_id"), F.col(text_col).alias("text"))
    if found.count() <= BROADCAST_IDS:
        source = source.join(F.broadcast(found.select("first_id")), "first_id", "left_semi")
    suspects = materialize(source.join(found, "first_id"))

    chunks = materialize(_chunks(suspects, window, id_type))
    least = chunks.groupBy("h1", "h2").agg(F.min("first_id").alias("source"))
    placed = materialize(chunks.join(least, ["h1", "h2"]).select(
        "first_id", "text_no", (F.col("first_id") > F.col("source")).alias("later"), F.array("at", "n").alias("range")))
    own = placed.where("not later").groupBy("first_id", "text_no").agg(F.flatten(F.collect_list("range")).alias("given"))
    windows = materialize(_windows(suspects.join(own, ["first_id", "text_no"]), window, id_type))
    earliest = windows.groupBy("h1", "h2").agg(F.min("first_id").alias("source"), F.max("first_id").alias("last"))
    single = (windows.join(earliest.where("source < last"), ["h1", "h2"]).where("first_id > source")
              .select("first_id", "text_no", F.array("at", F.lit(1).cast("bigint")).alias("range")))
    repeats = (placed.where("later").select("first_id", "text_no", "range").unionByName(single)
               .groupBy("first_id", "text_no").agg(F.flatten(F.collect_list("range")).alias("starts")))
    cut = _cut(suspects.join(repeats, ["first_id", "text_no"]), window).dropDuplicates(["digest"])

    # Digests are taken anew: storing the keys of all rows would cost more than reading the texts again.
    copies = _digests(docs, id_col, text_col).join(texts.select("digest", "first_id"), "digest", "left")
    whole = F.col("id") > F.col("first_id")  # a copy of an earlier text goes entirely
    everything = F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.col("n_words").alias("end")))
    own = F.col("removed").isNotNull() & (F.col("id") == F.col("first_id"))
    return copies.join(cut, "digest", "left").select(
        "id", "n_words",
        F.when(whole, everything).when(own, F.col("removed")).otherwise(F.array().cast(RANGES)).alias("removed"),
        F.when(whole, F.col("n_words")).when(own, F.col("n_removed")).otherwise(F.lit(0)).alias("n_removed"),
        F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.lower(F.hex(F.when(own, F.col("kept")).otherwise(
            F.col("digest"))))).alias("kept_sha256"))
