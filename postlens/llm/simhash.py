"""SimHash near-duplicates: word-shingle fingerprints linked by multi-index hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postlens.llm.batches import map_texts
from postlens.llm.components import connected_components
from postlens.session import materialize

BITS = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles (0 without words)."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = (ends - lengths + 1)[:len(words) - n + 1].tolist()
    digest = xxhash.xxh64_intdigest
    total = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), 1 << 16):
        hashes = np.array([digest(line[a:b], 42) for a, b in
                           zip(starts[at:at + (1 << 16)], ends[at + n - 1:at + n - 1 + (1 << 16)].tolist())], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        whole = len(bits) // 255 * 255  # 255 ones still fit a byte
        total += bits[:whole].reshape(-1, 255, BITS).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        total += bits[whole:].sum(axis=0, dtype=np.uint8)
    return sum(1 << i for i in np.flatnonzero(2 * total > len(starts)).tolist())


def simhash_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint) for every row; fingerprint is the 64-bit value as a signed long."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def make():
        def apply(batch: pa.RecordBatch):
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             ["id", "fingerprint"])
        return apply

    return map_texts(docs, [F.col(id_col).alias("id"), F.col(text_col).alias("text")],
                     f"id {id_type}, fingerprint bigint", make)


def _ball(segment_bits: int, radius: int) -> list[int]:
    """Bit masks with at most ``radius`` of a segment's bits."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(segment_bits), r)]


def _probe_masks(max_bits: int, segments: int) -> list[int]:
    """Masks over the fingerprint: small balls in its segments that add up to half the distance.

    Two fingerprints at most ``max_bits`` apart meet in a value at most half of
    that (rounded up) from each, so both reach one table entry.
    """
    width, radius = BITS // segments, (max_bits + 1) // 2
    masks = {0: 0}  # mask: bits used
    for segment in range(segments):
        for mask, used in list(masks.items()):
            for part in _ball(width, radius - used):
                masks[mask | part << (segment * width)] = used + bin(part).count("1")
    return sorted(masks)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint_links(prints: DataFrame, max_bits: int, segments: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` bits apart.

    Multi-index hashing: each fingerprint is cut into segments, small Hamming
    balls are enumerated within the segments, and every value reached is looked
    up in the table of all fingerprints' balls. An entry is keyed by all
    segments after the change, not by one of them: fingerprints of near copies
    share most segments, and a table per segment would gather them in one
    bucket. So an entry holds at most as many fingerprints as a ball has values,
    whatever the size of a group of near copies. Neighbours within an entry are
    chained, and every link's complete distance is verified; pairs of an entry
    beyond the distance (for odd ``max_bits``) are searched within the entry.
    """
    masks = [_signed(m) for m in _probe_masks(max_bits, segments)]
    reached = prints.select("fingerprint").distinct().select(
        "fingerprint", F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(m).cast("bigint")) for m in masks]))
        .alias("entry"))

    def near(a: str, b: str) -> Column:
        return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits

    if max_bits % 2 == 0:  # any two in an entry are within the distance
        order = Window.partitionBy("entry").orderBy("fingerprint")
        pairs = reached.select(F.col("fingerprint").alias("a"), F.lag("fingerprint").over(order).alias("b"))
    else:
        held = reached.groupBy("entry").agg(F.collect_set("fingerprint").alias("all")).where(F.size("all") > 1)
        pairs = (held.select("all", F.explode("all").alias("a"))
                 .select("a", F.explode("all").alias("b")).where("a > b"))
    return pairs.where(F.col("b").isNotNull() & near("a", "b")).distinct()


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                   shingle_words: int, max_bits: int) -> DataFrame:
    """(id, fingerprint, component_id) per row: the smallest id among chained near-duplicates.

    Texts are lower-cased (A-Z) and cut at ASCII white space. A text with fewer
    words than a shingle is one shingle; null, empty and blank texts have
    fingerprint 0 and link like any other. Repeated rows each get a row; a null
    id keeps its row and takes the component of its fingerprint, null only if no
    linked row has an id. No rows give no rows. Other columns are not read.
    """
    prints = materialize(simhash_fingerprints(docs, id_col, text_col, shingle_words))
    by_print = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    parts = connected_components(fingerprint_links(prints, max_bits), "a", "b")
    grouped = by_print.join(parts, by_print.fingerprint == parts.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labelled = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(labelled, "fingerprint").select("id", "fingerprint", "component_id")
