"""Spans found in texts: the shared row format of the personal-data and secret scans."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import map_texts

#: (kind, start, end, score); start and end count code points, end exclusive.
Span = tuple[str, int, int, float]
FOUND = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                             ("score", pa.float64())]))


def scan_texts(docs: DataFrame, id_col: str, text_col: str, kinds: tuple[str, ...],
               find: Callable[[str], list[Span]]) -> DataFrame:
    """(id, found) for every row: the spans in order of start, then of ``kinds``."""
    order = {k: i for i, k in enumerate(kinds)}

    def spans(text: str | None) -> list[dict]:
        found = sorted(find(text), key=lambda s: (s[1], order[s[0]])) if text else []
        return [dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in found]

    def make():
        def apply(batch: pa.RecordBatch):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([spans(t.as_py()) for t in batch.column(1)], _ARROW)], ["id", "found"])
        return apply

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, [F.col(id_col).alias("id"), F.col(text_col).alias("text")],
                     f"id {id_type}, found {FOUND}", make)


def count_kind(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s.kind == kind)).cast("bigint")


def joined_spans(kinds: tuple[str, ...] | None = None) -> Column:
    """``kind:start:end`` of the spans, comma-joined; of the given kinds only, if any are given."""
    found = F.filter("found", lambda s: s.kind.isin(*kinds)) if kinds else F.col("found")
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
