"""Records of headed CSV files, large files read by many tasks.

A line break inside quotes belongs to its value, so whether a line starts a record
depends on all quotes before it. Each task counts quotes from the start of its part of a
file. The parts' totals, one row each, then tell every part whether it starts inside
quotes, and how many records precede it. Only the lines of records with line breaks are
shuffled.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.session import materialize

_LINES = "file bigint, start bigint, at bigint, line string, quotes bigint, before bigint, evens bigint, odds bigint"

_PARSING = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _file_order(path: str) -> list:
    """Sort key that puts ``part-2`` before ``part-10``."""
    return [int(piece) if piece.isdigit() else piece for piece in re.split(r"([0-9]+)", path)]


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each part and count its quotes and possible records so far.

    ``before`` counts the quotes before a line. ``evens`` and ``odds`` count the records
    up to and with it, if the part starts outside or inside quotes; blank lines are none.
    """
    part, at, before, evens, odds = None, 0, 0, 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        files, starts, lines = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)
        quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False).astype(np.int64)
        filled = ~pc.is_in(lines, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(files) != 0) | (np.diff(starts) != 0)) + 1
        for a, b in pairwise([0, *cuts, len(files)]):
            if part != (files[a], starts[a]):
                part, at, before, evens, odds = (files[a], starts[a]), 0, 0, 0, 0
            own, some = quotes[a:b], filled[a:b]
            prior = before + np.cumsum(own) - own
            even = evens + np.cumsum(some & (prior % 2 == 0))
            odd = odds + np.cumsum(some & (prior % 2 == 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.slice(a, b - a).columns[:2], pa.array(np.arange(at, at + b - a)), lines.slice(a, b - a),
                 pa.array(own), pa.array(prior), pa.array(even), pa.array(odd)],
                ["file", "start", "at", "line", "quotes", "before", "evens", "odds"])
            at, before, evens, odds = at + b - a, int(prior[-1] + own[-1]), int(even[-1]), int(odd[-1])


def _lines(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """All text lines with their quote counts, and the files in order.

    They are stored, since another read may cut the files elsewhere.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    files = sorted(text.inputFiles(), key=_file_order)
    ranks = spark.createDataFrame([(re.sub(":/+", ":/", f), i) for i, f in enumerate(files)], "path string, file bigint")
    lines = text.select(F.regexp_replace("_metadata.file_path", ":/+", ":/").alias("path"),
                        F.col("_metadata.file_block_start").alias("start"), "value")
    placed = lines.join(F.broadcast(ranks), "path", "left").select(  # one row per file, which the session lists anyway
        F.coalesce("file", F.raise_error(F.concat(F.lit("file not listed: "), "path")).cast("bigint")).alias("file"),
        "start", "value")
    return materialize(placed.mapInArrow(_count_quotes, _LINES)), files


def _parts(lines: DataFrame) -> DataFrame:
    """For each part of a file: does it start inside quotes, and how many records come before it?

    ``header`` is the number of its file's first record and ``headers`` counts the headers up to it.
    """
    in_file, all_parts = Window.partitionBy("file").orderBy("start"), Window.orderBy("file", "start")
    totals = lines.groupBy("file", "start").agg(
        F.max(F.col("before") + F.col("quotes")).alias("quotes"), F.max("evens").alias("evens"), F.max("odds").alias("odds"))
    # One row per part, many megabytes of text each: numbering them in one task is cheap.
    inside = (F.sum("quotes").over(in_file) - F.col("quotes")) % 2
    found = (totals.withColumn("inside", inside)
             .withColumn("records", F.when(F.col("inside") == 0, F.col("evens")).otherwise(F.col("odds")))
             .withColumn("earlier", F.sum("records").over(all_parts) - F.col("records"))
             .withColumn("header", F.first("earlier").over(in_file) + 1)
             .withColumn("opens", F.sum("records").over(in_file)))
    first = (F.col("opens") > 0) & (F.col("opens") == F.col("records"))
    return found.select("file", "start", "quotes", "inside", "earlier", "header",
                        F.sum(first.cast("bigint")).over(all_parts).alias("headers"))


def _whole_records(lines: DataFrame) -> DataFrame:
    """(file, record, header, headers, text): each record's lines joined again."""
    starts = F.when(F.col("inside") == 0, F.col("evens")).otherwise(F.col("odds"))
    placed = lines.withColumns({
        "record": F.col("earlier") + starts,
        "whole": ((F.col("before") + F.col("inside")) % 2 == 0) & (F.col("quotes") % 2 == 0)})
    own = ["file", "record", "header", "headers"]
    broken = (placed.where("not whole").groupBy(*own)
              .agg(F.sort_array(F.collect_list(F.struct("start", "at", "line"))).alias("lines"))
              .select(*own, F.array_join("lines.line", "\n").alias("text")))
    text = F.when(F.endswith("text", F.lit("\r")), F.expr("left(text, length(text) - 1)")).otherwise(F.col("text"))
    return (placed.where("whole and line not in ('', '\r')").select(*own, F.col("line").alias("text"))
            .unionByName(broken).withColumn("text", text))


def read_csv_records(spark: SparkSession, path: str, order: str) -> DataFrame:
    """Every record of headed CSV files as text, with ``order``: its number from 1 without gaps.

    Files follow each other with numbers in their names counted as numbers. Columns are
    matched by the names in each file's own header; a column that a file lacks is NULL there.
    A value with commas, quotes or line breaks stands in quotes, with its quotes doubled; all
    text is kept exactly. An empty field is NULL, quoted or not. Blank lines between records
    are skipped. Raises ``ValueError`` when a file ends inside quotes.
    """
    lines, files = _lines(spark, path)
    parts = materialize(_parts(lines))
    broken = parts.groupBy("file").agg(F.sum("quotes").alias("quotes")).where("quotes % 2 = 1").first()
    if broken:
        raise ValueError(f"a quote is never closed in {files[broken.file]}")

    records = _whole_records(lines.join(F.broadcast(parts.drop("quotes")), ["file", "start"]))
    heads = {r.file: next(csv.reader([r.text])) for r in records.where("record = header").collect()}  # one per file
    names = list(dict.fromkeys(name for head in heads.values() for name in head))
    if not names:
        raise ValueError(f"no header line in {path}")
    places = spark.createDataFrame([(f, [h.index(n) if n in h else -1 for n in names]) for f, h in heads.items()],
                                   "file bigint, places array<int>")
    width = max(map(len, heads.values()))
    fields = F.from_csv("text", ", ".join(f"f{i} string" for i in range(width)), _PARSING)
    parsed = (records.where("record > header").join(F.broadcast(places), "file")
              .select((F.col("record") - F.col("headers")).alias("number"), "places", fields.alias("fields"))
              .select("number", "places", F.array(*[f"fields.f{i}" for i in range(width)]).alias("values")))
    return parsed.select(F.col("number").alias(order), *[
        F.get("values", F.col("places")[i]).alias(name) for i, name in enumerate(names) if name != order])
