"""Table statistics computed from distributed value counts.

Mode and exact median both start from per-value counts, which a hash aggregate
builds with map-side combining, so a value held by a third of all rows costs one
row per map task. The counts of every column come from one scan; the driver
receives only the modes and the medians' per-partition subtotals. The median's
ordered pass runs inside range partitions of the counts, so its cost grows with
the number of distinct values of a column, never with the number of rows, and no
task holds all values of a column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import checkpoint_root


def value_counts(df: DataFrame, text_cols: Sequence[str] = (),
                 number_cols: Sequence[str] = ()) -> DataFrame:
    """``(column_name, text, number, n)``: count of each value per column.

    Text columns fill ``text``, numeric columns fill ``number`` (as double). NULLs are
    counted in a row with neither.
    """
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("text"),
                        F.lit(None).cast("double").alias("number")) for c in text_cols]
    entries += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("text"),
                         F.col(c).cast("double").alias("number")) for c in number_cols]
    return (df.select(F.explode(F.array(*entries)).alias("e"))
            .select("e.*")
            .groupBy("column_name", "text", "number")
            .agg(F.count(F.lit(1)).alias("n")))


def modes_from_counts(counts: DataFrame) -> DataFrame:
    """``(column_name, mode)`` for text columns; ties go to the smallest text in
    code-point order."""
    # The smallest (-n, text) is the largest count, then the smallest text.
    return (counts.where(F.col("text").isNotNull())
            .groupBy("column_name")
            .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("text"))).alias("best"))
            .select("column_name", F.col("best.text").alias("mode")))


def medians_from_counts(counts: DataFrame) -> dict[str, float]:
    """Exact median per numeric column: the middle value, or the mean of the two
    middle values for an even count.

    The value counts are range-partitioned on (column, value) and checkpointed.
    Only per-partition subtotals (one row per partition and column) reach the
    driver, which finds the partition holding each middle rank; the running
    count is then taken inside those partitions alone. No task sees more than
    one range partition, however many distinct values a column has.
    """
    spark = counts.sparkSession
    checkpoint_root(spark)
    nums = counts.where(F.col("number").isNotNull()).select("column_name", "number", "n")
    ranged = (nums.repartitionByRange("column_name", "number")
              .sortWithinPartitions("column_name", "number").checkpoint(eager=True)
              .withColumn("_pid", F.spark_partition_id()))
    subtotals = (ranged.groupBy("column_name", "_pid").agg(F.sum("n").alias("m"))
                 .collect())
    per_column: dict[str, list[tuple[int, int]]] = {}
    for r in subtotals:
        per_column.setdefault(r["column_name"], []).append((r["_pid"], r["m"]))
    wanted = []  # (column, partition, rank within the partition, which middle)
    for col, parts in per_column.items():
        parts.sort()
        total = sum(m for _, m in parts)
        for which, rank in (("lo", (total + 1) // 2), ("hi", total // 2 + 1)):
            before = 0
            for pid, m in parts:
                if before < rank <= before + m:
                    wanted.append((col, pid, rank - before, which))
                    break
                before += m
    if not wanted:
        return {}
    targets = spark.createDataFrame(wanted, "column_name string, _pid int, _rank long, which string")
    pids = sorted({w[1] for w in wanted})
    local = (ranged.where(F.col("_pid").isin(pids))
             .withColumn("_cum", F.sum("n").over(
                 Window.partitionBy("column_name", "_pid").orderBy("number")
                 .rowsBetween(Window.unboundedPreceding, 0))))
    # The targets table has two rows per column.
    found = (local.join(F.broadcast(targets), ["column_name", "_pid"])
             .where(F.col("_cum") >= F.col("_rank"))
             .groupBy("column_name", "which").agg(F.min("number").alias("value"))
             .collect())
    middles: dict[str, dict[str, float]] = {}
    for r in found:
        middles.setdefault(r["column_name"], {})[r["which"]] = r["value"]
    return {c: (v["lo"] + v["hi"]) / 2.0 for c, v in middles.items()}


def quantile_cuts(df: DataFrame, cols: Sequence[str], parts: int) -> dict[str, list[float]]:
    """Per numeric column, the ascending lower ends of at most ``parts`` ranges of values that hold
    about as many rows each. A column with no more distinct values than that gets them all.

    As for the medians, no task sees more than one range partition of the value counts.
    """
    checkpoint_root(df.sparkSession)
    counts = value_counts(df, number_cols=cols).where("number is not null").select("column_name", "number", "n")
    ranged = (counts.repartitionByRange("column_name", "number").checkpoint(eager=True)
              .withColumn("_pid", F.spark_partition_id()))
    # One row per partition and column.
    column = Window.partitionBy("column_name")
    offsets = (ranged.groupBy("column_name", "_pid").agg(F.sum("n").alias("m"), F.count(F.lit(1)).alias("values"))
               .select("column_name", "_pid", F.sum("m").over(column).alias("rows"), F.sum("values").over(column).alias("values"),
                       (F.sum("m").over(column.orderBy("_pid")) - F.col("m")).alias("_offset")))
    before = F.col("_offset") + F.sum("n").over(Window.partitionBy("column_name", "_pid").orderBy("number")) - F.col("n")
    part = F.when(F.col("values") <= parts, F.col("number")).otherwise(F.floor(before * parts / F.col("rows")).cast("double"))
    found = (ranged.join(F.broadcast(offsets), ["column_name", "_pid"]).withColumn("part", part)
             .groupBy("column_name", "part").agg(F.min("number").alias("cut")).collect())
    return {c: sorted(r["cut"] for r in found if r["column_name"] == c) for c in cols}


def fill_values(df: DataFrame, text_cols: Sequence[str], number_cols: Sequence[str],
                exact: bool = True, accuracy: int = 10000) -> dict[str, object]:
    """Fill value per column: the mode of each text column and the median of each
    numeric column, from one scan of ``df``. ``None`` for a column without values.

    With ``exact=False`` the medians come from ``percentile_approx`` instead.
    """
    if exact:
        return profiled_fill_values(df, text_cols, number_cols)[0]
    modes = profiled_fill_values(df, text_cols, [])[0] if text_cols else {}
    return modes | approx_medians(df, number_cols, accuracy)


def profiled_fill_values(df: DataFrame, text_cols: Sequence[str], number_cols: Sequence[str],
                         **marks: Column) -> tuple[dict[str, object], dict[str, tuple[int, int]]]:
    """The fill values, and per column how many rows have a value and how many are NULL,
    all from one scan. ``marks`` are further columns to count so, not to fill."""
    result: dict[str, object] = {c: None for c in [*text_cols, *number_cols]}
    if not result and not marks:
        return {}, {}
    # The counts are small; the first collect caches them for the others.
    counts = value_counts(df.withColumns(marks), [*text_cols, *marks], number_cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        empty = F.col("text").isNull() & F.col("number").isNull()
        profile = {r["column_name"]: (r["filled"], r["nulls"]) for r in counts.groupBy("column_name").agg(
            F.sum(F.when(empty, 0).otherwise(F.col("n"))).alias("filled"),
            F.sum(F.when(empty, F.col("n")).otherwise(0)).alias("nulls")).collect()}
        for r in modes_from_counts(counts.where(F.col("column_name").isin(*text_cols))).collect():
            result[r["column_name"]] = r["mode"]
        return result | medians_from_counts(counts), profile
    finally:
        counts.unpersist()


def approx_medians(df: DataFrame, cols: Sequence[str],
                   accuracy: int = 10000) -> dict[str, float | None]:
    """Approximate median per column with ``percentile_approx`` (rank error about
    1 / accuracy of the count); always a value of the column."""
    if not cols:
        return {}
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c)
                   for c in cols]).collect()[0]
    return {c: row[c] for c in cols}
