"""Dense surrogate keys numbered by an order column, without a single-task window.

The rows are range-partitioned on the order and materialised with a reliable
checkpoint, so partition ``i`` holds a sorted, contiguous slice of the order.
Each row's key is its position inside its partition plus the number of rows in
all earlier partitions; the per-partition counts are one row per partition,
a table whose size is bounded by the partition count and safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import checkpoint_root


def dense_number(df: DataFrame, order: str | list[str], id_col: str, start: int = 1) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start + 1, ...`` by ascending ``order``.

    ``order`` (one column or several) must be unique and non-NULL.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    cols = [order] if isinstance(order, str) else list(order)
    ranged = (df.repartitionByRange(*[F.col(c) for c in cols]).sortWithinPartitions(*cols)
              .checkpoint(eager=True))
    positioned = ranged.withColumn("_pid", F.spark_partition_id())
    counts = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    # Rows are sorted inside each checkpointed partition, and the id generator counts
    # rows per partition in that order: its low 33 bits are the position.
    local = F.monotonically_increasing_id() - (F.col("_pid").cast("long") * F.lit(1 << 33))
    numbered = positioned.withColumn("_pos", local)
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(id_col, F.col("_pos") + F.col("_offset") + F.lit(start))
            .drop("_pid", "_pos", "_offset"))


def first_appearance_keys(df: DataFrame, attrs: list[str], id_col: str, order: str = "line_no",
                          start: int = 1) -> DataFrame:
    """Distinct ``attrs`` (NULL equal to NULL) numbered by their smallest ``order``.

    Returns ``attrs + [id_col, "_first"]``, where ``_first`` is that smallest order.
    """
    firsts = df.groupBy(*attrs).agg(F.min(order).alias("_first"))
    return dense_number(firsts, "_first", id_col, start).select(*attrs, id_col, "_first")
