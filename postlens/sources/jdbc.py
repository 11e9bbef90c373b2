"""Insert-if-new loading into a relational database over JDBC.

The stored keys are read with Spark's JDBC source, the new rows are those whose
key is neither stored nor repeated in the batch (first row wins), and they are
appended in batches with Spark's JDBC writer, one transaction per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators.loading import new_rows
from postlens.schema import WarehouseTable


def stored_keys(spark: SparkSession, url: str, spec: WarehouseTable,
                properties: dict[str, str]) -> DataFrame:
    """The key column of ``spec``'s table as the database holds it."""
    query = f"(SELECT {spec.key} FROM {spec.name}) stored_keys"
    return spark.read.jdbc(url, query, properties=properties)


def insert_new(spark: SparkSession, batch: DataFrame, url: str, spec: WarehouseTable,
               properties: dict[str, str], order: str = "_order",
               batch_size: int = 10000) -> int:
    """Append rows of a conformed ``batch`` whose key is new; returns how many.

    The new rows are checkpointed before writing, since the plan reads the
    target table. Safe for one writer at a time.
    """
    fresh = new_rows(batch, stored_keys(spark, url, spec, properties), spec.key, order)
    fresh = fresh.select(*spec.column_names).checkpoint(eager=True)
    count = fresh.count()
    if count:
        fresh.write.option("batchsize", batch_size).jdbc(url, spec.name, mode="append",
                                                         properties=properties)
    return count
