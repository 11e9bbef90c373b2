"""The posts export: one row per line of the export file, every value as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import null_if_missing, parse_number
from postlens.schema import EXPORT_COLUMNS, NUMERIC_COLUMNS, ORDER, TEXT_COLUMNS

# Declared schema of the export as delivered: line_no and fifteen text columns.
EXPORT_TEXT_SCHEMA = f"{ORDER} bigint, " + ", ".join(
    f"{c} string" for c in EXPORT_COLUMNS if c != ORDER)


def read_export_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the export with its declared text schema, values exactly as stored."""
    return spark.read.schema(EXPORT_TEXT_SCHEMA).parquet(path).select(*EXPORT_COLUMNS)


def type_export(raw: DataFrame) -> DataFrame:
    """Typed export: missing-value tokens become NULL in every column, the ten
    numeric columns become double (plain numeric text only) and text columns
    stay exactly as written. One row per line; extra columns pass through."""
    exprs = []
    for c in raw.columns:
        if c in TEXT_COLUMNS:
            exprs.append(null_if_missing(c).alias(c))
        elif c in NUMERIC_COLUMNS:
            exprs.append(parse_number(null_if_missing(c)).alias(c))
        else:
            exprs.append(F.col(c))
    return raw.select(*exprs)


def read_post_export(spark: SparkSession, path: str) -> DataFrame:
    """The export in typed columns (``read_export_text`` then ``type_export``)."""
    return type_export(read_export_text(spark, path))


def stage_export(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy the export unchanged to a staging location, replacing an earlier copy.

    Returns the staged copy as read back from ``target``.
    """
    read_export_text(spark, source).write.mode("overwrite").parquet(target)
    return read_export_text(spark, target)
