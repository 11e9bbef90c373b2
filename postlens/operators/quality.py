"""Data-quality tables: NULL profiles, the cleaning audit and fact validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.schema import FACT_NULLABLE


#: Name of the row count among the NULL counts of a table's columns.
ROWS = "_rows"


def null_counts(df: DataFrame, exclude: Sequence[str] = ("line_no",)) -> list[Column]:
    """Aggregates that count the rows and each column's NULLs."""
    return [F.count(F.lit(1)).alias(ROWS),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns if c not in exclude]]


def null_profile(df: DataFrame, stage: str, exclude: Sequence[str] = ("line_no",)) -> DataFrame:
    """``(stage, column_name, nulls, rows)`` for every column, from one aggregate."""
    cols = [c for c in df.columns if c not in exclude]
    row = df.agg(*null_counts(df, exclude))
    stacked = row.select(
        F.col(ROWS),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                     F.col(c).cast("bigint").alias("nulls")) for c in cols]))
        .alias("e"))
    return stacked.select(F.lit(stage).alias("stage"), "e.column_name", "e.nulls",
                          F.col(ROWS).cast("bigint").alias("rows"))


def null_violations(df: DataFrame, allowed: Sequence[str] = FACT_NULLABLE) -> DataFrame:
    """``(column_name, nulls)`` for each column outside ``allowed`` holding a NULL."""
    prof = null_profile(df, "check", exclude=allowed)
    return prof.where(F.col("nulls") > 0).select("column_name", "nulls")


def validate_not_null(df: DataFrame, allowed: Sequence[str] = FACT_NULLABLE,
                      strict: bool = True) -> DataFrame:
    """Fail, naming the columns, if any column outside ``allowed`` holds a NULL.

    With ``strict=False`` the violations are returned instead (empty when valid).
    """
    violations = null_violations(df, allowed)
    if strict:
        bad = violations.collect()
        if bad:
            names = ", ".join(f"{r['column_name']} ({r['nulls']})" for r in bad)
            raise ValueError(f"unexpected NULLs in: {names}")
    return violations


def cleaning_audit(spark, input_rows: int, input_columns: int, valid_rows: int,
                   clean_rows: int, fill: Mapping[str, object],
                   text_cols: Sequence[str], number_cols: Sequence[str]) -> DataFrame:
    """One row per measure: input shape, lines dropped for dates, duplicates
    removed, clean rows, then each fill value (text for categories, a number for
    numerics; both NULL for an all-NULL column)."""
    rows = [("input_rows", None, float(input_rows)),
            ("input_columns", None, float(input_columns)),
            ("dropped_invalid_date", None, float(input_rows - valid_rows)),
            ("removed_duplicates", None, float(valid_rows - clean_rows)),
            ("clean_rows", None, float(clean_rows))]
    rows += [(f"fill_{c}", fill.get(c), None) for c in text_cols]
    rows += [(f"fill_{c}", None, None if fill.get(c) is None else float(fill[c]))
             for c in number_cols]
    return spark.createDataFrame(rows, "measure string, value string, number double")


def unmatched_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """``(digest, surplus)``: rows that one table holds more often than the other, NULL equal
    to NULL; empty when both hold the same rows equally often. ``surplus`` is above 0 for
    rows of ``left``, below for rows of ``right``.

    Only a SHA-256 digest of each row is shuffled, once for both directions. Columns are
    compared by position and must have the same types.
    """
    def digests(df: DataFrame, sign: int) -> DataFrame:
        # Lengths keep neighbouring values apart; adding 0.0 makes negative zero zero.
        texts = [(F.col(f.name) + F.lit(0.0) if f.dataType.typeName() in ("double", "float") else F.col(f.name)).cast("string")
                 for f in df.schema]
        parts = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
        return df.select(F.unhex(F.sha2(F.concat(*parts), 256)).alias("digest"), F.lit(sign).alias("sign"))

    both = digests(left, 1).unionAll(digests(right, -1))
    return both.groupBy("digest").agg(F.sum("sign").alias("surplus")).where("surplus != 0")
