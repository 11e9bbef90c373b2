"""Cleaning: fill gaps, drop unusable dates, standardise categories, de-duplicate.

The order matters and follows the cleaning step: fill values come from ALL typed
lines (lines later dropped still count, and ``reel`` and ``Reel`` count
separately), bad dates are dropped before duplicates, so the first *valid* line
of a post survives.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import null_if_missing, parse_timestamp, standardize_text
from postlens.operators.stats import fill_values
from postlens.schema import CATEGORY_COLUMNS, NUMERIC_COLUMNS, ORDER


def fill_with(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs in each named column by its value; a ``None`` value leaves
    the column as it is. Types are kept (doubles stay doubles, so a median of 22.5
    is not truncated)."""
    exprs = []
    for c in df.columns:
        v = values.get(c)
        if c in values and v is not None:
            dtype = df.schema[c].dataType.simpleString()
            exprs.append(F.coalesce(F.col(c), F.lit(v).cast(dtype)).alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)


def impute_mode(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Fill NULLs in text columns with each column's most frequent value.

    Raises ``ValueError`` naming the column when a column has no value at all.
    """
    values = fill_values(df, cols, [])
    empty = [c for c in cols if values[c] is None]
    if empty:
        raise ValueError(f"cannot impute the mode of all-NULL column(s): {', '.join(empty)}")
    return fill_with(df, values)


def impute_median(df: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS,
                  exact: bool = True) -> DataFrame:
    """Fill NULLs in numeric columns with each column's median (exact by default).

    A column without any value stays all NULL.
    """
    return fill_with(df, fill_values(df, [], cols, exact=exact))


def drop_invalid_dates(df: DataFrame, col: str = "upload_date",
                       fmt: str | None = None) -> DataFrame:
    """Parse ``col`` to ``timestamp_ntz`` and drop rows where it is missing or invalid."""
    return df.withColumn(col, parse_timestamp(col, fmt)).where(F.col(col).isNotNull())


def standardize_categories(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Title-case and strip the category columns."""
    return df.withColumns({c: standardize_text(c) for c in cols})


def dedupe_keep_first(df: DataFrame, keys: Sequence[str] = ("post_id",),
                      order: str = ORDER) -> DataFrame:
    """Keep the row with the smallest ``order`` per key; NULL keys form one group.

    ``order`` must be unique. A hash aggregate finds the smallest one per key from these
    narrow columns alone, so a hot key (or the NULL key) is one row per task before any
    shuffle. Whole rows are then matched on ``order``, which spreads them evenly and, by a
    hash join, sorts none.
    """
    firsts = df.groupBy(*keys).agg(F.min(order).alias(order)).select(order)
    return df.join(firsts.hint("shuffle_hash"), order, "left_semi").select(*df.columns)


def clean_posts(typed: DataFrame, fill: Mapping[str, object] | None = None) -> DataFrame:
    """The cleaning step on the typed export: fill, parse dates, standardise, dedupe.

    ``fill`` is the fill value per column; by default it is computed from ``typed``
    (mode of the raw category text, exact median of the numbers). Columns that
    ``typed`` lacks are left out. Raises ``ValueError`` when a category column has
    no value to impute.
    """
    categories = [c for c in CATEGORY_COLUMNS if c in typed.columns]
    if fill is None:
        fill = fill_values(typed, categories, [c for c in NUMERIC_COLUMNS if c in typed.columns])
    empty = [c for c in categories if fill.get(c) is None]
    if empty:
        raise ValueError(f"cannot impute the mode of all-NULL column(s): {', '.join(empty)}")
    filled = fill_with(typed, fill)
    dated = drop_invalid_dates(filled)
    return dedupe_keep_first(standardize_categories(dated, categories))


def rejected_lines(raw: DataFrame, order: str = ORDER) -> DataFrame:
    """Every line cleaning drops, with its reason, raw text kept for replay.

    ``raw`` is the export as text. ``reason`` is ``invalid_date`` when the date does
    not parse, else ``duplicate`` when an earlier valid line has the same typed
    ``post_id`` (NULL, and any missing-value token, as one value); ``kept_line_no``
    names the surviving line of a duplicate. Only ids with several valid lines are
    joined, by a plain equi-join on a non-NULL key, so adaptive execution can split
    a hot key.
    """
    key = F.coalesce(F.concat(F.lit("v"), null_if_missing("post_id")), F.lit("n"))
    flagged = (raw.withColumn("_valid", parse_timestamp(null_if_missing("upload_date")).isNotNull())
               .withColumn("_key", key))
    valid = flagged.where("_valid")
    kept = (valid.groupBy("_key").agg(F.min(order).alias("kept_line_no"), F.count(F.lit(1)).alias("_lines"))
            .where("_lines > 1").drop("_lines"))
    invalid = (flagged.where(~F.col("_valid"))
               .withColumn("reason", F.lit("invalid_date"))
               .withColumn("kept_line_no", F.lit(None).cast("bigint")))
    dupes = (valid.join(kept, "_key", "inner")
             .where(F.col(order) != F.col("kept_line_no"))
             .withColumn("reason", F.lit("duplicate")))
    cols = [order, "reason", "kept_line_no"] + [c for c in raw.columns if c != order]
    return invalid.select(*cols).unionByName(dupes.select(*cols))
