"""Jobs over the posts export: reading, cleaning and the engagement KPIs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postlens.functions import parse_timestamp, standardize_text
from postlens.operators import cleaning, kpis, quality
from postlens.operators.stats import fill_values, profiled_fill_values
from postlens.schema import (CATEGORY_COLUMNS, ENGAGEMENT_PARTS, EXPORT_COLUMNS, NUMERIC_COLUMNS,
                             ORDER)
from postlens.session import materialize, output_root, table_path
from postlens.sources.csv import read_export_csv
from postlens.sources.export import read_export_text, stage_export, type_export

log = logging.getLogger(__name__)


class PostRun:
    """The products of one run over one export, each computed at most once.

    ``clean`` and ``kpi`` are checkpointed because several later steps read them.
    With ``columns``, only these (besides line, post and time) are read, filled
    and cleaned; a question on few columns then scans few. An ``audited`` run also counts
    what the audit and the NULL profile tell.
    """

    def __init__(self, spark: SparkSession, export_path: str, columns: Sequence[str] | None = None,
                 audited: bool = False):
        self.spark = spark
        self.export_path = export_path
        self.columns = columns
        self.audited = audited

    @cached_property
    def raw(self) -> DataFrame:
        return read_export_text(self.spark, self.export_path)

    @cached_property
    def typed(self) -> DataFrame:
        if self.columns is None:
            return type_export(self.raw)
        return type_export(self.raw.select(ORDER, "post_id", "upload_date", *self.columns))

    @cached_property
    def _statistics(self) -> tuple[dict[str, object], dict[str, tuple[int, int]]]:
        """Fill values, and the filled and NULL values per column, from one scan of all lines."""
        held = self.typed.columns
        marks = {}
        if self.audited:  # columns that need no fill value are only marked as filled
            marks = {"post_id": F.when(F.col("post_id").isNotNull(), "filled"),
                     "upload_date": F.when(F.col("upload_date").isNotNull(), "filled"),
                     "valid date": F.when(parse_timestamp("upload_date").isNotNull(), "filled")}
        return profiled_fill_values(self.typed, [c for c in CATEGORY_COLUMNS if c in held],
                                    [c for c in NUMERIC_COLUMNS if c in held], **marks)

    @cached_property
    def fill(self) -> dict[str, object]:
        values = self._statistics[0]
        log.info("fill values: %s", values)
        return values

    @cached_property
    def clean_plan(self) -> DataFrame:
        """Clean posts as a plan, for jobs that read them once."""
        return cleaning.clean_posts(self.typed, self.fill)

    def save_clean(self, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Store the clean posts by ``save`` and count their rows and NULLs as they are written."""
        plan, counts = self.clean_plan, Observation("clean posts")
        # The counts belong to the last stage, whose tasks count once even if they are run again.
        self._saved = save(plan.observe(counts, *quality.null_counts(plan))), counts.get
        return self._saved[0]

    @cached_property
    def _saved(self) -> tuple[DataFrame, dict[str, int]]:
        self.save_clean(materialize)
        return self._saved

    @property
    def raw_profile(self) -> dict[str, tuple[int, int]]:
        """Filled and NULL values per column of the typed export, and of ``valid date``."""
        return self._statistics[1]

    @property
    def clean(self) -> DataFrame:
        """Clean posts, checkpointed for jobs that read them several times."""
        return self._saved[0]

    @property
    def clean_counts(self) -> dict[str, int]:
        """Rows of the clean posts and NULLs per column."""
        return self._saved[1]

    @cached_property
    def kpi(self) -> DataFrame:
        return materialize(kpis.add_kpis(self.clean))


def _run(spark: SparkSession, tables_dir: str, audited: bool = False) -> PostRun:
    return PostRun(spark, table_path(tables_dir, "post_export"), audited=audited)


def posts_with(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Clean posts as a plan that reads only the columns named, line, post and time."""
    return PostRun(spark, table_path(tables_dir, "post_export"), columns).clean_plan


def processed_path(spark: SparkSession, name: str) -> str:
    """Where the processed table ``name`` is written (under the output folder)."""
    return f"{output_root(spark)}/processed/{name}"


def _write(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    path = processed_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# -- reading and staging ---------------------------------------------------------

def read_post_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export in typed columns: tokens to NULL, numeric text to double."""
    return _run(spark, tables_dir).typed


def ingest_csv_export(spark: SparkSession, csv_path: str) -> DataFrame:
    """An export delivered as CSV files in typed columns, records numbered from 1
    without gaps over all files; line breaks inside quotes stay part of their value."""
    return type_export(read_export_csv(spark, csv_path).select(*EXPORT_COLUMNS))


def stage_post_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the export unchanged into the staging folder, replacing an earlier copy."""
    target = f"{output_root(spark)}/staging/post_export"
    return stage_export(spark, table_path(tables_dir, "post_export"), target)


# -- the cleaning steps one by one ----------------------------------------------

def parse_upload_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw upload text and its parsed zone-less timestamp (NULL when invalid)."""
    typed = _run(spark, tables_dir).typed
    return typed.select(ORDER, "upload_date", parse_timestamp("upload_date").alias("upload_ts"))


def drop_invalid_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose upload date parses, with the parsed timestamp."""
    return cleaning.drop_invalid_dates(_run(spark, tables_dir).typed)


def standardize_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three category columns title-cased and stripped."""
    typed = _run(spark, tables_dir).typed
    return typed.select(ORDER, *[standardize_text(c).alias(c) for c in CATEGORY_COLUMNS])


def impute_category_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category columns with NULLs filled by each column's most frequent raw text."""
    typed = _run(spark, tables_dir).typed
    return cleaning.impute_mode(typed.select(ORDER, *CATEGORY_COLUMNS))


def impute_numeric_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns with NULLs filled by each column's exact median."""
    typed = _run(spark, tables_dir).typed
    return cleaning.impute_median(typed.select(ORDER, *NUMERIC_COLUMNS))


def approx_median_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median fill value and exact non-NULL count per numeric column."""
    typed = _run(spark, tables_dir).typed
    medians = fill_values(typed, [], NUMERIC_COLUMNS, exact=False)
    counts = typed.agg(*[F.count(c).alias(c) for c in NUMERIC_COLUMNS])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null"),
                 F.lit(medians[c]).cast("double").alias("fill_value"))
        for c in NUMERIC_COLUMNS])).alias("e"))
    return stacked.select("e.*")


def dedupe_posts_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per post_id among lines with a valid date: the earliest in the file."""
    return cleaning.dedupe_keep_first(cleaning.drop_invalid_dates(_run(spark, tables_dir).typed))


def clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean posts; also writes them with their NULL profile, audit and rejected lines."""
    run = _run(spark, tables_dir, audited=True)
    clean = run.save_clean(lambda posts: _write(posts, spark, "clean_posts"))
    profile = _null_profile(run)
    audit = _audit(run)
    for row in audit.collect():
        log.info("cleaning audit %s: %s %s", row["measure"], row["value"], row["number"])
    _write(profile, spark, "null_profile")
    _write(audit, spark, "cleaning_audit")
    _write(cleaning.rejected_lines(run.raw), spark, "rejected_lines")
    return clean


def _null_profile(run: PostRun) -> DataFrame:
    columns = [c for c in run.typed.columns if c != ORDER]
    rows = [("raw", c, run.raw_profile[c][1], sum(run.raw_profile[c])) for c in columns]
    rows += [("clean", c, run.clean_counts[c], run.clean_counts[quality.ROWS]) for c in columns]
    return run.spark.createDataFrame(rows, "stage string, column_name string, nulls bigint, rows bigint")


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count per column of the typed export and of the clean posts."""
    return _null_profile(_run(spark, tables_dir, audited=True))


def _audit(run: PostRun) -> DataFrame:
    return quality.cleaning_audit(
        run.spark, sum(run.raw_profile["valid date"]), len(EXPORT_COLUMNS) - 1, run.raw_profile["valid date"][0],
        run.clean_counts[quality.ROWS], run.fill, CATEGORY_COLUMNS, NUMERIC_COLUMNS)


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What cleaning did: input shape, fill values, lines dropped, duplicates removed."""
    return _audit(_run(spark, tables_dir, audited=True))


def quarantine_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line cleaning drops, with its reason; written next to the clean posts."""
    run = _run(spark, tables_dir)
    return _write(cleaning.rejected_lines(run.raw), spark, "rejected_lines")


def duplicate_post_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """post_ids on two or more export lines, with line counts and distinct versions."""
    raw = _run(spark, tables_dir).raw
    others = [c for c in raw.columns if c not in (ORDER, "post_id")]
    return (raw.groupBy("post_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.min(ORDER).alias("first_line_no"),
                 F.max(ORDER).alias("last_line_no"),
                 F.count_distinct(F.struct(*others)).alias("distinct_versions"))
            .where(F.col("lines") >= 2))


# -- KPIs -----------------------------------------------------------------------

def total_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """likes + comments + shares + saves per clean post."""
    clean = posts_with(spark, tables_dir, *ENGAGEMENT_PARTS)
    return kpis.with_total_engagement(clean).select(ORDER, "post_id", "total_engagement")


def post_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month text and year, month, day of each clean post."""
    clean = posts_with(spark, tables_dir)
    return kpis.with_date_parts(clean).select(ORDER, "upload_date", "year_month", "year",
                                               "month", "day")


def _monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = posts_with(spark, tables_dir, *ENGAGEMENT_PARTS)
    posts = kpis.with_date_parts(kpis.with_total_engagement(clean))
    return kpis.monthly_engagement(posts)


def monthly_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and summed engagement per calendar month."""
    return _monthly(spark, tables_dir).select("year_month", "posts", "total_engagement")


def engagement_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month growth of summed engagement against the previous month present."""
    growth = kpis.engagement_growth(_monthly(spark, tables_dir))
    return growth.select("year_month", "total_engagement", "previous_total",
                         "engagement_growth_rate")


def high_engagement_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 for clean posts whose total is strictly above the mean total, else 0."""
    posts = materialize(kpis.with_total_engagement(
        posts_with(spark, tables_dir, *ENGAGEMENT_PARTS)).select(ORDER, "total_engagement"))
    return kpis.with_high_engagement_flag(posts).select(ORDER, "total_engagement",
                                                        "high_engagement_flag")


def avg_engagement_by_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and mean total engagement per media type."""
    posts = kpis.with_total_engagement(
        posts_with(spark, tables_dir, "media_type", *ENGAGEMENT_PARTS))
    return kpis.mean_by(posts).select("media_type", "posts", "avg_engagement_by_media")


def add_post_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean posts with the five KPIs; also writes the KPI posts table."""
    return _write(_run(spark, tables_dir).kpi, spark, "kpi_posts")
