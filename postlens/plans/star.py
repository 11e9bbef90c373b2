"""Jobs that build, check and export the star schema."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import quality, star
from postlens.plans.posts import PostRun, _run, posts_with, processed_path
from postlens.schema import CONTENT_ATTRIBUTES, FACT_NULLABLE, ORDER
from postlens.session import materialize, output_root
from postlens.sources.csv import read_csv_typed, write_csv


class StarRun:
    """The star schema of one run, each table computed at most once."""

    def __init__(self, posts: PostRun):
        self.posts = posts

    @cached_property
    def content_dim(self) -> DataFrame:
        # Numbering already reads from a checkpoint; re-reading it is cheap.
        return star.content_dim(self.posts.kpi)

    @cached_property
    def media_dim(self) -> DataFrame:
        # Numbering already reads from a checkpoint; re-reading it is cheap.
        return star.media_dim(self.posts.kpi)

    @cached_property
    def traffic_dim(self) -> DataFrame:
        # Numbering already reads from a checkpoint; re-reading it is cheap.
        return star.traffic_dim(self.posts.kpi)

    @cached_property
    def time_dim(self) -> DataFrame:
        return star.time_dim(self.posts.kpi)

    @cached_property
    def keyed(self) -> DataFrame:
        """KPI posts with their three dimension keys."""
        return materialize(star.assign_keys(self.posts.kpi, self.content_dim, self.media_dim,
                                            self.traffic_dim))

    @cached_property
    def fact(self) -> DataFrame:
        from postlens.schema import FACT_COLUMNS
        return self.keyed.select(*FACT_COLUMNS)

    def star(self) -> star.Star:
        return star.Star(self.time_dim, self.content_dim, self.media_dim, self.traffic_dim,
                         self.fact)


def _star(spark: SparkSession, tables_dir: str) -> StarRun:
    return StarRun(_run(spark, tables_dir))


def time_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct upload timestamps of the KPI posts with year, month and day."""
    return star.time_dim(posts_with(spark, tables_dir))


def content_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct content attributes numbered by first appearance."""
    return star.content_dim(posts_with(spark, tables_dir, *CONTENT_ATTRIBUTES))


def media_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct media types numbered by first appearance."""
    return star.media_dim(posts_with(spark, tables_dir, "media_type"))


def traffic_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct traffic sources numbered by first appearance."""
    return star.traffic_dim(posts_with(spark, tables_dir, "traffic_source"))


def assign_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each KPI post's content, media and traffic keys."""
    return _star(spark, tables_dir).keyed.select(ORDER, "post_id", "content_id", "media_id",
                                                 "traffic_id")


def validate_fact_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact columns (growth rate aside) holding NULLs, with counts; empty when valid."""
    return quality.validate_not_null(_star(spark, tables_dir).fact, FACT_NULLABLE, strict=False)


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and validate the star, then write its five tables; returns the fact."""
    run = _star(spark, tables_dir)
    quality.validate_not_null(run.fact, FACT_NULLABLE, strict=True)
    for name, df in run.star().tables().items():
        df.write.mode("overwrite").parquet(processed_path(spark, name))
    return spark.read.parquet(processed_path(spark, "post_fact"))


def _outputs(run: StarRun) -> dict[str, DataFrame]:
    return {"clean_posts": run.posts.clean, "kpi_posts": run.posts.kpi,
            **run.star().tables()}


def run_post_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, KPI and star steps end to end; validates first, then writes the seven
    processed outputs (replacing earlier ones). One row per output with its rows."""
    run = _star(spark, tables_dir)
    quality.validate_not_null(run.fact, FACT_NULLABLE, strict=True)
    counts = []
    for name, df in _outputs(run).items():
        path = processed_path(spark, name)
        df.write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "output string, rows bigint")


def export_processed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each processed table as a headed CSV folder and check it reads back equal."""
    run = _star(spark, tables_dir)
    quality.validate_not_null(run.fact, FACT_NULLABLE, strict=True)
    results = []
    for name, df in _outputs(run).items():
        path = f"{output_root(spark)}/csv/{name}"
        write_csv(df, path)
        back = read_csv_typed(spark, path, df)
        equal = quality.unmatched_rows(df, back).isEmpty()
        results.append((name, back.count(), equal))
    return spark.createDataFrame(results, "output string, rows bigint, roundtrip_equal boolean")


def star_roundtrip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks that the star is lossless: row counts, dense keys, unique posts,
    resolving keys and attributes reached through the keys."""
    run = _star(spark, tables_dir)
    kpi, fact = run.posts.kpi, run.fact
    checks = []
    n_posts, n_fact = kpi.count(), fact.count()
    checks.append(("fact_rows_equal_posts", n_posts == n_fact, abs(n_posts - n_fact)))

    dense_failures = 0
    for dim, key in [(run.content_dim, "content_id"), (run.media_dim, "media_id"),
                     (run.traffic_dim, "traffic_id")]:
        r = dim.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("d"),
                    F.min(key).alias("lo"), F.max(key).alias("hi")).collect()[0]
        if r["n"] and not (r["d"] == r["n"] and r["lo"] == 1 and r["hi"] == r["n"]):
            dense_failures += 1
    checks.append(("keys_dense", dense_failures == 0, dense_failures))

    dup = fact.groupBy("post_id").count().where("count > 1").count()
    checks.append(("post_id_unique", dup == 0, dup))

    unresolved = (fact.join(run.content_dim.select("content_id"), "content_id", "left_anti").count()
                  + fact.join(run.media_dim.select("media_id"), "media_id", "left_anti").count()
                  + fact.join(run.traffic_dim.select("traffic_id"), "traffic_id",
                              "left_anti").count())
    checks.append(("every_key_resolves", unresolved == 0, unresolved))

    back = (fact.select("post_id", "upload_date", "content_id", "media_id", "traffic_id")
            .join(run.content_dim, "content_id", "left")
            .join(run.media_dim.withColumnRenamed("media_type", "m_media_type"), "media_id", "left")
            .join(run.traffic_dim, "traffic_id", "left")
            .join(run.time_dim.withColumnRenamed("year", "t_year"), "upload_date", "left"))
    own = kpi.select("post_id", "upload_date", *CONTENT_ATTRIBUTES, "traffic_source")
    rebuilt = back.select("post_id", "upload_date", *CONTENT_ATTRIBUTES, "traffic_source")
    same_media = back.where(~F.col("media_type").eqNullSafe(F.col("m_media_type"))).count()
    missing_time = back.where(F.col("t_year").isNull()).count()
    mismatches = own.exceptAll(rebuilt).count() + same_media + missing_time
    checks.append(("attributes_match", mismatches == 0, mismatches))
    return spark.createDataFrame(checks, "check string, passed boolean, failures bigint")
