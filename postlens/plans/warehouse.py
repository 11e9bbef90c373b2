"""Warehouse jobs: conform the star, load it with insert-if-new rules, resume or
continue a load, merge facts, and report on the stored tables.

Loading jobs take an export path and a ``Warehouse``; read-only reports take
``(spark, tables_dir)`` where the stored tables are ``loaded_*.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import year_month
from postlens.operators import kpis, loading
from postlens.operators.conform import conform, conform_column, to_float
from postlens.operators.quality import validate_not_null
from postlens.operators.star import lookup_key, time_dim
from postlens.plans.posts import PostRun, _run, posts_with, processed_path
from postlens.plans.star import StarRun
from postlens.schema import (CONTENT_ATTRIBUTES, CONTENT_DIM, FACT_COLUMNS, FACT_NULLABLE, MEDIA_DIM, ORDER, POST_FACT,
                             SNAPSHOT_NAMES, TABLES_BY_NAME, TIME_DIM, TRAFFIC_DIM,
                             WAREHOUSE_TABLES)
from postlens.session import materialize, stored, table_path
from postlens.sources.warehouse import Warehouse

_ORDER = "_order"

REPORT_SCHEMA = ("table_name string, rows_before bigint, rows_offered bigint, "
                 "rows_inserted bigint, rows_rejected bigint, rows_after bigint")


def conformed_star(run: StarRun) -> dict[str, DataFrame]:
    """Each star table conformed to its warehouse table, with an ``_order`` column
    that decides which of several rows with one key is offered first."""
    return {
        TIME_DIM.name: conform(run.time_dim, TIME_DIM,
                               keep=(F.col("upload_date").alias(_ORDER),)),
        CONTENT_DIM.name: conform(run.content_dim, CONTENT_DIM,
                                  keep=(F.col("content_id").alias(_ORDER),)),
        MEDIA_DIM.name: conform(run.media_dim, MEDIA_DIM, keep=(F.col("media_id").alias(_ORDER),)),
        TRAFFIC_DIM.name: conform(run.traffic_dim, TRAFFIC_DIM,
                                  keep=(F.col("traffic_id").alias(_ORDER),)),
        POST_FACT.name: conform(run.keyed, POST_FACT, keep=(F.col(ORDER).alias(_ORDER),)),
    }


def _references(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {col: warehouse.read(table) for col, table in POST_FACT.references.items()}


def load_tables(spark: SparkSession, batches: dict[str, DataFrame],
                warehouse: Warehouse) -> DataFrame:
    """Insert-if-new load of conformed batches, dimensions first, the fact last.

    Per table: rows whose key is NULL, already stored, or repeats an earlier row
    of the batch are skipped; fact rows with a reference missing from its
    dimension (after the dimensions are loaded) are rejected. The rows to append
    are checkpointed before the append, since the plan reads its own target.
    Rerunning after a stop at any point completes the load without duplicates.
    """
    warehouse.create_missing()
    report = []
    for spec in WAREHOUSE_TABLES:
        if spec.name not in batches:
            continue
        batch = batches[spec.name]
        stored = warehouse.read(spec.name)
        before = stored.count()
        offered = batch.count()
        rejected = 0
        if spec.references:
            checked = materialize(loading.reference_check(batch, _references(warehouse)))
            rejected = checked.where(~F.col("accepted")).count()
            batch = checked.where("accepted").drop("accepted", "failed_reference")
        new = materialize(loading.new_rows(batch, stored, spec.key, _ORDER))
        inserted = new.count()
        if inserted:
            warehouse.append(spec.name, new)
        report.append((spec.name, before, offered, inserted, rejected, before + inserted))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def load_warehouse(spark: SparkSession, export_path: str, warehouse: Warehouse) -> DataFrame:
    """Build the star from the export and load it into ``warehouse``."""
    run = StarRun(PostRun(spark, export_path))
    validate_not_null(run.fact)
    return load_tables(spark, conformed_star(run), warehouse)


def resume_warehouse_load(spark: SparkSession, export_path: str,
                          warehouse: Warehouse) -> DataFrame:
    """Rerun a load that may have stopped anywhere; reports rows after the rerun and
    the rows it added (0 everywhere on a completed load)."""
    report = load_warehouse(spark, export_path, warehouse)
    return report.select("table_name", "rows_after",
                         F.col("rows_inserted").alias("rows_inserted_by_rerun"))


def insert_ignore_fact(spark: SparkSession, export_path: str,
                       warehouse: Warehouse) -> DataFrame:
    """Append new post facts (keys not stored, first line per key) to the stored
    fact; foreign keys are not checked. Returns the stored fact afterwards."""
    run = StarRun(PostRun(spark, export_path))
    batch = conform(run.keyed, POST_FACT, keep=(F.col(ORDER).alias(_ORDER),))
    stored = warehouse.read(POST_FACT.name)
    new = materialize(loading.new_rows(batch, stored, POST_FACT.key, _ORDER))
    warehouse.append(POST_FACT.name, new)
    return warehouse.read(POST_FACT.name)


def upsert_post_fact(spark: SparkSession, export_path: str, warehouse: Warehouse) -> DataFrame:
    """Merge new post facts into the stored fact, new values replacing stored ones;
    the table is rewritten as a new folder and swapped in with one manifest version."""
    run = StarRun(PostRun(spark, export_path))
    batch = conform(run.keyed, POST_FACT, keep=(F.col(ORDER).alias(_ORDER),))
    # The old folder is read while a new one is written, so the merged rows need no copy in between.
    warehouse.replace(POST_FACT.name, loading.upsert(batch, warehouse.read(POST_FACT.name), POST_FACT.key, _ORDER))
    return warehouse.read(POST_FACT.name)


# -- continued dimension keys ------------------------------------------------------

_DIM_ATTRS = {
    CONTENT_DIM.name: ["MediaType", "ContentCategory", "CaptionLength", "HashtagsCount"],
    MEDIA_DIM.name: ["MediaType"],
    TRAFFIC_DIM.name: ["TrafficSource"],
}
_DIM_LABEL = {CONTENT_DIM.name: "content_dim", MEDIA_DIM.name: "media_dim",
              TRAFFIC_DIM.name: "traffic_dim"}


def with_dimension_values(posts: DataFrame) -> DataFrame:
    """``posts`` with the attributes of the dimensions as the warehouse stores them."""
    return posts.withColumns({name: conform_column(F.col(spec.source[name]), kind, spec.max_chars.get(name))
                              for spec in (CONTENT_DIM, TRAFFIC_DIM) for name, kind in spec.columns
                              if name != spec.key})


def continued_keys(posts: DataFrame, known: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per keyed dimension: ``attrs, key, status, _order`` for every value of the posts
    (which hold the dimensions' attributes), keyed against the ``known`` rows."""
    numbered = posts.withColumn(_ORDER, F.col(ORDER))
    return {name: stored(loading.continue_keys(numbered.select(*attrs, _ORDER), known[name], attrs,
                                               TABLES_BY_NAME[name].key, _ORDER))
            for name, attrs in _DIM_ATTRS.items()}


def continue_dimension_keys_report(keys: dict[str, DataFrame]) -> DataFrame:
    """``dimension, value, key_id, status``: attributes joined with ``|`` as text."""
    parts = []
    for name, df in keys.items():
        spec = {CONTENT_DIM.name: CONTENT_DIM, MEDIA_DIM.name: MEDIA_DIM,
                TRAFFIC_DIM.name: TRAFFIC_DIM}[name]
        value = F.concat_ws("|", *[F.coalesce(F.col(a).cast("string"), F.lit(""))
                                   for a in _DIM_ATTRS[name]])
        parts.append(df.select(F.lit(_DIM_LABEL[name]).alias("dimension"), value.alias("value"),
                               F.col(spec.key).alias("key_id"), "status"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def continue_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New dimension values keyed against the stored dimensions: stored values keep
    their keys, new values continue after the highest stored key."""
    posts = posts_with(spark, tables_dir, *CONTENT_ATTRIBUTES, "traffic_source")
    known = {name: _snapshot(spark, tables_dir, name) for name in _DIM_ATTRS}
    return continue_dimension_keys_report(continued_keys(with_dimension_values(posts), known))


def continued_star(posts: DataFrame, warehouse: Warehouse) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The star of KPI posts on top of the stored one: posts keyed by the stored and the
    continued dimension keys, and the dimension rows to add."""
    valued = with_dimension_values(posts)
    keys = continued_keys(valued, {name: warehouse.read(name) for name in _DIM_ATTRS})
    for name, missing in [(CONTENT_DIM.name, None), (MEDIA_DIM.name, 0), (TRAFFIC_DIM.name, 0)]:
        key = TABLES_BY_NAME[name].key
        valued = lookup_key(valued, keys[name].select(*_DIM_ATTRS[name], key), _DIM_ATTRS[name], key, missing)
    keyed = valued.select(*posts.columns, *[F.col(TABLES_BY_NAME[n].key).alias(TABLES_BY_NAME[n].source[
        TABLES_BY_NAME[n].key]) for n in _DIM_ATTRS])
    times = conform(time_dim(posts), TIME_DIM, keep=(F.col("upload_date").alias(_ORDER),))
    return materialize(keyed), {TIME_DIM.name: times, **{n: rows.where("status = 'new'") for n, rows in keys.items()}}


def incremental_warehouse_load(spark: SparkSession, export_path: str,
                               warehouse: Warehouse) -> DataFrame:
    """Load a new export keeping stored dimension keys: new dimension values are
    appended with continued keys and facts are keyed through them."""
    warehouse.create_missing()
    keyed, dimensions = continued_star(PostRun(spark, export_path).kpi, warehouse)
    fact = conform(keyed, POST_FACT, keep=(F.col(ORDER).alias(_ORDER),))
    report = load_tables(spark, {**dimensions, POST_FACT.name: fact}, warehouse)
    return report.select("table_name", "rows_before", "rows_inserted", "rows_rejected",
                         "rows_after")


def with_attributes(fact: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Stored facts with the attributes their keys lead to, NULL where a key leads nowhere."""
    read = {CONTENT_DIM.name: ["ContentCategory", "CaptionLength", "HashtagsCount"],
            MEDIA_DIM.name: ["MediaType"], TRAFFIC_DIM.name: ["TrafficSource"]}
    out = fact.drop("TrafficSource")
    for name, attrs in read.items():
        key = TABLES_BY_NAME[name].key
        out = out.join(warehouse.read(name).select(key, *attrs), key, "left")
    return out


def with_current_kpis(fact: DataFrame) -> DataFrame:
    """``fact`` with growth, high-engagement flag and media mean computed anew over all its
    rows. Months without a usable total count as 0; facts without a date have no growth."""
    kept = [c for c in fact.columns if c not in ("EngagementGrowthRate", "HighEngagementFlag", "AvgEngagementByMedia")]
    total = F.col("TotalEngagement").cast("bigint")
    posts = fact.select(*kept, total.alias("total_engagement"), year_month("UploadDate").alias("year_month"))
    monthly = kpis.monthly_engagement(posts.where("year_month IS NOT NULL")).fillna(0, ["total_engagement"])
    posts = kpis.with_growth(posts, kpis.engagement_growth(monthly))
    posts = kpis.with_mean_by(kpis.with_high_engagement_flag(posts), "MediaType")
    return posts.select(*kept, to_float(F.col("engagement_growth_rate")).alias("EngagementGrowthRate"),
                        F.col("high_engagement_flag").cast("tinyint").alias("HighEngagementFlag"),
                        to_float(F.col("avg_engagement_by_media")).alias("AvgEngagementByMedia"))


def refresh_warehouse(spark: SparkSession, export_path: str, warehouse: Warehouse) -> DataFrame:
    """Bring the warehouse up to date with a new export and return its posts with their attributes.

    New dimension values are appended with continued keys, a post's new values
    replace its stored ones, and the KPIs that compare posts are computed anew over
    all stored posts. The new facts are validated before anything is written; the
    fact is swapped in last, so a rerun after a stop completes the work and a
    second run changes nothing.
    """
    warehouse.create_missing()
    keyed, dimensions = continued_star(PostRun(spark, export_path).kpi, warehouse)
    validate_not_null(keyed.select(*FACT_COLUMNS), FACT_NULLABLE)
    load_tables(spark, dimensions, warehouse)
    batch = conform(keyed, POST_FACT, keep=(F.col(ORDER).alias(_ORDER),))
    merged = loading.upsert(batch, warehouse.read(POST_FACT.name), POST_FACT.key, _ORDER)
    named = merged.withColumn("_source", F.col("TrafficSource"))
    current = materialize(with_current_kpis(with_attributes(named, warehouse)))
    warehouse.replace(POST_FACT.name, current.drop("TrafficSource").withColumnRenamed("_source", "TrafficSource"))
    return current.select("PostID", "UploadDate", "MediaType", "ContentCategory", "CaptionLength", "HashtagsCount",
                          "TrafficSource", "Likes", "Comments", "Shares", "Saves", "Reach", "Impressions",
                          "FollowersGained", "EngagementRate", "TotalEngagement", "EngagementGrowthRate",
                          "HighEngagementFlag", "AvgEngagementByMedia")


def consolidate_dimension_keys(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Merge dimension rows that repeat another row's attributes under a larger key.

    Facts are pointed at the surviving keys first, then the repeated rows go, so a
    stop in between leaves every reference valid and a rerun completes the work.
    Writes how many rows each dimension lost; returns the stored fact.
    """
    moved = {spec.name: stored(loading.repeated_rows(warehouse.read(spec.name), spec.key))
             for spec in (CONTENT_DIM, MEDIA_DIM, TRAFFIC_DIM)}
    lost = {name: rows.count() for name, rows in moved.items()}
    if any(lost.values()):
        fact = warehouse.read(POST_FACT.name)
        for name, rows in moved.items():
            fact = loading.point_to_kept(fact, rows, TABLES_BY_NAME[name].key)
        warehouse.replace(POST_FACT.name, fact)
    for name, rows in moved.items():
        if lost[name]:
            warehouse.replace(name, warehouse.read(name).join(rows, TABLES_BY_NAME[name].key, "left_anti"))
    report = spark.createDataFrame(list(lost.items()), "table_name string, rows_removed bigint")
    report.write.mode("overwrite").parquet(processed_path(spark, "consolidated_dimensions"))
    return warehouse.read(POST_FACT.name)


# -- reports that only read ----------------------------------------------------------

def conform_warehouse_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post fact renamed to warehouse names and coerced to the declared types."""
    run = StarRun(_run(spark, tables_dir))
    return conform(run.fact, POST_FACT, key_type="int")


def enforce_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted or rejected per conformed fact row, against the stored dimensions
    as they stand once this export's dimensions are loaded (stored plus new keys)."""
    run = StarRun(_run(spark, tables_dir))
    batches = conformed_star(run)
    refs = {}
    for col, table in POST_FACT.references.items():
        spec = {t.name: t for t in WAREHOUSE_TABLES}[table]
        stored = spark.read.parquet(table_path(tables_dir, SNAPSHOT_NAMES[table]))
        added = loading.new_rows(batches[table], stored, spec.key, _ORDER)
        refs[col] = stored.select(spec.key).unionByName(added.select(spec.key))
    checked = loading.reference_check(batches[POST_FACT.name], refs)
    return checked.select("PostID", "accepted", "failed_reference")


def _snapshot(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, SNAPSHOT_NAMES[table]))


def warehouse_orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts whose non-NULL reference names no stored dimension row."""
    fact = _snapshot(spark, tables_dir, POST_FACT.name)
    parts = []
    for col, table in POST_FACT.references.items():
        keys = _snapshot(spark, tables_dir, table).select(F.col(col).alias("_k")).distinct()
        missing = (fact.where(F.col(col).isNotNull())
                   .join(keys, fact[col] == keys["_k"], "left_anti"))
        text = (F.date_format(col, "yyyy-MM-dd") if col == "UploadDate"
                else F.col(col).cast("string"))
        parts.append(missing.select("PostID", F.lit(col).alias("reference"),
                                    text.alias("missing_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_time_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The timestamp-grain time dimension reduced to dates, flagged when stored."""
    run = StarRun(_run(spark, tables_dir))
    days = (run.time_dim.groupBy(F.col("upload_date").cast("date").alias("UploadDate"))
            .agg(F.count(F.lit(1)).alias("timestamps")))
    stored = (_snapshot(spark, tables_dir, TIME_DIM.name).select("UploadDate").distinct()
              .withColumn("already_stored", F.lit(True)))
    return (days.join(stored, "UploadDate", "left")
            .select("UploadDate", F.year("UploadDate").alias("Year"),
                    F.month("UploadDate").alias("Month"),
                    F.dayofmonth("UploadDate").alias("Day"), "timestamps",
                    F.coalesce("already_stored", F.lit(False)).alias("already_stored")))


def warehouse_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly engagement by media type straight from the stored warehouse; facts
    with a dangling reference are grouped under NULL attributes, never dropped."""
    fact = _snapshot(spark, tables_dir, POST_FACT.name)
    times = _snapshot(spark, tables_dir, TIME_DIM.name).select("UploadDate", "Year", "Month")
    media = _snapshot(spark, tables_dir, MEDIA_DIM.name).select("MediaID", "MediaType")
    joined = fact.join(times, "UploadDate", "left").join(media, "MediaID", "left")
    return (joined.groupBy("Year", "Month", "MediaType")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.sum(F.col("TotalEngagement").cast("bigint")).alias("total_engagement"),
                 F.sum(F.col("Reach").cast("bigint")).alias("reach"),
                 F.avg(F.col("EngagementRate").cast("double")).alias("avg_engagement_rate")))


_STALE_COUNTS = [("likes", "Likes"), ("comments", "Comments"), ("shares", "Shares"),
                 ("saves", "Saves"), ("reach", "Reach"), ("impressions", "Impressions"),
                 ("followers_gained", "FollowersGained")]


def stale_fact_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts whose counts differ from the newly cleaned export."""
    clean = _run(spark, tables_dir).clean
    fact = _snapshot(spark, tables_dir, POST_FACT.name)
    total = F.col("likes") + F.col("comments") + F.col("shares") + F.col("saves")
    new = clean.select(F.col("post_id").alias("PostID"),
                       *[F.round(F.col(c), 0).cast("bigint").alias(f"_n_{c}")
                         for c, _ in _STALE_COUNTS],
                       F.round(total, 0).cast("bigint").alias("_new_total"))
    joined = fact.join(new, "PostID", "inner")
    diffs = [(c, ~F.col(stored).cast("bigint").eqNullSafe(F.col(f"_n_{c}")))
             for c, stored in _STALE_COUNTS]
    changed = F.concat_ws(",", *[F.when(d, F.lit(c)) for c, d in diffs])
    any_diff = F.lit(False)
    for _, d in diffs:
        any_diff = any_diff | d
    new_total = F.col("_new_total")
    return (joined.where(any_diff)
            .select("PostID", F.col("TotalEngagement").alias("stored_total"),
                    new_total.alias("new_total"), changed.alias("changed_columns")))
