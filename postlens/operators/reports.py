"""Report operators over KPI posts and the star schema.

Every report is a grouped aggregate (map-side combined); windows run only over
aggregated rows (months, days, sources) or use Spark's per-group top-k limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import year_month
from postlens.operators.kpis import engagement_growth

FOLLOWER_MEASURES = ["likes", "comments", "shares", "saves", "reach", "impressions",
                     "caption_length", "hashtags_count", "engagement_rate", "total_engagement"]


def media_performance(posts: DataFrame) -> DataFrame:
    """Posts, mean engagement, mean rate and high-engagement share per media type."""
    return posts.groupBy("media_type").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("total_engagement").alias("avg_total_engagement"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
        F.avg("high_engagement_flag").alias("high_engagement_share"))


def reach_trend(posts: DataFrame) -> DataFrame:
    """Posts, engagement, reach, impressions and growth per calendar month."""
    monthly = posts.groupBy("year_month", "year", "month").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("total_engagement").alias("total_engagement"),
        F.sum("reach").alias("reach"), F.sum("impressions").alias("impressions"))
    return engagement_growth(monthly).drop("year_month", "previous_total")


def traffic_performance(posts: DataFrame) -> DataFrame:
    """Posts, reach, share of all reach and followers gained per traffic source."""
    per = posts.groupBy("traffic_source").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("reach").alias("reach"),
        F.sum("followers_gained").alias("followers_gained"))
    # One row per source: the window over all of them is small.
    total = F.sum("reach").over(Window.partitionBy())
    return per.select("traffic_source", "posts", "reach",
                      F.try_divide(F.col("reach"), F.nullif(total, F.lit(0.0))).alias("reach_share"),
                      "followers_gained")


def follower_drivers(posts: DataFrame, target: str = "followers_gained",
                     measures: Sequence[str] = FOLLOWER_MEASURES) -> DataFrame:
    """Pearson correlation of each measure with ``target`` over rows where both are
    present: population covariance over the product of population deviations;
    NULL for a constant side or fewer than two pairs. One aggregate pass."""
    aggs = []
    for m in measures:
        both = F.col(m).isNotNull() & F.col(target).isNotNull()
        x, y = F.when(both, F.col(m)), F.when(both, F.col(target))
        aggs += [F.count_if(both).alias(f"{m}__n"), F.covar_pop(x, y).alias(f"{m}__cov"),
                 F.stddev_pop(x).alias(f"{m}__sx"), F.stddev_pop(y).alias(f"{m}__sy")]
    row = posts.agg(*aggs)
    entries = []
    for m in measures:
        n = F.col(f"{m}__n")
        denom = F.col(f"{m}__sx") * F.col(f"{m}__sy")
        corr = F.when((n >= 2) & (denom > 0), F.try_divide(F.col(f"{m}__cov"), denom))
        entries.append(F.struct(F.lit(m).alias("measure"), n.cast("bigint").alias("pairs"),
                                corr.alias("correlation")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def category_media_performance(posts: DataFrame) -> DataFrame:
    """Engagement of each content category within each media type."""
    return posts.groupBy("content_category", "media_type").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("total_engagement").alias("avg_total_engagement"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
        F.avg("reach").alias("avg_reach"), F.sum("followers_gained").alias("followers_gained"))


def hashtag_count_performance(posts: DataFrame) -> DataFrame:
    """Engagement rate, reach and engagement by number of hashtags."""
    return posts.groupBy("hashtags_count").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("engagement_rate").alias("avg_engagement_rate"),
        F.avg("reach").alias("avg_reach"), F.avg("total_engagement").alias("avg_total_engagement"))


def monthly_growth_by_media(posts: DataFrame) -> DataFrame:
    """Month-over-month engagement growth within each media type."""
    monthly = posts.groupBy("media_type", "year_month").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("total_engagement").alias("total_engagement"))
    grown = engagement_growth(monthly, partition=["media_type"])
    return grown.select("media_type", "year_month", "posts", "total_engagement",
                        "engagement_growth_rate")


def top_posts_per_month(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` posts with the highest total engagement per month (ties by post_id;
    NULLs last). Spark applies the limit per group before the shuffle."""
    w = Window.partitionBy("year_month").orderBy(F.col("total_engagement").desc_nulls_last(),
                                                 F.col("post_id").asc_nulls_last())
    return (posts.select("year_month", "post_id", "media_type", "total_engagement")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("year_month", "rank", "post_id", "media_type", "total_engagement"))


def daily_post_volume(posts: DataFrame) -> DataFrame:
    """Posts, distinct upload times, engagement and reach per upload day."""
    return posts.groupBy(F.col("upload_date").cast("date").alias("upload_day")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("upload_date").alias("distinct_times"),
        F.sum("total_engagement").alias("total_engagement"), F.sum("reach").alias("reach"))


def hot_days(daily: DataFrame, factor: float = 5.0) -> DataFrame:
    """Days whose posts exceed ``factor`` times the exact median of posts per day.

    ``daily`` has one row per day, so the median and totals are small aggregates.
    """
    stats = daily.agg(F.median("posts").alias("_median"), F.sum("posts").alias("_posts"),
                      F.sum("total_engagement").alias("_eng"))
    return (daily.crossJoin(F.broadcast(stats))
            .where(F.col("posts") > F.lit(factor) * F.col("_median"))
            .select("upload_day", "posts",
                    (F.col("posts") / F.col("_posts")).alias("share"),
                    F.try_divide(F.col("total_engagement"), F.col("_eng")).alias("engagement_share")))


def media_mix_by_month(posts: DataFrame) -> DataFrame:
    """Share of each media type among the month's posts, with the mean rate."""
    per = posts.groupBy("year_month", "media_type").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("engagement_rate").alias("avg_engagement_rate"))
    month_total = F.sum("posts").over(Window.partitionBy("year_month"))
    return per.select("year_month", "media_type", "posts",
                      (F.col("posts") / month_total).alias("share"), "avg_engagement_rate")


def late_lines(lines: DataFrame, ts: str = "upload_ts", order: str = "line_no",
               lateness_hours: float = 24.0, block: int = 1 << 20) -> DataFrame:
    """Per month: lines, lines arriving late and the largest delay in hours.

    A line is late when its time is more than ``lateness_hours`` before the largest
    time among lines with a smaller ``order``. The running maximum is computed per
    block of ``block`` consecutive order values (one window task per block) and
    seeded with the maximum of all earlier blocks, a table of one row per block.
    """
    blocked = lines.withColumn("_block", F.floor(F.col(order) / F.lit(block)))
    block_max = blocked.groupBy("_block").agg(F.max(ts).alias("_bmax"))
    seeds = block_max.withColumn(
        "_seed", F.max("_bmax").over(Window.orderBy("_block")
                                     .rowsBetween(Window.unboundedPreceding, -1))).drop("_bmax")
    w = Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    prior = (blocked.join(F.broadcast(seeds), "_block", "left")
             .withColumn("_local", F.max(ts).over(w))
             .withColumn("_prior", F.greatest("_local", "_seed")))
    delay = F.timestamp_diff("MICROSECOND", F.col(ts), F.col("_prior")) / F.lit(3.6e9)
    flagged = prior.withColumn("_delay", delay).withColumn(
        "_late", F.coalesce(F.col("_delay") > F.lit(lateness_hours), F.lit(False)))
    return (flagged.groupBy(year_month(ts).alias("year_month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if("_late").alias("late_lines"),
                 F.max(F.when(F.col("_late"), F.col("_delay"))).alias("max_delay_hours")))


def approx_distinct_by_month(lines: DataFrame, ts: str = "upload_ts",
                             key: str = "post_id", rsd: float = 0.01) -> DataFrame:
    """Lines and an estimate of distinct non-NULL keys per month (HyperLogLog++)."""
    return lines.groupBy(year_month(ts).alias("year_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(key, rsd).alias("distinct_posts_estimate"))


def approx_quantiles_by(posts: DataFrame, key: str = "media_type",
                        value: str = "engagement_rate", accuracy: int = 10000) -> DataFrame:
    """Posts and approximate 50th, 90th and 99th percentiles of ``value`` per ``key``."""
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    return (posts.groupBy(key).agg(F.count(F.lit(1)).alias("posts"), q.alias("_q"))
            .select(key, "posts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))
