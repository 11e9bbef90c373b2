"""Report jobs: the analysis questions answered over KPI posts and the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import parse_timestamp
from postlens.operators import kpis, reports
from postlens.plans.posts import _run, posts_with
from postlens.schema import ENGAGEMENT_PARTS, ORDER
from postlens.session import materialize


def _posts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Clean posts with the columns named, their months and, given its parts, total engagement."""
    posts = kpis.with_date_parts(posts_with(spark, tables_dir, *columns))
    return kpis.with_total_engagement(posts) if {*ENGAGEMENT_PARTS} <= {*columns} else posts


def media_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Media types compared by posts, engagement, rate and high-engagement share."""
    posts = _posts(spark, tables_dir, *ENGAGEMENT_PARTS, "media_type", "engagement_rate")
    posts = materialize(posts.select("media_type", "total_engagement", "engagement_rate"))
    return reports.media_performance(kpis.with_high_engagement_flag(posts))


def reach_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly engagement, reach, impressions and growth."""
    return reports.reach_trend(_posts(spark, tables_dir, *ENGAGEMENT_PARTS, "reach", "impressions"))


def traffic_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic sources compared by posts, reach, reach share and followers gained."""
    return reports.traffic_performance(_posts(spark, tables_dir, "traffic_source", "reach",
                                              "followers_gained"))


def follower_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each post measure with followers gained."""
    posts = _posts(spark, tables_dir, *ENGAGEMENT_PARTS, "reach", "impressions",
                   "followers_gained", "caption_length", "hashtags_count", "engagement_rate")
    return reports.follower_drivers(posts)


def category_media_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement per content category within each media type."""
    posts = _posts(spark, tables_dir, *ENGAGEMENT_PARTS, "content_category", "media_type",
                   "engagement_rate", "reach", "followers_gained")
    return reports.category_media_performance(posts)


def hashtag_count_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement rate and reach by hashtag count."""
    posts = _posts(spark, tables_dir, *ENGAGEMENT_PARTS, "hashtags_count", "engagement_rate",
                   "reach")
    return reports.hashtag_count_performance(posts)


def monthly_growth_by_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month growth per media type."""
    posts = _posts(spark, tables_dir, *ENGAGEMENT_PARTS, "media_type")
    return reports.monthly_growth_by_media(posts)


def top_posts_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most engaging posts of each month."""
    return reports.top_posts_per_month(_posts(spark, tables_dir, *ENGAGEMENT_PARTS, "media_type"))


def daily_post_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, distinct times, engagement and reach per upload day."""
    return reports.daily_post_volume(_posts(spark, tables_dir, *ENGAGEMENT_PARTS, "reach"))


def hot_day_share(spark: SparkSession, tables_dir: str, factor: float = 5.0) -> DataFrame:
    """Upload days with more than ``factor`` times the median posts per day."""
    posts = _posts(spark, tables_dir, *ENGAGEMENT_PARTS, "reach")
    return reports.hot_days(reports.daily_post_volume(posts), factor)


def media_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each media type's share of the month's posts."""
    return reports.media_mix_by_month(_posts(spark, tables_dir, "media_type", "engagement_rate"))


def _valid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = _run(spark, tables_dir).typed
    return (typed.select(ORDER, "post_id", parse_timestamp("upload_date").alias("upload_ts"))
            .where(F.col("upload_ts").isNotNull()))


def late_line_report(spark: SparkSession, tables_dir: str,
                     lateness_hours: float = 24.0) -> DataFrame:
    """Lines arriving late relative to upload order, per month."""
    return reports.late_lines(_valid_lines(spark, tables_dir), lateness_hours=lateness_hours)


def approx_distinct_posts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct post ids per upload month across the raw export."""
    return reports.approx_distinct_by_month(_valid_lines(spark, tables_dir))


def approx_engagement_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of engagement rate per media type."""
    return reports.approx_quantiles_by(_posts(spark, tables_dir, "media_type", "engagement_rate"))
