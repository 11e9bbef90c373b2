"""Engagement KPIs over clean posts.

Monthly sums, the global mean and per-media means are small aggregates computed
once and joined back; the monthly table is bounded by the calendar (at most
twelve rows per year), the global mean is one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import date_parts, guarded_divide, total_engagement, year_month
from postlens.schema import ENGAGEMENT_PARTS
from postlens.session import stored


def with_total_engagement(df: DataFrame, cols: Sequence[str] = ENGAGEMENT_PARTS,
                          name: str = "total_engagement") -> DataFrame:
    """Add ``likes + comments + shares + saves`` as a double (NULL if any part is)."""
    return df.withColumn(name, total_engagement(cols))


def with_date_parts(df: DataFrame, col: str = "upload_date") -> DataFrame:
    """Add ``year_month`` (``yyyy-MM``) and integer ``year``, ``month``, ``day``."""
    return df.withColumns({"year_month": year_month(col), **date_parts(col)})


def monthly_engagement(df: DataFrame, period: str = "year_month",
                       value: str = "total_engagement") -> DataFrame:
    """Posts and summed engagement per month that has posts."""
    return df.groupBy(period).agg(F.count(F.lit(1)).alias("posts"),
                                  F.sum(value).alias(value))


def engagement_growth(monthly: DataFrame, period: str = "year_month",
                      value: str = "total_engagement",
                      partition: Sequence[str] = ()) -> DataFrame:
    """Add ``previous_total`` and ``engagement_growth_rate = value / previous - 1``,
    against the latest earlier period present (gaps skipped); NULL for the first.

    Over a zero previous total the rate is +Infinity (or -Infinity) for a non-zero
    value and NULL for zero. With ``partition``, growth runs within each group.
    """
    w = Window.partitionBy(*partition).orderBy(period) if partition else Window.orderBy(period)
    prev = F.lag(value).over(w)
    return (monthly.withColumn("previous_total", prev)
            .withColumn("engagement_growth_rate",
                        guarded_divide(F.col(value), F.col("previous_total")) - F.lit(1.0)))


def with_growth(df: DataFrame, growth: DataFrame, period: str = "year_month") -> DataFrame:
    """Attach each post's month growth rate (a many-to-one left join)."""
    rates = growth.select(period, "engagement_growth_rate")
    # Months are bounded by the calendar, so the rate table is tiny.
    return df.join(F.broadcast(rates), period, "left")


def with_high_engagement_flag(df: DataFrame, value: str = "total_engagement",
                              name: str = "high_engagement_flag") -> DataFrame:
    """1 where ``value`` is strictly above its mean over all rows, else 0."""
    mean = df.agg(F.avg(value).alias("_mean"))
    return (df.crossJoin(F.broadcast(mean))
            .withColumn(name, F.coalesce((F.col(value) > F.col("_mean")).cast("int"), F.lit(0)))
            .drop("_mean"))


def mean_by(df: DataFrame, key: str = "media_type", value: str = "total_engagement",
            name: str = "avg_engagement_by_media") -> DataFrame:
    """Rows and mean ``value`` per ``key``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("posts"), F.avg(value).alias(name))


def with_mean_by(df: DataFrame, key: str = "media_type", value: str = "total_engagement",
                 name: str = "avg_engagement_by_media") -> DataFrame:
    """Attach the per-``key`` mean of ``value`` (NULL keys get the NULL group's mean)."""
    means = stored(mean_by(df, key, value, name).drop("posts").withColumnRenamed(key, "_k"))
    return (df.join(means, df[key].eqNullSafe(means["_k"]), "left").drop("_k"))


def add_kpis(clean: DataFrame) -> DataFrame:
    """Total engagement, month, month-over-month growth, high-engagement flag and
    media-type mean, added to every clean post."""
    base_cols = clean.columns
    posts = with_total_engagement(clean).withColumn("year_month", year_month("upload_date"))
    growth = engagement_growth(monthly_engagement(posts))
    out = with_growth(posts, growth)
    out = with_high_engagement_flag(out)
    out = with_mean_by(out)
    return out.select(*base_cols, "total_engagement", "year_month", "engagement_growth_rate",
                      "high_engagement_flag", "avg_engagement_by_media")
