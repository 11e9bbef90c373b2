"""Laws of the approximate and model jobs, checked against exact computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.plans import posts, reports
from postlens.plans.posts import PostRun
from postlens.schema import NUMERIC_COLUMNS
from postlens.session import table_path


def test_approx_median_fill_rank_error(spark, sf001):
    typed = posts.read_post_export(spark, sf001)
    for r in posts.approx_median_fill(spark, sf001).collect():
        c, n, v = r["column_name"], r["non_null"], r["fill_value"]
        values = np.array([x[0] for x in typed.select(c).where(F.col(c).isNotNull()).collect()])
        assert n == len(values)
        assert v in set(values.tolist())
        assert (values < v).sum() <= (0.5 + 0.001) * n
        assert (values > v).sum() <= (0.5 + 0.001) * n
    assert {r["column_name"] for r in posts.approx_median_fill(spark, sf001).collect()} == \
        set(NUMERIC_COLUMNS)


def test_approx_distinct_within_five_percent(spark, sf001):
    typed = posts.read_post_export(spark, sf001)
    from postlens.functions import parse_timestamp, year_month
    exact = {r[0]: r[1] for r in typed.where(parse_timestamp("upload_date").isNotNull())
             .groupBy(year_month(parse_timestamp("upload_date"))).agg(F.count_distinct("post_id"))
             .collect()}
    for r in reports.approx_distinct_posts_by_month(spark, sf001).collect():
        assert abs(r["distinct_posts_estimate"] - exact[r["year_month"]]) <= 0.05 * exact[r["year_month"]]


def test_approx_quantiles_rank_error(spark, sf001):
    kpi = PostRun(spark, table_path(sf001, "post_export")).kpi
    for r in reports.approx_engagement_quantiles(spark, sf001).collect():
        vals = np.sort(np.array([x[0] for x in kpi.where(F.col("media_type") == r["media_type"])
                                 .where(F.col("engagement_rate").isNotNull())
                                 .select("engagement_rate").collect()]))
        n = len(vals)
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert lo < hi, "reported value must be a value of the group"
            target = q * n
            assert min(abs(k - target) for k in range(lo, hi + 1)) <= 0.01 * n + 1
