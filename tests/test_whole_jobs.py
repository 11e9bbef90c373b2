"""End-to-end jobs over the test tables, held against their laws and plain recomputations."""

from __future__ import annotations

import numpy as np
from postlens.plans import posts, star
from postlens.plans.posts import processed_path


def test_etl_writes_all_outputs_in_full(spark, sf001):
    rows = {r.output: r.rows for r in star.run_post_etl(spark, sf001).collect()}
    n = posts.clean_posts(spark, sf001).count()
    assert rows["clean_posts"] == rows["kpi_posts"] == rows["post_fact"] == n
    assert set(rows) == {"clean_posts", "kpi_posts", "time_dim", "content_dim", "media_dim", "traffic_dim", "post_fact"}
    media = spark.read.parquet(processed_path(spark, "media_dim"))
    kpi = spark.read.parquet(processed_path(spark, "kpi_posts"))
    assert {r[0] for r in media.select("media_type").collect()} == {r[0] for r in kpi.select("media_type").distinct().collect()}


def test_star_is_lossless_and_valid(spark, sf001):
    checks = star.star_roundtrip_check(spark, sf001).collect()
    assert len(checks) == 5 and all(r.passed and r.failures == 0 for r in checks)
    assert star.validate_fact_nulls(spark, sf001).isEmpty()


def test_csv_exports_read_back_equal(spark, sf001):
    found = star.export_processed_csv(spark, sf001).collect()
    assert len(found) == 7 and all(r.roundtrip_equal and r.rows for r in found)
