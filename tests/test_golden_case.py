"""The seven-row worked example: fill values, dropped lines, KPIs and keys."""

from __future__ import annotations

import math

import pytest

from postlens.operators.star import build_star
from postlens.plans.posts import PostRun

HEADER = ["post_id", "upload_date", "media_type", "traffic_source", "content_category", "likes",
          "comments", "shares", "saves", "reach", "impressions", "followers_gained",
          "caption_length", "hashtags_count", "engagement_rate"]
# Invented posts for the test.
ROWS = [
    "P1,2025-01-05 09:00:00,reel,home feed,food,10,1,1,1,100,200,5,20,2,1.5",
    "P2,2025-01-05 18:00:00, PHOTO ,Explore,sci-fi,,2,2,2,200,300,0,30,3,2.5",
    "P3,not a date,Video,Explore,food,1000,3,3,3,300,400,7,40,4,3.5",
    "P3,2025-02-10 09:00:00,,Hashtags,food,0,0,0,0,400,500,0,40,4,0.0",
    "P1,2025-02-11 09:00:00,reel,Explore,food,50,4,4,4,500,600,9,20,2,4.5",
    "P4,2025-04-01 09:00:00,Video,,food,25,5,5,5,600,700,8,50,5,5.5",
    "P5,2025-05-01 09:00:00,REEL,home feed,,20,10,15,15,700,800,6,20,2,6.5",
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data = [(i + 1, *[v if v != "" else None for v in line.split(",")]) for i, line in enumerate(ROWS)]
    schema = "line_no bigint, " + ", ".join(f"{c} string" for c in HEADER)
    path = str(tmp_path_factory.mktemp("golden") / "post_export.parquet")
    spark.createDataFrame(data, schema).write.parquet(path)
    return PostRun(spark, path)


def test_fill_values_come_from_raw_lines(run):
    assert run.fill["media_type"] == "Video"
    assert run.fill["traffic_source"] == "Explore"
    assert run.fill["content_category"] == "food"
    assert run.fill["likes"] == 22.5


def test_kpis_and_keys(run):
    star = build_star(run.kpi)
    fact = {r["post_id"]: r for r in star.fact.collect()}
    assert sorted(fact) == ["P1", "P2", "P3", "P4", "P5"]
    want = {"P1": (13.0, None, 0, 36.5, 1, 1, 1), "P2": (28.5, None, 1, 28.5, 2, 2, 2),
            "P3": (0.0, -1.0, 0, 20.0, 3, 3, 3), "P4": (40.0, math.inf, 1, 20.0, 4, 3, 2),
            "P5": (60.0, 0.5, 1, 36.5, 1, 1, 1)}
    for pid, (total, growth, flag, avg, cid, mid, tid) in want.items():
        r = fact[pid]
        assert r["total_engagement"] == total
        assert r["engagement_growth_rate"] == growth
        assert r["high_engagement_flag"] == flag
        assert math.isclose(r["avg_engagement_by_media"], avg)
        assert (r["content_id"], r["media_id"], r["traffic_id"]) == (cid, mid, tid)
    assert star.time_dim.count() == 5
