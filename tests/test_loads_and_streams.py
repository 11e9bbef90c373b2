"""Warehouse loads, CSV exports and streams on small exports made up for these tests."""

from __future__ import annotations

import pytest

from postlens.plans import posts
from postlens.schema import EXPORT_COLUMNS
from postlens.sources.export import EXPORT_TEXT_SCHEMA
from postlens.streaming.posts import (daily_posts_stream, dedupe_stream, latest_per_key,
                                      monthly_engagement_stream)


def _export(spark, lines, media="reel"):
    """Made-up export lines: (line_no, post_id, upload_date, likes); the other values are alike."""
    same = {"media_type": media, "traffic_source": "explore", "content_category": "3d art"}
    rows = [tuple({"line_no": n, "post_id": p, "upload_date": d, "likes": x, **same}.get(c, "1") for c in EXPORT_COLUMNS)
            for n, p, d, x in lines]
    return spark.createDataFrame(rows, EXPORT_TEXT_SCHEMA)


def test_csv_records_are_numbered_over_files_in_number_order(spark, tmp_path):
    head = ",".join(c for c in EXPORT_COLUMNS if c != "line_no")
    for number, values in [(2, ['"two\nlines"', "NA"]), (10, ['"say ""x"", \\ y"'])]:
        records = [",".join([v, *["1"] * (len(EXPORT_COLUMNS) - 2)]) for v in values]
        (tmp_path / f"export-{number}.csv").write_text("\n".join([head, *records]) + "\n")
    rows = posts.ingest_csv_export(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.line_no, r.post_id) for r in rows] == [(1, "two\nlines"), (2, None), (3, 'say "x", \\ y')]


def test_stream_keeps_first_lines_over_restarts(spark, tmp_path):
    source, sink, state = (str(tmp_path / n) for n in ("source", "sink", "state"))
    sittings = [[(1, "a", "bad", "1"), (3, "a", "2025-01-05", "3"), (2, "a", "9999-12-31", "2"), (4, None, "2025-01-05", "4")],
                [(5, None, "2025-01-06", "5"), (6, "a", "2025-01-07", "6"), (7, "b", "2025-01-07", "7")]]
    for lines in sittings:
        _export(spark, lines).coalesce(1).write.mode("append").parquet(source)
        dedupe_stream(spark, source, sink, state).awaitTermination()
    def held():
        return sorted((r.line_no, r.post_id, r.upload_date.year) for r in spark.read.parquet(sink).collect())

    assert held() == [(2, "a", 9999), (4, None, 2025), (7, "b", 2025)]
    files = sorted(p.name for p in (tmp_path / "sink").glob("*.parquet"))
    for last in (tmp_path / "state" / "commits").glob("*1*"):  # as if it stopped before the second batch was noted
        last.unlink()
    dedupe_stream(spark, source, sink, state).awaitTermination()
    assert held() == [(2, "a", 9999), (4, None, 2025), (7, "b", 2025)]
    assert files == sorted(p.name for p in (tmp_path / "sink").glob("*.parquet"))


def test_stream_is_whole_under_a_limit_of_rows_per_file(spark, tmp_path):
    source, sink, state = (str(tmp_path / n) for n in ("source", "sink", "state"))
    lines = [(i, f"p{i % 9}", "2025-01-05", "1") for i in range(1, 13)]
    _export(spark, lines).repartition(3).write.parquet(source)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "1")
    try:
        dedupe_stream(spark, source, sink, state, files_per_batch=None).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert sorted(r.line_no for r in spark.read.parquet(sink).collect()) == list(range(1, 10))


def test_running_totals_continue_over_restarts_and_late_lines(spark, tmp_path):
    source, sink, state = (str(tmp_path / n) for n in ("source", "sink", "state"))
    # the second sitting brings one line that is 47 hours late and one that is over a week late
    sittings = [[(1, "a", "2025-01-10 23:30:00", "1")], [(2, "b", "2025-01-09 00:30:00", "2"), (3, "c", "2025-01-01", "3")],
                [(4, "d", "2025-02-01", "4")]]
    for lines in sittings:
        _export(spark, lines).coalesce(1).write.mode("append").parquet(source)
        dedupe_stream(spark, source, sink, state).awaitTermination()
        monthly_engagement_stream(spark, sink, f"{state}-months", f"{state}-m").awaitTermination()
        daily_posts_stream(spark, sink, f"{state}-days", f"{state}-d").awaitTermination()
    months = latest_per_key(spark, f"{state}-months", ["year_month"]).collect()
    assert {(r.year_month, r.posts, r.total_engagement) for r in months} == {("2025-01", 3, 15.0), ("2025-02", 1, 7.0)}
    days = {str(r.upload_day): r.posts for r in latest_per_key(spark, f"{state}-days", ["upload_day"]).collect()}
    assert days == {"2025-01-10": 1, "2025-01-09": 1, "2025-02-01": 1}
