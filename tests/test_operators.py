"""Operators on small rows built here, odd cases included."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from postlens.functions import guarded_divide, parse_number, parse_timestamp, standardize_text
from postlens.operators import cleaning, kpis, quality, star
from postlens.operators.keys import dense_number
from postlens.operators.stats import fill_values, quantile_cuts


def test_standardize_text_matches_title_then_strip(spark):
    cases = ["home-feed", "o'neil", "3d art", "\treel\n", "   ", "chef's table", "1-URGENT",
             " food & drink", "hOME  fEED", None]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r[0] for r in df.select(standardize_text("s")).collect()]
    want = [None if c is None else c.title().strip() for c in cases]
    assert got == want


def test_standardize_text_is_idempotent(spark):
    df = spark.createDataFrame([("diy-crafts",), (" sci-fi ",), ("REELS feed",)], "s string")
    once = df.select(standardize_text("s").alias("s"))
    twice = once.select(standardize_text("s").alias("s"))
    assert once.collect() == twice.collect()


def test_parse_timestamp_rules(spark):
    rows = [("2025-01-05",), ("2025-01-05 09:00:00",), ("2025-01-05T09:00:00.954916",),
            ("2025-02-30",), ("2025-13-01",), ("31/12/2024",), ("yesterday",), (None,),
            ("2025-01-05 09:00:00.1234567",), ("2024-02-29 23:59:59.5",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(parse_timestamp("s")).collect()]
    assert got == [datetime(2025, 1, 5), datetime(2025, 1, 5, 9), datetime(2025, 1, 5, 9, 0, 0, 954916),
                   None, None, None, None, None, None, datetime(2024, 2, 29, 23, 59, 59, 500000)]


def test_parse_number_accepts_plain_numbers_only(spark):
    rows = [("123",), ("123.0",), ("1.460400e+04",), ("1d",), ("0x10",), ("Infinity",), ("abc",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_number("s")).collect()]
    assert got == [123.0, 123.0, 14604.0, None, None, None, None]


def test_guarded_divide(spark):
    df = spark.createDataFrame([(28.5, 0.0), (0.0, 0.0), (-3.0, 0.0), (6.0, 3.0), (None, 1.0)],
                               "a double, b double")
    got = [r[0] for r in df.select(guarded_divide(F.col("a"), F.col("b"))).collect()]
    assert got[0] == math.inf and got[1] is None and got[2] == -math.inf
    assert got[3] == 2.0 and got[4] is None


def test_mode_ties_go_to_smallest_and_median_interpolates(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 2.0), ("b", 3.0), ("a", 10.0), (None, None)],
                               "c string, x double")
    fills = fill_values(df, ["c"], ["x"])
    assert fills == {"c": "a", "x": 2.5}


def test_all_null_columns(spark):
    df = spark.createDataFrame([(None, None), (None, None)], "c string, x double")
    assert fill_values(df, ["c"], ["x"]) == {"c": None, "x": None}
    with pytest.raises(ValueError, match="c"):
        cleaning.impute_mode(df, ["c"])
    assert cleaning.impute_median(df, ["x"]).where("x IS NULL").count() == 2


def test_dedupe_keeps_smallest_order_and_null_keys_form_one_group(spark):
    df = spark.createDataFrame([(3, "p", "c"), (1, "p", "a"), (2, None, "x"), (5, None, "y"),
                                (4, "q", "z")], "line_no bigint, post_id string, v string")
    got = sorted(tuple(r) for r in cleaning.dedupe_keep_first(df).collect())
    assert got == [(1, "p", "a"), (2, None, "x"), (4, "q", "z")]


def test_dense_number_spans_partitions(spark):
    df = spark.range(0, 5000, 1, 13).select((F.col("id") * 7 + 3).alias("o"))
    numbered = dense_number(df.repartition(9), "o", "k")
    rows = numbered.orderBy("o").collect()
    assert [r["k"] for r in rows] == list(range(1, 5001))


def test_growth_skips_gaps_and_guards_zero(spark):
    monthly = spark.createDataFrame([("2025-01", 0.0), ("2025-02", 0.0), ("2025-04", 5.0),
                                     ("2025-05", 10.0)], "year_month string, total_engagement double")
    got = [r["engagement_growth_rate"] for r in
           kpis.engagement_growth(monthly).orderBy("year_month").collect()]
    assert got[0] is None and got[1] is None and got[2] == math.inf and got[3] == 1.0


def test_high_engagement_flag_is_strict(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, None)], "line_no bigint, total_engagement double")
    flags = [r["high_engagement_flag"] for r in kpis.with_high_engagement_flag(df).collect()]
    assert flags == [0, 0, 0]


def test_quantile_cuts_hold_equal_shares_or_all_values(spark):
    df = spark.range(1000).selectExpr("double(id) as a", "double(id % 3) as b", "double(if(id < 700, 0, id)) as c",
                                      "double(null) as d")
    cuts = quantile_cuts(df.repartition(7), ["a", "b", "c", "d"], 10)
    assert cuts == {"a": [100.0 * i for i in range(10)], "b": [0.0, 1.0, 2.0], "c": [0.0, 700.0, 800.0, 900.0], "d": []}


def test_first_lines_are_found_without_sorting_rows(spark):
    df = spark.createDataFrame([(i, None if i % 3 else "p", f"t{i}") for i in range(50)], "line_no int, post_id string, t string")
    first = cleaning.dedupe_keep_first(df.repartition(4))
    assert sorted(map(tuple, first.collect())) == [(0, "p", "t0"), (1, None, "t1")]
    assert "Sort" not in first._jdf.queryExecution().executedPlan().toString().replace("SortAggregate", "Sort")


def test_exact_median_across_many_range_partitions(spark):
    import random
    rng = random.Random(7)
    xs = [float(rng.randint(0, 5000)) for _ in range(4001)] + [None] * 10
    ys = [float(i % 2) for i in range(1000)] + [None] * 3011
    df = spark.createDataFrame(list(zip(xs, ys)), "x double, y double").repartition(16)
    fills = fill_values(df, [], ["x", "y"])
    present = sorted(v for v in xs if v is not None)
    assert fills["x"] == present[len(present) // 2]
    assert fills["y"] == 0.5


def test_text_rules_at_line_ends_and_double_letters(spark):
    rows = [("2025-01-05\n", "12\n", "ßa"), ("2025-01-05", "12", "ﬁsh ŉa")]
    df = spark.createDataFrame(rows, "d string, n string, t string")
    got = df.select(parse_timestamp("d").alias("d"), parse_number("n").alias("n"),
                    standardize_text("t").alias("t")).collect()
    assert [(r.d, r.n) for r in got] == [(None, None), (datetime(2025, 1, 5), 12.0)]
    assert got[0].t == "Ssa"
    once = df.select(standardize_text("t").alias("t"))
    assert once.select(standardize_text("t").alias("t")).collect() == once.collect()


def test_posts_without_a_dimension_row(spark):
    posts = spark.createDataFrame([(1, "Photo"), (2, "Reel"), (3, None)], "line_no bigint, media_type string")
    dim = spark.createDataFrame([("Photo", 5), (None, 6)], "media_type string, media_id bigint")
    keyed = star.lookup_key(posts, dim, ["media_type"], "media_id", missing=0)
    assert {r.line_no: r.media_id for r in keyed.collect()} == {1: 5, 2: 0, 3: 6}
    keyed = star.lookup_key(posts, dim, ["media_type"], "media_id")
    assert {r.line_no: r.media_id for r in keyed.collect()} == {1: 5, 2: None, 3: 6}


def test_unmatched_rows_counts_repeats_and_tells_null_from_empty(spark):
    columns = "name string, rate double, seen timestamp_ntz"
    noon, later = datetime(2025, 1, 1, 12), datetime(2025, 1, 1, 12, 0, 0, 1)
    rows = [("a", 1.5, noon), ("a", 1.5, noon), (None, 0.0, None), ("", None, noon)]

    def surplus(other):
        found = quality.unmatched_rows(spark.createDataFrame(rows, columns), spark.createDataFrame(other, columns))
        return sorted(r["surplus"] for r in found.collect())

    assert surplus([("", None, noon), (None, -0.0, None), *rows[:2]]) == []
    assert surplus(rows[1:]) == [1]
    assert surplus([*rows, rows[0]]) == [-1]
    assert surplus([*rows[:3], (None, None, noon)]) == [-1, 1]
    assert surplus([rows[0], ("a", 1.5, later), *rows[2:]]) == [-1, 1]


def test_large_dimension_is_looked_up_without_a_broadcast(spark):
    dim = spark.range(star.MOST_BROADCAST_ROWS + 1).selectExpr("nullif(id, 0) AS size", "id + 1 AS size_id")
    posts = spark.createDataFrame([(1, 7), (2, None), (3, -5), (4, 7)], "line_no bigint, size bigint")
    keyed = star.lookup_key(posts, dim, ["size"], "size_id")
    assert {r.line_no: r.size_id for r in keyed.collect()} == {1: 8, 2: 1, 3: None, 4: 8}
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "BroadcastHashJoin" not in plan
