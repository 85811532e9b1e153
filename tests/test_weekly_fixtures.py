"""Weekly tables on small hand-built series with known answers."""

from __future__ import annotations

import datetime as dt


from kilotrack import schemas
from kilotrack.operators import summary, weekly

A, B = "user-a", "user-b"


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def entries(spark, rows):
    return spark.createDataFrame([(u, d(x), w) for u, x, w in rows], schemas.ENTRIES)


THREE_WEEKS = [
    (A, "2025-08-18", 73.0), (A, "2025-08-19", 72.9), (A, "2025-08-20", 72.3), (A, "2025-08-21", 72.7), (A, "2025-08-22", 72.5),
    (A, "2025-08-25", 73.0), (A, "2025-08-26", 73.6), (A, "2025-08-27", 73.0), (A, "2025-08-28", 73.6), (A, "2025-08-29", 73.6),
    (A, "2025-08-30", 73.5),
    (A, "2025-09-01", 73.0), (A, "2025-09-02", 72.0), (A, "2025-09-03", 72.5),
    (B, "2025-08-30", 73.5), (B, "2025-09-02", 72.0),
]


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_weekly_aggregates_three_weeks(spark):
    out = weekly.weekly_aggregates(entries(spark, THREE_WEEKS), "lose").where("user_id = 'user-a'")
    assert rows(out, "week_start", "avg_weight", "weight_change", "weight_change_prc", "net_calories", "result") == [
        (d("2025-08-18"), 72.68, 0.0, 0.0, 0, "negative"),
        (d("2025-08-25"), 73.38, 0.7, 0.96, 778, "negative"),
        (d("2025-09-01"), 72.5, -0.88, -1.2, -978, "positive"),
    ]


def test_weekly_report_date_range_partial_edge_weeks(spark):
    out = weekly.weekly_report(entries(spark, THREE_WEEKS), "lose", "2025-08-20", "2025-09-01", None).where("user_id = 'user-a'")
    assert rows(out, "week_start", "avg_weight", "weight_change", "weight_change_prc", "net_calories", "result") == [
        (d("2025-08-18"), 72.5, 0.0, 0.0, 0, None),
        (d("2025-08-25"), 73.38, 0.88, 1.21, 978, "negative"),
        (d("2025-09-01"), 73.0, -0.38, -0.52, -422, "positive"),
    ]


def test_weekly_report_limit_one_gain(spark):
    out = weekly.weekly_report(entries(spark, THREE_WEEKS), "gain", None, None, 1).where("user_id = 'user-a'")
    assert rows(out, "week_start", "avg_weight", "weight_change", "weight_change_prc", "net_calories", "result", "goal") == [
        (d("2025-08-25"), 73.38, 0.0, 0.0, 0, None, "gain"),
        (d("2025-09-01"), 72.5, -0.88, -1.2, -978, "negative", "gain"),
    ]


def test_summary_breaks_tie_half_to_even(spark):
    out = summary.progress_summary(entries(spark, THREE_WEEKS), "2025-08-20", "2025-09-01", None).where("user_id = 'user-a'")
    r = out.collect()[0]
    assert (r.total_change, r.avg_change, r.avg_change_prc, r.avg_net_calories) == (0.5, 0.25, 0.34, 278)
    assert (r.latest_week_start, r.latest_result) == (d("2025-09-01"), "positive")


def test_summary_limit_one_is_always_scored_for_losing(spark):
    out = summary.progress_summary(entries(spark, THREE_WEEKS), None, None, 1).where("user_id = 'user-a'")
    r = out.collect()[0]
    assert (r.total_change, r.avg_change, r.avg_change_prc, r.avg_net_calories, r.latest_result) == (-0.88, -0.88, -1.2, -978, "positive")


def test_progress_metrics_from_given_weekly_rows(spark):
    cols = ["user_id", "week_start", "avg_weight", "weight_change", "weight_change_prc", "net_calories", "result"]
    data = [
        (A, d("2025-08-18"), 72.68, 0.0, 0.0, 0, "negative"),
        (A, d("2025-08-25"), 73.88, 1.2, 1.65, 1333, "negative"),
        (A, d("2025-09-01"), 72.5, -1.38, -1.87, -2078, "positive"),
    ]
    df = spark.createDataFrame(data, schemas.WEEKLY)
    r = summary.progress_metrics(df).collect()[0]
    assert (r.total_change, r.avg_change, r.avg_change_prc, r.avg_net_calories) == (-0.18, -0.09, -0.11, -372)
    one = summary.progress_metrics(df.where("week_start = date'2025-09-01'")).collect()[0]
    assert (one.total_change, one.avg_change, one.avg_change_prc, one.avg_net_calories) == (0.0, 0.0, 0.0, 0)
    assert summary.progress_metrics(df.limit(0)).count() == 0
    assert cols == df.columns


def test_goal_truth_table(spark):
    from pyspark.sql import functions as F
    from kilotrack.functions.scoring import goal_result

    changes = [n / 100 for n in range(-40, 41)]
    good = {"lose": lambda x: x < 0, "gain": lambda x: x > 0, "maintain": lambda x: abs(x) <= 0.25}
    cases = {goal: {x: "positive" if rule(x) else "negative" for x in changes} for goal, rule in good.items()}
    for goal, table in cases.items():
        df = spark.createDataFrame([(x,) for x in table], "change double")
        ch = F.rint(F.col("change") * 100).cast("long")
        got = {r.change: r.result for r in df.select("change", goal_result(ch, goal, tolerance=0.25).alias("result")).collect()}
        assert got == table, goal
    df = spark.createDataFrame([(1.0,)], "change double")
    assert df.select(goal_result(F.lit(100), "bulk").alias("r")).collect()[0].r is None


def test_gap_new_year_and_tie(spark):
    e = entries(spark, [
        ("gap", "2025-01-06", 80.0), ("gap", "2025-02-03", 78.0),
        ("ny", "2024-12-31", 70.0), ("ny", "2025-01-05", 71.0),
        ("tie", "2025-03-03", 72.12), ("tie", "2025-03-04", 72.13),
        ("zero", "2025-03-03", 0.0), ("zero", "2025-03-10", 1.0),
    ])
    out = {(r.user_id, r.week_start): r for r in weekly.weekly_aggregates(e).collect()}
    g = out[("gap", d("2025-02-03"))]
    assert (g.weight_change, g.weight_change_prc, g.net_calories) == (-2.0, -2.5, -2222)
    assert out[("ny", d("2024-12-30"))].avg_weight == 70.5
    assert out[("tie", d("2025-03-03"))].avg_weight == 72.12
    assert out[("zero", d("2025-03-10"))].weight_change_prc == 0.0
    gaps = summary.weekly_gaps(e).collect()
    assert [(r.user_id, r.empty_weeks) for r in gaps] == [("gap", 3)]
    m = summary.progress_metrics(weekly.weekly_aggregates(e)).where("user_id = 'ny'").collect()[0]
    assert (m.total_change, m.avg_change, m.avg_change_prc, m.avg_net_calories) == (0.0, 0.0, 0.0, 0)


def test_bad_parameters_raise(spark):
    import pytest

    e = entries(spark, THREE_WEEKS)
    with pytest.raises(ValueError):
        weekly.weekly_report(e, "lose", "2025-05-28", "2025-01-01")
    with pytest.raises(ValueError):
        weekly.weekly_report(e, "lose", weeks_limit=0)
    with pytest.raises(ValueError):
        weekly.weekly_report(e, "bulk")


def test_format_report_signs(spark):
    out = summary.format_report(weekly.weekly_aggregates(entries(spark, THREE_WEEKS)).where("user_id = 'user-a'"))
    got = rows(out, "week", "avg_text", "change_text", "pct_text", "calories_text")
    assert got == [
        ("2025-08-18", "72.68 kg", "0.00 kg", "0.00 %", "0 kcal / day"),
        ("2025-08-25", "73.38 kg", "+0.70 kg", "+0.96 %", "+778 kcal / day"),
        ("2025-09-01", "72.50 kg", "-0.88 kg", "-1.20 %", "-978 kcal / day"),
    ]
