"""Randomized properties of the weekly report: equal to a plain-Python version, independent of partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kilotrack import schemas
from kilotrack.operators import summary, weekly
from tests import brute

DAY0 = dt.date(2024, 12, 23)

entry = st.tuples(
    st.sampled_from(["u1", "u2", "u3"]),
    st.integers(min_value=0, max_value=120),
    st.integers(min_value=0, max_value=20000).map(lambda h: h / 1000 + 40),  # three decimals, 40-60 kg
)
series = st.lists(entry, min_size=1, max_size=40, unique_by=lambda e: (e[0], e[1]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=series, limit=st.one_of(st.none(), st.integers(min_value=1, max_value=6)),
       goal=st.sampled_from(["lose", "gain", "maintain"]))
def test_weekly_report_equals_plain_python(spark, rows, limit, goal):
    df = spark.createDataFrame([(u, DAY0 + dt.timedelta(days=k), w) for u, k, w in rows], schemas.ENTRIES)
    got = {}
    for r in weekly.weekly_report(df, goal, None, None, limit).collect():
        got.setdefault(r.user_id, []).append((r.week_start, r.avg_weight, r.weight_change, r.weight_change_prc,
                                              r.net_calories, r.result))
    want = {}
    for u in {u for u, _, _ in rows}:
        es = [(DAY0 + dt.timedelta(days=k), w) for uu, k, w in rows if uu == u]
        want[u] = brute.weekly_report(es, goal, limit)
    assert {u: sorted(v) for u, v in got.items()} == want
    # law: total change is newest average minus baseline average
    for r in summary.progress_summary(df, None, None, limit).collect():
        weeks = want[r.user_id]
        assert round(weeks[-1][1] - weeks[0][1], 2) == r.total_change


def test_result_does_not_depend_on_partitioning(spark):
    rows = [(f"u{i % 5}", DAY0 + dt.timedelta(days=(i * 7) % 90), 50 + (i * 37 % 1000) / 100) for i in range(300)]
    df = spark.createDataFrame(rows, schemas.ENTRIES).dropDuplicates(["user_id", "entry_date"])
    one = {tuple(r) for r in weekly.weekly_report(df.repartition(1), "lose", None, None, 3).collect()}
    many = {tuple(r) for r in weekly.weekly_report(df.repartition(13, "entry_date"), "lose", None, None, 3).collect()}
    assert one == many
