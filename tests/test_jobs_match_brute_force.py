"""Ingest, change, sync and request jobs agree with plain-Python versions of their rules."""

from __future__ import annotations

from collections import defaultdict

import pytest

from kilotrack.operators import ingest as ing
from kilotrack.operators import sync as sy
from kilotrack.plans import changes, ingest, sync
from kilotrack.sources import tables
from kilotrack.streaming import jobs as streaming
from tests import brute
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def as_map(df, key_cols, value_col):
    out = {}
    for r in df.collect():
        k = tuple(r[c] for c in key_cols)
        assert k not in out, f"key {k} twice"
        out[k] = r[value_col]
    return out


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return request.param


def test_points_to_daily_entries_and_quality(spark, folder):
    d = data_dir(folder)
    expected, counts = brute.daily_from_points(brute.load(d, "fit_payloads"))
    got = as_map(ingest.points_to_daily_entries(spark, d), ["user_id", "entry_date"], "weight")
    assert got == expected
    mexp, mcounts = brute.daily_from_maps(brute.load(d, "map_payloads"))
    q = {(r.source, r.reason): r.n for r in ingest.ingest_quality_report(spark, d).collect()}
    want = {("gfit", k): v for k, v in counts.items() if v} | {("mfp", k): v for k, v in mcounts.items() if v}
    assert q == want


def test_read_measurement_map(spark, folder):
    d = data_dir(folder)
    expected, _ = brute.daily_from_maps(brute.load(d, "map_payloads"))
    got = as_map(ingest.read_measurement_map(spark, d), ["user_id", "entry_date"], "weight")
    assert got == expected


def test_last_reading_per_day_keeps_null_winners(spark, folder):
    d = data_dir(folder)
    readings, _ = brute.fit_points(brute.load(d, "fit_payloads"))
    best = {}
    for r in readings:
        k = (r["user_id"], r["entry_date"])
        o = (r["end"], r["fetched_at"], r["payload_id"], r["position"])
        if k not in best or o > best[k][0]:
            best[k] = (o, r["weight"])
    got = as_map(ingest.last_reading_per_day(spark, d), ["user_id", "entry_date"], "weight")
    assert got == {k: w for k, (_, w) in best.items()}


def test_apply_entry_requests_and_rejects(spark, folder):
    d = data_dir(folder)
    stored, reqs = brute.load(d, "weight_entries"), brute.load(d, "entry_requests")
    table, refused = brute.apply_requests(stored, reqs)
    got = as_map(changes.apply_entry_requests(spark, d), ["user_id", "entry_date"], "weight")
    assert got == table
    rej = as_map(changes.entry_request_rejects(spark, d), ["request_id"], "reason")
    assert rej == {(k,): v for k, v in refused.items()}


def test_single_kind_changes(spark, folder):
    d = data_dir(folder)
    stored, reqs = brute.load(d, "weight_entries"), brute.load(d, "entry_requests")
    valid, _ = brute.check_requests(reqs)
    base = {(s["user_id"], s["entry_date"]): s["weight"] for s in stored}
    # inserts: earliest request per key is the candidate; stored keys refused
    ins = defaultdict(list)
    for r in valid:
        if r["action"] == "insert":
            ins[(r["user_id"], r["entry_date"])].append(r)
    want = dict(base)
    for k, rs in ins.items():
        first = min(rs, key=lambda r: (r["requested_at"], r["request_id"]))
        if k not in base:
            want[k] = first["weight"]
    assert as_map(changes.insert_entries(spark, d), ["user_id", "entry_date"], "weight") == want
    # updates: latest request per stored key wins
    want = dict(base)
    upd = defaultdict(list)
    for r in valid:
        if r["action"] == "update":
            upd[(r["user_id"], r["entry_date"])].append(r)
    for k, rs in upd.items():
        if k in base:
            want[k] = max(rs, key=lambda r: (r["requested_at"], r["request_id"]))["weight"]
    assert as_map(changes.update_entries(spark, d), ["user_id", "entry_date"], "weight") == want
    # deletes
    dels = {(r["user_id"], r["entry_date"]) for r in valid if r["action"] == "delete"}
    want = {k: w for k, w in base.items() if k not in dels}
    assert as_map(changes.delete_entries(spark, d), ["user_id", "entry_date"], "weight") == want


def test_sync_entries_report_and_rerun(spark, folder):
    d = data_dir(folder)
    stored = brute.load(d, "weight_entries")
    new, report = brute.sync(stored, brute.load(d, "fit_payloads"), brute.load(d, "map_payloads"),
                             brute.load(d, "sync_requests"))
    assert as_map(sync.sync_entries(spark, d), ["user_id", "entry_date"], "weight") == new
    got = {(r.user_id, r.source): (r.status, r.new_entries_count) for r in sync.sync_report(spark, d).collect()}
    assert got == report
    # a second sync against the grown table adds nothing
    st = tables.weight_entries(spark, d)
    first = sy.sync_entries(st, tables.fit_payloads(spark, d), tables.map_payloads(spark, d), tables.sync_requests(spark, d))
    grown = st.unionByName(first.new)
    again = sy.sync_entries(grown, tables.fit_payloads(spark, d), tables.map_payloads(spark, d), tables.sync_requests(spark, d))
    assert again.new.count() == 0


def test_snapshot_after_sync_and_incremental_refresh(spark, folder):
    d = data_dir(folder)
    stored = brute.load(d, "weight_entries")
    new, _ = brute.sync(stored, brute.load(d, "fit_payloads"), brute.load(d, "map_payloads"),
                        brute.load(d, "sync_requests"))
    want = {(s["user_id"], s["entry_date"]): s["weight"] for s in stored} | new
    assert as_map(sync.snapshot_after_sync(spark, d), ["user_id", "entry_date"], "weight") == want
    from kilotrack.operators import weekly
    after = spark.createDataFrame([(u, day, w) for (u, day), w in want.items()], "user_id string, entry_date date, weight double")
    full = {tuple(r) for r in weekly.weekly_aggregates(after).collect()}
    inc = {tuple(r) for r in sync.refresh_weekly_incremental(spark, d).collect()}
    assert inc == full


def test_new_entries(spark, folder):
    d = data_dir(folder)
    stored = {(s["user_id"], s["entry_date"]) for s in brute.load(d, "weight_entries")}
    users = {r["user_id"] for r in brute.load(d, "sync_requests") if r["source"] == "gfit"}
    daily, _ = brute.daily_from_points(brute.load(d, "fit_payloads"))
    want = {k: w for k, w in daily.items() if k[0] in users and k not in stored}
    assert as_map(sync.new_entries(spark, d), ["user_id", "entry_date"], "weight") == want


def test_streams_end_where_batch_jobs_end(spark, folder):
    d = data_dir(folder)
    batch = {tuple(r) for r in changes.apply_entry_requests(spark, d).collect()}
    assert {tuple(r) for r in streaming.stream_entry_requests(spark, d).collect()} == batch
    from kilotrack.operators import weekly
    daily = ing.points_to_daily_entries(tables.fit_payloads(spark, d)).entries
    want = {tuple(r) for r in weekly.weekly_average(daily).collect()}
    assert {tuple(r) for r in streaming.stream_weekly_average(spark, d).collect()} == want
    assert {tuple(r) for r in streaming.stream_sync_report(spark, d).collect()} == {tuple(r) for r in sync.sync_report(spark, d).collect()}
