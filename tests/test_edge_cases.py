"""Edge cases of ingest, keyed changes and connectors on small hand-built inputs.

User ids, stored rows and map payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kilotrack import schemas
from kilotrack.operators import changes, ingest, sync
from kilotrack.sources import fit, measurement_map, snapshots

A, B = "user-a", "user-b"
T0 = dt.datetime(2025, 9, 1, 12, 0, tzinfo=dt.timezone.utc)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def payloads(spark, rows):
    """rows: (payload_id, user_id, fetched_at, payload text)."""
    return spark.createDataFrame([(i, u, t, "x", p) for i, u, t, p in rows], schemas.FIT_PAYLOADS)


def page(*points):
    return json.dumps({"minStartTimeNs": "0", "maxEndTimeNs": "0", "dataSourceId": "made-up", "point": list(points)})


def point(end, *fp):
    return {"startTimeNanos": str(end), "endTimeNanos": str(end), "dataTypeName": "weight",
            "originDataSourceId": "made-up", "value": [{"fpVal": v, "mapVal": []} for v in fp],
            "modifiedTimeMillis": "0"}


def test_point_payload_days_and_weights(spark):
    # Single-precision weights, as a scale sends them: one second before midnight, and at midnight.
    midnight = 1_767_225_600 * 10**9
    p = payloads(spark, [(1, A, T0, page(point(midnight - 10**9, 58.29999923706055), point(midnight, 57.95000076293945)))])
    got = {(r.entry_date, r.weight) for r in ingest.points_to_daily_entries(p).entries.collect()}
    assert got == {(d("2025-12-31"), 58.3), (d("2026-01-01"), 57.95)}


def test_last_reading_wins_and_last_value_counts(spark):
    eight, twenty = 1740816000000000000 + 8 * 3600 * 10**9, 1740816000000000000 + 20 * 3600 * 10**9
    p = payloads(spark, [
        (1, A, T0, page(point(twenty, 71.0), point(eight, 70.0))),
        (2, B, T0, page(point(eight, 70.0, 71.0))),
    ])
    got = {r.user_id: r.weight for r in ingest.points_to_daily_entries(p).entries.collect()}
    assert got == {A: 71.0, B: 71.0}


def test_time_zone_moves_the_day(spark):
    p = payloads(spark, [(1, A, T0, page(point(1740873600000000000, 70.0)))])
    utc = ingest.points_to_daily_entries(p, "UTC").entries.collect()[0].entry_date
    ny = ingest.points_to_daily_entries(p, "America/New_York").entries.collect()[0].entry_date
    assert (utc, ny) == (d("2025-03-02"), d("2025-03-01"))


def test_broken_pages_and_points_are_quarantined(spark):
    good = 1756960320000000000
    p = payloads(spark, [
        (1, A, T0, '{"point": [{"endTimeNanos": "1756960320'),          # cut off
        (2, A, T0, "[1, 2]"),                                             # not an object
        (3, A, T0, page()),                                               # no points
        (4, A, T0, json.dumps({"dataSourceId": "made-up"})),              # no point array
        (5, A, T0, page(point("12x", 70.0), {"endTimeNanos": "", "value": []})),
        (6, B, T0, page(point(good))),                                    # winner without weight
        (7, B, T0, json.dumps({"point": [{"endTimeNanos": str(good - 1), "value": [{"fpVal": "odd"}]}]})),
    ])
    result = ingest.points_to_daily_entries(p)
    reasons = sorted(r.reason for r in result.rejects.collect())
    assert reasons == ["bad_json", "bad_json", "bad_time", "bad_time", "no_points", "no_points", "no_weight"]
    assert result.entries.count() == 0
    pts = fit.read_fit_points(p).where("payload_id = 7").collect()
    assert len(pts) == 1 and pts[0].end_nanos == str(good - 1)


def test_measurement_map_items(spark):
    # Ties go to the even hundredth; a whole number and an exponent are numbers too.
    text = '{"2024-02-29": 70.125, "2024-03-01": 70.135, "2024-03-02": 70, "2024-03-03": 7.05e1, "2023-02-29": 70, "today": 70, "2024-03-04": null, "2024-03-05": "70"}'
    mp = spark.createDataFrame([(1, A, T0, text), (2, A, T0, "{}"), (3, A, T0, '{"2025-01-02": 7')], schemas.MAP_PAYLOADS)
    items = measurement_map.parse_map_payloads(mp)
    got = {(r.entry_date, r.weight) for r in items.items.collect()}
    assert got == {(d("2024-02-29"), 70.12), (d("2024-03-01"), 70.14), (d("2024-03-02"), 70.0), (d("2024-03-03"), 70.5)}
    assert sorted(r.reason for r in items.rejects.collect()) == ["bad_date", "bad_date", "bad_json", "no_weight", "no_weight"]


# A steps on the scale every eighth day from 11 August, B on each day of one week in July.
STORED = [(A, d("2025-08-11") + dt.timedelta(days=8 * n), 64.2 + n) for n in range(3)]
STORED += [(B, d("2025-07-07") + dt.timedelta(days=n), 80.0 - n / 4) for n in range(7)]


def stored(spark):
    return spark.createDataFrame(STORED, schemas.ENTRIES)


def reqs(spark, rows):
    """rows: (request_id, action, entry_date text, weight, minutes after T0)."""
    return spark.createDataFrame(
        [(i, A, a, x, w, T0 + dt.timedelta(minutes=m)) for i, a, x, w, m in rows], schemas.ENTRY_REQUESTS
    )


def table_of(df):
    return {(r.user_id, r.entry_date): r.weight for r in df.collect()}


def test_keyed_changes(spark):
    s = stored(spark)
    ins = changes.insert_entries(s, reqs(spark, [(1, "insert", "2025-08-23", 66.1, 0), (2, "insert", "2025-08-11", 99.9, 1)]))
    t = table_of(ins.table)
    assert t[(A, d("2025-08-23"))] == 66.1 and t[(A, d("2025-08-11"))] == 64.2
    assert [(r.request_id, r.reason) for r in ins.rejects.collect()] == [(2, "duplicate")]
    upd = changes.update_entries(s, reqs(spark, [(1, "update", "2025-08-11", 72.5, 0), (2, "update", "1990-01-01", 70.0, 0)]))
    assert table_of(upd.table)[(A, d("2025-08-11"))] == 72.5
    assert [(r.request_id, r.reason) for r in upd.rejects.collect()] == [(2, "not_found")]
    dele = changes.delete_entries(s, reqs(spark, [(1, "delete", "2025-08-11", None, 0), (2, "delete", "1990-01-01", None, 0)]))
    assert table_of(dele.table) == {(u, day): w for u, day, w in STORED if (u, day) != (A, d("2025-08-11"))}
    assert [(r.request_id, r.reason) for r in dele.rejects.collect()] == [(2, "not_found")]


def test_validation_refuses_future_zero_negative_nan_and_tiny(spark):
    rows = [(1, "insert", "2025-09-02", 70.0, 0), (2, "insert", "2025-08-01", 0.0, 0), (3, "insert", "2025-08-02", -5.0, 0),
            (4, "insert", "2025-08-03", float("nan"), 0), (5, "insert", "2025-08-04", 0.004, 0),
            (6, "Insert ", "2025-08-05", 70.126, 0), (7, "upsert", "2025-08-06", 70.0, 0), (8, "insert", "05/08/2025", 70.0, 0),
            (9, "insert", "2025-08-07T00:00:00", None, 0), (10, "insert", "2025-09-01", 70.0, 0)]
    v = changes.validate_entries(reqs(spark, rows))
    reasons = {r.request_id: r.reason for r in v.rejects.collect()}
    assert reasons == {1: "future_date", 2: "not_positive", 3: "not_positive", 4: "bad_weight", 5: "not_positive",
                       7: "bad_action", 8: "bad_date", 9: "missing_weight"}
    kept = {r.request_id: r.weight for r in v.kept.collect()}
    assert kept == {6: 70.13, 10: 70.0}


def test_apply_in_request_order_per_key(spark):
    rows = [(1, "delete", "2025-08-11", None, 0), (2, "insert", "2025-08-11", 70.0, 1), (3, "insert", "2025-08-11", 71.0, 2),
            (4, "update", "2025-08-11", 72.0, 3), (5, "update", "2025-08-15", 72.0, 4), (6, "insert", "2025-08-15", 69.0, 5),
            (6, "insert", "2025-08-15", 69.0, 5)]
    out = changes.apply_entry_requests(stored(spark), reqs(spark, rows))
    t = table_of(out.table)
    assert t[(A, d("2025-08-11"))] == 72.0 and t[(A, d("2025-08-15"))] == 69.0
    assert {r.request_id: r.reason for r in out.rejects.collect()} == {3: "duplicate", 5: "not_found"}


def test_sync_keeps_stored_days_and_ignores_other_users(spark):
    s = stored(spark)
    midnight = lambda day: int(dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc).timestamp()) * 10**9
    p = payloads(spark, [
        (1, A, T0, page(point(midnight("2025-08-19"), 99.0), point(midnight("2025-08-23"), 72.6))),
        (2, B, T0, page(point(midnight("2025-09-05"), 80.0))),
    ])
    requests = spark.createDataFrame([(1, A, "gfit", T0), (2, A, "GFIT", T0), (3, B, None, T0)], schemas.SYNC_REQUESTS)
    empty_maps = spark.createDataFrame([], schemas.MAP_PAYLOADS)
    r = sync.sync_entries(s, p, empty_maps, requests)
    assert table_of(r.new) == {(A, d("2025-08-23")): 72.6}
    assert {(x.user_id, x.source, x.status, x.new_entries_count) for x in r.report.collect()} == {(A, "gfit", "sync_success", 1)}
    assert r.refusals.where("reason = 'unknown_source'").count() == 2
    again = sync.sync_entries(s.unionByName(r.new), p, empty_maps, requests)
    assert again.new.count() == 0
    assert {x.status for x in again.report.collect()} == {"no_new_data"}


def test_append_error_mode_refuses_before_writing(spark):
    s = stored(spark)
    clash = spark.createDataFrame([(A, d("2025-08-11"), 1.0)], schemas.ENTRIES)
    with pytest.raises(ValueError):
        changes.append_entries(s, clash, "error")
    fresh = spark.createDataFrame([(A, d("2025-01-01"), 1.0)], schemas.ENTRIES)
    assert changes.append_entries(s, fresh, "error").count() == len(STORED) + 1
    assert changes.append_entries(s, clash, "skip").count() == len(STORED)


def test_json_snapshot_round_trip_and_broken_files(spark):
    base = tempfile.mkdtemp(prefix="kilotrack-json-")
    snap = os.path.join(base, "snap")
    assert snapshots.read_entries_json(spark, snap).count() == 0
    snapshots.write_entries_json(stored(spark), snap)
    assert table_of(snapshots.read_entries_json(spark, snap)) == table_of(stored(spark))
    snapshots.write_entries_json(stored(spark).limit(2), snap)
    assert snapshots.read_entries_json(spark, snap).count() == 2
    assert spark.read.option("multiLine", True).json(snap).count() == 2  # plain readers find the second write only
    zero = os.path.join(base, "zero")
    os.makedirs(zero)
    open(os.path.join(zero, "part.json"), "w").close()
    with pytest.raises(ValueError):
        snapshots.read_entries_json(spark, zero)
    bad = os.path.join(base, "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "part.json"), "w") as f:
        f.write('[{"user_id": "u", "entry_date": "2025-08-11", "weight": 7')
    with pytest.raises(Exception):
        snapshots.read_entries_json(spark, bad).collect()
    missing = os.path.join(base, "missing")
    os.makedirs(missing)
    with open(os.path.join(missing, "part.json"), "w") as f:
        f.write('[{"user_id": "u", "entry_date": "2025-08-11"}]')
    with pytest.raises(Exception):
        snapshots.read_entries_json(spark, missing).collect()


def test_csv_export_has_own_rows_per_user(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="kilotrack-csv-"), "out")
    snapshots.export_user_csv(stored(spark), path)
    folders = sorted(os.listdir(path))
    assert [f for f in folders if f.startswith("user=")] == [f"user={A}", f"user={B}"]
    back = snapshots.read_user_csv(spark, path)
    counts = {r.folder_user: r["count"] for r in back.groupBy("folder_user").count().collect()}
    assert counts == {A: 3, B: 7}
    with open(os.path.join(path, f"user={A}", [f for f in os.listdir(os.path.join(path, f"user={A}")) if f.endswith(".csv")][0])) as f:
        assert f.readline().strip() == "user_id,entry_date,weight"


def test_latest_payload_is_archived_unchanged(spark):
    p = payloads(spark, [(1, A, T0, "not json"), (2, A, T0 + dt.timedelta(days=1), "{broken"), (3, A, T0, page())])
    mp = spark.createDataFrame([(9, A, T0, "{}")], schemas.MAP_PAYLOADS)
    got = {(r.source, r.payload_id, r.payload) for r in ingest.latest_payloads(p, mp).collect()}
    assert got == {("gfit", 2, "{broken"), ("mfp", 9, "{}")}


def test_json_snapshot_spanning_many_arrow_batches(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="kilotrack-json-"), "snap")
    rows = [(f"user-{i % 7}", dt.date(2025, 1, 1) + dt.timedelta(days=i), 60.0 + i / 100) for i in range(250)]
    df = spark.createDataFrame(rows, schemas.ENTRIES).repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        path = snapshots.write_entries_json(df, base)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for name in os.listdir(path):
        if name.startswith("part-"):
            with open(os.path.join(path, name)) as f:
                json.loads(f.read())
    back = snapshots.read_entries_json(spark, base)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_a_key_with_very_many_requests_equals_a_replay(spark):
    import random

    rnd = random.Random(3)
    rows, table = [], {(A, d("2025-08-11")): 64.2}
    for i in range(210_000):
        act = rnd.choice(["insert", "update", "delete"])
        rows.append((i, act, "2025-08-11", None if act == "delete" else float(60 + i % 30), i))
    want, refused = dict(table), {}
    for i, act, _, w, _ in rows:
        k = (A, d("2025-08-11"))
        if act == "insert":
            if k in want:
                refused[i] = "duplicate"
            else:
                want[k] = w
        elif k not in want:
            refused[i] = "not_found"
        elif act == "update":
            want[k] = w
        else:
            del want[k]
    s = spark.createDataFrame([(A, d("2025-08-11"), 64.2)], schemas.ENTRIES)
    valid = changes.validate_requests(changes.conform_requests(reqs(spark, rows)).kept).kept
    out = changes.apply_valid_requests(s, valid)
    assert table_of(out.table) == want
    assert {r.request_id: r.reason for r in out.rejects.collect()} == refused


def test_days_do_not_depend_on_the_session_time_zone(spark):
    p = payloads(spark, [(1, A, T0, page(point(1740873600000000000, 70.0), point(1740873599999999999, 71.0)))])
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = sorted((r.entry_date, r.weight) for r in ingest.points_to_daily_entries(p).entries.collect())
        req = reqs(spark, [(1, "insert", "2025-09-01", 70.0, 0)])
        kept = changes.validate_entries(req).kept.count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [(d("2025-03-01"), 71.0), (d("2025-03-02"), 70.0)]
    assert kept == 1


def test_text_is_parsed_strictly(spark):
    from kilotrack.functions import dates

    # Made-up texts: a line break behind a value, blank payloads, and text behind an object.
    df = spark.createDataFrame([("2025-01-02\n", "12\n"), ("2025-01-02", "12")], "day string, number string")
    got = df.select(dates.parse_iso_date(F.col("day")), dates.parse_integer(F.col("number"))).collect()
    assert [tuple(r) for r in got] == [(None, None), (d("2025-01-02"), 12)]
    good = '{"point": [{"endTimeNanos": "1", "value": [{"fpVal": 1.5}]}]}'
    behind = [' {"a": 1}', " junk}", "}", " more", f",{good}", "] }", ', "k": {}']
    texts = [good, f" {good}\n", "", "  ", "null", "{}", *(good + text for text in behind)]
    pages = spark.createDataFrame([(i, A, T0, "0-1", t) for i, t in enumerate(texts)], schemas.FIT_PAYLOADS)
    status = {r.payload_id: r.status for r in fit.parse_payloads(pages).collect()}
    assert status == {0: None, 1: None, 5: "no_points"} | dict.fromkeys([2, 3, 4, *range(6, len(texts))], "bad_json")
    maps = spark.createDataFrame([(i, A, T0, t) for i, t in enumerate(['{"2025-01-02": 70}'] + ['{"2025-01-02": 70}' + t for t in behind])], schemas.MAP_PAYLOADS)
    assert {r.payload_id: r.reason for r in measurement_map.map_items(maps).collect()} == {0: None} | dict.fromkeys(range(1, 1 + len(behind)), "bad_json")


def test_a_snapshot_with_a_missing_field_fails_every_read(spark):
    base = tempfile.mkdtemp(prefix="kilotrack-broken-")
    with open(os.path.join(base, "part.json"), "w") as f:
        json.dump([{"user_id": A, "entry_date": "2025-01-02"}], f)
    for read in (lambda t: t.count(), lambda t: t.select("entry_date").collect()):
        with pytest.raises(Exception, match="missing, null or invalid"):
            read(snapshots.read_entries_json(spark, base))


def test_a_cluster_needs_a_shared_folder():
    from types import SimpleNamespace

    from kilotrack.session import checkpoint_root

    conf = SimpleNamespace(get=lambda key, default=None: default)
    context = SimpleNamespace(master="spark://somewhere:7077", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf=conf, sparkContext=context))
