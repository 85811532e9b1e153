"""Streams read their table in several files and batches and end where the batch jobs end."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kilotrack import schemas
from kilotrack.operators import changes, ingest, sync, weekly
from kilotrack.sources import tables
from kilotrack.streaming import jobs, streams
from tests.conftest import data_dir

TABLES = ["weight_entries", "fit_payloads", "map_payloads", "entry_requests", "sync_requests", "report_requests"]


@pytest.fixture(scope="module")
def split_tables(spark):
    """The odd tables rewritten as folders of several files, rows shuffled, so streams see many batches."""
    out = tempfile.mkdtemp(prefix="kilotrack-split-")
    for t in TABLES:
        df = spark.read.parquet(os.path.join(data_dir("odd"), f"{t}.parquet"))
        df.orderBy(F.rand(7)).repartition(5).write.parquet(os.path.join(out, f"{t}.parquet"))
    return out


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_entry_request_stream_matches_batch(spark, split_tables):
    d = split_tables
    batch = changes.apply_entry_requests(tables.weight_entries(spark, d), tables.entry_requests(spark, d)).table
    assert same(jobs.stream_entry_requests(spark, d, max_files=1), batch)


def test_weekly_average_stream_matches_batch(spark, split_tables):
    d = split_tables
    daily = ingest.points_to_daily_entries(tables.fit_payloads(spark, d)).entries
    assert same(jobs.stream_weekly_average(spark, d, max_files=2), weekly.weekly_average(daily))


def test_sync_stream_never_overwrites_and_adds_each_day_once(spark, split_tables):
    d = split_tables
    stored = tables.weight_entries(spark, d)
    after = jobs.stream_sync_entries(spark, d, max_files=1)
    assert after.groupBy("user_id", "entry_date").count().where("count > 1").count() == 0
    assert stored.exceptAll(after).count() == 0
    daily = ingest.points_to_daily_entries(tables.fit_payloads(spark, d)).entries
    new_keys = after.join(stored, ["user_id", "entry_date"], "left_anti").select("user_id", "entry_date")
    want_keys = daily.join(stored, ["user_id", "entry_date"], "left_anti").select("user_id", "entry_date")
    assert same(new_keys, want_keys)


def test_sync_report_stream_matches_batch(spark, split_tables):
    d = split_tables
    batch = sync.sync_entries(tables.weight_entries(spark, d), tables.fit_payloads(spark, d),
                              tables.map_payloads(spark, d), tables.sync_requests(spark, d)).report
    assert same(jobs.stream_sync_report(spark, d, max_files=2), batch)


def test_a_late_insert_clears_an_earlier_refusal(spark):
    """Requests made up for the test: an update arrives, and is refused, before the insert that it follows."""
    folder = os.path.join(tempfile.mkdtemp(prefix="kilotrack-late-"), "entry_requests.parquet")
    out = tempfile.mkdtemp(prefix="kilotrack-late-out-")
    at = lambda minute: dt.datetime(2026, 3, 1, 9, minute, tzinfo=dt.timezone.utc)
    none = spark.createDataFrame([], schemas.ENTRIES)
    seen = []
    for rows in (
        [(2, "u", "update", "2026-02-03", 70.0, at(2)), (3, "u", "change", "2026-02-03", 70.0, at(3)), (4, "v", "delete", "2026-02-03", None, at(4))],
        [(1, "u", "insert", "2026-02-03", 69.0, at(1)), (3, "u", "change", "2026-02-03", 70.0, at(3))],
    ):
        spark.createDataFrame(rows, schemas.ENTRY_REQUESTS).coalesce(1).write.mode("append").parquet(folder)
        stream = streams.read_table_stream(spark, os.path.dirname(folder), "entry_requests", schemas.ENTRY_REQUESTS)
        streams.entry_request_stream(spark, stream, none, out)
        seen.append({r.request_id: r.reason for r in streams.refused_by_request_stream(spark, out).collect()})
    assert seen == [{2: "not_found", 3: "bad_action", 4: "not_found"}, {3: "bad_action", 4: "not_found"}]
    assert [tuple(r) for r in streams.stored_after_request_stream(spark, none, out).collect()] == [("u", dt.date(2026, 2, 3), 70.0)]


def test_restart_neither_skips_nor_double_counts(spark):
    """Stop after part of the files, add the rest, restart on the same progress: same result as one pass."""
    src = tables.fit_payloads(spark, data_dir("odd"))
    folder = os.path.join(tempfile.mkdtemp(prefix="kilotrack-restart-"), "fit_payloads.parquet")
    parts = src.randomSplit([0.5, 0.5], seed=11)
    parts[0].repartition(3).write.parquet(folder)
    out = os.path.join(tempfile.mkdtemp(prefix="kilotrack-restart-out-"), "weekly")
    stream = streams.read_table_stream(spark, os.path.dirname(folder), "fit_payloads", schemas.FIT_PAYLOADS)
    streams.weekly_average_stream(spark, stream, out)
    parts[1].repartition(2).write.mode("append").parquet(folder)
    parts[0].limit(50).write.mode("append").parquet(folder)  # a page fetched again, landing late
    stream = streams.read_table_stream(spark, os.path.dirname(folder), "fit_payloads", schemas.FIT_PAYLOADS)
    streams.weekly_average_stream(spark, stream, out)
    daily = ingest.points_to_daily_entries(src).entries
    assert same(streams.weekly_from_stream(spark, out), weekly.weekly_average(daily))

    requests_dir = os.path.join(tempfile.mkdtemp(prefix="kilotrack-restart-req-"), "entry_requests.parquet")
    reqs = tables.entry_requests(spark, data_dir("odd"))
    halves = reqs.randomSplit([0.5, 0.5], seed=5)
    halves[0].repartition(2).write.parquet(requests_dir)
    stored = tables.weight_entries(spark, data_dir("odd"))
    out2 = os.path.join(tempfile.mkdtemp(prefix="kilotrack-restart-out-"), "requests")
    s2 = streams.read_table_stream(spark, os.path.dirname(requests_dir), "entry_requests", schemas.ENTRY_REQUESTS)
    streams.entry_request_stream(spark, s2, stored, out2)
    halves[1].repartition(2).write.mode("append").parquet(requests_dir)
    s2 = streams.read_table_stream(spark, os.path.dirname(requests_dir), "entry_requests", schemas.ENTRY_REQUESTS)
    streams.entry_request_stream(spark, s2, stored, out2)
    batch = changes.apply_entry_requests(stored, reqs)
    assert same(streams.stored_after_request_stream(spark, stored, out2), batch.table)
    assert same(streams.refused_by_request_stream(spark, out2), batch.rejects)
