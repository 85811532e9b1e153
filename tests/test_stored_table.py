"""Jobs that share a stored table see what earlier ones stored, and refused rows are kept with their reason."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from collections import Counter

import pytest

from kilotrack import schemas
from kilotrack.operators import weekly
from kilotrack.plans import changes, ingest, reports, sync
from kilotrack.session import work_dir
from kilotrack.sources import archive, store, tables, weekly_store
from tests import brute
from tests.conftest import data_dir


@pytest.fixture
def kept(spark):
    """A session that keeps its stored table in a new folder."""
    folder = tempfile.mkdtemp(prefix="kilotrack-store-")
    spark.conf.set(store.SETTING, folder)
    yield folder
    spark.conf.unset(store.SETTING)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def newest_run(spark, *parts):
    return sorted(glob.glob(work_dir(spark, *parts).removeprefix("file:") + "/run=*"))[-1]


def test_sync_report_sync_again(spark, kept):
    d = data_dir("sf0.001")
    before = rows(tables.weight_entries(spark, d))
    added = rows(sync.sync_entries(spark, d))
    assert added
    assert rows(tables.weight_entries(spark, d)) == sorted(before + added, key=str)
    grown = spark.createDataFrame(before + added, "user_id string, entry_date date, weight double")
    assert rows(reports.weekly_aggregates(spark, d)) == rows(weekly.weekly_aggregates(grown))
    assert sync.sync_entries(spark, d).count() == 0
    assert rows(sync.snapshot_after_sync(spark, d)) == sorted(before + added, key=str)


def test_changes_follow_a_sync_and_replace_the_table(spark, kept):
    d = data_dir("sf0.001")
    sync.sync_entries(spark, d)
    now = [r.asDict() for r in tables.weight_entries(spark, d).collect()]
    want, _ = brute.apply_requests(now, brute.load(d, "entry_requests"))
    changes.apply_entry_requests(spark, d)
    assert {(r.user_id, r.entry_date): r.weight for r in tables.weight_entries(spark, d).collect()} == want
    # An unfinished write is not part of the table.
    os.makedirs(f"{kept}/version=9")
    assert tables.weight_entries(spark, d).count() == len(want)


def test_report_of_a_snapshot_counts_the_rows_added(spark):
    d = data_dir("sf0.01")
    run = sync.run_sync(spark, d, "counted_sync")
    assert run.report.agg({"new_entries_count": "sum"}).first()[0] == run.added.count()


def test_a_refresh_computes_only_users_with_days_added_since_the_last(spark, monkeypatch):
    d, folder = data_dir("sf0.001"), tempfile.mkdtemp(prefix="kilotrack-weekly-")
    users_of = lambda df: {r.user_id for r in df.select("user_id").distinct().collect()}
    computed, write = [], weekly_store.write
    monkeypatch.setattr(weekly_store, "write", lambda spark, folder, table, whole=False: computed.append("all" if whole else users_of(table)) or write(spark, folder, table, whole))
    refreshed = lambda: rows(sync.refresh_weekly_incremental(spark, d, folder))
    expected = lambda: rows(weekly.weekly_aggregates(tables.weight_entries(spark, d, folder)))
    assert refreshed() == expected()
    assert computed[0] == "all" and computed[1] and computed[1] < users_of(tables.weight_entries(spark, d, folder))
    computed.clear()
    assert refreshed() == expected() and computed == [set()]
    # Another job adds a day; one more replaces the whole table.
    late = spark.createDataFrame([("user-new", dt.date(2026, 1, 2), 70.0)], schemas.ENTRIES)
    late.write.parquet(store.new_folder(spark, store.ADDED_PREFIX, folder))
    computed.clear()
    assert refreshed() == expected() and computed == [{"user-new"}]
    late.write.parquet(store.new_folder(spark, "version=", folder))
    computed.clear()
    assert refreshed() == expected() and computed[0] == "all"


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_every_refusal_of_a_sync_is_kept_once(spark, name):
    d = data_dir(name)
    assert Counter(map(tuple, sync.sync_quarantine(spark, d).collect())) == Counter(brute.sync_refusals(*(brute.load(d, t) for t in ("sync_requests", "fit_payloads", "map_payloads"))))


def test_a_failed_archive_stops_its_own_job_but_not_a_sync(spark, monkeypatch):
    def fail(*_):
        raise OSError("disk full")

    d = data_dir("sf0.001")
    sync.sync_entries(spark, d, archive_payloads=True)
    assert archive.read_archive(spark, newest_run(spark, "sync_entries") + "/archive", "latest").count()
    monkeypatch.setattr(archive, "write_archive", fail)
    assert sync.sync_entries(spark, d, archive_payloads=True).count()
    with pytest.raises(OSError):
        ingest.archive_raw_payloads(spark, d)
