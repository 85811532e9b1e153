"""Sync jobs: new entries from requested syncs, their report and refusals, snapshots, and reports and weekly tables kept up to date."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilotrack.operators import changes, ingest, requests, source_days, sync, weekly
from kilotrack.plans.outputs import quarantine, snapshot, write_table
from kilotrack.plans.requests import report_request_rejects
from kilotrack.session import new_run_dir
from kilotrack.sources import archive, store, tables, weekly_store


class SyncRun(NamedTuple):
    """What one run of a sync wrote, read back: added rows, report and refusals; and its folder."""

    added: DataFrame
    report: DataFrame
    refusals: DataFrame
    folder: str


def _inputs(spark: SparkSession, tables_dir: str, folder: str | None = None):
    return (
        tables.weight_entries(spark, tables_dir, folder),
        tables.fit_payloads(spark, tables_dir),
        tables.map_payloads(spark, tables_dir),
        tables.sync_requests(spark, tables_dir),
    )


def new_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device-derived days of users with a ``gfit`` sync request that are not stored yet."""
    stored, fit_p, _, asked = _inputs(spark, tables_dir)
    source = ingest.points_to_daily_entries(fit_p).entries
    return changes.new_entries(source, stored, asked.where(F.col("source") == ingest.GFIT))


def run_sync(spark: SparkSession, tables_dir: str, job: str, folder: str | None = None) -> SyncRun:
    """Run a sync once: write the added rows, the report and the refusals.

    Payloads are parsed once, into one narrow row per source, user and day;
    these rows are written out, and so is their comparison with the stored
    table, which the added rows and the report both come from. If a stored
    table is kept, in ``folder`` or the session's, the new rows are added to it
    as the last step: once they are stored, a rerun after a stop would not
    report them as new.
    """
    stored, fit_p, map_p, sync_requests = _inputs(spark, tables_dir, folder)
    run = new_run_dir(spark, job)
    valid, refused = sync.valid_sync_requests(sync_requests)
    days = write_table(source_days.source_days(source_days.readings(fit_p, map_p)), f"{run}/days")
    offered = write_table(sync.offered_days(stored, days, valid), f"{run}/offered")
    report = write_table(sync.report_of(valid, offered, added_only=True), f"{run}/report")
    refusals = write_table(sync.refusals(days, valid, refused), f"{run}/refusals")
    added = write_table(sync.new_days(offered), store.new_folder(spark, store.ADDED_PREFIX, folder) or f"{run}/added")
    return SyncRun(added, report, refusals, run)


def _archive_payloads(spark: SparkSession, tables_dir: str, run: str) -> None:
    """Archive the latest raw payload of each requested user and source; a failure is logged and changes nothing."""
    _, fit_p, map_p, sync_requests = _inputs(spark, tables_dir)
    latest = ingest.latest_payloads(fit_p, map_p).join(sync.valid_sync_requests(sync_requests)[0], ["user_id", "source"], "left_semi")
    archive.try_write_archive(latest, f"{run}/archive", "latest")


def sync_entries(spark: SparkSession, tables_dir: str, archive_payloads: bool = False) -> DataFrame:
    """Rows added by the requested syncs.

    They go to the stored table that the session keeps, or beside the given
    one. With ``archive_payloads``, the latest raw payload of each syncing user
    and source is archived too; if that fails, the sync still counts.
    """
    run = run_sync(spark, tables_dir, "sync_entries")
    if archive_payloads:
        _archive_payloads(spark, tables_dir, run.folder)
    return run.added


def sync_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each requested user and source had to offer: no data, nothing new, or how many new days."""
    return sync.sync_entries(*_inputs(spark, tables_dir)).report


def sync_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a sync and return all that it refused, each refusal once, with its reason."""
    return run_sync(spark, tables_dir, "sync_quarantine").refusals


def sync_then_report(spark: SparkSession, tables_dir: str, folder: str | None = None, store_raw_copy: bool = False) -> DataFrame:
    """Sync the requested users, store the new days, and answer every weekly-report request from the stored table.

    The stored table lies in ``folder``, or in the session's; without either, a
    new one is begun for this run. Requests with bad parameters go to a
    quarantine folder. With ``store_raw_copy`` raw payloads are archived too;
    the reports are the same whether that works or not.
    """
    folder = store.location(spark, folder) or new_run_dir(spark, "sync_then_report", "entries")
    run = run_sync(spark, tables_dir, "sync_then_report", folder)
    if store_raw_copy:
        _archive_payloads(spark, tables_dir, run.folder)
    quarantine(spark, "sync_then_report", report_request_rejects(spark, tables_dir))
    return requests.weekly_report_requests(tables.weight_entries(spark, tables_dir, folder), tables.report_requests(spark, tables_dir))


def snapshot_after_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table after a full sync, written as the next snapshot beside the old one."""
    stored = tables.weight_entries(spark, tables_dir)
    return snapshot(spark, "snapshot_after_sync", stored.unionByName(run_sync(spark, tables_dir, "snapshot_after_sync").added))


def append_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map-source entries bulk-inserted into the stored table, stored keys skipped."""
    stored = tables.weight_entries(spark, tables_dir)
    rows = ingest.map_to_daily_entries(tables.map_payloads(spark, tables_dir))
    quarantine(spark, "append_entries", rows.rejects)
    return changes.append_entries(stored, rows.entries, "skip")


def sync_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = tables.weight_entries(spark, tables_dir)
    source = ingest.points_to_daily_entries(tables.fit_payloads(spark, tables_dir)).entries
    return sync.sync_conflicts(source, stored)


def refresh_weekly_incremental(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The weekly table after a sync, recomputed only for users who received new entries.

    The weekly table is kept beside the stored table, in ``folder`` or the
    session's; without either, both are begun anew for this run. A run writes the
    weekly rows of users with days added since the last run, from their whole
    history, since a new day can move every later week's change. All other rows
    stay in the files they are in. Only where there is no weekly table yet, or the
    whole stored table was replaced since, are all users computed.
    """
    folder = store.location(spark, folder) or new_run_dir(spark, "refresh_weekly_incremental", "entries")
    if weekly_store.is_behind(spark, folder):
        weekly_store.write(spark, folder, weekly.weekly_aggregates(tables.weight_entries(spark, tables_dir, folder), "lose"), whole=True)
    run_sync(spark, tables_dir, "refresh_weekly_incremental", folder)
    added = weekly_store.days_added_since(spark, folder)
    if added is not None:
        stored = tables.weight_entries(spark, tables_dir, folder)
        weekly_store.write(spark, folder, weekly.recompute_weekly(stored, added, "lose"))
    return weekly_store.read(spark, folder)
