"""Jobs over the stored table's past: replay every request, keep each day's history, and show reports as they were."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilotrack.operators import changes, replay, source_days
from kilotrack.operators.sync import valid_sync_requests
from kilotrack.plans.outputs import quarantine, snapshot, write_table
from kilotrack.plans.requests import report_request_rejects
from kilotrack.session import new_run_dir
from kilotrack.sources import tables


def _history(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Replay all requests, quarantine those refused, and write every day's history out."""
    run = new_run_dir(spark, job)
    checked = changes.validate_entries(tables.entry_requests(spark, tables_dir))
    manual = write_table(checked.kept, f"{run}/changes")
    syncs = tables.sync_requests(spark, tables_dir)
    readings = source_days.readings(tables.fit_payloads(spark, tables_dir), tables.map_payloads(spark, tables_dir))
    events = write_table(replay.replay_events(tables.weight_entries(spark, tables_dir), manual, syncs, readings), f"{run}/events")
    reason = lambda rows: rows.select("request_id", "user_id", "reason")
    refused = reason(checked.rejects).unionByName(reason(replay.refused_changes(events))).unionByName(reason(valid_sync_requests(syncs)[1]))
    quarantine(spark, job, refused)
    return write_table(replay.entry_history(events), f"{run}/history")


def replay_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table after all manual changes and syncs, each applied when its user made it; written as a new snapshot.

    A sync sees only what had been fetched by then. It never changes a stored
    weight, but brings back a deleted day that its source still has.
    """
    return snapshot(spark, "replay_requests", replay.current_entries(_history(spark, tables_dir, "replay_requests")))


def entry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each weight that every stored day has had, from when until when, and which request set it."""
    return _history(spark, tables_dir, "entry_history")


def reports_as_shown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid request's weekly report as its user saw it, from the stored table as it stood at that moment."""
    quarantine(spark, "reports_as_shown", report_request_rejects(spark, tables_dir))
    return replay.reports_as_shown(_history(spark, tables_dir, "reports_as_shown"), tables.report_requests(spark, tables_dir))
