"""Streaming jobs over a folder of tables: each streams its input table to the end and returns the result.

``max_files`` limits the files that one batch takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilotrack import schemas
from kilotrack.session import new_run_dir
from kilotrack.sources import tables
from kilotrack.streaming import streams


def stream_weekly_average(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Weekly averages maintained from device payloads read as a stream."""
    out = new_run_dir(spark, "stream_weekly_average")
    payloads = streams.read_table_stream(spark, tables_dir, "fit_payloads", schemas.FIT_PAYLOADS, max_files)
    streams.weekly_average_stream(spark, payloads, out)
    return streams.weekly_from_stream(spark, out)


def stream_sync_entries(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """The stored table after new device days were added as payloads streamed in."""
    out = new_run_dir(spark, "stream_sync_entries")
    stored = tables.weight_entries(spark, tables_dir)
    payloads = streams.read_table_stream(spark, tables_dir, "fit_payloads", schemas.FIT_PAYLOADS, max_files)
    streams.sync_stream(spark, payloads, stored, out)
    return streams.stored_after_sync_stream(spark, stored, out)


def stream_entry_requests(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """The stored table after manual change requests were applied as they streamed in."""
    out = new_run_dir(spark, "stream_entry_requests")
    stored = tables.weight_entries(spark, tables_dir)
    requests = streams.read_table_stream(spark, tables_dir, "entry_requests", schemas.ENTRY_REQUESTS, max_files)
    streams.entry_request_stream(spark, requests, stored, out)
    return streams.stored_after_request_stream(spark, stored, out)


def stream_sync_report(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Sync outcomes per user and source as sync requests streamed in (newest per pair)."""
    out = new_run_dir(spark, "stream_sync_report")
    requests = streams.read_table_stream(spark, tables_dir, "sync_requests", schemas.SYNC_REQUESTS, max_files)
    streams.sync_report_stream(
        spark, requests, tables.weight_entries(spark, tables_dir), tables.fit_payloads(spark, tables_dir),
        tables.map_payloads(spark, tables_dir), out,
    )
    return streams.reports_from_stream(spark, out)
