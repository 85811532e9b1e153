"""Ingest jobs over the raw payload tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilotrack.operators import ingest, source_review
from kilotrack.operators.source_days import device_readings, map_readings, readings, source_days
from kilotrack.plans.outputs import quarantine, write_table
from kilotrack.schemas import ENTRY_COLUMNS
from kilotrack.session import new_run_dir
from kilotrack.sources import archive, fit, measurement_map, tables

# Last day of the landed data; ingest windows are bounded by it.
AS_OF = dt.date(2027, 1, 9)


def read_fit_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit.read_fit_points(tables.fit_payloads(spark, tables_dir))


def normalize_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit.normalize_points(tables.fit_payloads(spark, tables_dir), "UTC")


def last_reading_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.last_reading_per_day(normalize_points(spark, tables_dir))


def _staged_days(spark: SparkSession, job: str, rows: DataFrame) -> DataFrame:
    """Winning readings and refusals of one run of ``job``, written once; the refusals are quarantined."""
    days = write_table(source_days(rows), new_run_dir(spark, job, "days"))
    quarantine(spark, job, days.where(F.col("reason").isNotNull()))
    return days.where(F.col("reason").isNull())


def points_to_daily_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily entries from device payloads; refused payloads, points and days go to a quarantine folder."""
    rows = device_readings(tables.fit_payloads(spark, tables_dir), "UTC")
    return _staged_days(spark, "points_to_daily_entries", rows).select(*ENTRY_COLUMNS)


def read_measurement_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One entry per user and date from map payloads; refused payloads and items go to a quarantine folder."""
    rows = map_readings(tables.map_payloads(spark, tables_dir))
    return _staged_days(spark, "read_measurement_map", rows).select(*ENTRY_COLUMNS, "payload_id")


def pound_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device days that were logged in pounds, with their weight in kilograms."""
    return source_review.pound_readings(points_to_daily_entries(spark, tables_dir))


def source_shutdown_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the days that would be lost with the device source, and how far the map source replaces it."""
    rows = readings(tables.fit_payloads(spark, tables_dir), tables.map_payloads(spark, tables_dir))
    return source_review.source_shutdown_plan(source_days(rows), tables.weight_entries(spark, tables_dir))


def filter_source_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = measurement_map.read_measurement_map(tables.map_payloads(spark, tables_dir))
    return ingest.filter_source_window(normalize_points(spark, tables_dir), items, AS_OF, None)


def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_quality_report(tables.fit_payloads(spark, tables_dir), tables.map_payloads(spark, tables_dir))


def archive_raw_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the latest raw payload per user and source for this batch, and return the archived rows."""
    latest = ingest.latest_payloads(tables.fit_payloads(spark, tables_dir), tables.map_payloads(spark, tables_dir))
    path = new_run_dir(spark, "archive_raw_payloads")
    batch = "latest"
    archive.write_archive(latest, path, batch)
    return archive.read_archive(spark, path, batch)
