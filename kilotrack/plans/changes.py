"""Manual change jobs: conform, validate, insert, update, delete and apply entry requests.

Jobs that change the stored table write the result as a new snapshot under
the checkpoint root (never over the table being read) and quarantine the
refused requests with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilotrack.functions.dates import parse_iso_date
from kilotrack.operators import changes
from kilotrack.plans.outputs import quarantine, snapshot
from kilotrack.sources import tables


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.weight_entries(spark, tables_dir), tables.entry_requests(spark, tables_dir)


def conform_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = changes.conform_entries(tables.entry_requests(spark, tables_dir))
    quarantine(spark, "conform_entries", r.rejects)
    return r.kept


def validate_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = changes.validate_entries(tables.entry_requests(spark, tables_dir))
    quarantine(spark, "validate_entries", r.rejects)
    return r.kept


def _changed(spark: SparkSession, job: str, result: changes.Changed) -> DataFrame:
    quarantine(spark, job, result.rejects)
    return snapshot(spark, job, result.table)


def insert_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _changed(spark, "insert_entries", changes.insert_entries(*_inputs(spark, tables_dir)))


def update_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _changed(spark, "update_entries", changes.update_entries(*_inputs(spark, tables_dir)))


def delete_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _changed(spark, "delete_entries", changes.delete_entries(*_inputs(spark, tables_dir)))


def apply_entry_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _changed(spark, "apply_entry_requests", changes.apply_entry_requests(*_inputs(spark, tables_dir)))


def entry_request_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request the apply job refuses, with its first reason, for users to correct."""
    return changes.apply_entry_requests(*_inputs(spark, tables_dir)).rejects


def lookup_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows for the keys named by entry requests whose date is exactly YYYY-MM-DD."""
    stored, requests = _inputs(spark, tables_dir)
    keys = requests.select("user_id", parse_iso_date(F.col("entry_date")).alias("entry_date")).where(
        F.col("entry_date").isNotNull()
    )
    return changes.lookup_entries(stored, keys)
