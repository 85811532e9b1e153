"""Read the service's Parquet tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kilotrack import schemas
from kilotrack.sources import store


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its explicit schema.

    The schema is passed to the reader, so only the declared columns are read
    and later projections and filters are pushed into the Parquet scan.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def weight_entries(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The stored table, with what earlier jobs stored in ``folder`` or in the session's own (see ``store``)."""
    paths = store.entries_paths(spark, table_path(tables_dir, "weight_entries"), folder)
    return spark.read.schema(schemas.TABLES["weight_entries"]).parquet(*paths)


def fit_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fit_payloads")


def map_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "map_payloads")


def entry_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "entry_requests")


def sync_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sync_requests")


def report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_requests")
