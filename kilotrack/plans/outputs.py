"""Where jobs write: quarantines, snapshots and other outputs under the checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilotrack.session import new_run_dir
from kilotrack.sources import snapshots, store


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return it read back (lineage cut at the write)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quarantine(spark: SparkSession, job: str, rejects: DataFrame) -> str:
    """Write refused rows of one run of ``job`` with their reason; returns the folder."""
    path = new_run_dir(spark, job, "rejects")
    rejects.write.mode("errorifexists").parquet(path)
    return path


def write_entries_snapshot(table: DataFrame, path: str) -> DataFrame:
    """Write a stored-entries table to a new folder, rows sorted by (user_id, entry_date) within each file.

    The sort is per task (no shuffle). Parquet row groups then cover narrow
    user ranges, so user filters skip most of them, and the weekly partial
    aggregate finds each user's days together and combines them before its
    shuffle.
    """
    return write_table(table.sortWithinPartitions("user_id", "entry_date"), path)


def snapshot(spark: SparkSession, job: str, table: DataFrame) -> DataFrame:
    """Write ``table`` as the next version of the stored table, never over one being read, and read it back.

    It goes to a folder of this run of ``job`` if the session keeps no stored table.
    """
    path = store.new_folder(spark, snapshots.VERSION_PREFIX) or new_run_dir(spark, job, "snapshot")
    return write_entries_snapshot(table, path)
