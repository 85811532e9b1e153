"""The weekly table that is kept beside the stored table, with a folder for each refresh.

A folder named ``weekly=`` holds every user's rows, one named ``users=`` all rows
of some users, which then count in place of their older ones. Names sort by time
together with those of the stored table, so a reader can tell which added days
the weekly table has seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilotrack import schemas
from kilotrack.sources import store
from kilotrack.sources.snapshots import VERSION_PREFIX, committed_folders

WHOLE_PREFIX, USERS_PREFIX = "weekly=", "users="


def _folders(spark: SparkSession, folder: str) -> list[str]:
    """The newest whole table and what was refreshed since, oldest first; empty before there is one."""
    whole = committed_folders(spark, folder, WHOLE_PREFIX)
    return [whole[-1], *store.later(committed_folders(spark, folder, USERS_PREFIX), whole[-1])] if whole else []


def is_behind(spark: SparkSession, folder: str) -> bool:
    """True if there is no weekly table yet, or the whole stored table was replaced after its last refresh."""
    own = _folders(spark, folder)
    return not own or bool(store.later(committed_folders(spark, folder, VERSION_PREFIX), own[-1]))


def days_added_since(spark: SparkSession, folder: str) -> DataFrame | None:
    """The entries that were added to the stored table after the last refresh; None if there are no such folders."""
    added = store.later(committed_folders(spark, folder, store.ADDED_PREFIX), _folders(spark, folder)[-1])
    return spark.read.schema(schemas.ENTRIES).parquet(*added) if added else None


def write(spark: SparkSession, folder: str, weekly: DataFrame, whole: bool = False) -> None:
    """Write every user's weekly rows, or all rows of the users in ``weekly``."""
    weekly.write.mode("errorifexists").parquet(store.new_folder(spark, WHOLE_PREFIX if whole else USERS_PREFIX, folder))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly table: each user's rows from the newest folder that has any."""
    parts = [spark.read.schema(schemas.WEEKLY).parquet(path).withColumn("turn", F.lit(turn)) for turn, path in enumerate(_folders(spark, folder))]
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    if len(parts) == 1:
        return table.drop("turn")
    # Only users who were refreshed have rows to leave out.
    newest = table.where("turn > 0").groupBy("user_id").agg(F.max("turn").alias("newest"))
    return table.join(newest, "user_id", "left").where("newest is null or turn = newest").select(*schemas.WEEKLY_COLUMNS)
