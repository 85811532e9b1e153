"""The stored table that jobs share: its newest whole version, and the days added since.

A session that names a folder in ``spark.kilotrack.entries`` keeps its stored
table there. A sync adds a folder with its new rows only; a job that changes or
removes rows writes a whole new version. Readers take the newest version and
the additions after it, and before there is a version, the table they were
given. Nothing is ever rewritten, so a job goes on reading the state it began
with, and a failed write is never seen. One job at a time may write.

Without the setting, jobs read the given table and leave it as it is. A job can
also be given a folder of its own, which then counts in place of the setting.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

from kilotrack.sources.snapshots import VERSION_PREFIX, committed_folders

SETTING = "spark.kilotrack.entries"
ADDED_PREFIX = "added="


def _stamp(path: str) -> str:
    return path.rsplit("=", 1)[-1]


def location(spark: SparkSession, folder: str | None = None) -> str | None:
    """The folder of the stored table: the given one, or the session's; None if there is neither."""
    return folder or spark.conf.get(SETTING, None)


def entries_paths(spark: SparkSession, given: str, folder: str | None = None) -> list[str]:
    """The folders that hold the current stored table; ``given`` is the table that it began as."""
    store = location(spark, folder)
    if not store:
        return [given]
    versions = committed_folders(spark, store, VERSION_PREFIX)
    added = committed_folders(spark, store, ADDED_PREFIX)
    if not versions:
        return [given, *added]
    return [versions[-1], *later(added, versions[-1])]


def later(folders: list[str], than: str) -> list[str]:
    """The folders written after ``than``."""
    return [path for path in folders if _stamp(path) > _stamp(than)]


def new_folder(spark: SparkSession, prefix: str, folder: str | None = None) -> str | None:
    """A folder for the next version or addition, later than all before it; None if no stored table is kept."""
    store = location(spark, folder)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{store.rstrip('/')}/{prefix}{stamp}-{uuid.uuid4().hex[:8]}" if store else None
