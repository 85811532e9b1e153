"""Row filters on the stored table.

Each filter is a plain ``where`` on columns of the scan, so Catalyst pushes it
into the Parquet reader (row-group statistics skip whole blocks) and the
bounds are checked when the plan is built, before any task runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DateLike = dt.date | str | None


def as_date(value: DateLike) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def check_range(date_from: DateLike, date_to: DateLike) -> tuple[dt.date | None, dt.date | None]:
    lo, hi = as_date(date_from), as_date(date_to)
    if lo is not None and hi is not None and lo > hi:
        raise ValueError(f"date_from {lo} is after date_to {hi}")
    return lo, hi


def entries_for_user(entries: DataFrame, user: str | DataFrame) -> DataFrame:
    """All rows of one user. ``user`` is an id, or a one-column DataFrame of ids to keep."""
    if isinstance(user, DataFrame):
        ids = user.select(F.col(user.columns[0]).alias("user_id")).distinct()
        return entries.join(ids, "user_id", "left_semi")
    return entries.where(F.col("user_id") == F.lit(user))


def filter_date_range(entries: DataFrame, date_from: DateLike = None, date_to: DateLike = None,
                      column: str = "entry_date") -> DataFrame:
    """Rows with ``date_from <= entry_date <= date_to``; a missing bound is open.

    Reversed bounds raise ``ValueError``; equal bounds keep one day.
    """
    lo, hi = check_range(date_from, date_to)
    out = entries
    if lo is not None:
        out = out.where(F.col(column) >= F.lit(lo))
    if hi is not None:
        out = out.where(F.col(column) <= F.lit(hi))
    return out


def filter_lookback(entries: DataFrame, weeks: int = 4, as_of: DateLike = None) -> DataFrame:
    """The calendar days ``as_of - 7 * weeks`` to ``as_of``, inclusive (7N + 1 dates).

    Unlike the weekly report, weeks without data count here. ``as_of``
    defaults to today's UTC date.
    """
    if weeks < 0:
        raise ValueError(f"weeks must not be negative, got {weeks}")
    day = as_date(as_of) or dt.datetime.now(dt.timezone.utc).date()
    return filter_date_range(entries, day - dt.timedelta(days=7 * weeks), day)
