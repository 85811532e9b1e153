"""Date expressions: week starts, epoch nanoseconds, strict ISO parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written YYYY-MM-DD, nothing before or after it.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A base-10 integer written with digits only, optionally negative.
INTEGER_TEXT = r"^-?[0-9]+\z"


def week_start(d: Column) -> Column:
    """Monday of the Monday-to-Sunday week holding ``d`` (2025-01-05 -> 2024-12-30)."""
    return F.trunc(d, "week")


def parse_iso_date(text: Column) -> Column:
    """``YYYY-MM-DD`` -> DATE; null for any other shape or an impossible date."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def parse_integer(text: Column) -> Column:
    """Base-10 integer text -> BIGINT; null when it is not one or does not fit."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("long"))


def nanos_to_micros(nanos: Column) -> Column:
    """Epoch nanoseconds -> epoch microseconds, floored, without passing through a double."""
    return F.floor(nanos.cast("decimal(20,0)") / 1000).cast("long")


def nanos_to_date(nanos: Column, tz: str = "UTC") -> Column:
    """Calendar date in time zone ``tz`` of an instant given in epoch nanoseconds.

    Computed by integer day arithmetic on epoch microseconds (shifted by the
    zone's offset at that instant), so it does not depend on the session's
    time zone.
    """
    micros = nanos_to_micros(nanos)
    if tz.upper() != "UTC":
        micros = F.unix_micros(F.from_utc_timestamp(F.timestamp_micros(micros), tz))
    return F.date_from_unix_date(F.floor(micros.cast("decimal(20,0)") / 86_400_000_000).cast("int"))


def day_start_nanos(d: Column) -> Column:
    """Epoch nanoseconds of 00:00 UTC on date ``d``."""
    return F.unix_date(d).cast("long") * 86_400 * 1_000_000_000
