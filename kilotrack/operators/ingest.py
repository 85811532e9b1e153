"""Ingest: raw payloads to one weight per user and day, with quarantines and counts.

Plan shape: payloads are parsed and exploded map-side; the per-day winner is
a partial aggregate (a max over an ordering struct), so repeated pages of a
hot account collapse inside each task before the single shuffle on
(user_id, entry_date). The key includes the date, so even an account that
owns a third of all pages spreads over as many reducers as it has days.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilotrack.functions.dates import day_start_nanos, nanos_to_date, parse_integer
from kilotrack.operators.filters import DateLike, as_date
from kilotrack.sources import fit, measurement_map

GFIT = "gfit"
MFP = "mfp"
SOURCES = (GFIT, MFP)


class Ingested(NamedTuple):
    """Entries produced by an ingest and the rows it quarantined (with a reason)."""

    entries: DataFrame
    rejects: DataFrame


def _rejects(df: DataFrame, source: str) -> DataFrame:
    cols = {
        "source": F.lit(source),
        "reason": F.col("reason"),
        "payload_id": F.col("payload_id") if "payload_id" in df.columns else F.lit(None).cast("long"),
        "user_id": F.col("user_id"),
        "position": F.col("position").cast("int") if "position" in df.columns else F.lit(None).cast("int"),
        "entry_date": F.col("entry_date") if "entry_date" in df.columns else F.lit(None).cast("date"),
        "item": F.col("item") if "item" in df.columns else F.lit(None).cast("string"),
    }
    return df.select(*[v.alias(k) for k, v in cols.items()])


def last_reading_per_day(readings: DataFrame) -> DataFrame:
    """Of several readings on one user-day, keep the one with the latest end time.

    Ties go to the later fetched_at, then the greater payload_id, then the
    greater position. The winner is chosen before its weight is looked at,
    so its weight may be null.
    """
    order = F.struct("end_nanos", "fetched_at", "payload_id", "position", "weight")
    return (
        readings.groupBy("user_id", "entry_date")
        .agg(F.max(order).alias("_w"))
        .select(
            "user_id", "entry_date",
            F.col("_w.weight").alias("weight"),
            F.col("_w.end_nanos").alias("end_nanos"),
            F.col("_w.payload_id").alias("payload_id"),
            F.col("_w.position").alias("position"),
        )
    )


def points_to_daily_entries(payloads: DataFrame, tz: str = "UTC", as_of: DateLike = None) -> Ingested:
    """Raw point payloads to one weight per user and day in ``tz``; the day's last reading wins.

    Quarantined with a reason: payloads that are not JSON objects
    (``bad_json``), pages without points (``no_points``), points whose
    endTimeNanos is not an integer (``bad_time``), and days whose winning
    point has no weight (``no_weight``; other points that day do not stand
    in). With ``as_of``, readings after that UTC day are left out (the
    ingest window of the device source).
    """
    parsed = fit.parse_payloads(payloads)
    dated = fit.date_points(fit.explode_points(parsed), tz)
    return daily_from_dated(dated, rejects_of_pages(parsed), as_of)


def rejects_of_pages(parsed: DataFrame) -> DataFrame:
    """Payloads refused as a whole (``bad_json`` or ``no_points``), as reject rows."""
    return _rejects(parsed.where(F.col("status").isNotNull()).withColumnRenamed("status", "reason"), GFIT)


def daily_from_dated(dated: DataFrame, page_rejects: DataFrame, as_of: DateLike = None) -> Ingested:
    """Daily entries from dated points (``fit.date_points``), plus every reject of the ingest."""
    readings = dated.where(F.col("end_nanos").isNotNull())
    if as_of is not None:
        readings = source_window_points(readings, as_of)
    winners = last_reading_per_day(readings)
    entries = winners.where(F.col("weight").isNotNull()).select("user_id", "entry_date", "weight")
    rejects = (
        page_rejects
        .unionByName(_rejects(dated.where(F.col("end_nanos").isNull()).withColumn("reason", F.lit(fit.BAD_TIME)), GFIT))
        .unionByName(_rejects(winners.where(F.col("weight").isNull()).withColumn("reason", F.lit(fit.NO_WEIGHT)), GFIT))
    )
    return Ingested(entries, rejects)


def map_to_daily_entries(payloads: DataFrame, date_from: DateLike = None) -> Ingested:
    """Map payloads to one weight per user and date (latest fetch wins), with quarantined items.

    With ``date_from``, items before that date are left out (the ingest
    window of the map source).
    """
    return map_daily_from_items(measurement_map.map_items(payloads), date_from)


def map_daily_from_items(items: DataFrame, date_from: DateLike = None) -> Ingested:
    """As ``map_to_daily_entries``, from already parsed ``measurement_map.map_items`` rows."""
    parsed = measurement_map.split_items(items)
    kept = parsed.items
    if date_from is not None:
        kept = kept.where(F.col("entry_date") >= F.lit(as_date(date_from)))
    entries = measurement_map.latest_item_per_day(kept).select("user_id", "entry_date", "weight")
    return Ingested(entries, _rejects(parsed.rejects, MFP))


def source_window_points(readings: DataFrame, as_of: DateLike) -> DataFrame:
    """Device readings from the epoch up to the end of ``as_of`` (UTC), whatever else is asked."""
    end = day_start_nanos(F.lit(as_of_date(as_of) + dt.timedelta(days=1)))
    return readings.where((F.col("end_nanos") >= 0) & (F.col("end_nanos") < end))


def as_of_date(as_of: DateLike) -> dt.date:
    return as_date(as_of) or dt.datetime.now(dt.timezone.utc).date()


def filter_source_window(points: DataFrame, map_items: DataFrame, as_of: DateLike = None,
                         date_from: DateLike = None) -> DataFrame:
    """Bound what one ingest takes from each source, as rows of both sources.

    Device rows (normalized points): end time from the epoch to the end of
    ``as_of``, UTC. Map rows (read_measurement_map output): entry_date from
    ``date_from``, or 365 days before ``as_of`` when not given; no upper
    bound. Columns: source, payload_id, position, user_id, entry_date, weight.
    """
    day = as_of_date(as_of)
    start = as_date(date_from) or day - dt.timedelta(days=365)
    device = source_window_points(points, day).select(
        F.lit(GFIT).alias("source"), "payload_id", F.col("position").cast("int").alias("position"),
        "user_id", "entry_date", "weight",
    )
    maps = map_items.where(F.col("entry_date") >= F.lit(start)).select(
        F.lit(MFP).alias("source"), "payload_id", F.lit(None).cast("int").alias("position"),
        "user_id", "entry_date", "weight",
    )
    return device.unionByName(maps)


def ingest_quality_report(fit_payloads: DataFrame, map_payloads: DataFrame, tz: str = "UTC") -> DataFrame:
    """How many payloads, points, days or items each source's ingest refuses, by reason.

    Device payloads are parsed once: every page becomes one row per point
    (or one row if the page itself is refused), and a single aggregate keyed
    by (user, day, row reason) yields both the row-level counts and each
    day's winning reading, whose missing weight is counted as ``no_weight``.
    """
    parsed = fit.parse_payloads(fit_payloads)
    rows = parsed.select(
        "user_id", "fetched_at", "payload_id", "status",
        F.posexplode_outer(F.when(F.col("status").isNull(), F.col("points"))).alias("position", "point"),
    )
    end = parse_integer(F.col("point.endTimeNanos"))
    dated = rows.select(
        "user_id",
        F.when(F.col("status").isNull(), nanos_to_date(end, tz)).alias("entry_date"),
        F.coalesce(F.col("status"), F.when(end.isNull(), F.lit(fit.BAD_TIME))).alias("reason"),
        F.struct(
            end.alias("end_nanos"), "fetched_at", "payload_id", "position",
            F.try_element_at(F.col("point.value"), F.lit(-1))["fpVal"].alias("weight"),
        ).alias("_o"),
    )
    per_key = dated.groupBy("user_id", "entry_date", "reason").agg(
        F.count(F.lit(1)).alias("n"), F.max("_o").alias("_w")
    )
    gfit = per_key.select(
        F.lit(GFIT).alias("source"),
        F.coalesce(F.col("reason"), F.when(F.col("_w.weight").isNull(), F.lit(fit.NO_WEIGHT))).alias("reason"),
        F.when(F.col("reason").isNotNull(), F.col("n")).otherwise(F.lit(1)).alias("n"),
    ).where(F.col("reason").isNotNull())
    mfp = measurement_map.map_items(map_payloads).where(F.col("reason").isNotNull()).select(
        F.lit(MFP).alias("source"), "reason", F.lit(1).cast("long").alias("n")
    )
    return gfit.unionByName(mfp).groupBy("source", "reason").agg(F.sum("n").alias("n"))


def latest_payloads(fit_payloads: DataFrame, map_payloads: DataFrame) -> DataFrame:
    """The latest raw payload per user and source (ties to the greater payload_id), text unchanged."""
    both = fit_payloads.select(F.lit(GFIT).alias("source"), "user_id", "payload_id", "fetched_at", "payload").unionByName(
        map_payloads.select(F.lit(MFP).alias("source"), "user_id", "payload_id", "fetched_at", "payload")
    )
    # A partial aggregate: each task keeps one payload per (user, source)
    # before the shuffle, so the shuffle never carries the whole payload table
    # (a semi join against the winning ids would, once there are too many
    # users to broadcast the ids).
    latest = both.groupBy("user_id", "source").agg(F.max(F.struct("fetched_at", "payload_id", "payload")).alias("_w"))
    return latest.select(
        "user_id", "source", F.col("_w.payload_id").alias("payload_id"), F.col("_w.fetched_at").alias("fetched_at"),
        F.col("_w.payload").alias("payload"),
    )
