"""Replay manual changes and syncs over the stored table in the order users made them.

Each (user, day) has its own line of events, and nothing else can change it: its
stored row, its manual requests, and the syncs that could add it. A sync can only
do that if it is the first of its source since a payload with the day was
fetched, or since the day was deleted; any later one would find what that one
found. So a day gets as many sync events as it has payloads and deletes, not one
for each sync of its user. One running window per day then tells what each event
did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilotrack.functions.dates import week_start
from kilotrack.functions.numeric import to_hundredths
from kilotrack.operators.changes import DELETE, DUPLICATE, INSERT, NOT_FOUND, UPDATE, utc_date
from kilotrack.operators.ingest import GFIT, MFP, SOURCES
from kilotrack.operators.requests import check_report_requests, report_from_sums
from kilotrack.operators.source_days import READING
from kilotrack.schemas import ENTRY_COLUMNS, ENTRY_KEY

STORED = "stored"
#: Manual requests come before syncs of the same instant.
_MANUAL, _SYNC = 0, 1
_ORDER = ["at", "turn", "request_id"]


def next_syncs(probes: DataFrame, syncs: DataFrame) -> DataFrame:
    """Give each probe (user_id, source, since, ...) its ``sync``: the first request of its user and source at or after ``since``.

    Probes without one are left out. ``sync`` has requested_at and request_id.
    Both tables are sorted within a user's single days, and the later days' first
    requests are looked up beside them, so a user of any size is spread out.
    """
    request = F.struct("requested_at", "request_id")
    kind = "struct<requested_at:timestamp, request_id:bigint>"
    marks = syncs.where(F.col("source").isin(*SOURCES)).select("user_id", "source", F.col("requested_at").alias("since"), request.alias("sync"))
    rows = probes.withColumn("sync", F.lit(None).cast(kind)).withColumn("_asks", F.lit(True)).unionByName(marks, allowMissingColumns=True)
    rows = rows.withColumn("_day", utc_date(F.col("since")))
    # From late to early; at one instant requests come first, the least id last.
    late_first = Window.partitionBy("user_id", "source", "_day").orderBy(F.desc("since"), F.col("sync").isNull(), F.desc("sync"))
    same_day = rows.withColumn("sync", F.last("sync", ignorenulls=True).over(late_first.rowsBetween(Window.unboundedPreceding, 0))).where("_asks")
    days = rows.groupBy("user_id", "source", "_day").agg(F.min("sync").alias("_first"))
    after = Window.partitionBy("user_id", "source").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_next", F.last("_first", ignorenulls=True).over(after)).where("_next is not null").drop("_first")
    found = same_day.join(days, ["user_id", "source", "_day"], "left").withColumn("sync", F.coalesce("sync", "_next"))
    return found.where("sync is not null").drop("_asks", "_day", "_next")


def sync_events(readings: DataFrame, changes: DataFrame, syncs: DataFrame) -> DataFrame:
    """The syncs that could add a day: user_id, entry_date, at, turn, request_id, kind (the source), and the best new reading they saw, if any."""
    seen = readings.where("reason is null").select("user_id", "source", "entry_date", F.col("reading.fetched_at").alias("since"), "reading")
    deleted = changes.where(F.col("action") == DELETE).select(
        "user_id", F.explode(F.array(*map(F.lit, SOURCES))).alias("source"), "entry_date", F.col("requested_at").alias("since"),
        F.lit(None).cast(READING).alias("reading"),
    )
    return next_syncs(seen.unionByName(deleted), syncs).groupBy("user_id", "entry_date", "source", "sync").agg(F.max("reading").alias("reading")).select(
        *ENTRY_KEY, F.col("sync.requested_at").alias("at"), F.lit(_SYNC).alias("turn"), "sync.request_id",
        F.col("source").alias("kind"), F.lit(None).cast("double").alias("weight"), "reading",
    )


def replay_events(stored: DataFrame, changes: DataFrame, syncs: DataFrame, readings: DataFrame) -> DataFrame:
    """Every event of every day, with whether it took effect (``done``) and the weight it set.

    ``changes`` are validated manual requests, ``readings`` those of
    ``source_days.readings``. Columns: user_id, entry_date, at, turn, request_id,
    kind (``stored``, an action or a source), weight and done.
    """
    nothing = F.lit(None).cast(READING).alias("reading")
    given = stored.select(*ENTRY_KEY, F.lit(None).cast("timestamp").alias("at"), F.lit(_MANUAL).alias("turn"),
                          F.lit(None).cast("bigint").alias("request_id"), F.lit(STORED).alias("kind"), "weight", nothing)
    manual = changes.select(*ENTRY_KEY, F.col("requested_at").alias("at"), F.lit(_MANUAL).alias("turn"), "request_id",
                            F.col("action").alias("kind"), "weight", nothing)
    events = given.unionByName(manual).unionByName(sync_events(readings, changes, syncs))
    day = Window.partitionBy(*ENTRY_KEY).orderBy(*_ORDER)
    so_far = day.rowsBetween(Window.unboundedPreceding, 0)
    kind = F.col("kind")
    best = lambda source: F.max(F.when(kind == source, F.col("reading"))).over(so_far)["weight"]
    events = events.withColumn("weight", F.when(kind == GFIT, best(GFIT)).when(kind == MFP, best(MFP)).otherwise(F.col("weight")))
    # After these events the day is there, or isn't, whatever was before.
    there = F.when(kind.isin(STORED, INSERT) | (kind.isin(*SOURCES) & F.col("weight").isNotNull()), F.lit(True)).when(kind == DELETE, F.lit(False))
    before = F.coalesce(F.last(there, ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    done = F.when(kind.isin(UPDATE, DELETE), before).otherwise(~before & there)
    return events.select(*ENTRY_KEY, *_ORDER, "kind", "weight", F.coalesce(done, F.lit(False)).alias("done"))


def refused_changes(events: DataFrame) -> DataFrame:
    """Manual requests that found their day stored already, or not stored: request_id, user_id, entry_date, reason."""
    reason = F.when(F.col("kind") == INSERT, F.lit(DUPLICATE)).otherwise(F.lit(NOT_FOUND))
    return events.where(~F.col("done") & F.col("kind").isin(INSERT, UPDATE, DELETE)).select("request_id", *ENTRY_KEY, reason.alias("reason"))


def entry_history(events: DataFrame) -> DataFrame:
    """Each weight that a day has had, from when until when, and what set it.

    Columns: user_id, entry_date, version (from 1), weight, set_by, request_id,
    valid_from (null for rows stored before) and valid_to (null if it stands).
    """
    day = Window.partitionBy(*ENTRY_KEY).orderBy(*_ORDER)
    starts = F.col("kind") != DELETE
    # What follows a weight that stands is an update or a delete, so it ends there.
    lines = events.where("done").select(
        *ENTRY_KEY, F.sum(starts.cast("int")).over(day.rowsBetween(Window.unboundedPreceding, 0)).cast("int").alias("version"),
        F.when(starts, F.col("weight")).alias("weight"), F.col("kind").alias("set_by"), "request_id", F.col("at").alias("valid_from"),
        F.lead("at").over(day).alias("valid_to"),
    )
    return lines.where(F.col("set_by") != DELETE)


def current_entries(history: DataFrame) -> DataFrame:
    """The stored table that all events leave behind."""
    return history.where("valid_to is null").select(*ENTRY_COLUMNS)


def _in_range(day: Column) -> Column:
    return F.coalesce(day >= F.col("date_from"), F.lit(True)) & F.coalesce(day <= F.col("date_to"), F.lit(True))


def reports_as_shown(history: DataFrame, report_requests: DataFrame) -> DataFrame:
    """The weekly report for every valid request, from the stored table as it stood when the report was asked for.

    A change or sync of the same instant counts. A request is joined with its
    user's days only, which the calendar bounds, and summed up by week there.
    """
    valid = check_report_requests(report_requests).kept
    at = F.col("requested_at")
    stood = F.coalesce(F.col("valid_from") <= at, F.lit(True)) & F.coalesce(F.col("valid_to") > at, F.lit(True))
    asked = valid.select("request_id", "user_id", "date_from", "date_to", "requested_at")
    days = history.select(*ENTRY_COLUMNS, "valid_from", "valid_to").join(asked, "user_id").where(stood & _in_range(F.col("entry_date")))
    hundredths = to_hundredths(F.col("weight"))
    sums = days.groupBy("request_id", "user_id", week_start(F.col("entry_date")).alias("week_start")).agg(F.sum(hundredths).alias("s"), F.count(hundredths).alias("n"))
    return report_from_sums(sums, valid)
