"""Sync: load new days from the device and map sources, insert-only, with a report per user and source.

A sync never overwrites a stored day: new rows are the source's daily
entries whose key is absent from the stored table (an anti join on the key),
so running it again on the updated table adds nothing.

Payloads are parsed where they are read and combined to one narrow row per
source, user and day; only then are they joined with the requesting users and
the stored table. So no payload text is ever shuffled, however many users ask.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilotrack.operators.ingest import GFIT, MFP, SOURCES
from kilotrack.operators.source_days import readings, source_days
from kilotrack.schemas import ENTRY_KEY
from kilotrack.sources.fit import NO_POINTS

NO_DATA = "no_data_received"
NO_NEW = "no_new_data"
SUCCESS = "sync_success"
UNKNOWN_SOURCE = "unknown_source"


class SyncResult(NamedTuple):
    """Rows added, the reports per user and source, and what was refused.

    ``report`` counts what each source had to offer; ``added_report`` counts
    the rows added, so a new day that both sources have counts for the device only.
    """

    new: DataFrame
    report: DataFrame
    added_report: DataFrame
    refusals: DataFrame


def valid_sync_requests(sync_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (user_id, source) with a source written exactly ``gfit`` or ``mfp``, and the refused requests."""
    ok = F.coalesce(F.col("source").isin(*SOURCES), F.lit(False))
    valid = sync_requests.where(ok).select("user_id", "source").distinct()
    refused = sync_requests.where(~ok).select("request_id", "user_id", "source", F.lit(UNKNOWN_SOURCE).alias("reason"))
    return valid, refused


def stored_keys_of(stored: DataFrame, users: DataFrame) -> DataFrame:
    """Stored keys of the given users only.

    A join against the stored table can broadcast only a small side, and the
    stored table is the big one; narrowing it first to the syncing users (a
    semi join whose user list adaptive execution broadcasts when small)
    keeps the rest of the stored table out of the shuffle.
    """
    return stored.select(*ENTRY_KEY).join(users.select("user_id").distinct(), "user_id", "left_semi")


def offered_days(stored: DataFrame, days: DataFrame, valid: DataFrame) -> DataFrame:
    """Every day that the requested sources offer: user_id, entry_date, each source's weight, and ``is_new`` if it isn't stored."""
    asked = days.where(F.col("reason").isNull()).join(valid, ["user_id", "source"], "left_semi")
    weight_of = lambda source: F.max(F.when(F.col("source") == source, F.col("weight"))).alias(source)
    keys = stored_keys_of(stored, valid).withColumn("_stored", F.lit(True))
    return asked.groupBy(*ENTRY_KEY).agg(weight_of(GFIT), weight_of(MFP)).join(keys, ENTRY_KEY, "left").select(
        *ENTRY_KEY, GFIT, MFP, F.col("_stored").isNull().alias("is_new")
    )


def new_days(offered: DataFrame) -> DataFrame:
    """The days to add; the device's weight wins where both sources have one."""
    return offered.where(F.col("is_new")).select(*ENTRY_KEY, F.coalesce(GFIT, MFP).alias("weight"))


def report_of(valid: DataFrame, offered: DataFrame, added_only: bool = False) -> DataFrame:
    """Status per requested (user, source), from one count per user of what was received and what was new.

    With ``added_only``, a new day that the device has too is not counted as new for the map source.
    """
    new = F.col("is_new")
    mfp_new = new & F.col(GFIT).isNull() if added_only else new
    count = lambda source, which: F.count(F.when(F.col(source).isNotNull() & which, 1))
    per_user = offered.groupBy("user_id").agg(*[
        F.struct(count(source, F.lit(True)).alias("received"), count(source, which).alias("new")).alias(source)
        for source, which in ((GFIT, new), (MFP, mfp_new))
    ])
    own = F.when(F.col("source") == GFIT, F.col(GFIT)).otherwise(F.col(MFP))
    n = F.coalesce(own["new"], F.lit(0))
    status = F.when(F.coalesce(own["received"], F.lit(0)) == 0, F.lit(NO_DATA)).when(n == 0, F.lit(NO_NEW)).otherwise(F.lit(SUCCESS))
    return valid.join(per_user, "user_id", "left").select(
        "user_id", "source", status.alias("status"), F.when(status == SUCCESS, n.cast("long")).alias("new_entries_count")
    )


def refusals(days: DataFrame, valid: DataFrame, refused_requests: DataFrame) -> DataFrame:
    """All that a sync refuses, a row each: requests of an unknown source, and payloads, points, items and days of the requested sources.

    Pages without points are no refusals. Columns: user_id, source, reason,
    request_id (of refused requests only), payload_id, position (of points) and
    item (the name of a map item).
    """
    refused = days.where(F.col("reason").isNotNull() & (F.col("reason") != NO_POINTS)).join(valid, ["user_id", "source"], "left_semi")
    rows = refused.select("user_id", "source", "reason", F.lit(None).cast("bigint").alias("request_id"), "payload_id", "position", "item")
    return rows.unionByName(refused_requests, allowMissingColumns=True)


def sync_entries(stored: DataFrame, fit_payloads: DataFrame, map_payloads: DataFrame, sync_requests: DataFrame,
                 tz: str = "UTC") -> SyncResult:
    """New daily weights from the requested syncs, never overwriting a stored day.

    A new day offered by both sources takes the device (``gfit``) value.
    Output keys are unique and none is stored; running again against
    ``stored`` plus the output returns nothing.
    """
    valid, refused = valid_sync_requests(sync_requests)
    days = source_days(readings(fit_payloads, map_payloads, tz))
    offered = offered_days(stored, days, valid)
    return SyncResult(new_days(offered), report_of(valid, offered), report_of(valid, offered, added_only=True),
                      refusals(days, valid, refused))


def sync_conflicts(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Days present in both whose source weight differs from the stored weight (2 places); the stored one is kept."""
    s = stored.select(*ENTRY_KEY, F.col("weight").alias("stored_weight"))
    return source.join(s, ENTRY_KEY).where(F.bround(F.col("stored_weight"), 2) != F.col("weight")).select(
        *ENTRY_KEY, "stored_weight", F.col("weight").alias("source_weight")
    )
