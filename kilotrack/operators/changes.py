"""Keyed changes to the stored table: manual inserts, updates and deletes, lookups and bulk loads.

Every change returns a new table (``stored`` is never modified in place)
together with the refused requests and their reason. All joins are on the
key ``(user_id, entry_date)``; the per-key windows and aggregates reuse the
join's partitioning, so each job shuffles the stored table at most once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilotrack.functions.numeric import round2
from kilotrack.schemas import ENTRY_COLUMNS, ENTRY_KEY

INSERT, UPDATE, DELETE = "insert", "update", "delete"
ACTIONS = (INSERT, UPDATE, DELETE)

# Reasons a manual request is refused, in the order they are checked.
BAD_ACTION = "bad_action"
BAD_DATE = "bad_date"
MISSING_WEIGHT = "missing_weight"
FUTURE_DATE = "future_date"
BAD_WEIGHT = "bad_weight"
NOT_POSITIVE = "not_positive"
DUPLICATE = "duplicate"
NOT_FOUND = "not_found"

# A submitted date: YYYY-MM-DD, optionally followed by exactly T00:00:00.
_REQUEST_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?\z"

REQUEST_COLUMNS = ["request_id", "user_id", "action", "entry_date", "weight", "requested_at"]


class Changed(NamedTuple):
    """A new stored table and the requests refused while making it."""

    table: DataFrame
    rejects: DataFrame


class Checked(NamedTuple):
    """Requests that passed a check and those refused (with a reason)."""

    kept: DataFrame
    rejects: DataFrame


def _order() -> list[Column]:
    return [F.col("requested_at"), F.col("request_id")]


def _reject_rows(df: DataFrame, reason: Column | str) -> DataFrame:
    r = F.lit(reason) if isinstance(reason, str) else reason
    return df.select(
        "request_id", "user_id", F.col("raw_action").alias("action"), F.col("raw_entry_date").alias("entry_date"),
        r.alias("reason"),
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts).cast("decimal(20,0)") / 86_400_000_000).cast("int"))


def conform_requests(requests: DataFrame) -> Checked:
    """Typed requests carrying their raw action and date text (internal form of conform_entries)."""
    # Rows with the same request_id are identical copies (a retried delivery),
    # so a plain distinct removes them; it plans as a hash aggregate on the
    # row, where a dropDuplicates on request_id would sort-aggregate strings.
    once = requests.distinct()
    action = F.lower(F.trim(F.col("action")))
    text = F.col("entry_date")
    day = F.when(text.rlike(_REQUEST_DATE), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
    typed = once.select(
        "request_id", "user_id",
        action.alias("action"),
        day.alias("entry_date"),
        F.when(action != DELETE, F.col("weight")).alias("weight"),
        "requested_at",
        F.col("action").alias("raw_action"),
        F.col("entry_date").alias("raw_entry_date"),
    )
    reason = (
        F.when(~F.coalesce(F.col("action").isin(*ACTIONS), F.lit(False)), F.lit(BAD_ACTION))
        .when(F.col("entry_date").isNull(), F.lit(BAD_DATE))
        .when(F.col("action").isin(INSERT, UPDATE) & F.col("weight").isNull(), F.lit(MISSING_WEIGHT))
    )
    checked = typed.withColumn("_reason", reason)
    return Checked(
        checked.where(F.col("_reason").isNull()).drop("_reason"),
        _reject_rows(checked.where(F.col("_reason").isNotNull()), F.col("_reason")),
    )


def conform_entries(requests: DataFrame) -> Checked:
    """Coerce submitted change requests to typed rows, refusing missing or unparseable fields.

    Rows with the same request_id are one request. The action is trimmed and
    lower-cased (``bad_action`` unless insert, update or delete); the date must
    be YYYY-MM-DD, optionally with T00:00:00 (``bad_date``); inserts and
    updates need a weight (``missing_weight``). Weights pass as given.
    """
    c = conform_requests(requests)
    return Checked(c.kept.select(*REQUEST_COLUMNS), c.rejects)


def validate_requests(conformed: DataFrame) -> Checked:
    """Manual-entry rules on conformed requests (internal form, raw text kept)."""
    w = F.col("weight")
    sets = F.col("action") != DELETE
    reason = (
        F.when(sets & (F.col("entry_date") > utc_date(F.col("requested_at"))), F.lit(FUTURE_DATE))
        .when(sets & (F.isnan(w) | w.isin(float("inf"), float("-inf"))), F.lit(BAD_WEIGHT))
        .when(sets & (round2(w) <= 0), F.lit(NOT_POSITIVE))
    )
    checked = conformed.withColumn("_reason", reason)
    kept = checked.where(F.col("_reason").isNull()).drop("_reason").withColumn(
        "weight", F.when(sets, round2(w))
    )
    return Checked(kept, _reject_rows(checked.where(F.col("_reason").isNotNull()), F.col("_reason")))


def validate_entries(requests: DataFrame) -> Checked:
    """Conform, then refuse future dates (``future_date``), NaN or infinite weights
    (``bad_weight``) and weights that round to 0 or less (``not_positive``).

    The date check uses the UTC date of requested_at, which itself is allowed.
    Passing inserts and updates carry the weight rounded half to even to 2
    places; deletes pass unchanged.
    """
    c = conform_requests(requests)
    v = validate_requests(c.kept)
    return Checked(v.kept.select(*REQUEST_COLUMNS), c.rejects.unionByName(v.rejects))


def _valid(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    c = conform_requests(requests)
    v = validate_requests(c.kept)
    return v.kept, c.rejects.unionByName(v.rejects)


def _stored_keys(stored: DataFrame) -> DataFrame:
    return stored.select(*ENTRY_KEY, F.lit(True).alias("_stored"))


def stored_rows_for(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """The stored rows whose key some request names.

    Joins that look up stored rows for requests would otherwise have the
    whole stored table on the side that cannot be broadcast; the semi join
    against the (small, broadcastable) request keys keeps the rest of the
    stored table out of the shuffle.
    """
    return stored.join(requests.select(*ENTRY_KEY).distinct(), ENTRY_KEY, "left_semi")


def insert_entries(stored: DataFrame, requests: DataFrame) -> Changed:
    """Insert validated manual entries; a stored key is refused as ``duplicate`` and keeps its value.

    Per key the earliest request (requested_at, then request_id) is the
    candidate and later ones are duplicates. Only insert requests are read.
    The candidate is a per-key aggregate (combined map-side), so a key with
    very many requests never lands whole in one task.
    """
    valid, _ = _valid(requests)
    ins = valid.where(F.col("action") == INSERT)
    first = ins.groupBy(*ENTRY_KEY).agg(F.min_by("request_id", F.struct(*_order())).alias("_first"))
    ranked = ins.join(first, ENTRY_KEY).join(_stored_keys(stored_rows_for(stored, ins)), ENTRY_KEY, "left")
    is_first = F.col("request_id") == F.col("_first")
    refused = ranked.where(~is_first | F.col("_stored").isNotNull())
    accepted = ranked.where(is_first & F.col("_stored").isNull()).select(*ENTRY_COLUMNS)
    return Changed(stored.select(*ENTRY_COLUMNS).unionByName(accepted), _reject_rows(refused, DUPLICATE))


def update_entries(stored: DataFrame, requests: DataFrame) -> Changed:
    """Replace the weight at stored keys with the latest validated update; never inserts.

    Requests for a key that is not stored are all refused as ``not_found``.
    """
    valid, _ = _valid(requests)
    upd = valid.where(F.col("action") == UPDATE)
    latest = upd.groupBy(*ENTRY_KEY).agg(F.max_by("weight", F.struct(*_order())).alias("_new"))
    table = stored.join(latest, ENTRY_KEY, "left").select(
        *ENTRY_KEY, F.coalesce(F.col("_new"), F.col("weight")).alias("weight")
    )
    refused = upd.join(stored_rows_for(stored, upd).select(*ENTRY_KEY), ENTRY_KEY, "left_anti")
    return Changed(table, _reject_rows(refused, NOT_FOUND))


def delete_entries(stored: DataFrame, requests: DataFrame) -> Changed:
    """Remove stored rows by key; a request for a key that is not stored is refused as ``not_found``."""
    conformed = conform_requests(requests).kept
    dels = conformed.where(F.col("action") == DELETE)
    table = stored.join(dels.select(*ENTRY_KEY), ENTRY_KEY, "left_anti").select(*ENTRY_COLUMNS)
    refused = dels.join(stored_rows_for(stored, dels).select(*ENTRY_KEY), ENTRY_KEY, "left_anti")
    return Changed(table, _reject_rows(refused, NOT_FOUND))


def _presence_changes_before(ops: DataFrame) -> DataFrame:
    """Add ``_last_change``: the last insert or delete of the same key before each request.

    One running window per key, whatever the number of its requests: Spark
    sorts and scans a key's rows from disk if they don't fit in memory.
    """
    before = Window.partitionBy(*ENTRY_KEY).orderBy(*_order()).rowsBetween(Window.unboundedPreceding, -1)
    change = F.when(F.col("action") != UPDATE, F.col("action"))
    return ops.withColumn("_last_change", F.last(change, ignorenulls=True).over(before))


def apply_valid_requests(stored: DataFrame, valid: DataFrame) -> Changed:
    """Apply validated requests one at a time per key, in (requested_at, request_id) order.

    Presence of a key only changes on an insert (present afterwards, whether
    it succeeded or was a duplicate) or a delete (absent afterwards), so the
    presence before each request is decided by the last insert or delete
    before it, or by the stored table when there is none. That is a prefix
    scan per key (see ``_presence_changes_before``), and the final row per
    key is a per-key aggregate; no request is replayed in a loop.
    """
    state = stored_rows_for(stored, valid).select(
        *ENTRY_KEY, F.lit(True).alias("_stored"), F.col("weight").alias("_stored_weight")
    )
    ops = _presence_changes_before(valid.join(state, ENTRY_KEY, "left"))
    present = F.when(F.col("_last_change").isNull(), F.coalesce(F.col("_stored"), F.lit(False))).otherwise(
        F.col("_last_change") == INSERT
    )
    ops = ops.withColumn("_present", present)
    ok = F.when(F.col("action") == INSERT, ~F.col("_present")).otherwise(F.col("_present"))
    ops = ops.withColumn("_ok", ok)
    refused = ops.where(~F.col("_ok")).withColumn(
        "_reason", F.when(F.col("action") == INSERT, F.lit(DUPLICATE)).otherwise(F.lit(NOT_FOUND))
    )
    order = F.struct(*_order())
    final = ops.groupBy(*ENTRY_KEY).agg(
        F.max_by(F.col("action"), F.when(F.col("action") != UPDATE, order)).alias("_last"),
        F.max_by(F.col("weight"), F.when(F.col("_ok") & (F.col("action") != DELETE), order)).alias("_set"),
        F.max("_stored").alias("_stored"),
        F.max("_stored_weight").alias("_stored_weight"),
    )
    present_after = F.coalesce(F.col("_last") == INSERT, F.col("_stored"), F.lit(False))
    touched = final.where(present_after).select(
        *ENTRY_KEY, F.coalesce(F.col("_set"), F.col("_stored_weight")).alias("weight")
    )
    untouched = stored.join(valid.select(*ENTRY_KEY), ENTRY_KEY, "left_anti").select(*ENTRY_COLUMNS)
    return Changed(untouched.unionByName(touched), _reject_rows(refused, F.col("_reason")))


def apply_entry_requests(stored: DataFrame, requests: DataFrame) -> Changed:
    """Apply a batch of manual inserts, updates and deletes, quarantining refused requests.

    Rejects hold every refused request once, with the first reason met:
    conform reasons, then validation reasons, then ``duplicate`` or
    ``not_found`` found while applying in order.
    """
    valid, early = _valid(requests)
    applied = apply_valid_requests(stored, valid)
    return Changed(applied.table, early.unionByName(applied.rejects))


def lookup_entries(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored rows whose key is among ``keys``; absent keys give nothing, each row once."""
    return stored.join(keys.select(*ENTRY_KEY), ENTRY_KEY, "left_semi")


def new_entries(source: DataFrame, stored: DataFrame, users: DataFrame) -> DataFrame:
    """Source rows of the users being synced whose key is not stored yet, whatever their weight.

    The stored table is narrowed to those users before the anti join, so only
    their stored rows take part in the shuffle.
    """
    synced = users.select("user_id").distinct()
    keys = stored.select(*ENTRY_KEY).join(synced, "user_id", "left_semi")
    return (
        source.join(synced, "user_id", "left_semi")
        .join(keys, ENTRY_KEY, "left_anti")
        .select(*ENTRY_COLUMNS)
    )


def append_entries(stored: DataFrame, rows: DataFrame, on_conflict: str = "skip") -> DataFrame:
    """Bulk insert. ``skip`` leaves stored keys as they are; ``error`` fails before anything is written.

    With ``error`` the conflict check runs here, as one semi join, so the
    caller's write never starts when any key is already stored.
    """
    if on_conflict not in ("skip", "error"):
        raise ValueError(f"on_conflict must be 'skip' or 'error', got {on_conflict!r}")
    keys = stored.select(*ENTRY_KEY)
    if on_conflict == "error":
        if not rows.join(keys, ENTRY_KEY, "left_semi").isEmpty():
            raise ValueError("append_entries: some keys are already stored; nothing was written")
        fresh = rows
    else:
        fresh = rows.join(keys, ENTRY_KEY, "left_anti")
    return stored.select(*ENTRY_COLUMNS).unionByName(fresh.select(*ENTRY_COLUMNS))
