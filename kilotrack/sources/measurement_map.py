"""Date-to-weight map payloads from the second source.

Each payload is a JSON object ``{"YYYY-MM-DD": weight, ...}`` covering the
year before its fetch. It is parsed into a MAP of VARIANT values, so every
item is checked on its own: its name must be a real date and its value a
JSON number, kept with the exact digits it was written with.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilotrack.functions.dates import parse_iso_date
from kilotrack.functions.json import is_json_object

BAD_JSON = "bad_json"
BAD_DATE = "bad_date"
NO_WEIGHT = "no_weight"

# Variant type names that are JSON numbers.
_NUMERIC = r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"


class MapItems(NamedTuple):
    """Valid items (one per payload and date) and refused payloads or items with a reason."""

    items: DataFrame
    rejects: DataFrame


def map_items(payloads: DataFrame) -> DataFrame:
    """One row per item of each map payload, or one row for a payload that is not a JSON object.

    Columns: payload_id, user_id, fetched_at, item (member name), entry_date,
    weight (2 places half to even on the digits as written) and reason: null
    for a valid item, ``bad_json`` when the text is not a JSON object,
    ``bad_date`` for a name that is not a YYYY-MM-DD date, ``no_weight`` for
    a null or non-numeric value. Parsing and checking happen in one pass.
    """
    m = F.when(is_json_object(F.col("payload")), F.from_json(F.col("payload"), "map<string,variant>"))
    parsed = payloads.select("payload_id", "user_id", "fetched_at", m.alias("m"))
    exploded = parsed.select(
        "payload_id", "user_id", "fetched_at", F.col("m").isNull().alias("_bad"),
        F.explode_outer("m").alias("item", "value"),
    ).where(F.col("_bad") | F.col("item").isNotNull())
    numeric = F.coalesce(F.schema_of_variant(F.col("value")).rlike(_NUMERIC), F.lit(False))
    day = parse_iso_date(F.col("item"))
    w = F.when(numeric, F.try_variant_get(F.col("value"), "$", "decimal(38,18)"))
    return exploded.select(
        "payload_id", "user_id", "fetched_at", "item",
        day.alias("entry_date"),
        F.bround(w, 2).cast("double").alias("weight"),
        F.when(F.col("_bad"), F.lit(BAD_JSON)).when(day.isNull(), F.lit(BAD_DATE)).when(w.isNull(), F.lit(NO_WEIGHT))
        .alias("reason"),
    )


def split_items(items: DataFrame) -> MapItems:
    """Valid items and rejects (payload_id, user_id, item, reason) of ``map_items`` output."""
    return MapItems(
        items.where(F.col("reason").isNull()).select("payload_id", "user_id", "fetched_at", "entry_date", "weight"),
        items.where(F.col("reason").isNotNull()).select("payload_id", "user_id", "item", "reason"),
    )


def parse_map_payloads(payloads: DataFrame) -> MapItems:
    """Split map payloads into valid (user, date, weight) items and rejects with a reason."""
    return split_items(map_items(payloads))


def latest_item_per_day(items: DataFrame) -> DataFrame:
    """One row per (user_id, entry_date): the item of the latest fetch, ties to the greater payload_id.

    A max over a struct ordered (fetched_at, payload_id) is a partial
    aggregate: overlapping yearly payloads collapse map-side before the
    shuffle.
    """
    win = F.max(F.struct("fetched_at", "payload_id", "weight")).alias("_w")
    return items.groupBy("user_id", "entry_date").agg(win).select(
        "user_id", "entry_date", F.col("_w.weight").alias("weight"), F.col("_w.payload_id").alias("payload_id")
    )


def read_measurement_map(payloads: DataFrame) -> DataFrame:
    """One entry per user and date from map payloads, weights rounded to 2 places half to even."""
    return latest_item_per_day(parse_map_payloads(payloads).items)

