"""Raw device point payloads: unnest points and give each its day and weight.

A payload is one fetched page of a device's weight dataset, a JSON object
with a ``point`` array. It is parsed with ``from_json`` and a fixed schema;
``fpVal`` is read as an exact decimal, so weights are rounded half to even
on the digits as written. Only a payload that does not fit the schema is
parsed again as VARIANT, field by field, so an odd field spoils only itself.

Parsing runs map-side, before any shuffle, so a hot account that polls the
same day hundreds of times costs parse time only where its pages already lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilotrack.functions.dates import nanos_to_date, parse_integer
from kilotrack.functions.json import is_json_object

# Reasons a device payload or point is quarantined.
BAD_JSON = "bad_json"
NO_POINTS = "no_points"
BAD_TIME = "bad_time"
NO_WEIGHT = "no_weight"


# One point as the device API writes it. Times stay text (checked later);
# fpVal is read as an exact decimal, keeping the digits as written.
POINT_TYPE = (
    "struct<startTimeNanos:string, endTimeNanos:string, modifiedTimeMillis:string, "
    "originDataSourceId:string, value:array<struct<fpVal:decimal(38,18)>>>"
)
PAYLOAD_SCHEMA = f"point array<{POINT_TYPE}>, _corrupt string"


def _points_from_variant(v):
    """The same point array, read field by field from a VARIANT (used only for odd payloads)."""
    def point(p):
        value = F.try_variant_get(p, "$.value", "array<variant>")
        return F.struct(
            F.try_variant_get(p, "$.startTimeNanos", "string").alias("startTimeNanos"),
            F.try_variant_get(p, "$.endTimeNanos", "string").alias("endTimeNanos"),
            F.try_variant_get(p, "$.modifiedTimeMillis", "string").alias("modifiedTimeMillis"),
            F.try_variant_get(p, "$.originDataSourceId", "string").alias("originDataSourceId"),
            F.transform(value, lambda x: F.struct(F.try_variant_get(x, "$.fpVal", "decimal(38,18)").alias("fpVal"))).alias("value"),
        )

    return F.transform(F.try_variant_get(v, "$.point", "array<variant>"), point)


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows + ``points`` and ``status`` (null, ``bad_json`` or ``no_points``).

    A text that is not one JSON object from end to end is ``bad_json``. The
    fast path is ``from_json`` with a fixed schema. An object that it cannot
    fit to that schema (``_corrupt`` set) is parsed again as VARIANT, and its
    points are read field by field so one odd field spoils only itself. An
    absent, non-array or empty ``point`` gives ``no_points``.
    """
    j = F.from_json(F.col("payload"), PAYLOAD_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})
    parsed = payloads.select("payload_id", "user_id", "fetched_at", "payload", j.alias("_j"))
    clean = F.col("_j._corrupt").isNull()
    v = F.try_parse_json(F.col("payload"))
    is_object = is_json_object(F.col("payload"))
    points = F.when(clean & is_object, F.col("_j.point")).when(is_object, _points_from_variant(v))
    return (
        parsed.select("payload_id", "user_id", "fetched_at", points.alias("points"), is_object.alias("_obj"))
        .withColumn(
            "status",
            F.when(~F.col("_obj"), F.lit(BAD_JSON))
            .when(F.coalesce(F.size("points"), F.lit(0)) <= 0, F.lit(NO_POINTS)),
        )
        .drop("_obj")
    )


def explode_points(parsed: DataFrame) -> DataFrame:
    """One row per point of the parsed payloads, with the raw fields and the last ``fpVal`` as written."""
    p = F.col("point")
    # The outer explode plus a filter on its output keeps Spark from inferring
    # a "points not empty" filter from the generator and pushing it (and with
    # it a second from_json) into the scan, ahead of any join that prunes
    # payloads. No filter on the derived status either, for the same reason.
    return (
        parsed.select("payload_id", "user_id", "fetched_at", F.posexplode_outer("points").alias("position", "point"))
        .where(F.col("position").isNotNull())
        .select(
            "payload_id",
            "user_id",
            "fetched_at",
            F.col("position").cast("int").alias("position"),
            p["startTimeNanos"].alias("start_nanos"),
            p["endTimeNanos"].alias("end_nanos"),
            p["modifiedTimeMillis"].alias("modified_millis"),
            p["originDataSourceId"].alias("origin"),
            F.transform(p["value"], lambda x: x["fpVal"].cast("double")).alias("fp_vals"),
            F.try_element_at(p["value"], F.lit(-1))["fpVal"].alias("last_fp"),
        )
    )


POINT_COLUMNS = [
    "payload_id", "user_id", "fetched_at", "position", "start_nanos", "end_nanos", "modified_millis", "origin", "fp_vals",
]


def read_fit_points(payloads: DataFrame) -> DataFrame:
    """One row per element of each payload's ``point`` array, raw fields kept as text.

    Invalid JSON, a missing ``point`` or an empty array gives no rows;
    repeated payloads each give their own rows.
    """
    return explode_points(parse_payloads(payloads)).select(*POINT_COLUMNS)


def date_points(points: DataFrame, tz: str = "UTC") -> DataFrame:
    """Points with ``end_nanos`` as BIGINT (null when not an integer), ``entry_date`` and ``weight``."""
    end = parse_integer(F.col("end_nanos"))
    return points.select(
        "payload_id",
        "position",
        "user_id",
        "fetched_at",
        end.alias("end_nanos"),
        nanos_to_date(end, tz).alias("entry_date"),
        F.bround(F.col("last_fp"), 2).cast("double").alias("weight"),
    )


def normalize_points(payloads: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each dated point with its day in ``tz`` and the last value's weight, 2 places half to even.

    Points whose endTimeNanos is not a base-10 integer give no row. Weight is
    null when ``value`` is empty or absent or its last ``fpVal`` is null.
    """
    return date_points(explode_points(parse_payloads(payloads)), tz).where(F.col("end_nanos").isNotNull())
