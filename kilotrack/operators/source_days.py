"""What each source says of each day, as narrow rows without payload text.

Every payload is parsed once, in the task that reads it. One aggregate then
keeps a row for each (source, user, day), and one for each refused payload,
point or item. Jobs that need both write these rows out once and derive
everything else from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilotrack.functions.dates import nanos_to_date, parse_integer
from kilotrack.operators.ingest import GFIT, MFP
from kilotrack.sources import fit, measurement_map

#: What decides between readings of one day, the most important first.
READING = "struct<end_nanos:bigint, fetched_at:timestamp, payload_id:bigint, position:int, weight:double, item:string>"


def readings(fit_payloads: DataFrame, map_payloads: DataFrame, tz: str = "UTC") -> DataFrame:
    """The readings of both sources, see ``device_readings`` and ``map_readings``."""
    return device_readings(fit_payloads, tz).unionByName(map_readings(map_payloads))


def device_readings(payloads: DataFrame, tz: str = "UTC") -> DataFrame:
    """One row per point of each device payload, and per payload that has none.

    Columns: source, user_id, entry_date, reason and ``reading``. The reason is
    null for a reading that counts, else ``bad_json``, ``no_points`` or
    ``bad_time``. A point without weight has no reason yet, since it can still
    win its day.
    """
    parsed = fit.parse_payloads(payloads)
    points = parsed.select(
        "user_id", "fetched_at", "payload_id", "status",
        F.posexplode_outer(F.when(F.col("status").isNull(), F.col("points"))).alias("position", "point"),
    )
    end = parse_integer(F.col("point.endTimeNanos"))
    weight = F.bround(F.try_element_at(F.col("point.value"), F.lit(-1))["fpVal"], 2).cast("double")
    return points.select(
        F.lit(GFIT).alias("source"), "user_id", nanos_to_date(end, tz).alias("entry_date"),
        F.coalesce(F.col("status"), F.when(end.isNull(), F.lit(fit.BAD_TIME))).alias("reason"),
        F.struct(end.alias("end_nanos"), "fetched_at", "payload_id", F.col("position").cast("int"), weight.alias("weight"),
                 F.lit(None).cast("string").alias("item")).cast(READING).alias("reading"),
    )


def map_readings(payloads: DataFrame) -> DataFrame:
    """One row per item of each map payload, and per refused payload; the reason is ``bad_json``, ``bad_date``, ``no_weight`` or null."""
    return measurement_map.map_items(payloads).select(
        F.lit(MFP).alias("source"), "user_id", "entry_date", "reason",
        F.struct(F.lit(None).cast("bigint").alias("end_nanos"), "fetched_at", "payload_id",
                 F.lit(None).cast("int").alias("position"), "weight", "item").cast(READING).alias("reading"),
    )


def source_days(rows: DataFrame) -> DataFrame:
    """The winning reading of every (source, user, day), and every refusal, from ``readings``.

    Columns: source, user_id, entry_date, weight, payload_id, position, item and
    reason. Rows without a reason are the sources' daily entries.
    """
    refused = F.when(F.col("reason").isNotNull(), F.struct("reading.payload_id", "reading.position", "reading.item"))
    best = rows.groupBy("source", "user_id", "entry_date", "reason", refused.alias("refused")).agg(
        F.max("reading").alias("best"), F.count(F.lit(1)).alias("n")
    )
    # A payload can name the same refused item more than once.
    copies = F.when(F.col("reason").isNotNull() & (F.col("n") > 1), F.sequence(F.lit(1), F.col("n"))).otherwise(F.array(F.lit(1)))
    return best.withColumn("copy", F.explode(copies)).select(
        "source", "user_id", "entry_date", "best.weight", "best.payload_id", "best.position", "best.item",
        F.coalesce(F.col("reason"), F.when(F.col("best.weight").isNull(), F.lit(fit.NO_WEIGHT))).alias("reason"),
    )
