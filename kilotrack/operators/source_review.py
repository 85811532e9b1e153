"""Reviews of the sources themselves: readings in the wrong unit, and days that only one source holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilotrack.operators.ingest import GFIT, MFP
from kilotrack.schemas import ENTRY_KEY

KG_PER_POUND = "0.45359237"


def pound_readings(entries: DataFrame, days: int = 14) -> DataFrame:
    """Days that were logged in pounds, with their weight in kilograms.

    ``typical_weight`` is the median of the user's other days at most ``days``
    before or after. A day counts as pounds when its weight is above that, and
    would be strictly nearer to it once converted. Days without another one in
    reach are left out. The window holds one row per day, so it is small.
    """
    around = Window.partitionBy("user_id").orderBy(F.unix_date("entry_date")).rangeBetween(-days, days)
    near = F.collect_list(F.struct("entry_date", "weight")).over(around)
    others = F.array_sort(F.transform(F.filter("near", lambda x: x["entry_date"] != F.col("entry_date")), lambda x: x["weight"]))
    middle = F.floor((F.size("others") - 1) / 2).cast("int")
    typical = (F.get("others", middle) + F.get("others", F.size("others") - 1 - middle)) / 2
    rows = entries.withColumn("near", near).withColumn("others", others).where(F.size("others") > 0).withColumn("typical_weight", typical)
    in_kg = F.col("weight").cast("decimal(12, 2)") * F.lit(KG_PER_POUND).cast("decimal(9, 8)")
    nearer = F.abs(in_kg.cast("double") - F.col("typical_weight")) < F.abs(F.col("weight") - F.col("typical_weight"))
    return rows.where((F.col("weight") > F.col("typical_weight")) & nearer).select(
        *ENTRY_KEY, "weight", "typical_weight", F.bround(in_kg, 2).cast("double").alias("weight_kg")
    )


def source_shutdown_plan(days: DataFrame, stored: DataFrame) -> DataFrame:
    """Per user, what would be lost if the device source were shut down, and how far the map source replaces it.

    ``days`` are those of ``source_days``. A day is at risk if only the device
    has it. Users of any of the three tables get a row; counts are never null.
    """
    offered = days.where(F.col("reason").isNull()).select("source", *ENTRY_KEY, "weight")
    known = stored.select(F.lit("stored").alias("source"), *ENTRY_KEY, "weight")
    weight_of = lambda source: F.max(F.when(F.col("source") == source, F.col("weight"))).alias(source)
    per_day = offered.unionByName(known).groupBy(*ENTRY_KEY).agg(weight_of(GFIT), weight_of(MFP), weight_of("stored"))
    device, maps = F.col(GFIT).isNotNull(), F.col(MFP).isNotNull()
    at_risk = F.when(device & ~maps & F.col("stored").isNull(), F.col("entry_date"))
    return per_day.groupBy("user_id").agg(
        F.count(GFIT).alias("device_days"), F.count(MFP).alias("map_days"),
        F.count(F.when(device & maps, 1)).alias("shared_days"), F.count(F.when(F.col(GFIT) != F.col(MFP), 1)).alias("differing_days"),
        F.count(at_risk).alias("at_risk_days"), F.min(at_risk).alias("first_at_risk"), F.max(at_risk).alias("last_at_risk"),
    )
