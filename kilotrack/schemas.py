"""Explicit schemas for every table the library reads or writes.

Readers always pass these, so no job infers a schema from data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Key of the stored table: one weight per user and day.
ENTRY_KEY = ["user_id", "entry_date"]

ENTRIES = StructType([
    StructField("user_id", StringType()),
    StructField("entry_date", DateType()),
    StructField("weight", DoubleType()),
])

FIT_PAYLOADS = StructType([
    StructField("payload_id", LongType()),
    StructField("user_id", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("dataset_id", StringType()),
    StructField("payload", StringType()),
])

MAP_PAYLOADS = StructType([
    StructField("payload_id", LongType()),
    StructField("user_id", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("payload", StringType()),
])

ENTRY_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("user_id", StringType()),
    StructField("action", StringType()),
    StructField("entry_date", StringType()),
    StructField("weight", DoubleType()),
    StructField("requested_at", TimestampType()),
])

SYNC_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("user_id", StringType()),
    StructField("source", StringType()),
    StructField("requested_at", TimestampType()),
])

REPORT_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("user_id", StringType()),
    StructField("goal", StringType()),
    StructField("date_from", DateType()),
    StructField("date_to", DateType()),
    StructField("weeks_limit", IntegerType()),
    StructField("requested_at", TimestampType()),
])

TABLES = {
    "weight_entries": ENTRIES,
    "fit_payloads": FIT_PAYLOADS,
    "map_payloads": MAP_PAYLOADS,
    "entry_requests": ENTRY_REQUESTS,
    "sync_requests": SYNC_REQUESTS,
    "report_requests": REPORT_REQUESTS,
}

WEEKLY = StructType([
    StructField("user_id", StringType()),
    StructField("week_start", DateType()),
    StructField("avg_weight", DoubleType()),
    StructField("weight_change", DoubleType()),
    StructField("weight_change_prc", DoubleType()),
    StructField("net_calories", LongType()),
    StructField("result", StringType()),
])

WEEKLY_COLUMNS = [f.name for f in WEEKLY.fields]
ENTRY_COLUMNS = [f.name for f in ENTRIES.fields]
