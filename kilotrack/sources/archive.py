"""Archive of raw payloads, kept beside a sync.

The archive is a Parquet folder split by ``source`` and ``batch_id``. A
rerun of the same batch replaces that batch's partitions only (dynamic
partition overwrite); other batches are never touched.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def write_archive(latest: DataFrame, path: str, batch_id: str) -> None:
    """Write one batch of raw payloads (user_id, source, payload_id, fetched_at, payload), text unchanged."""
    (
        latest.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("source", "batch_id").parquet(path)
    )


def try_write_archive(latest: DataFrame, path: str, batch_id: str) -> bool:
    """Archive without letting a failure stop the caller (a sync goes on either way)."""
    try:
        write_archive(latest, path, batch_id)
        return True
    except Exception as exc:  # an archive failure must never change a sync
        log.warning("raw payload archive %s batch %s failed: %s", path, batch_id, exc)
        return False


def read_archive(spark: SparkSession, path: str, batch_id: str | None = None) -> DataFrame:
    df = spark.read.schema(
        "user_id string, payload_id bigint, fetched_at timestamp, payload string, source string, batch_id string"
    ).parquet(path)
    if batch_id is not None:
        df = df.where(F.col("batch_id") == batch_id)
    return df.select("user_id", "source", "payload_id", "fetched_at", "payload")
