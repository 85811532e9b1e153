"""Structured Streaming forms of the sync, weekly average, manual-change and sync-report jobs.

Every stream writes through ``foreachBatch`` into Parquet folders split by
``batch_id``. Spark's checkpoint records which batches have committed; a
batch that is replayed after a failure rewrites only its own ``batch_id``
partition (dynamic partition overwrite), so a restart neither skips nor
double-counts anything. No watermark is used: the service accepts a late
page or request at any age.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilotrack.functions.numeric import from_hundredths
from kilotrack.operators import changes, sync
from kilotrack.operators.source_days import device_readings, source_days
from kilotrack.operators.weekly import weekly_hundredths
from kilotrack.schemas import ENTRY_COLUMNS, ENTRY_KEY
from kilotrack.sources import fit, snapshots


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over table ``name`` of ``tables_dir`` (a folder of Parquet files, or one file), with an explicit schema.

    New files landing in the table's folder are picked up in later batches, at
    most ``max_files`` at a time (Spark's own limit if None). Each batch looks
    up what it touches in the stored table, so large batches cost less in all.
    """
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    folder = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if snapshots.is_dir(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def write_batch(df: DataFrame, path: str, batch_id: int, split_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows to ``path/batch_id=<n>``, below a folder for each value of ``split_by``; a replay replaces these partitions only."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*split_by, "batch_id").parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows written by earlier batches (all when ``before`` is None); empty before the first one."""
    full = f"{schema}, batch_id bigint"
    if not snapshots.exists(spark, path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(path)
    return df if before is None else df.where(F.col("batch_id") < before)


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
        trigger_once: bool = True):
    """Start ``stream`` into ``handler``; with ``trigger_once`` process what is available and stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if trigger_once:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


# --------------------------------------------------------- weekly averages


def weekly_average_stream(spark: SparkSession, payloads: DataFrame, out: str, trigger_once: bool = True):
    """Keep the winning reading per user-day in streaming state; publish changed days per batch.

    The winner per (user_id, entry_date) is a streaming max over the
    ordering struct, so state holds one row per user-day and a late page at
    any age can still replace a day's winner. Each batch writes the days it
    changed; ``weekly_from_stream`` turns the newest version of every day
    into weekly averages.
    """
    dated = fit.date_points(fit.explode_points(fit.parse_payloads(payloads)), "UTC").where(F.col("end_nanos").isNotNull())
    winners = dated.groupBy("user_id", "entry_date").agg(
        F.max(F.struct("end_nanos", "fetched_at", "payload_id", "position", "weight")).alias("_w")
    ).select("user_id", "entry_date", F.col("_w.weight").alias("weight"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/days", batch_id)

    stream = winners.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", f"{out}/checkpoint")
    if trigger_once:
        q = stream.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return stream.start()


def weekly_from_stream(spark: SparkSession, out: str) -> DataFrame:
    """Weekly averages from the newest published version of every user-day."""
    days = read_batches(spark, f"{out}/days", "user_id string, entry_date date, weight double")
    newest = days.groupBy("user_id", "entry_date").agg(F.max_by("weight", "batch_id").alias("weight"))
    entries = newest.where(F.col("weight").isNotNull())
    return weekly_hundredths(entries).select(
        "user_id", "week_start", from_hundredths(F.col("avg_h")).alias("avg_weight"), "n_days"
    )


# ------------------------------------------------------------------- sync


def sync_stream(spark: SparkSession, payloads: DataFrame, stored: DataFrame, out: str, trigger_once: bool = True):
    """Add each micro-batch's new device days to the stored table, never overwriting a stored day.

    A day is new when it is neither in the base table nor added by an earlier
    batch; within a batch the day's last reading wins. Quarantined rows are
    written beside the added ones.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        days = source_days(device_readings(batch)).persist()
        entries = days.where(F.col("reason").isNull()).select(*ENTRY_COLUMNS)
        earlier = read_batches(spark, f"{out}/added", "user_id string, entry_date date, weight double", batch_id)
        # Only the stored rows of this batch's users can collide with its days.
        users = entries.select("user_id").distinct()
        known = stored.select(*ENTRY_KEY).unionByName(earlier.select(*ENTRY_KEY)).join(users, "user_id", "left_semi")
        write_batch(entries.join(known, ENTRY_KEY, "left_anti"), f"{out}/added", batch_id)
        write_batch(days.where(F.col("reason").isNotNull()), f"{out}/rejects", batch_id)
        days.unpersist()

    return run(payloads, handle, f"{out}/checkpoint", trigger_once)


def stored_after_sync_stream(spark: SparkSession, stored: DataFrame, out: str) -> DataFrame:
    added = read_batches(spark, f"{out}/added", "user_id string, entry_date date, weight double")
    return stored.select(*ENTRY_COLUMNS).unionByName(added.select(*ENTRY_COLUMNS))


# ---------------------------------------------------------- manual changes


_REQUEST_SCHEMA = "request_id bigint, user_id string, action string, entry_date string, weight double, requested_at timestamp, bucket int"
_REFUSED_SCHEMA = "request_id bigint, user_id string, action string, entry_date string, reason string"
#: The request log is split into this many folders by user; a batch reads those of its own users.
LOG_BUCKETS = 64


def entry_request_stream(spark: SparkSession, requests: DataFrame, stored: DataFrame, out: str,
                         trigger_once: bool = True):
    """Apply manual change requests as they arrive, ending in the same table as the batch job.

    Requests are logged, split by user. The keys that a batch touches are then
    recomputed from their base rows and every logged request for them, in
    (requested_at, request_id) order, so a request arriving late is still
    applied in its place; other keys are not touched. That can change what
    became of earlier requests, so each touched one gets a new verdict. A
    request delivered twice is applied once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(LOG_BUCKETS)).cast("int")).persist()
        write_batch(batch, f"{out}/log", batch_id, ["bucket"])
        buckets = [r.bucket for r in batch.select("bucket").distinct().collect()]
        log = read_batches(spark, f"{out}/log", _REQUEST_SCHEMA).where(F.col("bucket").isin(buckets)).drop("batch_id", "bucket")
        conformed = changes.conform_requests(batch.drop("bucket"))
        touched = conformed.kept.select(*ENTRY_KEY).distinct().persist()
        history = changes.conform_requests(log).kept.join(touched, ENTRY_KEY, "left_semi")
        valid = changes.validate_requests(history).kept
        applied = changes.apply_valid_requests(stored.join(touched, ENTRY_KEY, "left_semi"), valid)
        state = touched.join(applied.table, ENTRY_KEY, "left").select(
            *ENTRY_KEY, "weight", F.col("weight").isNotNull().alias("present")
        )
        write_batch(state, f"{out}/state", batch_id)
        verdicts = valid.select("request_id").join(applied.rejects, "request_id", "left")
        early = conformed.rejects.unionByName(changes.validate_requests(conformed.kept).rejects)
        write_batch(verdicts.unionByName(early), f"{out}/verdicts", batch_id)
        touched.unpersist()
        batch.unpersist()

    return run(requests, handle, f"{out}/checkpoint", trigger_once)


def refused_by_request_stream(spark: SparkSession, out: str) -> DataFrame:
    """The requests that are refused by all that has arrived so far, each once, with the reason."""
    verdicts = read_batches(spark, f"{out}/verdicts", _REFUSED_SCHEMA)
    newest = verdicts.groupBy("request_id").agg(F.max_by(F.struct("user_id", "action", "entry_date", "reason"), "batch_id").alias("_v"))
    return newest.where("_v.reason is not null").select("request_id", "_v.*")


def stored_after_request_stream(spark: SparkSession, stored: DataFrame, out: str) -> DataFrame:
    """Base rows of untouched keys plus the newest state of every touched key that is present."""
    state = read_batches(spark, f"{out}/state", "user_id string, entry_date date, weight double, present boolean")
    newest = state.groupBy(*ENTRY_KEY).agg(F.max_by(F.struct("present", "weight"), "batch_id").alias("_s"))
    present = newest.where(F.col("_s.present")).select(*ENTRY_KEY, F.col("_s.weight").alias("weight"))
    untouched = stored.join(newest.select(*ENTRY_KEY), ENTRY_KEY, "left_anti").select(*ENTRY_COLUMNS)
    return untouched.unionByName(present)


# ------------------------------------------------------------- sync report


def sync_report_stream(spark: SparkSession, sync_requests: DataFrame, stored: DataFrame, fit_payloads: DataFrame,
                       map_payloads: DataFrame, out: str, trigger_once: bool = True):
    """Report sync outcomes for each micro-batch of sync requests against the stored table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        result = sync.sync_entries(stored, fit_payloads, map_payloads, batch)
        write_batch(result.report, f"{out}/report", batch_id)
        write_batch(result.refusals, f"{out}/refused", batch_id)

    return run(sync_requests, handle, f"{out}/checkpoint", trigger_once)


def reports_from_stream(spark: SparkSession, out: str) -> DataFrame:
    """The newest report row per (user_id, source)."""
    rep = read_batches(spark, f"{out}/report", "user_id string, source string, status string, new_entries_count bigint")
    newest = rep.groupBy("user_id", "source").agg(
        F.max_by(F.struct("status", "new_entries_count"), "batch_id").alias("_r")
    )
    return newest.select("user_id", "source", F.col("_r.status").alias("status"),
                         F.col("_r.new_entries_count").alias("new_entries_count"))

