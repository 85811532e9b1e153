"""Session settings and the shared work folder for job outputs."""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution (runtime
# coalescing of shuffle partitions, skew-join splitting, and broadcast joins
# chosen only after the actual size of a side is known).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "kilotrack", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write snapshots, quarantines and streaming progress beneath it, so
    every executor sees them and a lost executor loses nothing. A local
    session that names no such folder uses one beneath its warehouse
    directory; on a cluster that could be a folder of one machine, so there
    the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_kilotrack_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root for one job's outputs."""
    return "/".join([checkpoint_root(spark), "kilotrack", *parts])


def new_run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-used folder for one run of a job (sortable by time)."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return work_dir(spark, *parts, f"run={stamp}-{uuid.uuid4().hex[:8]}")
