"""JSON-array snapshots of the stored table and per-user CSV exports.

Every write makes a new version below the snapshot folder, under a name that
readers of files skip (it begins with a dot). Once it is complete it gets its
visible name, and the versions before it lose theirs. So a write replaces the
folder's content as a whole for every reader, plain ones too, and a failed write
leaves the previous version in place. Nothing is deleted: hidden versions stay
until you remove them. Each file of a version is a JSON array of objects
``{"user_id", "entry_date": "YYYY-MM-DD", "weight"}``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilotrack.schemas import ENTRIES, ENTRY_COLUMNS

VERSION_PREFIX = "version="
SUCCESS = "_SUCCESS"


# ------------------------------------------------------------ file system


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(path, length) of every data file below ``path``; hidden and marker files left out."""
    fs, p = _fs(spark, path)
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        out.append((st.getPath().toString(), int(st.getLen())))
    return out


def committed_folders(spark: SparkSession, base: str, prefix: str = VERSION_PREFIX) -> list[str]:
    """Folders under ``base`` with this prefix that finished writing, oldest first."""
    if not exists(spark, base):
        return []
    fs, p = _fs(spark, base)
    names = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), SUCCESS)):
                names.append(st.getPath().toString())
    return sorted(names)


def rename(spark: SparkSession, path: str, name: str) -> str:
    """Give a folder another name beside its old one; returns the new path."""
    fs, p = _fs(spark, path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), name)
    if not fs.rename(p, target):
        raise RuntimeError(f"could not rename {path} to {name}")
    return target.toString()


def new_version(base: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


# ------------------------------------------------------------ JSON arrays


def _frame_as_arrays(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn one partition's JSON objects into the lines of one JSON array.

    Works batch by batch, holding back only the previous batch: its lines get
    their separating commas once the next batch shows that more follow. A
    partition is never held whole, and an empty partition writes ``[]``, so
    no file is ever empty.
    """
    held = None
    for batch in batches:
        lines = batch["obj"].to_numpy(dtype=object)
        if len(lines) == 0:
            continue
        if held is None:
            lines = lines.copy()
            lines[0] = "[" + lines[0]
        else:
            yield pd.DataFrame({"value": held + ","})
        held = lines
    if held is None:
        yield pd.DataFrame({"value": ["[]"]})
        return
    last = held.copy()
    last[:-1] = last[:-1] + ","
    last[-1] = last[-1] + "]"
    yield pd.DataFrame({"value": last})


def write_entries_json(entries: DataFrame, base: str) -> str:
    """Write the whole table as a new snapshot version under ``base``; returns the version path.

    Objects are serialised with ``to_json`` on the JVM; Python only adds the
    array brackets and commas around each partition's lines.
    """
    spark = entries.sparkSession
    obj = F.to_json(F.struct(
        F.col("user_id"), F.date_format("entry_date", "yyyy-MM-dd").alias("entry_date"), F.col("weight")
    )).alias("obj")
    lines = entries.select(obj).mapInPandas(_frame_as_arrays, "value string")
    name = new_version(base).rsplit("/", 1)[-1]
    hidden = f"{base.rstrip('/')}/.{name}"
    lines.write.text(hidden)
    if not exists(spark, f"{hidden}/{SUCCESS}"):
        raise RuntimeError(f"snapshot write to {hidden} did not commit")
    path = rename(spark, hidden, name)
    for older in committed_folders(spark, base)[:-1]:
        rename(spark, older, "." + older.rsplit("/", 1)[-1])
    return path


def read_entries_json(spark: SparkSession, base: str) -> DataFrame:
    """Read the newest snapshot under ``base`` (or a folder of JSON-array files).

    A missing path is an empty table. A zero-byte file fails at once; a
    malformed file fails the read (FAILFAST), and so does an object lacking
    a field or holding null.
    """
    if not exists(spark, base):
        return spark.createDataFrame([], ENTRIES)
    versions = committed_folders(spark, base)
    path = versions[-1] if versions else base
    empty = [p for p, n in list_files(spark, path) if n == 0]
    if empty:
        raise ValueError(f"zero-byte snapshot file: {empty[0]}")
    raw = (
        spark.read.schema("user_id string, entry_date string, weight double")
        .option("multiLine", True).option("mode", "FAILFAST").json(path)
    )
    day = F.try_to_date(F.col("entry_date"), "yyyy-MM-dd")
    bad = F.col("user_id").isNull() | day.isNull() | F.col("weight").isNull()
    # A filter is evaluated whichever columns are read, and for a bare count too.
    refuse = F.raise_error(F.lit(f"snapshot object with a missing, null or invalid field in {path}")).cast("boolean")
    good = raw.where(F.when(bad, refuse).otherwise(F.lit(True)))
    return good.select("user_id", day.alias("entry_date"), "weight").select(*ENTRY_COLUMNS)


# ------------------------------------------------------------------- CSV


def export_user_csv(entries: DataFrame, path: str) -> None:
    """One folder per user under ``path`` (``user=<id>``), each with a CSV of that user's rows and a header.

    Rows are hash-partitioned by user first, so each user's folder gets one
    file; a user's history is bounded by the calendar, so no task grows with
    the table.
    """
    (
        entries.select(F.col("user_id").alias("user"), "user_id",
                       F.date_format("entry_date", "yyyy-MM-dd").alias("entry_date"), "weight")
        .repartition("user")
        .write.partitionBy("user").option("header", True).csv(path)
    )


def read_user_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back: folder_user (from the folder name), user_id, entry_date, weight."""
    df = (
        spark.read.schema("user_id string, entry_date date, weight double, user string")
        .option("header", True).option("mode", "FAILFAST").csv(path)
    )
    return df.select(F.col("user").alias("folder_user"), "user_id", "entry_date", "weight")
