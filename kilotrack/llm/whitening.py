"""Whiten embeddings: turn them so that their main directions are independent and vary equally."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilotrack.llm.eigenpairs import largest_eigenpairs
from kilotrack.plans.outputs import write_table
from kilotrack.session import new_run_dir

#: Entries are put on a grid of this many steps to one, and moved up by OFFSET steps.
STEPS = 64
OFFSET = 1_000_000


def on_grid(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, x): every vector with entries as whole numbers of grid steps, so that sums of them are exact.

    Vectors that are null or empty, or hold a null, NaN or infinite entry, are left out.
    """
    whole = F.forall("v", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    return rows.where((F.size("v") > 0) & whole).select("id", F.transform("v", lambda c: F.floor(c * STEPS) + OFFSET).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a batch as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(vectors: DataFrame, mean: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """The mean over all vectors of the outer product of (x - mean) @ turn with itself."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((turn.shape[1], turn.shape[1]))
        for batch in batches:
            if batch.num_rows:
                rows = (_matrix(batch["x"]) - mean) @ turn
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["place", "row"])

    def add(table: pa.Table) -> pa.Table:
        total = np.sum(_matrix(table["row"].combine_chunks()), axis=0)
        return pa.table({"place": table["place"][:1], "row": pa.array([total], pa.list_(pa.float64()))})

    kind = "place int, row array<double>"
    rows = vectors.select("x").mapInArrow(work, kind).groupBy("place").applyInArrow(add, kind).collect()
    return np.array([r["row"] for r in sorted(rows)]) / vectors.count()


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` different vectors; the arrays are as long as a vector, or have a place for each component."""

    n: int
    sums: list[int]
    components: np.ndarray  # unit vectors, as columns
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float  # how far the whitened vectors' covariance is from the identity, at most


def fit_whitening(rows: DataFrame, components: int = 16) -> Whitening:
    """Learn from the vectors x of ``on_grid``, equal ones counted once.

    Directions without variance give no component, so there may be fewer than
    asked for; without rows there are none. All vectors must have one length.
    """
    distinct = write_table(rows.select("x").distinct(), new_run_dir(rows.sparkSession, "distinct_vectors"))
    lengths = distinct.agg(F.count(F.lit(1)), F.min(F.size("x")), F.max(F.size("x"))).first()
    n, width = lengths[0], lengths[1] or 0
    if lengths[1] != lengths[2]:
        raise ValueError(f"vectors have {lengths[1]} to {lengths[2]} entries")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((_matrix(batch["x"]).sum(0) for batch in batches if batch.num_rows), np.zeros(width, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(total)], names=["place", "total"])

    sums = [r["total"] for r in distinct.mapInArrow(add_up, "place int, total long").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()]
    if not n:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    mean = np.array([s / n for s in sums])
    covariance = _products(distinct, mean, np.eye(width))
    values, vectors = largest_eigenpairs((covariance + covariance.T) / 2, components)
    error = np.abs(_products(distinct, mean, vectors / np.sqrt(values)) - np.eye(len(values))).max() if len(values) else 0.0
    return Whitening(n, sums, vectors, values, values / max(np.trace(covariance), 1e-300), float(error))


def whiten(rows: DataFrame, learned: Whitening) -> DataFrame:
    """(id, deviation, whitened) for every row of ``on_grid``.

    whitened has a number for each component. deviation is the squared distance
    of n * x from the sums of all vectors: n squared times the distance from the
    mean, as an exact whole number.
    """
    n, mean = learned.n, np.array([s / max(1, learned.n) for s in learned.sums])
    turn = learned.components / np.sqrt(learned.variances)
    nearest = np.array([round(s / max(1, n)) for s in learned.sums], np.int64)
    rest = np.array([s - n * int(m) for s, m in zip(learned.sums, nearest, strict=True)], np.int64)
    rest_squared = sum(int(r) ** 2 for r in rest)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch["x"])
            away = x - nearest
            squares, mixed = (away * away).sum(1).tolist(), (away * rest).sum(1).tolist()
            deviation = [n * n * s - 2 * n * m + rest_squared for s, m in zip(squares, mixed, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([str(d) for d in deviation]), pa.array(list((x - mean) @ turn), pa.list_(pa.float64()))], names=["id", "deviation", "whitened"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {kind}, deviation string, whitened array<double>").withColumn("deviation", F.col("deviation").cast("decimal(38, 0)"))
