"""Rank texts by quality, learned from pairs of a better and a worse document.

Each text is described by a few numbers that don't depend on its language. A
document's strength is a weighted sum of them, fitted so that the better one of
two documents is likely the stronger one (the Bradley-Terry model). The strength
below which as many labelled documents lie as are labelled bad is the limit.

All labelled documents are learned from. They are dealt into blocks, a task pairs
the documents of a block, and each step of the fit adds up the pairs of all blocks.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilotrack.plans.outputs import write_table
from kilotrack.session import new_run_dir

#: Documents of the larger class in a block, about.
BLOCK = 6000
#: Documents of the smaller class in a block, about, at least. If it has too few for all blocks, each goes to several.
FEWEST = 1000
#: Partners that each document of the larger class is compared with.
PARTNERS = 8
#: How much large weights cost in the fit.
PENALTY = 1e-3
#: The score at the limit between good and bad.
LIMIT_SCORE = 0.3

# Kinds of characters whose share of a text counts.
_KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"-()", "!?", "#$%&*+/<=>@[\\]^_`{|}~", "\n")
_IS_KIND = np.array([[chr(b) in kind for kind in _KINDS] for b in range(256)], float)


def describe(text: str | None) -> list[float]:
    """What the strength of a text is made of: shares of kinds of characters, repetition, and the length of words and lines."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    kinds = np.sqrt(np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _IS_KIND / max(1, len(raw)))
    words = (text or "").split()
    lines = [line for line in (text or "").split("\n") if line.strip()]
    n, different = max(1, len(words)), len(set(words))
    twice = sum(map(operator.eq, words, words[1:])) / n
    closed = sum(line.rstrip()[-1] in ".!?:;\"'" for line in lines) / max(1, len(lines))
    return [*kinds.tolist(), math.sqrt(twice), math.log(n / max(1, different)), math.log1p(len(words)), math.log1p(len(raw) / n), math.log1p(n / max(1, len(lines))), closed, 1 - len(set(lines)) / max(1, len(lines)), float(not words)]


@dataclass(frozen=True)
class Ranking:
    """Weights of what ``describe`` gives, and the strength at the limit. Without weights every score is 0.5."""

    weights: np.ndarray | None = None
    limit: float = 0.0

    def scores(self, described: np.ndarray) -> np.ndarray:
        """0 to 1, higher for better texts; LIMIT_SCORE at the limit."""
        if self.weights is None:
            return np.full(len(described), 0.5)
        over = described @ self.weights - self.limit + math.log(LIMIT_SCORE / (1 - LIMIT_SCORE))
        return 1 / (1 + np.exp(-np.clip(over, -40, 40)))


def _described(rows: DataFrame, column: str, kind: str) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch[column], pa.array([describe(t.as_py()) for t in batch["text"]], pa.list_(pa.float64()))], names=[column, "described"])

    return rows.select(column, "text").mapInArrow(work, f"{column} {kind}, described array<double>")


def _pairs(better: np.ndarray, worse: np.ndarray, partners: int) -> np.ndarray:
    """Differences of better and worse rows; every row of the larger class meets ``partners`` of the other one."""
    turns = np.arange(max(len(better), len(worse)) * partners)
    laps = turns // max(len(better), len(worse))  # each lap pairs the rows anew
    others = (turns + laps * (1 + len(worse) // partners)) % len(worse)
    return better[turns % len(better)] - worse[others]


def _sums(pairs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What the fit needs to know of pairs, as numbers to add up: how many there are, their loss, its slope and its bend."""
    lead = pairs @ weights
    chance = 1 / (1 + np.exp(np.clip(lead, -40, 40)))  # that the worse one wins
    bend = (pairs.T * (chance * (1 - chance))) @ pairs
    return np.concatenate([[len(pairs), np.logaddexp(0, -lead).sum()], -(pairs.T @ chance), bend.ravel()])


def _least_loss(sums: Callable[[np.ndarray], np.ndarray], weights: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise the mean logistic loss by Newton's method from ``weights`` on, in steps that never raise it."""

    def look(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        n, *rest = sums(weights)
        loss, slope, bend = np.split(np.array(rest) / n, [1, 1 + len(weights)])
        return loss[0] + penalty * (weights @ weights) / 2, slope + penalty * weights, bend.reshape(len(weights), -1) + penalty * np.eye(len(weights))

    loss, slope, bend = look(weights)
    for _ in range(50):
        step = np.linalg.solve(bend, slope)
        while (there := look(weights - step))[0] > loss and np.abs(step).max() >= 1e-6:
            step = step / 2
        weights, (loss, slope, bend) = weights - step, there
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_pairs(better: np.ndarray, worse: np.ndarray, partners: int = PARTNERS, penalty: float = PENALTY) -> np.ndarray:
    """Weights that make each better row likely stronger than the worse rows it is paired with, for rows in memory."""
    spread = np.maximum(np.vstack([better, worse]).std(0), 1e-9)
    pairs = _pairs(better, worse, partners) / spread
    return _least_loss(lambda weights: _sums(pairs, weights), np.zeros(len(spread)), penalty) / spread


def _blocks(known: DataFrame, sizes: list[int]) -> DataFrame:
    """(block, better, worse): all rows of ``known``, dealt by hash into blocks that hold both classes; a row per block."""
    larger = int(sizes[1] >= sizes[0])
    blocks = math.ceil(sizes[larger] / BLOCK)
    copies = min(blocks, math.ceil(FEWEST * blocks / sizes[1 - larger]))
    first = F.pmod("place", F.lit(blocks))
    own = F.when(F.col("label") == larger, F.array(first)).otherwise(F.transform(F.sequence(F.lit(0), F.lit(copies - 1)), lambda k: F.pmod(first + k, F.lit(blocks))))

    def gather(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        worse, better = (table.filter(pc.equal(table["label"], c))["described"].combine_chunks().flatten() for c in (0, 1))
        return pa.table([table["block"][:1], *(pa.ListArray.from_arrays([0, len(x)], x) for x in (better, worse))], names=["block", "better", "worse"])

    return known.withColumn("block", F.explode(own)).groupBy("block").applyInArrow(gather, "block long, better array<double>, worse array<double>")


def _fit_blocks(blocks: DataFrame, spread: np.ndarray) -> np.ndarray:
    """As ``fit_pairs``, over the pairs of all blocks.

    Begins at the weights of one block, which saves steps; where it ends depends on all.
    """
    rows = lambda column: np.array(column).reshape(-1, len(spread))

    def sums(weights: np.ndarray) -> np.ndarray:
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for better, worse in zip(batch["better"], batch["worse"], strict=True):
                    pairs = _pairs(rows(better.values), rows(worse.values), PARTNERS) / spread
                    yield pa.RecordBatch.from_arrays([pa.array([_sums(pairs, weights)], pa.list_(pa.float64()))], names=["sums"])

        return np.sum([r["sums"] for r in blocks.mapInArrow(work, "sums array<double>").collect()], axis=0)

    [one] = blocks.where("block = 0").collect()
    return _least_loss(sums, fit_pairs(rows(one["better"]), rows(one["worse"])) * spread, PENALTY) / spread


def _limit(known: DataFrame, weights: np.ndarray, bad: int) -> float:
    """The strength that ``bad`` documents lie under, halfway to the next one."""
    parts = F.zip_with("described", F.array(*map(F.lit, weights.tolist())), lambda x, weight: x * weight)
    strength = F.aggregate(parts, F.lit(0.0), lambda total, part: total + part).alias("strength")
    ordered = known.select(strength, "place").orderBy("strength", "place")  # the place spreads equal texts over the tasks
    around = ordered.rdd.zipWithIndex().filter(lambda row: bad - 1 <= row[1] <= bad)
    return float(np.mean([row["strength"] for row, _ in around.collect()]))


def learn_ranking(docs: DataFrame, labels: DataFrame, sample: int | None = None, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> Ranking:
    """Learn from all documents labelled 1 (good) or 0 (bad).

    Rows with a null id or label teach nothing. Without documents of both
    classes there is nothing to learn. For a quick trial, ``sample`` bounds the
    documents of each class that the weights are fitted to; the limit is always
    that of all labelled documents.
    """
    spark, kind = docs.sparkSession, docs.schema[id_column].dataType.simpleString()
    labels = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("id is not null and label in (0, 1)").distinct()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    # Texts are described before the join, so that they stay in the task that reads them.
    turn = F.row_number().over(Window.partitionBy("id").orderBy("described", "label"))  # tells rows of a repeated id apart
    known = _described(texts, "id", kind).join(labels, "id").select(F.xxhash64("id", turn).alias("place"), "label", "described")
    known = write_table(known, new_run_dir(spark, "labelled_texts"))
    spreads = [F.stddev_pop(F.get("described", F.lit(i))) for i in range(len(describe("")))]
    good, bad, *spread = known.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0), *spreads).first()
    if not good or not bad:
        return Ranking()
    chosen, sizes = known, [bad, good]
    if sample is not None:
        worse, better = (known.where(F.col("label") == c).orderBy("place").limit(sample) for c in (0, 1))
        chosen, sizes = worse.union(better), [min(n, sample) for n in sizes]
    blocks = write_table(_blocks(chosen, sizes), new_run_dir(spark, "ranking_blocks"))
    weights = _fit_blocks(blocks, np.maximum(spread, 1e-9))
    return Ranking(weights, _limit(known, weights, bad))


def score_documents(docs: DataFrame, ranking: Ranking, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) for every row, from its whole text alone. Null texts count as empty; ids may be null or repeated."""
    kind = docs.schema[id_column].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                described = np.array([describe(t.as_py()) for t in batch["text"]])
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(ranking.scores(described))], names=[id_column, "score"])

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(work, f"`{id_column}` {kind}, score double")
