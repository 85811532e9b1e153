"""Score texts for toxicity with a weighted lexicon learned from labelled documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents of each class that the lexicon is learned from, at most.
SAMPLE = 6000
#: Terms are beginnings of words, of these many characters, and whole words.
STEMS = range(4, 9)
#: A term must be this many times as frequent in toxic documents as in others.
MIN_RATIO = 5
MAX_TERMS = 5000
#: Terms after which a toxic document asks for no more.
EXPLAINED = 5

# Harmless phrases with words that are often meant as insults.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "trash collection", "clown fish", "clown car", "scum line", "pond scum", "worthless check")

# Characters that look like Latin letters: Cyrillic, then Greek. Invisible characters go.
_LOOKALIKES = str.maketrans("аеорсухіѕјкмтвнгοαειηκνρτυχ", "aeopcyxisjkmtbhroaeinkvptux", "­​‌‍⁠﻿")
_LOOKALIKES |= {0xFEE0 + c: chr(c).lower() for c in range(33, 127)}  # full-width forms

# Digits and signs that stand for letters. l, 1 and | all become i, so that any of them can stand for the others.
_SUBSTITUTES = dict(zip("0134578@$|l", "oieastbasii", strict=True))
_FOLD = bytes(c if c >= 128 else ord(_SUBSTITUTES.get(chr(c).lower(), chr(c).lower() if chr(c).isalpha() else " ")) for c in range(256))


def folded(text: str | None) -> str:
    """The text's words between single spaces, each character as the letter it looks like. One character per UTF-8 byte."""
    text = text or ""
    if not text.isascii():
        text = text.lower().translate(_LOOKALIKES)
    return f" {b' '.join(text.encode('utf-8', 'surrogatepass').translate(_FOLD).split()).decode('latin-1')} "


def terms(line: str) -> set[str]:
    """Every term of a folded text: beginnings of words, and words with the space behind them."""
    found = set()
    for word in set(line.split()):
        found.add(f" {word} ")
        found.update(" " + word[:n] for n in STEMS if n <= len(word))
    return found


@dataclass
class Lexicon:
    """Terms with their weights, phrases that excuse the terms in them, and the curve from evidence to score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    shift: float = -4.0
    _machine: ahocorasick.Automaton | None = field(default=None, repr=False, compare=False)

    def machine(self) -> ahocorasick.Automaton:
        if self._machine is None:
            self._machine = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self._machine.add_word(term, (len(term), weight))
            for phrase in self.exceptions:
                self._machine.add_word(folded(phrase), (len(folded(phrase)), None))
            self._machine.make_automaton()
        return self._machine

    def evidence(self, line: str) -> float:
        """Summed weights of the words that match, the heaviest term for each, over a slow function of the length."""
        words: dict[int, float] = {}
        excused = []
        for end, (size, weight) in self.machine().iter(line):
            start = end - size + 1
            if weight is None:
                excused.append((start, end))
            else:
                words[start] = max(weight, words.get(start, 0.0))
        total = sum(w for at, w in words.items() if not any(a <= at < b for a, b in excused))
        return total / (1 + math.log10(1 + line.count(" ") / 100)) if total else 0.0

    def score(self, text: str | None) -> float:
        """0 to 1; higher for texts more like those labelled toxic. A text without any term has the lowest score."""
        return 1 / (1 + math.exp(-min(60.0, self.shift + self.slope * self.evidence(folded(text)))))


def _sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """(text, label) of at most ``size`` labelled documents of each class, those with the least hashes of their ids; equal texts once."""
    ids = [labels.where(F.col("label") == c).orderBy(F.xxhash64("id"), "id").limit(size) for c in (0, 1)]
    return docs.join(F.broadcast(ids[0].union(ids[1])), "id").groupBy(F.xxhash64("text").alias("same")).agg(F.first("text").alias("text"), F.max("label").alias("label")).select("text", "label")


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> Lexicon:
    """Learn terms, weights and the score curve from labelled documents.

    Takes at most ``sample`` documents of each class; that bounds all that is
    gathered here. Terms that are much more frequent in toxic documents are
    candidates. The one that says most about the toxic documents is taken, then
    the next, leaving out documents that have EXPLAINED terms already: words
    that only come along with a copied text are mostly not taken. Rows with a null id, text or label teach
    nothing. Without toxic documents the lexicon is empty.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    labels = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("id is not null and label is not null").distinct()
    rows = _sample(docs, labels, sample).persist()
    size = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                found[label.as_py()].update(terms(folded(text.as_py())))
        rare = {t for t, n in found[1].items() if n > 1} | found[0].keys()
        own = [t for t in rare if t in found[1] or t in found[0]]
        for low in range(0, len(own), 50_000):
            part = own[low : low + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([found[1][t] for t in part]), pa.array([found[0][t] for t in part])], names=["term", "toxic", "clean"])

    counts = rows.coalesce(8).mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = (F.col("toxic") / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    likely = counts.where((F.col("toxic") >= max(3, toxic // 500)) & (ratio >= MIN_RATIO)).orderBy(F.desc("toxic"), "clean", F.length("term"), "term").limit(MAX_TERMS)
    known = {r["term"]: math.log(r["ratio"]) for r in likely.select("term", ratio.alias("ratio")).collect()}

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [sorted(terms(folded(t.as_py())) & known.keys()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.list_(pa.string()))], names=["terms"])

    left = [[set(r["terms"]), 0] for r in rows.where("label = 1").mapInArrow(holders, "terms array<string>").collect()]
    chosen: dict[str, float] = {}
    while held := Counter(t for own, _ in left for t in own):
        best, n = max(held.items(), key=lambda x: (x[1] * known[x[0]], -len(x[0]), x[0]))
        if n < max(3, toxic // 50):
            break
        chosen[best] = known[best]
        for doc in left:
            doc[1] += best in doc[0]
            doc[0] = {t for t in doc[0] if not (t.startswith(best) or best.startswith(t))}
        left = [doc for doc in left if doc[1] < EXPLAINED]
    lexicon = Lexicon(chosen)
    lexicon.slope, lexicon.shift = _curve(*_evidence(rows, lexicon))
    rows.unpersist()
    return lexicon


def _evidence(rows: DataFrame, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([lexicon.evidence(folded(t.as_py())) for t in batch["text"]], pa.float64()), batch["label"]], names=["evidence", "label"])

    lexicon = Lexicon(lexicon.weights, lexicon.exceptions)
    found = rows.mapInArrow(weigh, "evidence double, label int").collect()
    return np.array([r["evidence"] for r in found], float), np.array([r["label"] for r in found], float)


def _curve(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the sample, both classes counting the same, kept finite by a small penalty."""
    if len(set(y.tolist())) < 2:
        return 1.0, -4.0
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
    design, b = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ b, -30, 30)))
        slope = design.T @ (weight * (p - y)) + 1e-3 * b
        b = b - np.linalg.solve((design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2), slope)
    return float(b[0]), float(b[1])


def score_documents(docs: DataFrame, lexicon: Lexicon, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) for every row, from its whole text alone. Null and empty texts have the lowest score; ids may be null or repeated."""
    kind = docs.schema[id_column].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Lexicon(lexicon.weights, lexicon.exceptions, lexicon.slope, lexicon.shift)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([own.score(t.as_py()) for t in batch["text"]], pa.float64())], names=[id_column, "score"])

    plain = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    lexicon = Lexicon(lexicon.weights, lexicon.exceptions, lexicon.slope, lexicon.shift)
    return plain.mapInArrow(work, f"`{id_column}` {kind}, score double")
