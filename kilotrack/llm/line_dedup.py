"""Drop lines that many documents share, keeping each in one document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilotrack.llm.perfect_hash import PerfectHash
from kilotrack.plans.outputs import write_table
from kilotrack.session import new_run_dir

#: Characters that a line needs, and documents that must hold it, to be dropped.
MIN_CHARS = 20
MIN_DOCS = 3
#: Repeated lines in one shard of the index.
SHARD_LINES = 250_000
#: The index is sent to all tasks up to this size.
SENT_BYTES = 96_000_000

_SPACES = " \t\n\x0b\x0c\r"


def line_hashes(text: str | None, min_chars: int = MIN_CHARS) -> tuple[list[str], list[bytes | None]]:
    """The text's lines, and 128 bits for each line that counts: stripped at both ends, A-Z in lower case."""
    lines = (text or "").split("\n")
    keys = [line.strip(_SPACES) for line in lines]
    return lines, [xxhash.xxh3_128_digest(k.encode("utf-8", "surrogatepass").lower()) if len(k) >= min_chars else None for k in keys]


def _halves(hashes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """128-bit hashes as two columns of signed 64-bit numbers."""
    both = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)
    return both[:, 0], both[:, 1]


class LineShard:
    """Repeated lines by slot of a perfect hash: fingerprint, documents, and the largest document id."""

    def __init__(self, hashed: PerfectHash, prints: np.ndarray, counts: np.ndarray, keepers: np.ndarray):
        self.hashed, self.prints, self.counts, self.keepers = hashed, prints, counts, keepers

    @classmethod
    def build(cls, key: np.ndarray, print_: np.ndarray, count: np.ndarray, keeper: np.ndarray) -> LineShard:
        hashed = PerfectHash.build(key.view(np.uint64))
        order = np.argsort(hashed.slots(key.view(np.uint64)))
        return cls(hashed, print_[order], count[order], keeper[order])

    def keeper(self, key: np.ndarray, print_: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(is a repeated line, the document that keeps it) for each line."""
        slots = self.hashed.slots(key.view(np.uint64))
        hit = slots >= 0
        hit[hit] = self.prints[slots[hit]] == print_[hit]
        keepers = np.zeros(len(key), np.int64)
        keepers[hit] = self.keepers[slots[hit]]
        return hit, keepers

    def to_row(self) -> tuple[bytes, bytes, bytes, bytes]:
        return self.hashed.to_bytes(), self.prints.tobytes(), self.counts.astype("<u4").tobytes(), self.keepers.tobytes()

    @classmethod
    def from_row(cls, hashed: bytes, prints: bytes, counts: bytes, keepers: bytes) -> LineShard:
        return cls(PerfectHash.from_bytes(bytes(hashed)), np.frombuffer(prints, "<i8"), np.frombuffer(counts, "<u4"), np.frombuffer(keepers, "<i8"))


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """(key, print, n_docs, keeper) of each line that ``min_docs`` rows of (id, text) hold; key and print are the halves of its hash."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [list({h for h in line_hashes(text.as_py(), min_chars)[1] if h}) for text in batch["text"]]
            key, print_ = _halves([h for own in held for h in own])
            ids = batch["id"].take(pa.array(np.repeat(np.arange(len(held)), [len(own) for own in held])))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(print_), ids], names=["key", "print", "id"])

    lines = docs.select("id", "text").mapInArrow(hashes, "key long, print long, id long")
    return lines.groupBy("key", "print").agg(F.count(F.lit(1)).alias("n_docs"), F.max("id").alias("keeper")).where(F.col("n_docs") >= min_docs)


def line_index(lines: DataFrame, shard_lines: int = SHARD_LINES) -> DataFrame:
    """Repeated lines as a row per shard: a perfect hash and the arrays that it indexes."""
    shards = max(1, -(-lines.count() // shard_lines))
    columns = ["hash", "prints", "counts", "keepers"]

    def build(table: pa.Table) -> pa.Table:
        # Two lines with equal keys and other fingerprints would be one in 2**64 pairs; the hash then refuses to build.
        shard = LineShard.build(*(table[c].to_numpy() for c in ("key", "print", "n_docs", "keeper")))
        return pa.table({"shard": table["shard"][:1], **{c: pa.array([v], pa.binary()) for c, v in zip(columns, shard.to_row(), strict=True)}})

    dealt = lines.withColumn("keeper", F.coalesce("keeper", F.lit(-(2**63)))).withColumn("shard", F.pmod("key", F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(build, "shard long, hash binary, prints binary, counts binary, keepers binary")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, sent_bytes: int = SENT_BYTES, carry: tuple[str, ...] = (), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drop every line of at least ``min_chars`` characters that ``min_docs`` documents hold, except in the one with the largest id.

    Lines are equal if they are so without white space at their ends and
    without regard to the case of A-Z. Returns the id, the text without the
    dropped lines, n_lines (before), n_dropped and the columns in ``carry``.

    Repeated lines are counted with partial sums, so a line in a third of all
    documents costs a row per task. They are stored as arrays behind sharded
    perfect hashes, which every task gets; each document probes them for its
    lines, and texts aren't shuffled. An index of over ``sent_bytes`` isn't
    sent whole: it is split into passes of that size, each over the texts
    that the one before has marked.

    A null text is one empty line and comes back empty. A document whose
    lines all go stays, with an empty text. Ids are whole numbers; rows with
    equal ids count as documents of their own, and all that have the largest
    id keep the line. Null ids count as documents but keep nothing unless all
    holders' ids are null. A column in ``carry`` must not have the name of a
    result.
    """
    if clash := {"n_lines", "n_dropped", id_column, text_column} & {*carry}:
        raise ValueError(f"columns with the names of results: {sorted(clash)}")
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.struct(F.lit(0).alias("_"), *carry).alias("rest"), F.array().cast("array<int>").alias("dropped"))
    lines = write_table(repeated_lines(rows, min_chars, min_docs), new_run_dir(spark, "repeated_lines"))
    index = write_table(line_index(lines), new_run_dir(spark, "line_index"))
    sizes = index.select("shard", (F.octet_length("hash") + F.octet_length("prints") + F.octet_length("counts") + F.octet_length("keepers")).alias("size")).orderBy("shard").collect()
    passes: list[list[int]] = [[]]
    room = sent_bytes
    for row in sizes:
        if passes[-1] and row["size"] > room:
            passes.append([])
            room = sent_bytes
        passes[-1].append(row["shard"])
        room -= row["size"]
    kind = rows.schema["rest"].dataType.simpleString()
    for k, own in enumerate(passes):
        if k:
            rows = write_table(rows, new_run_dir(spark, "marked_lines"))
        sent = spark.sparkContext.broadcast({r["shard"]: tuple(bytes(r[c]) for c in ("hash", "prints", "counts", "keepers")) for r in index.where(F.col("shard").isin(own)).collect()})
        mark = _marker(sent, len(sizes), min_chars)
        if k < len(passes) - 1:
            rows = rows.mapInArrow(mark, f"id long, text string, rest {kind}, dropped array<int>")
    rows = rows.mapInArrow(_remover(mark), f"id long, text string, rest {kind}, n_lines long, n_dropped long")
    return rows.select(F.col("id").alias(id_column), F.col("text").alias(text_column), "n_lines", "n_dropped", *[F.col("rest")[c].alias(c) for c in carry])


def _marker(sent, shards: int, min_chars: int):
    """Adds to ``dropped`` the numbers of the lines that the sent shards know and another document keeps."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {k: LineShard.from_row(*row) for k, row in sent.value.items()}
        for batch in batches:
            ids = batch["id"].to_pylist()
            dropped = batch["dropped"].to_pylist()
            where, hashes = [], []
            for i, text in enumerate(batch["text"]):
                own = line_hashes(text.as_py(), min_chars)[1]
                where += [(i, n) for n, h in enumerate(own) if h]
                hashes += [h for h in own if h]
            key, print_ = _halves(hashes)
            shard = key % max(1, shards)
            for k, part in index.items():
                at = np.flatnonzero(shard == k)
                hit, keepers = part.keeper(key[at], print_[at])
                for j, keeper in zip(at[hit].tolist(), keepers[hit].tolist(), strict=True):
                    i, n = where[j]
                    if keeper != (-(2**63) if ids[i] is None else ids[i]):
                        dropped[i].append(n)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["text"], batch["rest"], pa.array(dropped, pa.list_(pa.int32()))], names=["id", "text", "rest", "dropped"])

    return mark


def _remover(mark):
    """Marks lines for the last time and takes all marked ones out of their texts."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in mark(batches):
            texts, n_lines, n_dropped = [], [], []
            for text, dropped in zip(batch["text"], batch["dropped"].to_pylist(), strict=True):
                lines, gone = (text.as_py() or "").split("\n"), set(dropped)
                texts.append("\n".join(line for n, line in enumerate(lines) if n not in gone))
                n_lines.append(len(lines))
                n_dropped.append(len(gone))
            columns = [batch["id"], pa.array(texts, pa.string()), batch["rest"], pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "text", "rest", "n_lines", "n_dropped"])

    return remove
