"""Token ids of documents in binary files, with keyed access to any document.

A table of token files is a folder. Each file holds blocks, each followed by a
line break; a block holds neighbouring documents in key order:

    head      magic, payload start, documents, documents without a key, ids, bytes of an id, bytes of the hash
    keys      int64, ascending, of the documents that have one
    starts    uint64, ids of the block before each document, and at the end all ids
    hash      a minimal perfect hash of the block's distinct keys
    prints    uint32 by hash slot: fingerprint of the slot's key
    places    uint32 by hash slot: the first document with that key
    payload   the ids, unsigned little-endian, two bytes each if the vocabulary allows

To find a document, its key is hashed to a slot, the fingerprint is compared,
and the place gives the offset of its ids: the same few steps at any size.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilotrack.llm.perfect_hash import PerfectHash, mix
from kilotrack.llm.tokens import encoder

_HEAD = struct.Struct("<8sQQQQQQ")
_MAGIC = b"TOKENS\x01\x00"
#: Ids after which a block ends.
BLOCK_IDS = 8_000_000
_FILES = "path string, block int"


class Block:
    """One block of a token file, read in place."""

    def __init__(self, data: bytes, at: int = 0):
        magic, payload, self.docs, self.unkeyed, self.n_ids, width, hashed = _HEAD.unpack_from(data, at)
        if magic != _MAGIC:
            raise ValueError("not a block of token ids")
        place = at + _HEAD.size
        self.keys = np.frombuffer(data, "<i8", self.docs - self.unkeyed, place)
        place += self.keys.nbytes
        self.starts = np.frombuffer(data, "<u8", self.docs + 1, place).astype(np.int64)
        place += 8 * (self.docs + 1)
        self._hash = PerfectHash.from_bytes(data[place : place + hashed])
        slots = int(self._hash._before[-1])
        self._prints = np.frombuffer(data, "<u4", slots, place + hashed)
        self._places = np.frombuffer(data, "<u4", slots, place + hashed + 4 * slots)
        self._ids = np.frombuffer(data, f"<u{width}", self.n_ids, at + payload)
        self.end = at + payload + width * self.n_ids

    @staticmethod
    def pack(keys: list[int | None], ids: list[np.ndarray], width: int) -> bytes:
        """Documents in key order, those without a key first."""
        unkeyed = sum(k is None for k in keys)
        known = np.array(keys[unkeyed:], "<i8")
        distinct, first = np.unique(known, return_index=True)
        hashed = PerfectHash.build(distinct.view(np.uint64))
        slots = hashed.slots(distinct.view(np.uint64))
        prints, places = np.zeros(len(distinct), "<u4"), np.zeros(len(distinct), "<u4")
        prints[slots], places[slots] = _fingerprints(distinct), first + unkeyed
        starts = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype("<u8")
        index = hashed.to_bytes()
        parts = [known.tobytes(), starts.tobytes(), index, prints.tobytes(), places.tobytes()]
        payload = _HEAD.size + sum(map(len, parts))
        head = _HEAD.pack(_MAGIC, payload, len(keys), unkeyed, int(starts[-1]), width, len(index))
        return b"".join([head, *parts, np.concatenate(ids).astype(f"<u{width}").tobytes()])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of the first document with each key, -1 where the block has none."""
        keys = np.asarray(keys, np.int64)
        slots = self._hash.slots(keys.view(np.uint64))
        hit = slots >= 0
        hit[hit] = self._prints[slots[hit]] == _fingerprints(keys[hit])
        places = np.full(len(keys), -1, np.int64)
        places[hit] = self._places[slots[hit]]
        hit[hit] = self.keys[places[hit] - self.unkeyed] == keys[hit]
        return np.where(hit, places, -1)

    def ids(self, place: int) -> bytes:
        """Ids of the document at ``place`` as little-endian unsigned 32-bit integers."""
        return self._ids[self.starts[place] : self.starts[place + 1]].astype("<u4").tobytes()


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(~keys.view(np.uint64)) >> np.uint64(32)).astype("<u4")


def blocks(content: bytes) -> Iterator[Block]:
    """The blocks of one file."""
    at = 0
    while at < len(content):
        block = Block(content, at)
        yield block
        at = block.end + 1


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, block_ids: int = BLOCK_IDS, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write all ids to a new folder in ascending key order.

    Keys are whole numbers. Null keys come first and can be read but not
    looked up; documents with equal keys are all kept, ordered by a hash of
    their text. A null or empty text has only the end id. Other columns of
    ``docs`` are left out. Rows are dealt out by ranges of (key, text hash),
    so a repeated key doesn't gather in one task, and a task holds one block
    at a time. Files go through Spark's own writer: a lost task is written
    again, and any file system that Spark reaches will do.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        width = 2 if max(tokens.tokenizer.get_vocab_size(), end_id + 1) <= 2**16 else 4
        keys, ids, size = [], [], 0
        for batch in batches:
            for key, text in zip(batch["id"], batch["text"], strict=True):
                keys.append(key.as_py())
                ids.append(np.append(np.frombuffer(tokens.ids(text.as_py()), "<u4"), np.uint32(end_id)).astype(f"<u{width}"))
                size += len(ids[-1])
                if size >= block_ids:
                    yield pa.RecordBatch.from_arrays([pa.array([Block.pack(keys, ids, width)], pa.binary())], names=["block"])
                    keys, ids, size = [], [], 0
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array([Block.pack(keys, ids, width)], pa.binary())], names=["block"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").drop("tie")
    # The text writer puts out a string's bytes as they are.
    ordered.mapInArrow(write, "block binary").select(F.col("block").cast("string").alias("value")).write.text(path)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")


def block_table(spark: SparkSession, path: str) -> DataFrame:
    """A row per block: path, block (its number in the file), n_docs, n_ids, first_key, last_key and start (ids in all blocks before it)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                rows = [(name.as_py(), i, b.docs, b.n_ids, *((int(b.keys[0]), int(b.keys[-1])) if len(b.keys) else (None, None))) for i, b in enumerate(blocks(content.as_buffer().to_pybytes()))]
                if rows:
                    kinds = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["path", "block", "n_docs", "n_ids", "first_key", "last_key"])

    found = _files(spark, path).mapInArrow(read, f"{_FILES}, n_docs long, n_ids long, first_key long, last_key long")
    # One row for millions of ids: few enough for one running sum.
    before = Window.orderBy(F.length("path"), "path", "block").rowsBetween(Window.unboundedPreceding, -1)
    return found.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Every document of the folder, found through its block's index: key, path, block, start (ids of the block before it), ids."""
    names = [id_column, "path", "block", "start", "ids"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                for i, block in enumerate(blocks(content.as_buffer().to_pybytes())):
                    # A repeated key leads to its first document; the others follow it.
                    places = block.find(block.keys)
                    _, turn = np.unique(places, return_index=True)
                    copies = np.arange(len(places)) - np.repeat(turn, np.diff(np.append(turn, len(places))))
                    places = np.concatenate([np.arange(block.unkeyed), places + copies])
                    keys = [None] * block.unkeyed + block.keys.tolist()
                    for low in range(0, len(keys), 2000):
                        own = places[low : low + 2000]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys[low : low + 2000], pa.int64()), pa.array([name.as_py()] * len(own)), pa.array([i] * len(own), pa.int32()), pa.array(block.starts[own]), pa.array([block.ids(p) for p in own], pa.binary())], names=names)

    return _files(spark, path).mapInArrow(read, f"`{id_column}` long, {_FILES}, start long, ids binary")


def lookup(spark: SparkSession, path: str, table: DataFrame, key: int) -> list[bytes]:
    """Ids of the documents with this key, from the only blocks that can hold it. ``table`` is the folder's block_table, kept by the caller."""
    found = []
    for row in table.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).select("path", "block").collect():
        content = spark.read.format("binaryFile").load(row["path"]).select("content").first()[0]
        block = list(blocks(bytes(content)))[row["block"]]
        place = int(block.find(np.array([key]))[0])
        while 0 <= place < block.docs and block.keys[place - block.unkeyed] == key:
            found.append(block.ids(place))
            place += 1
    return found
