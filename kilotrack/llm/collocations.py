"""Find phrases of two or three words that occur together more often than their parts would by chance.

Texts are read twice. The first pass counts words and gives each (language, word)
a number, a hash that is as short as it can be while no two words share it; so
tasks number words by themselves, without a dictionary. The second pass counts
n-grams of these numbers in counting quotient filters. Tasks write sorted filters
cut into parts, and equal parts are merged; a very frequent n-gram is one entry in
each filter.
"""

from __future__ import annotations

import functools
import itertools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilotrack.llm.perfect_hash import mix
from kilotrack.llm.quotient_filter import Layout, read_part, summed, write_parts
from kilotrack.llm.shingles import word_hashes
from kilotrack.plans.outputs import write_table
from kilotrack.session import new_run_dir

#: Bytes of text that a task counts before it hands its counts on.
BLOCK_BYTES = 5 << 20
#: N-gram occurrences in one part of the merged filters, at most on average.
PART_COUNTS = 1 << 20
#: Candidates are ranked in this many groups of a language first.
RANK_GROUPS = 256

_SPACE, _BREAK = 32, 10
# A-Z in lower case; every mark that ends a piece as a line feed, and a tab as a space.
_PLAIN = bytes(_BREAK if c in b".,;:!?\n\v\f\r" else _SPACE if c in b" \t" else c + 32 if 65 <= c <= 90 else c for c in range(256))


@functools.lru_cache(maxsize=8)
def _byte_numbers(seed: int) -> np.ndarray:
    numbers = mix(np.arange(1, 257, dtype=np.uint64) + np.uint64((seed + 1) << 32))
    numbers[[_SPACE, _BREAK]] = 0
    return numbers


@functools.lru_cache(maxsize=4096)
def _language_number(language: str, seed: int) -> int:
    return int(mix(np.array([zlib.crc32(language.encode()) + (len(language) << 32) + (seed << 48)], np.uint64))[0])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in blocks of about BLOCK_BYTES of text; a longer text is a block of its own."""
    for batch in batches:
        ends = np.cumsum(np.array(pa.compute.binary_length(batch["text"]).fill_null(0), np.int64))
        low = 0
        while low < batch.num_rows:
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
            yield batch.slice(low, high - low)
            low = high


class _Words:
    """The words of a block of texts: a number for each, the piece of text it is in, and its language."""

    def __init__(self, batch: pa.RecordBatch, seed: int):
        texts = batch["text"].fill_null("").cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        whole = memoryview(texts.buffers()[2] or b"")[bounds[0] : bounds[-1]]
        data = np.frombuffer(bytes(whole).translate(_PLAIN), np.uint8)
        bounds = bounds - bounds[0]
        breaks = data == _BREAK
        self._inside = ~breaks & (data != _SPACE)
        begins = self._inside.copy()
        begins[1:] &= ~self._inside[:-1]
        first = bounds[:-1][bounds[:-1] < len(data)]
        begins[first] = self._inside[first]
        starts = np.flatnonzero(begins)
        self._data, self._starts = data, starts
        text = np.searchsorted(bounds, starts, "right") - 1
        self.piece = np.searchsorted(np.flatnonzero(breaks), starts) + text
        names = batch["lang"].dictionary_encode()
        self.languages = names.dictionary.to_pylist()
        self.language = np.asarray(names.indices)[text]
        numbers = np.array([_language_number(name, seed) for name in self.languages], np.uint64)
        self.numbers = mix(word_hashes(data, starts, _byte_numbers(seed)) + numbers[self.language]) if len(starts) else np.zeros(0, np.uint64)

    def text_of(self, places: np.ndarray) -> pa.Array:
        """The words at these places, in lower case."""
        lengths = np.add.reduceat(self._inside, self._starts, dtype=np.int64)
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        words = pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(self._data[self._inside]))
        return words.take(pa.array(places)).cast(pa.string())


def _count_words(docs: DataFrame, seed: int) -> DataFrame:
    """(lang, word, number, n) for every distinct word of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            words = _Words(batch, seed)
            if len(words.numbers):
                numbers, places, n = np.unique(words.numbers, return_index=True, return_counts=True)
                names = pa.array(words.languages, pa.string()).take(pa.array(words.language[places]))
                yield pa.RecordBatch.from_arrays([names, words.text_of(places), pa.array(numbers.view(np.int64)), pa.array(n)], names=["lang", "word", "number", "n"])

    found = docs.mapInArrow(count, "lang string, word string, number long, n long")
    return found.groupBy("lang", "word", "number").agg(F.sum("n").alias("n"))


def number_words(docs: DataFrame, least_bits: int = 24) -> tuple[DataFrame, int, int]:
    """(words, bits, seed): every distinct (lang, word) with its id of ``bits`` bits, which no other one has.

    Starts with so many bits that shared ids are unlikely, and takes more, then
    another seed, until there are none.
    """
    for seed in itertools.count():
        words = write_table(_count_words(docs, seed), new_run_dir(docs.sparkSession, "corpus_words"))
        # A block counts words by number: words that share all 64 bits could be taken for one there.
        n = words.count()
        likely = 8 * math.ceil((2 * math.log2(max(2, n)) + 3) / 8)
        for bits in range(min(64, max(least_bits, likely)), 65, 8):
            number = F.col("number").bitwiseAND(F.lit(2**bits - 1 if bits < 64 else -1))
            if words.select(number.alias("id")).distinct().count() == n:
                return words.select("lang", "word", number.alias("id"), "n"), bits, seed
    raise AssertionError("unreachable")


def count_phrases(docs: DataFrame, layout: Layout, seed: int, least: int) -> DataFrame:
    """(size, one, two, three, a) for every phrase of two or three words that occurs at least ``least`` times; three is null for two words."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            words = _Words(batch, seed)
            ids = words.numbers & layout.mask
            for size in (2, 3):
                n = max(0, len(ids) - size + 1)
                together = np.flatnonzero(words.piece[:n] == words.piece[size - 1 : size - 1 + n])
                entries = layout.permute([ids[together + k] for k in range(size)])
                parts = list(write_parts(*summed(entries, np.ones(len(together), np.int64)), layout)) if len(together) else []
                for low in range(0, len(parts), 256):
                    part, runs, remainders, counts = zip(*parts[low : low + 256], strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array([size] * len(part), pa.int32()), pa.array(part, pa.int32()), pa.array(runs, pa.binary()), pa.array(remainders, pa.binary()), pa.array(counts, pa.binary())], names=["size", "part", "runs", "remainders", "counts"])

    def merge(table: pa.Table) -> pa.Table:
        size = table["size"][0].as_py()
        filters = [read_part(*(x.as_py() for x in row), size, layout) for row in zip(*(table[c] for c in ("part", "runs", "remainders", "counts")), strict=True)]
        entries, counts = summed([np.concatenate(c) for c in zip(*(f[0] for f in filters), strict=True)], np.concatenate([f[1] for f in filters]))
        often = counts >= least
        ids = [pa.array(c.view(np.int64)) for c in layout.restore([c[often] for c in entries])]
        n = int(often.sum())
        return pa.table({"size": pa.array([size] * n, pa.int32()), "one": ids[0], "two": ids[1], "three": ids[2] if size == 3 else pa.nulls(n, pa.int64()), "a": counts[often]})

    parts = docs.mapInArrow(gather, "size int, part int, runs binary, remainders binary, counts binary")
    return parts.groupBy("size", "part").applyInArrow(merge, "size int, one long, two long, three long, a long")


def _score(left: str, right: str) -> F.Column:
    """Millionths of a * a / (left * right), rounded down; whole numbers of up to 38 digits."""
    wide = lambda name: f"cast({name} as decimal(15, 0))"
    return F.expr(f"cast(1000000 as decimal(7, 0)) * ({wide('a')} * {wide('a')}) div ({wide(left)} * {wide(right)})")


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """(lang, one, two, three, phrase, a, l, r, score) of each phrase, cut where its parts explain it best."""
    word = lambda place: words.select(F.col("id").alias(place), F.col("word").alias(f"word_{place}"), F.col("n").alias(f"n_{place}"), *(["lang"] if place == "one" else []))
    pairs = phrases.where("size = 2").select("one", "two", "a")
    two = pairs.join(word("one"), "one").join(word("two"), "two")
    two = two.select("lang", "one", "two", F.lit(None).cast("long").alias("three"), F.concat_ws(" ", "word_one", "word_two").alias("phrase"), "a", F.struct(_score("n_one", "n_two").alias("score"), F.lit(1).alias("k"), F.col("n_one").alias("l"), F.col("n_two").alias("r")).alias("cut"))
    three = phrases.where("size = 3").select("one", "two", "three", "a")
    three = three.join(pairs.withColumnRenamed("a", "n_start"), ["one", "two"]).join(pairs.select(F.col("one").alias("two"), F.col("two").alias("three"), F.col("a").alias("n_end")), ["two", "three"])
    three = three.join(word("one"), "one").join(word("two"), "two").join(word("three"), "three")
    cuts = [F.struct(_score(left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r")) for k, left, right in ((1, "n_one", "n_end"), (2, "n_start", "n_three"))]
    three = three.select("lang", "one", "two", "three", F.concat_ws(" ", "word_one", "word_two", "word_three").alias("phrase"), "a", F.least(*cuts).alias("cut"))
    return two.union(three).select("lang", "one", "two", "three", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _without_parts(scored: DataFrame, share: int) -> DataFrame:
    """Leave out pairs of words that occur inside one longer phrase in at least ``share`` percent of all cases."""
    longer = scored.where("three is not null")
    inside = longer.select("one", "two", "a").union(longer.select("two", "three", "a")).groupBy("one", "two").agg(F.max("a").alias("longest"))
    pairs = scored.where("three is null").join(inside, ["one", "two"], "left").where(F.coalesce(100 * F.col("longest") < share * F.col("a"), F.lit(True)))
    return longer.union(pairs.select(longer.columns))


def find_collocations(docs: DataFrame, least: int = 10, top: int = 2000, share: int = 50, text_column: str = "text", lang_column: str = "lang", least_bits: int = 24) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of two or three words.

    A phrase occurs ``a`` times, at least ``least``; l and r are the counts of
    its parts on both sides of the cut that explains it best, n the words of the
    language. All counts are exact and over all texts. The score is the phrase's
    count squared over l * r, in millionths. A pair that mostly occurs inside one
    longer phrase is left out. Ties are ranked by count, then by phrase.

    Words run between spaces and tabs, A-Z in lower case; phrases don't reach
    over marks or line breaks. Null texts have no words. Rows with a null
    language count as ``und``. Repeated rows count as often as they occur; other
    columns are left out, whatever their names.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    words, bits, seed = number_words(docs, least_bits)
    totals = write_table(words.groupBy("lang").agg(F.sum("n").alias("total")), new_run_dir(spark, "language_words"))
    total = totals.agg(F.sum("total")).first()[0] or 0
    layout = Layout(bits, min(20, max(3, math.ceil(math.log2(max(1, total / PART_COUNTS))))))
    phrases = write_table(count_phrases(docs, layout, seed, least), new_run_dir(spark, "frequent_phrases"))
    frequent = write_table(words.where(F.col("n") >= least), new_run_dir(spark, "frequent_words"))
    kept = write_table(_without_parts(write_table(_scored(phrases, frequent), new_run_dir(spark, "scored_phrases")), share), new_run_dir(spark, "collocations"))
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # A language may hold most phrases, so each of many groups hands on its best ones only.
    groups = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(groups)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
