"""Find passages of benchmark questions and answers in documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilotrack.plans.outputs import write_table
from kilotrack.session import new_run_dir

#: Words that must follow each other as in an item.
WINDOW = 10
#: Bytes of item text whose windows go into one automaton (some hundred megabytes in a task).
AUTOMATON_BYTES = 500_000

_SPACE = 32
# Letters A-Z in lower case; every other ASCII character but digits and a-z separates words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else _SPACE for c in range(256))

_STATE = "n_words long, hits array<struct<first:int,last:int>>, items array<string>"


def normalised(text: str | None) -> bytes:
    """The text's UTF-8 bytes, in place: lower-case words, and spaces for all that separates them."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD)


def windows(items: list[tuple[str, str | None]], size: int = WINDOW) -> dict[str, list[str]]:
    """Each window of ``size`` item words (a shorter item is one window) with the ids of its items."""
    found: dict[str, set[str]] = defaultdict(set)
    for item, text in items:
        words = normalised(text).split()
        for i in range(max(1, len(words) - size + 1) if words else 0):
            found[b" ".join(words[i : i + size]).decode("latin-1")].add(item)
    return {w: sorted(ids) for w, ids in found.items()}


def automaton(found: dict[str, list[str]]) -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for window, ids in found.items():
        machine.add_word(f" {window} ", (window.count(" ") + 1, ids))
    machine.make_automaton()
    return machine


def scan(text: str | None, machine: ahocorasick.Automaton, line_size: int = 0) -> tuple[int, list[tuple[int, int]], set[str]]:
    """(words, merged runs of hit words as (first, last), items) of one text; hits of fewer than ``line_size`` words count only as whole lines."""
    words = normalised(text).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    hits = list(machine.iter(line)) if len(machine) else []
    if not hits:
        return len(words), [], set()
    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == _SPACE)
    last = np.searchsorted(spaces, [at for at, _ in hits]) - 1
    found = [((int(w) - size + 1, int(w)), ids) for w, (_, (size, ids)) in zip(last, hits, strict=True)]
    if any(b - a + 1 < line_size for (a, b), _ in found):
        lines = line_runs(text)
        found = [(run, ids) for run, ids in found if run[1] - run[0] + 1 >= line_size or run in lines]
    return len(words), merged([run for run, _ in found]), {i for _, ids in found for i in ids}


def line_runs(text: str) -> set[tuple[int, int]]:
    """The words of each line as (first, last)."""
    edges = np.cumsum([0, *(len(normalised(line).split()) for line in text.split("\n"))]).tolist()
    return {(a, b - 1) for a, b in zip(edges, edges[1:]) if a < b}


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words in runs that neither overlap nor touch."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def character_spans(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of words as (start, end) character positions in the original text."""
    if not runs:
        return []
    data = np.frombuffer(normalised(text), np.uint8)
    word = np.concatenate([[False], data != _SPACE, [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    # Bytes that begin a character: counting them turns byte positions into character positions.
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8) & 0xC0) != 0x80)])
    return [(int(chars[starts[a]]), int(chars[ends[b]])) for a, b in runs]


def find_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, automaton_bytes: int = AUTOMATON_BYTES, carry: tuple[str, ...] = (), short_as_lines: bool = False, id_column: str = "doc_id", text_column: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """For every document the words and passages it shares with benchmark items.

    Returns the document's id and the columns named in ``carry`` (with any, the text too), then n_words,
    n_hit (words inside any window of an item), items (ids of items with a
    window in the text, sorted) and spans (start and end of each shared passage
    as character positions in the original text).

    All windows go into one automaton, sent to every task, and each text is
    scanned once; documents aren't shuffled. Items of more than
    ``automaton_bytes`` in all are split into groups, and the documents are
    scanned once for each group.

    An item of fewer than ``window`` words is one window. It is found anywhere
    in a text, or with ``short_as_lines`` only where it makes up a whole line:
    a short answer may be a word that most texts have.

    Null texts have no words. Items without words or without an id match
    nothing. Repeated documents and items count like single ones. A column in
    ``carry`` must not have the name of a result.
    """
    spark = docs.sparkSession
    names = [id_column, *carry]
    if clash := {"n_words", "n_hit", "items", "spans", text_column} & {*names}:
        raise ValueError(f"columns with the names of results: {sorted(clash)}")
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).where("item is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-size // automaton_bytes))
    rows = docs.select(F.struct(*names).alias("row"), F.col(text_column).alias("text"), F.lit(0).cast("long").alias("n_words"), F.array().cast("array<struct<first:int,last:int>>").alias("hits"), F.array().cast("array<string>").alias("items"))
    kind = rows.schema["row"].dataType.simpleString()
    for group in range(groups):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(groups)) == group).collect()
        sent = spark.sparkContext.broadcast(windows([(r["item"], r["text"]) for r in own], window))
        if group:  # one automaton at a time in a task's memory
            rows = write_table(rows, new_run_dir(spark, "benchmark_scan"))
        rows = rows.mapInArrow(_scanner(sent, window if short_as_lines else 0), f"row {kind}, text string, {_STATE}, spans array<struct<start:int,end:int>>").select("row", "text", "n_words", "hits", "items", "spans")
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"] + 1)
    return rows.select(*[F.col("row")[n].alias(n) for n in names], "n_words", n_hit.alias("n_hit"), "items", "spans", *([F.col("text").alias(text_column)] if carry else []))


def _scanner(sent, line_size: int):
    run, span = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = automaton(sent.value)
        for batch in batches:
            counts, hits, items, spans = [], [], [], []
            for text, before, known in zip(batch["text"], batch["hits"], batch["items"], strict=True):
                text = text.as_py()
                n, runs, ids = scan(text, machine, line_size)
                runs = merged(runs + [(h["first"], h["last"]) for h in before.as_py()])
                counts.append(n)
                hits.append([{"first": a, "last": b} for a, b in runs])
                items.append(sorted(ids.union(known.as_py())))
                spans.append([{"start": a, "end": b} for a, b in character_spans(text, runs)])
            yield pa.RecordBatch.from_arrays([batch["row"], batch["text"], pa.array(counts, pa.int64()), pa.array(hits, run), pa.array(items, pa.list_(pa.string())), pa.array(spans, span)], names=["row", "text", "n_words", "hits", "items", "spans"])

    return work
