"""Pack the token ids of documents into training sequences of a few fixed lengths."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilotrack.llm.tokens import MOST_WORDS, encoder

#: Sequence lengths, shortest first. Each is a power of two.
TIERS = (256, 512, 1024, 2048)
#: Tokens that a task gathers before it packs them.
POOL_TOKENS = 1_000_000
#: Tokens of one training step.
STEP_TOKENS = 16 * 2048

Piece = tuple[int, int, int]  # document (its place in the pool), start, length


def pack_pool(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[Piece]]]:
    """Cut and pack documents of the given lengths into (size, pieces) sequences without any padding.

    A document longer than the longest tier gives whole sequences of its own,
    and its rest counts as a shorter document. Each rest goes to the shortest
    tier that holds it. Tiers are packed from the longest to the shortest: a
    sequence starts with the tier's longest document left, and its gap takes
    the longest shorter documents that fit. Only when none fits is a document
    cut, and what is left of it waits for another gap. When the documents run
    out, the last sequence is cut into shorter powers of two.
    """
    top = tiers[-1]
    sequences: list[tuple[int, list[Piece]]] = []
    stock: list[tuple[int, int, int]] = []  # length, document, start; shortest first
    for doc, length in enumerate(lengths):
        whole = length - length % top
        sequences += [(top, [(doc, start, top)]) for start in range(0, whole, top)]
        if length > whole:
            stock.append((length - whole, doc, whole))
    stock.sort()
    while stock:
        size = next(t for t in tiers if t >= stock[-1][0])
        gap, pieces = size, []
        while gap and stock:
            fits = bisect_right(stock, (gap, float("inf"), 0))
            length, doc, start = stock.pop(fits - 1 if fits else 0)
            if length > gap:
                insort(stock, (length - gap, doc, start + gap))
                length = gap
            pieces.append((doc, start, length))
            gap -= length
        sequences += [(size, pieces)] if not gap else _cut_to_powers(pieces, size - gap)
    return sequences


def _cut_to_powers(pieces: list[Piece], total: int) -> list[tuple[int, list[Piece]]]:
    """The same pieces in sequences whose sizes are the powers of two that sum to ``total``."""
    sequences, rest = [], list(pieces)
    for bit in range(total.bit_length() - 1, -1, -1):
        gap = total & (1 << bit)
        if not gap:
            continue
        own: list[Piece] = []
        while gap:
            doc, start, length = rest.pop(0)
            if length > gap:
                rest.insert(0, (doc, start + gap, length - gap))
                length = gap
            own.append((doc, start, length))
            gap -= length
        sequences.append((1 << bit, own))
    return sequences


def step_groups(sequences: list[tuple[int, list[Piece]]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step for each sequence: steps hold one size, and about equal tokens and attention cost.

    The cost of a sequence is the sum of its pieces' squared lengths. Within a
    size, sequences are dealt from the dearest to the cheapest, back and forth
    over the steps.
    """
    steps, first = [0] * len(sequences), 0
    for size in sorted({size for size, _ in sequences}, reverse=True):
        own = [i for i, (s, _) in enumerate(sequences) if s == size]
        own.sort(key=lambda i: (-sum(n * n for _, _, n in sequences[i][1]), i))
        count = -(-len(own) * size // step_tokens)
        for rank, i in enumerate(own):
            lap, place = divmod(rank, count)
            steps[i] = first + (place if lap % 2 == 0 else count - 1 - place)
        first += count
    return steps


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, tiers: tuple[int, ...] = TIERS, pool_tokens: int = POOL_TOKENS, step_tokens: int = STEP_TOKENS, most_words: int = MOST_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and pack all ids into sequences as long as one of ``tiers``.

    Returns a row per piece: the document's id, start (its ids before the
    piece), length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id, offset (in the sequence), sequence_size and step. Each id is
    in exactly one piece. A task packs what it reads, a pool of about
    ``pool_tokens`` at a time, so nothing is shuffled and a task's memory
    doesn't grow with the table; a rerun task gives the same rows. Only the
    end of a pool has sequences shorter than the shortest tier. A worker
    remembers the ids of up to ``most_words`` words; fewer take less memory
    and more time, with the same result.

    Null and empty texts are documents of one token, the end id. Repeated rows
    are packed as often as they occur; null ids are kept. Other columns of
    ``docs`` are left out.
    """
    id_type = docs.schema[id_column].dataType
    names = [id_column, "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_size", "step"]
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer, most_words)
        next_id = next_step = (TaskContext.get().partitionId() << 36)
        for keys, ids in _pools(batches, lambda text: tokens.ids(text) + end, pool_tokens):
            sequences = pack_pool([len(x) // 4 for x in ids], tiers)
            steps = step_groups(sequences, step_tokens)
            rows = []
            for i, ((size, pieces), step) in enumerate(zip(sequences, steps, strict=True)):
                offset = 0
                for doc, start, length in pieces:
                    rows.append((keys[doc], start, length, ids[doc][4 * start : 4 * (start + length)], len(ids[doc]) // 4, next_id + i, offset, size, next_step + step))
                    offset += length
            next_id += len(sequences)
            next_step += max(steps, default=-1) + 1
            columns = list(zip(*rows, strict=True))
            kinds = [keys_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    from pyspark.sql.pandas.types import to_arrow_type

    keys_type = to_arrow_type(id_type)
    schema = f"`{id_column}` {id_type.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, sequence_size int, step long"
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(pack, schema)


def _pools(batches: Iterator[pa.RecordBatch], encode, pool_tokens: int) -> Iterator[tuple[list, list[bytes]]]:
    keys, ids, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch["id"], batch["text"], strict=True):
            keys.append(key.as_py())
            ids.append(encode(text.as_py()))
            size += len(ids[-1]) // 4
            if size >= pool_tokens:
                yield keys, ids
                keys, ids, size = [], [], 0
    if keys:
        yield keys, ids
