"""Token counts of whole texts, from the token count of each distinct word."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilotrack.llm.tokens import TextEncoder, encoder


def count_tokens(text: str | None, tokens: TextEncoder) -> int:
    """Tokens of one text: each distinct word's count times how often the text has it."""
    if not text:
        return 0
    words = tokens.words(text)
    if words is None:
        return len(tokens.tokenizer.encode(text, add_special_tokens=False))
    first, rest = words
    pieces = tokens.piece_counts()
    return tokens.piece_counts(spaced=False)[first] + sum(n * pieces[w] for w, n in Counter(rest).items())


def token_counts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) for every row of ``docs``.

    ``tokenizer`` is a tokenizer file that every worker can open. A word's
    tokens are counted the first time a worker meets it; after that a text
    costs one word count and one look-up per distinct word, and no ids are
    built. Nothing is shuffled, so a frequent word or source is no hot spot.

    Null and empty texts have no bytes and no tokens. Rows stay as they are:
    repeated rows and null ids are counted like any other. Other columns of
    ``docs`` are left out.
    """
    id_type = docs.schema[id_column].dataType
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        for batch in batches:
            n = [count_tokens(text.as_py(), tokens) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_bytes"], pa.array(n, pa.int64())], names=[id_column, "n_bytes", "n_tokens"])

    return rows.mapInArrow(count, f"`{id_column}` {id_type.simpleString()}, n_bytes long, n_tokens long")
