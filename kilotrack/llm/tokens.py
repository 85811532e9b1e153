"""Token ids of whole texts, encoded once per distinct word.

A byte-pair tokenizer first cuts a text into words and then encodes each word
by itself, so equal words always give equal ids. Most words of a corpus are
repeats; remembering the ids of the words already met makes encoding many
times faster than handing every text to the tokenizer, with the same ids.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import unicodedata

from tokenizers import Tokenizer

#: A word is remembered only up to this length, and by default this many words at a time (about 120 MB).
LONGEST_WORD = 48
MOST_WORDS = 700_000

# White space after a space: the only places where cutting before every space could cut a
# run of white space in another way than the tokenizer does.
_SPACE_RUN = re.compile(r" \s")
_INNER_SPACE = re.compile(r"\s \s")
_MARKS = frozenset(".,;:!?")

# Byte-level vocabularies write each byte as one visible character: printable Latin-1 as
# itself, the other bytes, in order, as the characters from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_SYMBOLS = {b: 256 + i for i, b in enumerate(_HIDDEN)}
_SPACE_SYMBOL = chr(_BYTE_SYMBOLS[32])


def _packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _Words(dict):
    """word -> what ``encode`` gives for it, worked out when the word is first met."""

    def __init__(self, encode, most: int):
        super().__init__()
        self._encode, self._most = encode, most

    def __missing__(self, word):
        value = self._encode(word)
        if len(word) <= LONGEST_WORD:
            if len(self) >= self._most:
                self.clear()  # common words come back at once
            self[word] = value
        return value


class TextEncoder:
    """Ids and token counts of whole texts, equal to those of the tokenizer in ``path``.

    The tokenizer runs with its defaults and adds no special tokens; special
    strings inside a text become their ids. Null texts count as empty.
    Tokenizers whose words reach across spaces are not cut into words: every
    text then goes to the tokenizer whole.
    """

    def __init__(self, path: str, most_words: int = MOST_WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._special = [t["content"] for t in spec.get("added_tokens") or []]
        self._kind = _word_kind(spec)
        self._ids = _Words(lambda w: self._word_ids(w, ""), most_words)
        self._spaced_ids = _Words(lambda w: self._word_ids(w, " "), most_words)
        self._counts = _Words(lambda w: len(self._word_ids(w, "")) // 4, most_words)
        self._spaced_counts = _Words(lambda w: len(self._word_ids(w, " ")) // 4, most_words)

    def _text_ids(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _word_ids(self, word: str, space: str) -> bytes:
        """Ids of one word, after ``space``. Letters with a mark or a line break behind them are two or more words."""
        if word.isalpha():
            return self._letter_ids(space + word)
        if word[-1:] in _MARKS and word[:-1].isalpha():
            return (self._spaced_ids if space else self._ids)[word[:-1]] + self._ids[word[-1]]
        head, line, tail = word.partition("\n")
        if line and head and tail and not (head[-1].isspace() or tail[0].isspace()):
            return self._word_ids(head, space) + self._ids[line] + self._word_ids(tail, "")
        return self._text_ids(space + word)

    def _letter_ids(self, word: str) -> bytes:
        """Ids of a run of letters straight from the merge table, without the search for words."""
        if word.isascii():
            symbols = word.replace(" ", _SPACE_SYMBOL)
        else:
            symbols = word.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
        return _packed([t.id for t in self.tokenizer.model.tokenize(symbols)])

    def words(self, text: str) -> tuple[str, list[str]] | None:
        """(first word, the words that follow a space); None if this text can't be cut at its spaces."""
        if self._kind == "unspaced":
            plain = text.lower() if text.isascii() else unicodedata.normalize("NFC", text).lower()
            # A capital sigma's lower case depends on its neighbours only in Python; special strings may appear by lowering.
            if "\u03a3" in text or any(s in plain for s in self._special) or not unicodedata.is_normalized("NFC", plain):
                return None
            return "", plain.replace("\n", " ").split(" ")
        if self._kind != "spaced" or any(s in text for s in self._special):
            return None
        if _SPACE_RUN.search(text) and _INNER_SPACE.search(text):
            return None
        first, *rest = text.split(" ")
        return first, rest

    def ids(self, text: str | None) -> bytes:
        """All ids of the text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        words = self.words(text)
        if words is None:
            return self._text_ids(text)
        table = self._ids if self._kind == "unspaced" else self._spaced_ids
        return self._ids[words[0]] + b"".join(map(table.__getitem__, words[1]))

    def piece_counts(self, spaced: bool = True) -> dict[str, int]:
        """Token count of each distinct word; ``spaced`` for words that follow a space."""
        return self._spaced_counts if spaced and self._kind == "spaced" else self._counts


def _word_kind(spec: dict) -> str:
    """How the tokenizer treats spaces: a word keeps the space before it, spaces are dropped, or anything else."""
    pre, normalizer = spec.get("pre_tokenizer") or {}, spec.get("normalizer")
    if pre.get("type") == "ByteLevel" and pre.get("use_regex") and not pre.get("add_prefix_space") and not normalizer:
        return "spaced"
    steps = [s.get("type") for s in pre.get("pretokenizers") or []]
    folds = [s.get("type") for s in (normalizer or {}).get("normalizers") or []]
    if steps == ["Split", "ByteLevel"] and folds == ["NFC", "Replace", "Lowercase"]:
        split = pre["pretokenizers"][0]
        pattern = split["pattern"].get("Regex", "")
        if split["behavior"] == "Removed" and split["invert"] and pattern.endswith(r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"):
            return "unspaced"
    return "other"


@functools.lru_cache(maxsize=4)
def encoder(path: str, most_words: int = MOST_WORDS) -> TextEncoder:
    """This process's encoder for the tokenizer file ``path``; up to ``most_words`` in each table stay known between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path, most_words)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
