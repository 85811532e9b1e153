"""Word shingles of whole texts as sets of 64-bit hashes, worked out for a batch of texts at a time."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

from kilotrack.llm.perfect_hash import mix

_STEP = 0x9E3779B97F4A7C15
_CHUNK = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# A random number for each byte; A-Z count as a-z and white space as nothing.
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_BYTES[65:91] = _BYTES[97:123]
_BYTES[_SPACE] = 0


@functools.lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, starts: np.ndarray, numbers: np.ndarray = _BYTES) -> np.ndarray:
    """A hash for each word: its bytes' ``numbers`` times powers of an odd number, taken relative to the word's start."""
    out, word = np.empty(len(starts), np.uint64), 0
    while word < len(starts):
        first = starts[word]
        end = max(word + 1, int(np.searchsorted(starts, first + _CHUNK)))
        last = starts[end] if end < len(starts) else len(data)
        size = 1 << max(_CHUNK.bit_length(), int(last - first).bit_length())
        own = starts[word:end] - first
        sums = np.add.reduceat(numbers[data[first:last]] * _powers(_STEP, size)[: last - first], own)
        out[word:end] = sums * _powers(pow(_STEP, -1, 2**64), size)[own]
        word = end
    return mix(out)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text its distinct shingles of ``size`` words, as sorted hashes.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text
    of fewer words is one shingle; one without words, or null, has none.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return []
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    word = ~_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    text_starts = bounds[:-1][bounds[:-1] < len(data)]
    begins[text_starts] = word[text_starts]
    starts = np.flatnonzero(begins)
    words = word_hashes(data, starts)
    edges = np.searchsorted(starts, bounds)
    weights = _powers(0xD1342543DE82EF95, 64)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs += words[k : k + len(runs)] * weights[k + 1]
    runs = mix(runs)
    out = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        if b - a >= size:
            own = np.sort(runs[a : b - size + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif b > a:
            out.append(mix((words[a:b] * weights[1 : b - a + 1]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
