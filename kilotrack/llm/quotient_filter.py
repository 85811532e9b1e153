"""Counting quotient filters: exact counts of n-grams of word ids, a few bytes each.

An n-gram is k ids of ``bits`` bits. A permutation, which can be undone, spreads
n-grams evenly over the first id's range. The top bits of the permuted number are
the quotient, everything else the remainder. Entries are kept in order, so a
quotient costs a bit and a little, and only remainders and counts are written out.
As the whole remainder is kept, two n-grams never share a count, and the ids can
be read back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))
_INVERSES = tuple(np.uint64(pow(int(f), -1, 2**64)) for f in _FACTORS)

Columns = list[np.ndarray]  # a column of numbers for each place of the n-gram


@dataclass(frozen=True)
class Layout:
    """How n-grams are cut up: ``bits`` an id and ``quotient_bits`` are multiples of 8; a filter has 2 ** ``shard_bits`` parts."""

    bits: int
    shard_bits: int

    @property
    def quotient_bits(self) -> int:
        return 16 if self.shard_bits <= 10 else 24

    @property
    def mask(self) -> np.uint64:
        return np.uint64(2**self.bits - 1)

    def _scramble(self, x: np.ndarray) -> np.ndarray:
        half = np.uint64(self.bits // 2)
        for factor in _FACTORS:
            x = (x * factor) & self.mask
            x = x ^ (x >> half)
        return x

    def _unscramble(self, x: np.ndarray) -> np.ndarray:
        half = np.uint64(self.bits // 2)
        for inverse in reversed(_INVERSES):
            x = ((x ^ (x >> half)) * inverse) & self.mask
        return x

    def _rest(self, ids: Columns) -> np.ndarray:
        out = np.zeros(len(ids[0]), np.uint64)
        for column in reversed(ids[1:]):
            out = self._scramble((column + out) & self.mask)
        return out

    def permute(self, ids: Columns) -> Columns:
        """The same n-grams with their first id replaced by a number that all of their ids decide."""
        return [self._scramble((ids[0] + self._rest(ids)) & self.mask), *ids[1:]]

    def restore(self, permuted: Columns) -> Columns:
        return [(self._unscramble(permuted[0]) - self._rest(permuted)) & self.mask, *permuted[1:]]


def summed(entries: Columns, counts: np.ndarray) -> tuple[Columns, np.ndarray]:
    """Distinct entries in order of their first number, with the sum of their counts."""
    if not len(counts):
        return entries, counts
    order = np.argsort(entries[0], kind="stable")  # filters are sorted already: this merges them
    for _ in range(2):
        ordered = [c[order] for c in entries]
        first = np.ones(len(order), bool)
        first[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in ordered])
        if np.array_equal(first[1:], ordered[0][1:] != ordered[0][:-1]):
            break
        order = np.lexsort(entries[::-1])  # different n-grams have the same first number
    return [c[first] for c in ordered], np.add.reduceat(counts[order], np.flatnonzero(first))


def write_parts(entries: Columns, counts: np.ndarray, layout: Layout) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """(part, runs, remainders, counts) for each part of a filter over permuted, ordered and distinct entries."""
    quotients = (entries[0] >> np.uint64(layout.bits - layout.quotient_bits)).astype(np.int64)
    width = layout.quotient_bits - layout.shard_bits
    sizes = [(layout.bits - layout.quotient_bits) // 8] + [layout.bits // 8] * (len(entries) - 1)
    remainders = np.hstack([np.ascontiguousarray(c).view(np.uint8).reshape(-1, 8)[:, :n] for c, n in zip(entries, sizes, strict=True)])
    edges = np.searchsorted(quotients >> width, np.arange(2**layout.shard_bits + 1))
    for part in np.flatnonzero(np.diff(edges)).tolist():
        own = slice(edges[part], edges[part + 1])
        n = edges[part + 1] - edges[part]
        # A one for each entry, and a zero where the next quotient begins.
        runs = np.zeros((1 << width) + n, bool)
        runs[quotients[own] - (part << width) + np.arange(n)] = True
        large = counts[own][counts[own] >= 255]
        yield part, np.packbits(runs).tobytes(), remainders[own].tobytes(), np.minimum(counts[own], 255).astype(np.uint8).tobytes() + large.astype("<i8").tobytes()


def read_part(part: int, runs: bytes, remainders: bytes, counts: bytes, size: int, layout: Layout) -> tuple[Columns, np.ndarray]:
    """The permuted entries of ``size`` ids and their counts, from what ``write_parts`` gave."""
    width = layout.quotient_bits - layout.shard_bits
    sizes = [(layout.bits - layout.quotient_bits) // 8] + [layout.bits // 8] * (size - 1)
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(runs, np.uint8)))
    n, start, entries = len(ones), 0, []
    rows = np.frombuffer(remainders, np.uint8).reshape(n, sum(sizes))
    for length in sizes:
        column = np.zeros((n, 8), np.uint8)
        column[:, :length] = rows[:, start : start + length]
        entries.append(column.view(np.uint64)[:, 0])
        start += length
    quotients = (ones - np.arange(n) + (part << width)).astype(np.uint64)
    entries[0] = entries[0] | (quotients << np.uint64(layout.bits - layout.quotient_bits))
    total = np.frombuffer(counts, np.uint8, count=n).astype(np.int64)
    total[total == 255] = np.frombuffer(counts, "<i8", offset=n)
    return entries, total
