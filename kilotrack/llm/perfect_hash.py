"""A minimal perfect hash: n distinct 64-bit keys onto the slots 0 to n-1, in about four bits a key."""

from __future__ import annotations

import struct

import numpy as np

#: Bits of a level for each key that reaches it.
_BITS_PER_KEY = 2


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Levels of bits. A key sits in the first level where no other key left shares its bit.

    A key's slot is the number of bits set before its own. A key that wasn't
    there when the hash was built gets no slot or any other key's slot, so
    callers compare a stored fingerprint.
    """

    def __init__(self, sizes: list[int], words: np.ndarray):
        self.sizes = sizes  # bits of each level, multiples of 64
        self.words = words
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """From an array of distinct uint64 keys."""
        left, sizes, levels = np.asarray(keys, np.uint64), [], []
        while len(left):
            if len(sizes) > 200:
                raise ValueError("keys of a perfect hash must be distinct")
            size = -(-_BITS_PER_KEY * len(left) // 64) * 64
            at = _bit(left, len(sizes), size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            left = left[~alone[at]]
        return cls(sizes, np.concatenate(levels) if levels else np.zeros(0, np.uint64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that can't be in it."""
        keys = np.asarray(keys, np.uint64)
        out, left, first = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            if not len(left):
                break
            at = _bit(keys[left], level, size)
            word, bit = (at >> np.uint64(6)).astype(np.int64) + first, np.uint64(1) << (at & np.uint64(63))
            here = (self.words[word] & bit) != 0
            out[left[here]] = self._before[word[here]] + np.bitwise_count(self.words[word[here]] & (bit[here] - np.uint64(1)))
            left, first = left[~here], first + size // 64
        return out

    def to_bytes(self) -> bytes:
        return struct.pack(f"<I{len(self.sizes)}Q", len(self.sizes), *self.sizes) + self.words.astype("<u8").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        (n,) = struct.unpack_from("<I", data)
        sizes = list(struct.unpack_from(f"<{n}Q", data, 4))
        return cls(sizes, np.frombuffer(data, "<u8", sum(sizes) // 64, 4 + 8 * n))


def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    return mix(keys + salt) % np.uint64(size)
