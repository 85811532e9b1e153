"""Find documents that share most of their word shingles.

Two sets of sizes a and b with a Jaccard similarity of at least t differ in at
most (a + b)(1 - t)/(1 + t) shingles. The join rests on that bound twice:

* Shingles are dealt by hash to more groups than may differ, so similar sets
  have a group in common that isn't empty. Groups are the keys by which sets
  meet: rows are never compared without one.
* The number of a set's shingles in each of 128 coarser groups is a point. Two
  sets share at most the sum of the smaller of their counts, and a set shares at
  most that much with any set below a tree node that holds the largest counts
  of its members. Pairs that the tree finds must also differ in few enough of
  their parities: whether the number of shingles in each of many small groups
  is odd. Sets that such pairs connect form clusters. Each cluster is compared
  shingle by shingle where its texts are brought together, and only while two
  sets aren't linked through others. Tasks return clusters and links as one row
  for a set at most, never all pairs of a group of copies.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilotrack.llm.components import components
from kilotrack.llm.perfect_hash import mix
from kilotrack.llm.shingles import shingle_sets
from kilotrack.plans.outputs import write_table
from kilotrack.session import new_run_dir

#: Coordinates of a point.
COORDINATES = 128
#: Sizes in one band differ by this factor at most; a band has one number of groups.
_BAND = 1.35
#: Keys that a task gathers before it hands them on, and keys in one bucket.
_GATHERED = 2_000_000
_BUCKET_KEYS = 1_000_000
#: Sets compared with one hub in a row.
_HUB_ROWS = 2000
#: Sets of one key in a block, about; a task compares two blocks at a time. A set counts once more for each _LONG shingles.
BLOCK_SETS = 2000
_LONG = 1000

_EDGES = (np.arange(1, COORDINATES, dtype=np.uint64) * np.uint64(2**64 // COORDINATES)).astype(np.uint64)


def needed(a, b, percent: int):
    """Shingles that sets of sizes a and b must share: the least whole number i with 100 i >= percent (a + b - i)."""
    return -(-(percent * (a + b)) // (100 + percent))


@functools.lru_cache(maxsize=4096)
def _band(size: int) -> int:
    return int(math.log(size) / math.log(_BAND) + 1e-9)


@functools.lru_cache(maxsize=4096)
def _groups(band: int, percent: int) -> tuple[np.ndarray, int] | None:
    """Upper edges of the groups of a band, and how many may be empty; None if only equal sets are similar there."""
    largest = math.ceil(_BAND ** (band + 1)) + 1
    differ = 2 * largest * (100 - percent) // (100 + percent)
    if not differ:
        return None
    empty = 1 + differ // 20
    groups = differ + 1 + empty
    return np.array([(i * 2**64) // groups for i in range(1, groups)], np.uint64), empty


def set_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set: similar sets have one in common.

    Each key is the content of one group. With e groups more than can differ,
    e + 1 groups are the same in both sets; if neither has more than e empty
    groups, one of these has shingles. Sets with more add their empty groups.
    """
    size, sums, keys = len(shingles), None, []
    for band in range(_band(size), _band(size * 100 // percent) + 1) if size else ():
        if (groups := _groups(band, percent)) is None:
            continue
        if sums is None:
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)), dtype=np.uint64)])
        edges = np.concatenate([[0], np.searchsorted(shingles, groups[0]), [size]])
        content = mix(sums[edges[1:]] - sums[edges[:-1]]) + np.arange(len(edges) - 1, dtype=np.uint64) + np.uint64(band << 32)
        empty = edges[1:] == edges[:-1]
        keys.append(mix(content if empty.sum() > groups[1] else content[~empty]))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _print(shingles: np.ndarray) -> int:
    """A number for the whole set; equal sets have equal ones."""
    return int(mix(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def point(shingles: np.ndarray) -> bytes:
    """The set's size in four bytes, then a byte for each coordinate; 255 stands for any larger count too."""
    counts = np.diff(np.concatenate([[0], np.searchsorted(shingles, _EDGES), [len(shingles)]]))
    return len(shingles).to_bytes(4, "little") + np.minimum(counts, 255).astype(np.uint8).tobytes()


def read_points(points: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(coordinates, sizes) of stored points. A count of 255 or more is read as one that no bound can exclude."""
    rows = np.frombuffer(b"".join(points), np.uint8).reshape(-1, 4 + COORDINATES)
    counts = rows[:, 4:].astype(np.int64)
    return np.where(counts == 255, 2**32, counts), rows[:, :4].copy().view("<u4")[:, 0].astype(np.int64)


def parities(shingles: np.ndarray) -> bytes:
    """A bit for each of as many groups as the set has shingles, or up to twice as many: whether its count there is odd."""
    groups = 1 << max(6, (len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(groups - 1)).astype(np.int64), minlength=groups)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def read_parities(stored: list[bytes]) -> np.ndarray:
    """A row of 64-bit words for each set, all with as many groups as the smallest has.

    Two rows differ in at most as many bits as there are shingles that only one of the sets has.
    """
    lengths = np.array([len(row) for row in stored])
    out = np.empty((len(stored), lengths.min() // 8), np.uint64)
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        words = np.frombuffer(b"".join([stored[i] for i in own]), np.uint64).reshape(len(own), -1)
        while words.shape[1] > out.shape[1]:
            half = words.shape[1] // 2
            words = words[:, :half] ^ words[:, half:]  # half as many groups, each of two
        out[own] = words
    return out


class CountTree:
    """A packed tree over points in order of size; each node holds the largest counts and the sizes below it."""

    LEAF = 32

    def __init__(self, points: np.ndarray, sizes: np.ndarray, labels: np.ndarray):
        # Points of one size lie next to those with similar first coordinates.
        order = np.lexsort((*points.T[:4], sizes))
        self.order, self.points, self.sizes, self.labels = order, points[order].astype(np.int64), sizes[order].astype(np.int64), labels[order]
        self.places = np.argsort(order)
        starts = np.arange(0, len(order), self.LEAF)
        self.levels = [(np.maximum.reduceat(self.points, starts), np.minimum.reduceat(self.sizes, starts), np.maximum.reduceat(self.sizes, starts))]
        while len(self.levels[-1][0]) > 1:
            tops, low, high = self.levels[-1]
            starts = np.arange(0, len(tops), self.LEAF)
            self.levels.append((np.maximum.reduceat(tops, starts), np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def link(self, a: int, b: int) -> None:
        """Give the points at places a and b, and all that share their labels, the lesser label."""
        low, high = sorted((self.labels[self.places[a]], self.labels[self.places[b]]))
        self.labels[self.labels == high] = low

    def pairs(self, percent: int, asking: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of the pairs with different labels that may be similar, each once.

        With ``asking``, a truth value for each point, only pairs of one that asks and one that doesn't.
        Without it, all points ask but those with the most frequent label, which need no pairs among each other.
        Points linked between two results are left out of the later one.
        """
        if asking is None:
            names, counts = np.unique(self.labels, return_counts=True)
            asks, before = self.labels != names[counts.argmax()], True
        else:
            asks, before = asking[self.order], False
        for i in np.flatnonzero(asks):
            point, size = self.points[i], self.sizes[i]
            nodes = np.zeros(1, np.int64)
            for level in range(len(self.levels) - 1, -1, -1):
                tops, low, high = self.levels[level]
                fits = (low[nodes] * percent <= 100 * size) & (high[nodes] * 100 >= percent * size)
                fits &= np.minimum(tops[nodes], point).sum(1) >= needed(size, np.maximum(low[nodes], -(-percent * size // 100)), percent)
                nodes = nodes[fits]
                width, count = self.LEAF, len(self.levels[level - 1][0]) if level else len(self.order)
                nodes = (nodes[:, None] * width + np.arange(width)).ravel()
                nodes = nodes[nodes < count]
            nodes = nodes[(~asks[nodes] | (before & (nodes > i))) & (self.labels[nodes] != self.labels[i])]
            nodes = nodes[np.minimum(self.points[nodes], point).sum(1) >= needed(size, self.sizes[nodes], percent)]
            if len(nodes):
                yield np.full(len(nodes), self.order[i]), self.order[nodes]


def _table(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([v if isinstance(v, (pa.Array, pa.ChunkedArray)) else pa.array(v) for v in columns.values()], names=list(columns))


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, rows):
            yield batch.slice(low, rows)


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """(id, n_shingles, set, point, odd) of each row; set is a number for the whole set, null if it is empty."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sets = shingle_sets(batch["text"], size)
            yield _table({"id": batch["id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "set": pa.array([_print(s) if len(s) else None for s in sets], pa.int64()), "point": pa.array([point(s) for s in sets], pa.binary()), "odd": pa.array([parities(s) for s in sets], pa.binary())})

    return docs.mapInArrow(work, "id long, n_shingles long, set long, point binary, odd binary")


def _meetings(docs: DataFrame, size: int, percent: int, buckets: int) -> DataFrame:
    """(key, member, hub) for each key that two or more sets have: the sets, each with one set that has the key too.

    Keys travel as arrays, a row per bucket. A key that a task has met several
    times goes on once, with its least set, and the others stay linked to that
    one; so a key of very many sets costs its bucket a row per task.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, members, n, turn = [], [], 0, 0
        for batch in _slices(batches):
            known = {_print(s): s for s in shingle_sets(batch["text"], size) if len(s)}
            for name, shingles in known.items():
                keys.append(set_keys(shingles, percent))
                members.append(np.full(len(keys[-1]), name, np.int64))
                n += len(keys[-1])
            if n >= _GATHERED:
                yield from hand_on(np.concatenate(keys), np.concatenate(members), turn)
                keys, members, n, turn = [], [], 0, turn + 1
        if n:
            yield from hand_on(np.concatenate(keys), np.concatenate(members), turn)

    def hand_on(key: np.ndarray, member: np.ndarray, turn: int) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((member, key))
        key, member = key[order], member[order]
        fresh = np.concatenate([[True], (key[1:] != key[:-1]) | (member[1:] != member[:-1])])
        key, member = key[fresh], member[fresh]
        first = np.concatenate([[True], key[1:] != key[:-1]])
        counts = np.diff(np.append(np.flatnonzero(first), len(key)))
        hub = np.repeat(member[first], counts)
        alone = first & np.repeat(counts == 1, counts)
        # Keys that met no other set here are marked by a hub of their own bucket's making.
        bucket = np.where(first, (key % np.uint64(buckets)).astype(np.int64), -1 - (np.arange(len(key)) // 50_000 + turn) % buckets)
        order = np.argsort(bucket, kind="stable")
        edges = np.flatnonzero(np.concatenate([[True], np.diff(bucket[order]) != 0]))
        for own in np.split(order, edges[1:]):
            yield _table({"bucket": [int(bucket[own[0]])], "keys": pa.array([key[own].tobytes()], pa.binary()), "members": pa.array([member[own].tobytes()], pa.binary()), "hubs": pa.array([hub[own].tobytes() if bucket[own[0]] < 0 else b""], pa.binary()), "alone": pa.array([np.packbits(alone[own]).tobytes()], pa.binary())})

    def meet(table: pa.Table) -> pa.Table:
        column = lambda name, kind: np.concatenate([np.frombuffer(x.as_py(), kind) for x in table[name]])
        key, member, hub = column("keys", np.uint64), column("members", np.int64), column("hubs", np.int64)
        alone = np.concatenate([np.unpackbits(np.frombuffer(a.as_py(), np.uint8), count=len(k.as_py()) // 8).astype(bool) for a, k in zip(table["alone"], table["keys"], strict=True)])
        if table["bucket"][0].as_py() >= 0:
            order = np.lexsort((member, key))
            key, member, alone = key[order], member[order], alone[order]
            first = np.concatenate([[True], key[1:] != key[:-1]])
            counts = np.diff(np.append(np.flatnonzero(first), len(key)))
            hub = np.repeat(member[first], counts)
            several = np.repeat(np.maximum.reduceat(member, np.flatnonzero(first)) != member[first], counts)
            met = several | np.repeat(~np.logical_and.reduceat(alone, np.flatnonzero(first)), counts)
            key, member, hub = key[met], member[met], hub[met]
        return pa.table({"key": key.view(np.int64), "member": member, "hub": hub})

    packed = docs.select("text").mapInArrow(gather, "bucket long, keys binary, members binary, hubs binary, alone binary")
    return packed.groupBy("bucket").applyInArrow(meet, "key long, member long, hub long")


def _may_be_similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets whose points allow the similarity."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (p, a), (q, b) = (read_points(batch[c].to_pylist()) for c in ("p", "q"))
            fits = np.minimum(p, q).sum(1) >= needed(a, b, percent)
            yield _table({c: batch[c].filter(pa.array(fits)) for c in ("a", "b")})

    left, right = (sets.select(F.col("set").alias(c), F.col("point").alias(p)) for c, p in (("a", "p"), ("b", "q")))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "p", "q").mapInArrow(work, "a long, b long")


def _texts(names: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """(set, text) of the named sets. Where ids repeat, there are other texts too: readers check that a text gives its set."""
    return docs.join(names.distinct().join(sets.select("set", "id"), "set"), "id").select("set", "text")


def _similar(pairs: DataFrame, docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that are similar, by their shingles. Each b is read once for up to _HUB_ROWS of its pairs."""
    turns = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / _HUB_ROWS).cast("int").alias("turns"))
    hubs = turns.select("b", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"), F.col("b").alias("set"))
    members = pairs.join(turns, "b").select("b", F.pmod(F.xxhash64("a"), F.col("turns")).cast("int").alias("turn"), F.col("a").alias("set"))
    rows = hubs.union(members)
    texts = _texts(rows.select("set"), docs, sets)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, shingles = None, None
        for batch in _slices(batches):
            a, b = [], []
            for own, turn, name, held in zip(batch["b"].to_pylist(), batch["turn"].to_pylist(), batch["set"].to_pylist(), shingle_sets(batch["text"], size), strict=True):
                if _print(held) != name:
                    continue  # another text with the same id
                if name == own:
                    hub, shingles = (own, turn), held
                elif hub == (own, turn):
                    shared = len(held) + len(shingles) - len(np.union1d(held, shingles))
                    if shared >= needed(len(held), len(shingles), percent):
                        a.append(name)
                        b.append(own)
            yield _table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    together = rows.join(texts, "set").select("b", "turn", "set", "text").repartition("b", "turn")
    return together.sortWithinPartitions("b", "turn", F.col("set") != F.col("b")).mapInArrow(compare, "a long, b long")


def _block_pairs(groups: DataFrame, block_sets: int) -> DataFrame:
    """(key, one, two, side, member, label): the members of each two blocks of a key that hold different labels.

    Members are dealt to blocks of about ``block_sets`` by their weight. A label with more has
    blocks of its own, and two blocks of that label never meet; so a large group
    of linked copies costs a comparison with each of the key's other blocks only.
    side is 0 for members of the first block, 1 for those of the second; a block
    with several labels also meets itself, as side 0.
    """
    spark = groups.sparkSession
    labels = groups.groupBy("key", "label").agg(F.sum("weight").alias("n"))
    blocks = F.ceil(F.col("n") / block_sets).cast("int")
    # Written out, so that Spark knows how few they are when it picks the joins.
    large = write_table(labels.where(F.col("n") > block_sets).select("key", "label", blocks.alias("own")), new_run_dir(spark, "large_labels"))
    others = labels.where(F.col("n") <= block_sets).groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") > block_sets)
    others = write_table(others.select("key", blocks.alias("others")), new_run_dir(spark, "large_keys"))
    name = F.xxhash64("member")
    block = F.when(F.col("own").isNotNull(), F.xxhash64("label", F.pmod(name, F.col("own")))).otherwise(F.pmod(name, F.coalesce("others", F.lit(1))))
    dealt = groups.join(large, ["key", "label"], "left").join(others, "key", "left").select("key", "member", "label", block.alias("block"))
    held = write_table(dealt.groupBy("key", "block").agg(F.min("label").alias("low"), F.max("label").alias("high")), new_run_dir(spark, "key_blocks"))
    one, two = (held.select("key", F.col("block").alias(b), F.col("low").alias(f"low_{b}"), F.col("high").alias(f"high_{b}")) for b in ("one", "two"))
    meet = one.join(two, "key").where("one <= two and least(low_one, low_two) < greatest(high_one, high_two)")
    sides = F.when(F.col("one") == F.col("two"), F.array(F.struct(F.col("one").alias("block"), F.lit(0).alias("side")))).otherwise(F.array(F.struct(F.col("one").alias("block"), F.lit(0).alias("side")), F.struct(F.col("two").alias("block"), F.lit(1).alias("side"))))
    meet = meet.select("key", "one", "two", F.explode(sides).alias("s")).select("key", "one", "two", "s.block", "s.side")
    return dealt.join(meet, ["key", "block"]).select("key", "one", "two", "side", "member", "label")


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many shingles two sets have in common."""
    if len(a) > len(b):
        a, b = b, a
    return int(np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a))


def _smaller_side(second: np.ndarray) -> np.ndarray | None:
    """Which sets ask: those of the smaller of two blocks; None if there is one block only."""
    if not second.any():
        return None
    return second if 2 * second.sum() <= len(second) else ~second


def _candidates(tree: CountTree, sizes: np.ndarray, odd: np.ndarray, percent: int, asking: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(place, places of sets that may be similar to it, shingles they must share), the likeliest first."""
    for own, others in tree.pairs(percent, asking):
        i = own[0]
        differ = np.bitwise_count(odd[others] ^ odd[i]).sum(1, dtype=np.int64)
        least = needed(sizes[i], sizes[others], percent)
        fits = np.flatnonzero(differ <= sizes[i] + sizes[others] - 2 * least)
        if len(fits):
            fits = fits[np.argsort(differ[fits], kind="stable")]
            yield i, others[fits], least[fits]


def candidate_clusters(points: list[bytes], odd: list[bytes], labels: np.ndarray, percent: int, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, first place of its cluster) for each set that may be similar to one with another label.

    If ``second`` holds for some sets, only sets that differ in it are compared.
    """
    (counts, sizes), odd = read_points(points), read_parities(odd)
    first, met = np.arange(len(sizes)), np.zeros(len(sizes), bool)
    for i, others, _ in _candidates(CountTree(counts, sizes, labels), sizes, odd, percent, _smaller_side(second)):
        met[i] = met[others] = True
        joined = np.unique(np.append(first[others], first[i]))
        if len(joined) > 1:
            first[np.isin(first, joined)] = joined[0]
    return np.flatnonzero(met), first[met]


def joined_labels(sets: list[np.ndarray], labels: np.ndarray, percent: int, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(label, least label that it is linked with) for each label that links between similar sets join to a lesser one.

    If ``second`` holds for some sets, only sets that differ in it are compared.
    """
    points, sizes = read_points([point(s) for s in sets])
    odd, before = read_parities([parities(s) for s in sets]), np.unique(labels)
    tree = CountTree(points, sizes, labels)
    for i, others, least in _candidates(tree, sizes, odd, percent, _smaller_side(second)):
        while len(others):
            if _shared(sets[i], sets[others[0]]) >= least[0]:
                # Once two sets are linked, the other's whole group needs no comparison.
                tree.link(i, others[0])
                apart = tree.labels[tree.places[others]] != tree.labels[tree.places[i]]
                others, least = others[apart], least[apart]
            else:
                others, least = others[1:], least[1:]
    now = np.empty_like(before)
    now[np.searchsorted(before, labels)] = tree.labels[tree.places]
    return before[now != before], now[now != before]


def _by_block(groups: DataFrame, facts: DataFrame, block_sets: int, read, work) -> DataFrame:
    """Distinct links (a, b) that ``work`` gives for each two blocks of a key.

    ``facts`` has columns for each member. ``read`` turns a batch of them into a value for each row, None for a row to
    leave out; ``work`` takes members, labels, sides and values.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, {}
        for batch in _slices(batches):
            columns = (batch[c].to_pylist() for c in ("key", "one", "two", "member", "label", "side"))
            for *own, member, label, side, value in zip(*columns, read(batch), strict=True):
                if own != key:
                    yield from links(held)
                    key, held = own, {}
                if value is not None:
                    held[member] = (label, side, value)
        yield from links(held)

    def links(held: dict[int, tuple]) -> Iterator[pa.RecordBatch]:
        if len({label for label, _, _ in held.values()}) > 1:
            labels, sides, values = zip(*held.values(), strict=True)
            a, b = work(np.array(list(held), np.int64), np.array(labels, np.int64), np.array(sides, bool), values)
            yield _table({"a": a, "b": b})

    blocks = _block_pairs(groups, block_sets).join(facts, "member")
    return blocks.repartition("key", "one", "two").sortWithinPartitions("key", "one", "two").mapInArrow(search, "a long, b long").distinct()


def _clusters(groups: DataFrame, sets: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """Links (a, b) that connect all sets with different labels that share a key and may be similar."""

    def work(members, labels, sides, values):
        place, first = candidate_clusters(*zip(*values, strict=True), labels, percent, sides)
        return members[place], members[first]

    facts = sets.select(F.col("set").alias("member"), "point", "odd")
    return _by_block(groups, facts, block_sets, lambda batch: list(zip(batch["point"].to_pylist(), batch["odd"].to_pylist(), strict=True)), work)


def _label_links(groups: DataFrame, docs: DataFrame, sets: DataFrame, size: int, percent: int, block_sets: int) -> DataFrame:
    """Links (a, b) between labels that similar sets of one key join; at most one for each label of two blocks."""

    def read(batch: pa.RecordBatch) -> list:
        held = shingle_sets(batch["text"], size)
        return [s if _print(s) == name else None for s, name in zip(held, batch["member"].to_pylist(), strict=True)]

    texts = _texts(groups.select(F.col("member").alias("set")), docs, sets).withColumnRenamed("set", "member")
    return _by_block(groups, texts, block_sets, read, lambda members, labels, sides, values: joined_labels(values, labels, percent, sides))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text", block_sets: int = BLOCK_SETS) -> DataFrame:
    """(id, n_shingles, component_id) for every row: the least id reachable by links between similar texts.

    Texts are linked if the Jaccard similarity of their sets of ``size``-word
    shingles is at least ``percent`` hundredths. The result is exact but for
    collisions of 64-bit hashes.

    Equal sets count once. Each key has a hub, its least set, and every set is
    first compared with the hub that it shares most keys with; that links most
    copies in as many comparisons as there are copies. Only keys that still join unlinked sets get trees and comparisons
    between those, in blocks of about ``block_sets``, so that no task holds a whole key. The trees give clusters of sets
    that may be similar. Texts are compared within a cluster, and only until they are linked. Null texts and texts without words have no shingles and no
    links. Ids are whole numbers. A row with a null id is linked only if another
    row with an id has an equal set; else its component is null. Other columns
    of ``docs`` are left out.
    """
    spark = docs.sparkSession
    stage = lambda df, name: write_table(df, new_run_dir(spark, name))
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = stage(_sets(docs, size), "shingle_sets")
    sets = stage(rows.where("set is not null").groupBy("set").agg(F.min("id").alias("id"), F.first("point").alias("point"), F.first("odd").alias("odd"), F.first("n_shingles").alias("n")), "distinct_sets")
    total = sets.agg(F.sum("n")).first()[0] or 0
    buckets = max(8, math.ceil(0.01 * (100 - percent) * 2 * total / _BUCKET_KEYS))
    meetings = stage(_meetings(docs, size, percent, buckets), "shared_keys")
    shared = meetings.where("member <> hub").groupBy("member", "hub").agg(F.count(F.lit(1)).alias("keys"))
    pairs = shared.groupBy(F.col("member").alias("a")).agg(F.max(F.struct("keys", "hub"))["hub"].alias("b"))
    links = stage(_similar(stage(_may_be_similar(pairs, sets, percent), "candidate_pairs"), docs, sets, size, percent), "links")
    labels = components(links)

    weights = sets.select(F.col("set").alias("member"), (1 + F.floor(F.col("n") / _LONG)).alias("weight"))
    named = meetings.select("key", "member").distinct().join(labels.withColumnRenamed("node", "member"), "member", "left").withColumn("label", F.coalesce("component", "member"))
    named = stage(named.select("key", "member", "label"), "labelled_keys")
    # Keys with the same members ask for the same comparisons: one of them is enough.
    members = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("member").bitwiseAND(2**31 - 1)), F.bit_xor(F.xxhash64("member")))
    open_keys = named.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), members.alias("members")).where("low < high")
    open_keys = open_keys.groupBy("members").agg(F.min("key").alias("key")).select("key")
    groups = stage(named.join(open_keys, "key").join(weights, "member").select("key", "member", "label", "weight"), "open_keys")
    # A set may share many keys with others, but is in one cluster: its text is sent there once.
    clusters = components(stage(_clusters(groups, sets, percent, block_sets), "candidate_links"))
    clusters = clusters.select(F.col("node").alias("member"), F.col("component").alias("key")).join(groups.select("member", "label", "weight").distinct(), "member")
    more = stage(_label_links(stage(clusters, "clusters"), docs, sets, size, percent, block_sets), "more_links")  # read more than once
    labels = stage(components(links.union(more)), "set_components")

    named = sets.select("set", "id").join(labels.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = stage(named.join(least, "component").select("set", "component_id"), "set_classes")
    return rows.join(classes, "set", "left").select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
