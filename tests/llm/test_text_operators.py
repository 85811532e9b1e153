"""Text operators against plain-Python versions of what they compute, on small tables with odd rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kilotrack.llm import decontamination, host_rules, licenses, line_dedup, packing, sharding, shingle_join, token_counts, token_files, toxicity
from kilotrack.llm.components import components
from kilotrack.llm.perfect_hash import PerfectHash
from kilotrack.llm.tokens import encoder, tokenizer_path
from kilotrack.session import new_run_dir

SCHEMA = "doc_id long, text string, source string, n_lines int"
SHARED = "This line of text is in many documents"
ITEM = "which of the seven rivers named here runs north to the cold sea"

# Texts made up for the tests: empty, without words, long, repeated, with odd white space and other scripts.
TEXTS = [
    None, "", " ", "\n\n", "one", "a  b   c \n  d\t\te", "x  y \x1c z", "ΣΑΣ ΟΔΟΣ É é İ", "<|endoftext|>  mid <|ENDOFTEXT|> <|startoftext|>",
    f"{SHARED}\nfirst own line", f"  {SHARED.upper()}  \nsecond own line\n", f"{SHARED}\n{SHARED}\nthird", f"Éa, {ITEM.title()}! And more — words after it.",
    "Released under the MIT License.\nAll rights reserved.", "word " * 3000, "中文字 " * 40, "it's 12,345 dollars... isn't it?",
]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeo", k=rng.randint(2, 7))) for _ in range(400)]
    texts = list(TEXTS)
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([8, 60, 300]))
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 60))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    return [(i * 3, t, f"s{i % 3}" if i % 7 else None, i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain_ids(name, text):
    return Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizer(rows, name):
    tokens, plain = encoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
    for text in [r[1] for r in rows] + ["a\n  b", "a \n b", "a   b ", "Don't. Stop,", "ǅ ß ẞ ﬁ", "é́ x"]:
        assert list(np.frombuffer(tokens.ids(text), "<u4")) == plain.encode(text or "", add_special_tokens=False).ids, text
        assert token_counts.count_tokens(text, tokens) == len(plain.encode(text or "", add_special_tokens=False))


def test_token_counts(docs, rows):
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, tokenizer_path("byte_bpe_50k.json")).collect()}
    assert found == {i: (len((t or "").encode()), len(plain_ids("byte_bpe_50k.json", t))) for i, t, *_ in rows}


def test_packing_puts_each_id_in_one_piece(docs, rows):
    pieces = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=1, pool_tokens=5000).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append((p.start, bytes(p.ids)))
        by_sequence[p.sequence_id, p.sequence_size].append((p.offset, p.length))
    for i, text, *_ in rows:
        own = sorted(by_doc[i])
        assert list(np.frombuffer(b"".join(b for _, b in own), "<u4")) == [*plain_ids("byte_bpe_50k.json", text), 1]
        assert [s for s, _ in own] == list(np.cumsum([0] + [len(b) // 4 for _, b in own])[:-1])
    for (_, size), own in by_sequence.items():
        own.sort()
        assert [o for o, _ in own] == list(np.cumsum([0] + [n for _, n in own])[:-1])
        assert sum(n for _, n in own) == size and size & (size - 1) == 0


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64))
    hashed = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
    assert sorted(hashed.slots(keys)) == list(range(len(keys)))
    assert len(PerfectHash.build(keys[:0]).slots(keys)) == len(keys)


def test_token_files_round_trip(spark, docs, rows):
    more = docs.union(spark.createDataFrame([(None, "no key", None, 1), (3, "key again", None, 1), (-5, "low key", None, 1)], SCHEMA))
    path, name = new_run_dir(spark, "test_token_files"), "word_bpe_49k.json"
    token_files.write_token_files(more, path, tokenizer_path(name), end_id=2, block_ids=3000)
    read = token_files.read_token_files(spark, path).collect()
    expected = [(i, t) for i, t, *_ in rows] + [(None, "no key"), (3, "key again"), (-5, "low key")]
    assert Counter((r.doc_id, bytes(r.ids)) for r in read) == Counter((i, np.array([*plain_ids(name, t), 2], "<u4").tobytes()) for i, t in expected)
    table = token_files.block_table(spark, path).cache()
    ordered = table.orderBy("start").collect()
    assert [b.start for b in ordered] == list(np.cumsum([0] + [b.n_ids for b in ordered])[:-1])
    assert token_files.lookup(spark, path, table, -5) == [np.array([*plain_ids(name, "low key"), 2], "<u4").tobytes()]
    assert len(token_files.lookup(spark, path, table, 3)) == 2 and token_files.lookup(spark, path, table, 4) == []


def test_benchmark_passages(spark, docs):
    items = spark.createDataFrame([("a", ITEM), ("b", "mid"), ("c", None), ("d", "..."), (None, "one"), ("a", ITEM)], "item_id string, text string")
    whole = {r.doc_id: r for r in decontamination.find_items(docs, items).collect()}
    parts = {r.doc_id: r for r in decontamination.find_items(docs, items, automaton_bytes=20).collect()}
    assert whole == parts
    hit = whole[12 * 3]
    assert list(hit["items"]) == ["a"] and hit.n_hit == len(ITEM.split())
    assert TEXTS[12][hit.spans[0].start : hit.spans[0].end] == ITEM.title()
    assert whole[8 * 3]["items"] == ["b"] and {i for i, r in whole.items() if r.n_hit} == {36, 24}
    assert decontamination.find_items(docs, items.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("sent_bytes", [line_dedup.SENT_BYTES, 1])
def test_repeated_lines_stay_in_one_document(docs, sent_bytes):
    kept = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, carry=("source",), sent_bytes=sent_bytes).collect()}
    assert [kept[i].text for i in (27, 30, 33)] == ["first own line", "second own line\n", TEXTS[11]]
    assert (kept[0].text, kept[0].n_lines, kept[0].n_dropped) == ("", 1, 0)
    assert sum(r.n_dropped for i, r in kept.items() if i < 3 * len(TEXTS)) == 2
    with pytest.raises(ValueError):
        line_dedup.drop_repeated_lines(docs, carry=("n_lines",))


def shingles(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "percent", "block_sets"), [(4, 85, 2000), (5, 80, 2000), (2, 60, 2000), (5, 80, 1)])
def test_similar_documents_match_all_pairs(docs, rows, size, percent, block_sets):
    sets = {i: shingles(t, size) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = shingle_join.similar_documents(docs, size, percent, block_sets=block_sets).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_tree_finds_all_pairs_within_the_bound():
    rng = np.random.default_rng(5)
    points = rng.poisson(2, (300, shingle_join.COORDINATES)) // rng.integers(1, 3, (300, 1))
    sizes, labels = points.sum(1), rng.integers(0, 40, 300)
    found = {tuple(sorted((int(a), int(b)))) for x, y in shingle_join.CountTree(points, sizes, labels).pairs(60) for a, b in zip(x, y, strict=True)}
    assert found == {(a, b) for a in range(300) for b in range(a + 1, 300) if labels[a] != labels[b] and np.minimum(points[a], points[b]).sum() >= shingle_join.needed(sizes[a], sizes[b], 60)}


def test_blocks_of_a_key_are_small_and_linked_sets_do_not_meet(spark):
    linked, single = [(1, i, 7) for i in range(400)], [(1, i, i) for i in range(1000, 1130)]
    groups = spark.createDataFrame(linked + single + [(2, 5, 5), (2, 6, 6)], "key long, member long, label long").withColumn("weight", F.lit(1))
    tasks = defaultdict(lambda: ([], []))
    for r in shingle_join._block_pairs(groups, 50).collect():
        tasks[r.key, r.one, r.two][r.side].append((r.member, r.label))
    met = Counter()
    for (key, one, two), (a, b) in tasks.items():
        assert len(a) + len(b) < 200 and len({label for _, label in a + b}) > 1
        met.update((key, *sorted((x, y))) for x, i in a for y, j in (a if one == two else b) if i != j and (one != two or x < y))
    expected = {(1, *sorted((x, y))) for _, x, i in linked + single for _, y, j in single if i != j} | {(2, 5, 6)}
    assert met == dict.fromkeys(expected, 1)


def test_copies_give_fewer_links_than_sets():
    rng = np.random.default_rng(11)
    text = rng.integers(0, 2**64, 300, np.uint64)
    # Each near copy lacks some shingles of one text and has some of its own; some pairs are similar, others aren't.
    sets = [np.unique(np.concatenate([text[rng.random(300) > 0.05], rng.integers(0, 2**64, int(n), np.uint64)])) for n in rng.integers(0, 45, 1000)]
    sets += [np.unique(rng.integers(0, 2**64, 300, np.uint64)) for _ in range(50)]
    group = list(range(len(sets)))
    held = np.array([np.isin(text, s) for s in sets], np.int64)
    shared, sizes = held @ held.T, np.array([len(s) for s in sets])
    for a, b in zip(*np.nonzero(np.triu(shared >= shingle_join.needed(sizes[:, None], sizes[None], 85), 1)), strict=True):
        if group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    one_block = np.zeros(len(sets), bool)
    place, first = shingle_join.candidate_clusters([shingle_join.point(s) for s in sets], [shingle_join.parities(s) for s in sets], np.arange(len(sets)), 85, one_block)
    cluster = dict(zip(place.tolist(), first.tolist(), strict=True))
    assert all(cluster[i] == cluster[g] for i, g in enumerate(group) if i != g)
    a, b = shingle_join.joined_labels(sets, np.arange(len(sets)), 85, one_block)
    assert len(a) < len(sets)
    assert {**{i: i for i in range(len(sets))}, **dict(zip(a.tolist(), b.tolist(), strict=True))} == dict(enumerate(group))


def test_parities_never_differ_more_than_the_sets():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 2**64, n, np.uint64)) for n in (1, 40, 64, 65, 900, 1500)]
    sets += [np.unique(np.concatenate([s[: len(s) * 4 // 5], rng.integers(0, 2**64, 1 + len(s) // 9, np.uint64)])) for s in sets]
    rows = shingle_join.read_parities([shingle_join.parities(s) for s in sets])
    for a, x in zip(sets, rows, strict=True):
        for b, y in zip(sets, rows, strict=True):
            assert np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(a, b))


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 560)}


def test_rules_and_hosts(spark, docs):
    judged = {r.doc_id: r for r in host_rules.judge_documents(docs).collect()}
    assert (judged[42].n_words, judged[42].n_repeat_words, judged[42].kept) == (3000, 3000, False)
    assert (judged[0].n_words, judged[0].n_dup_lines, judged[33].n_dup_lines) == (0, 0, 1)
    good = "these ten words are all different so the text stays here"
    hosts = spark.createDataFrame([(i, good if i % 10 == 0 else "bad", "poor", 0) for i in range(100)] + [(i, good, "fine", 0) for i in range(100, 400)] + [(999, "bad", "new", 0), (1000, good, None, 0)], SCHEMA)
    kept = {r.doc_id for r in host_rules.judge_documents(hosts).where("kept").collect()}
    assert kept == {*range(100, 400), 1000} == {r.doc_id for r in host_rules.keep_good_documents(hosts).collect()}


def test_small_hosts_are_not_rejected_by_chance(spark):
    rng = random.Random(11)
    rows = [(f"h{h}", rng.random() < 0.1) for h in range(3000) for _ in range(rng.randint(1, 5))]
    judged = spark.createDataFrame(rows, "source string, base_failed boolean")
    assert host_rules.host_verdicts(judged, "source").where("rejected").count() == 0
    for size in (200, 2000):
        poor = spark.createDataFrame([("poor", i % 10 > 0) for i in range(size)], judged.schema)
        assert [r.host for r in host_rules.host_verdicts(judged.union(poor), "source").where("rejected").collect()] == ["poor"]


def test_shards_have_equal_bytes_and_growth_moves_into_the_new_one(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, "x" * rng.randint(0, 300), None, 0) for i in range(3000)] + [(None, None, None, 0)] * 3, SCHEMA)
    rows = sharding.with_slots(docs, slots=512).cache()
    first = sharding.new_map(sharding.slot_sizes(rows), 5, slots=512).cache()
    placed = sharding.assign(rows, first).collect()
    loads, places = Counter(), defaultdict(list)
    for r in placed:
        loads[r.shard] += r["size"]
        places[r.shard].append(r.position)
    assert len(placed) == 3003 and max(loads.values()) < 1.01 * min(loads.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    before, after = ({r.virtual_slot: r.shard for r in m.collect()} for m in (first, sharding.add_shard(first)))
    moved = {s for s in before if before[s] != after[s]}
    assert moved and {after[s] for s in moved} == {5} and before.keys() == after.keys()


def test_later_documents_find_a_shard_in_a_stored_map(spark):
    docs = spark.createDataFrame([(i, "x" * 50, None, 0) for i in range(2000)], SCHEMA)
    rows = sharding.with_slots(docs).cache()
    stored = sharding.new_map(sharding.slot_sizes(rows.where("doc_id < 20")), 5).cache()
    for slot_map, shards in ((stored, 5), (sharding.add_shard(stored), 6)):
        places = defaultdict(list)
        for r in sharding.assign(rows, slot_map).collect():
            places[r.shard].append(r.position)
        assert sum(map(len, places.values())) == 2000 and len(places) == shards
        assert all(sorted(p) == list(range(len(p))) and len(p) < 600 for p in places.values())


def test_licenses(docs):
    found = {(r.doc_id, r.license): r.n_places for r in licenses.find_licenses(docs).collect()}
    assert found == {(39, "MIT"): 1, (39, "all rights reserved"): 1}


def test_toxicity_learns_words_and_sees_through_disguise(spark):
    # Made-up texts and labels; the insults are what the operator has to find.
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    texts = [(i, " ".join(rng.choices(words, k=40) + (["idiot", "you loser"] if i % 5 == 0 else [])), None, int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame(texts, SCHEMA)
    lexicon = toxicity.learn_lexicon(docs.where("doc_id < 300"), docs.selectExpr("doc_id", "n_lines as toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, lexicon).collect()}
    assert all((scores[i] >= 0.3) == bool(label) for i, _, _, label in texts)
    assert lexicon.score("what an 1D10T") > 0.3 and lexicon.score("an idiоt") > 0.3
    assert lexicon.score(None) == lexicon.score("") < 0.3
    assert toxicity.learn_lexicon(docs.limit(0), docs.selectExpr("doc_id", "n_lines as toxic")).weights == {}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = tokenizer_path("byte_bpe_50k.json")
    items = spark.createDataFrame([("a", ITEM)], "item_id string, text string")
    for result in (token_counts.token_counts(none, path), packing.pack_documents(none, path, 1), line_dedup.drop_repeated_lines(none), shingle_join.similar_documents(none), host_rules.judge_documents(none), licenses.find_licenses(none), decontamination.find_items(none, items), sharding.assign(sharding.with_slots(none), sharding.new_map(sharding.slot_sizes(sharding.with_slots(none)), 4))):
        assert result.count() == 0


def test_checksums_of_pieces_are_those_of_their_ids(spark):
    from kilotrack.llm import jobs

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    tokens = encoder(tokenizer_path("byte_bpe_50k.json"))
    pieces = jobs.packed_sequences(spark, folder).collect()
    assert {p.doc_id for p in pieces} == texts.keys()
    if len(texts) == spark.read.parquet(f"{folder}/documents.parquet").count():
        for p in pieces:
            ids = tokens.ids(texts[p.doc_id]) + (1).to_bytes(4, "little")
            assert p.ids_crc32 == zlib.crc32(ids[4 * p.start : 4 * (p.start + p.length)])
