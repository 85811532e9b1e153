"""Collocations, quality ranking and whitening against plain versions, on small tables with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kilotrack.llm import collocations, quality_ranking, whitening
from kilotrack.llm.eigenpairs import count_above, largest_eigenpairs
from kilotrack.llm.quotient_filter import Layout, read_part, summed, write_parts


@pytest.mark.parametrize(("bits", "shard_bits"), [(24, 3), (40, 10), (56, 12), (64, 16)])
@pytest.mark.parametrize("size", [2, 3])
def test_filters_keep_every_ngram_and_count(bits, shard_bits, size):
    rng, layout = np.random.default_rng(bits + size), Layout(bits, shard_bits)
    ids = [rng.integers(0, 2**64, 3000, np.uint64, endpoint=False) & layout.mask for _ in range(size)]
    ids = [np.concatenate([c, c[:500], np.repeat(c[:1], 400)]) for c in ids]
    halves = [summed(layout.permute([c[own] for c in ids]), np.ones(len(ids[0][own]), np.int64)) for own in (slice(0, 2000), slice(2000, None))]
    merged = Counter()
    for entries, counts in halves:
        for part in write_parts(entries, counts, layout):
            back, n = read_part(*part, size, layout)
            merged.update(dict(zip(zip(*(c.tolist() for c in layout.restore(back)), strict=True), n.tolist(), strict=True)))
    assert merged == Counter(zip(*(c.tolist() for c in ids), strict=True))


def test_ngrams_with_the_same_first_number_keep_their_own_counts():
    first, second = np.array([5, 5, 5, 5, 2], np.uint64), np.array([1, 9, 1, 9, 1], np.uint64)
    entries, counts = summed([first, second], np.arange(1, 6))
    assert list(zip(*entries, counts, strict=True)) == [(2, 1, 5), (5, 1, 4), (5, 9, 6)]


def plain_collocations(docs, least, top):
    found, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                found[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in found.items():
        rows, often = [], {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        for p, a in often.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and p in (q[:2], q[1:]) for q, b in often.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [collocations.BLOCK_BYTES, 200])
def test_collocations_match_plain_counts(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block_bytes)
    rng = random.Random(9)
    words = ["a", "of", "New", "york", "É", "中文", "x" * 300, "<b>", "the", "\x1c"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(80)]
    texts = [re.sub(r" (?=of)", lambda _: rng.choice([" ", "  ", ", ", "\n", "\t", "."]), t) for t in texts] + [None, "", " ", ".", "new york " * 3000]
    rows = [(rng.choice(["en", "en", "en", "fr", None]), t, i, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "lang string, text string, n long, word string").repartition(3)
    found = collocations.find_collocations(docs, least=4, top=25)
    assert sorted(map(tuple, found.collect())) == plain_collocations([r[:2] for r in rows], 4, 25)
    assert collocations.find_collocations(docs.limit(0)).count() == 0


def test_eigenpairs_of_spread_equal_and_missing_eigenvalues():
    rng = np.random.default_rng(1)
    for values in (rng.random(60), np.ones(20), np.r_[rng.random(4), np.zeros(30)], np.repeat(rng.random(20), 3), 10.0 ** -np.arange(9), np.ones(1)):
        turn = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]
        matrix = (turn * values) @ turn.T
        matrix = (matrix + matrix.T) / 2
        assert count_above(matrix, 0.5001) == (values > 0.5001).sum()
        found, vectors = largest_eigenpairs(matrix, 16)
        expected = np.sort(values[values > 0])[::-1][:16]
        assert len(found) == len(expected) and np.allclose(found, expected, rtol=0, atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12) and np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_whitening_matches_plain_linear_algebra(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((80, 6)) * [9, 5, 3, 2, 1, 0]).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6]
    rows = [(i, v, i) for i, v in enumerate([*vectors, *odd, vectors[0], vectors[0]])] + [(None, vectors[1], 0)]
    table = whitening.on_grid(spark.createDataFrame(rows, "vec_id long, embedding array<double>, x int").repartition(3))
    learned = whitening.fit_whitening(table, 16)
    x = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    values, turn = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    assert (learned.n, learned.sums, len(learned.variances)) == (80, x.sum(0).tolist(), 5) and learned.identity_error < 1e-10
    assert np.allclose(learned.explained, values[:0:-1] / values.sum())
    found = whitening.whiten(table, learned).collect()
    assert len(found) == 83
    for r in found:
        own = x[{80 + len(odd): 0, 81 + len(odd): 0, None: 1}.get(r.id, r.id)]
        assert r.deviation == sum((80 * int(a) - int(b)) ** 2 for a, b in zip(own, learned.sums, strict=True))
        assert np.allclose(np.abs(r.whitened), np.abs((own - x.mean(0)) @ turn[:, :0:-1] / np.sqrt(values[:0:-1])), atol=1e-8)


def test_whitening_of_no_rows_equal_rows_and_uneven_rows(spark):
    table = lambda rows: whitening.on_grid(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    for rows in ([], [(1, None)], [(1, [0.5, 1.0]), (2, [0.5, 1.0])]):
        learned = whitening.fit_whitening(table(rows))
        assert [(r.deviation, r.whitened) for r in whitening.whiten(table(rows), learned).collect()] == [(0, [])] * sum(v is not None for _, v in rows)
    with pytest.raises(ValueError, match="entries"):
        whitening.fit_whitening(table([(1, [1.0]), (2, [1.0, 2.0])]))


def test_ranking_finds_bad_texts_that_it_never_saw(spark):
    # Made-up texts: plain prose, and prose that is repeated, shouted or full of signs.
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(300)]
    spoil = [lambda w: " ".join(x for x in w for _ in range(9)), lambda w: "!! ".join(w).upper(), lambda w: "### ".join(w)]
    rows = []
    for i in range(500):
        own = rng.choices(words, k=rng.randint(15, 80))
        rows.append((i, rng.choice(spoil)(own) if i % 5 == 0 else " ".join(own).capitalize() + ".", int(i % 5 > 0)))
    rows += [(None, "no id", 1), (900, None, None), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int").repartition(3)
    labels = docs.selectExpr("doc_id", "score as quality")
    ranking = quality_ranking.learn_ranking(docs, labels.where("doc_id < 300"), sample=100)
    found = quality_ranking.score_documents(docs, ranking).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in scores.values()) and scores[900] == scores[901]
    wrong = [i for i, _, good in rows[300:500] if (scores[i] >= quality_ranking.LIMIT_SCORE) != bool(good)]
    assert len(wrong) <= 2
    for nothing in (labels.limit(0), labels.where("quality = 1")):
        assert {r.score for r in quality_ranking.score_documents(docs, quality_ranking.learn_ranking(docs, nothing)).collect()} == {0.5}
    assert quality_ranking.score_documents(docs.limit(0), ranking).count() == 0


@pytest.mark.parametrize(("bad", "good", "block"), [(6500, 7000, 6000), (20, 900, 100)])
def test_ranking_learns_from_all_labelled_documents(spark, monkeypatch, bad, good, block):
    # Made-up texts of two classes that overlap: bad ones are shorter and shouted more often.
    monkeypatch.setattr(quality_ranking, "BLOCK", block)
    rng = random.Random(8)
    word = lambda loud: "".join(rng.choices("ABCDEFGH" if rng.random() < loud else "abcdefgh", k=rng.randint(1, 9)))
    rows = [(i, " ".join(word(0.3 if i < bad else 0.2) for _ in range(rng.randint(5, 20 if i < bad else 25))), int(i >= bad)) for i in range(bad + good)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    ranking = quality_ranking.learn_ranking(docs, docs)
    described = np.array([quality_ranking.describe(text) for _, text, _ in rows])
    assert (described @ ranking.weights < ranking.limit).sum() == bad
    whole = quality_ranking.fit_pairs(described[bad:], described[:bad], partners=40)
    assert np.corrcoef(described @ whole, described @ ranking.weights)[0, 1] > 0.98


def test_weights_follow_the_chance_of_winning():
    rng = np.random.default_rng(3)
    strong = np.array([1.5, -0.7, 0.0])
    a, b = rng.standard_normal((2, 20_000, 3))
    wins = rng.random(20_000) < 1 / (1 + np.exp(-(a - b) @ strong))
    better, worse = np.where(wins[:, None], a, b), np.where(wins[:, None], b, a)
    assert np.allclose(quality_ranking.fit_pairs(better, worse, partners=1, penalty=0), strong, atol=0.06)
