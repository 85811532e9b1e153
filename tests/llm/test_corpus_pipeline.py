"""Stages of the corpus pipeline on small tables with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from kilotrack.plans.outputs import write_table
from kilotrack.session import new_run_dir

SCHEMA = "doc_id long, text string"


def text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60))


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    # Made-up texts: a row loaded twice, copies without an id, and an id that two texts share.
    rows = [(1, text(1)), (1, text(1)), (None, text(2)), (None, text(2)), (7, text(3)), (5, text(3)), (7, text(4)), (None, text(4)), (9, text(5)), (8, text(5) + " more"), (8, text(6))]
    docs = write_table(spark.createDataFrame(rows, SCHEMA).repartition(3), new_run_dir(spark, "test_documents"))
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    expected = [(1, text(1)), (None, text(2)), (5, text(3)), (7, text(4)), (8, text(5) + " more"), (8, text(6))]
    assert sorted(map(tuple, kept), key=str) == sorted(expected, key=str)


def test_short_benchmark_items_count_only_as_whole_lines(spark):
    folder, passage = new_run_dir(spark, "test_benchmark"), text(1)
    write_table(spark.createDataFrame([("a", "The"), ("b", "of"), ("c", passage)], "item_id string, text string"), f"{folder}/benchmark.parquet")
    texts = ["the end of the day", "of the of the of the of the of the of the", "Answer:\n the.\nNext", f"so {passage} it ends", None, ""]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], f"{SCHEMA}, lang string")
    kept = corpus_pipeline.without_benchmark_passages(spark, docs, folder)
    assert {r.doc_id for r in kept.collect()} == {0, 1, 4, 5}


ODD = "doc_id long, text string, source string, n_chars long, n_words int, N_Lines int, n_hit int, row int, _row int, rest string, hub long"


def test_stages_keep_columns_with_any_name(spark):
    # Made-up texts, and columns named like those that the stages work with.
    shared = "this line is in each of the documents of the test"
    rows = [(i, f"{text(i)}\n{shared}" if i < 5 else t, "s", 3, 10 + i, 20, 30, 40, 50, "r", None) for i, t in enumerate([*"abcde", None, "", text(7), text(7)])]
    docs = write_table(spark.createDataFrame(rows, ODD), new_run_dir(spark, "test_documents"))
    folder = new_run_dir(spark, "test_benchmark")
    write_table(spark.createDataFrame([("a", text(1))], "item_id string, text string"), f"{folder}/benchmark.parquet")
    expected = {"quality rules": {0, 1, 2, 3, 4, 7, 8}, "line dedup": {*range(9)}, "near duplicates": {*range(8)}, "benchmark decontamination": {0, 2, 3, 4, 5, 6, 7, 8}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == expected[name]
        assert all(tuple(r)[4:] == (10 + r.doc_id, *rows[0][5:]) for r in kept.collect())
        assert stage(spark, docs.limit(0), folder).count() == 0
    lines = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.without_repeated_lines(spark, docs, folder).collect()}
    assert lines == {i: (text(i), len(text(i))) for i in range(4)} | {4: (rows[4][1], len(rows[4][1])), 5: ("", 0), 6: ("", 0)} | dict.fromkeys((7, 8), (text(7), len(text(7))))
    assert {r.doc_id for r in corpus_pipeline.packed(spark, docs, folder).collect()} == {*range(9)}
    assert corpus_pipeline.packed(spark, docs.limit(0), folder).count() == 0
