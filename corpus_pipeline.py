"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a table; all but the last
return the columns of ``documents``, whatever their names and number, besides
doc_id, text and source. ``run`` writes every stage's result before the next one
reads it, so a failed run can go on from the last full table.

Any value may be null, rows and ids may repeat, and tables may be empty; each
stage says what becomes of such rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilotrack.llm import decontamination, host_rules, line_dedup, packing, shingle_join
from kilotrack.llm.tokens import tokenizer_path
from kilotrack.plans.outputs import write_table
from kilotrack.session import new_run_dir


#: Words that packing remembers in a worker; few, as the stages before have filled the executors' memory by then.
PACKING_WORDS = 250_000


def _folded(docs: DataFrame) -> DataFrame:
    """doc_id, text, and everything but the text in one column, so that no name can clash with those of an operator."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"))


def _unfolded(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in columns])


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose source does.

    Null and empty texts have too few words and go. Documents without a source
    are judged by their own text only. Repeated rows are judged alike.
    """
    return host_rules.keep_good_documents(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that three or more of them share; n_chars, if there, follows the text.

    A null text comes back empty, and so does one whose lines all go. Repeated
    rows count as documents of their own; those with the largest id keep a line.
    """
    kept = _unfolded(line_dedup.drop_repeated_lines(_folded(docs), carry=("rest",)), docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, the one with the least id.

    Ids may be missing or repeat, so each row has a number of its own; it also
    decides between equal ids. Documents without words are like no other and stay.
    """
    rows = write_table(_folded(docs).withColumn("row", F.monotonically_increasing_id()), new_run_dir(spark, "numbered_documents"))
    groups = shingle_join.similar_documents(rows, size=5, percent=80, id_column="row").select("row", "component_id")
    groups = write_table(groups.join(rows.select("row", "doc_id"), "row"), new_run_dir(spark, "document_groups"))
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))["row"]
    first = groups.groupBy("component_id").agg(least.alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = write_table(first.select("component_id", "first"), new_run_dir(spark, "first_of_groups"))
    copies = write_table(groups.join(first, "component_id").where("row <> first").select("row"), new_run_dir(spark, "copies"))
    return _unfolded(rows.join(copies, "row", "left_anti"), docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no passage of ten words with a benchmark item, and have no shorter item as a line.

    Null and empty texts share nothing and stay. Items without words match nothing.
    """
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontamination.find_items(_folded(docs), items, carry=("rest",), short_as_lines=True)
    return _unfolded(found.where("n_hit = 0"), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of all documents, packed into sequences; a row per piece. A null or empty text is an end mark alone."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=1, most_words=PACKING_WORDS)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), new_run_dir(spark, "corpus_pipeline", name.replace(" ", "_")))
    return docs
