"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns its result for the whole ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilotrack.llm import collocations as phrase_mining
from kilotrack.llm import decontamination, host_rules, licenses, line_dedup, packing, quality_ranking, sharding, shingle_join, token_counts, token_files, toxicity, whitening
from kilotrack.llm.tokens import tokenizer_path
from kilotrack.plans.outputs import write_table
from kilotrack.session import new_run_dir


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and byte-level tokens of every text, and whether it is over 512 tokens."""
    counts = token_counts.token_counts(_documents(spark, tables_dir), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ids, each text ended by id 1, packed into sequences of at most 2048; a row per piece with a checksum of its ids."""
    pieces = packing.pack_documents(_documents(spark, tables_dir), tokenizer_path("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_size", "step")


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids, each text ended by id 2, to token files; return what the files hold, with each document's place in the whole."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(_documents(spark, tables_dir), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    table = token_files.block_table(spark, path).select("path", "block", F.col("start").alias("block_start"))
    read = token_files.read_token_files(spark, path).select("doc_id", "path", "block", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return read.join(table, ["path", "block"]).select("doc_id", (F.col("block_start") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each document's words lie in passages of ten words that a benchmark item has too, and in which items."""
    found = decontamination.find_items(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that three or more documents share, as a checksum of the text that stays."""
    kept = line_dedup.drop_repeated_lines(_documents(spark, tables_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 40 and its place there; the shards have about equal bytes."""
    rows = write_table(sharding.with_slots(_documents(spark, tables_dir)), new_run_dir(spark, "document_slots"))
    slot_map = write_table(sharding.new_map(sharding.slot_sizes(rows), shards=40), new_run_dir(spark, "slot_map"))
    placed = sharding.assign(rows, slot_map)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names in a notice, with how closely the notice follows a known one."""
    return licenses.find_licenses(_documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document, and whether it stays, by its own text and its source's record."""
    return host_rules.judge_documents(_documents(spark, tables_dir))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of all ids, chosen by a checksum, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs, labels = _documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    lexicon = toxicity.learn_lexicon(docs.where(~held_out), labels.where(~held_out))
    scores = toxicity.score_documents(docs, lexicon)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies: texts that share 85 % of their four-word shingles, directly or through others."""
    return shingle_join.similar_documents(_documents(spark, tables_dir), size=4, percent=85)


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2000 phrases of two or three words that hold together most."""
    return phrase_mining.find_collocations(_documents(spark, tables_dir))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding in its 16 main directions, each scaled to a variance of one; a row per embedding and direction."""
    rows = whitening.on_grid(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    learned = whitening.fit_whitening(rows, components=16)
    explained = F.array(*map(F.lit, learned.explained.tolist())).cast("array<double>")
    one = whitening.whiten(rows, learned).select("id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return one.select(F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(learned.n).cast("long").alias("n"), "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(learned.identity_error).alias("identity_error"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of all ids, chosen by a checksum, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = _documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    ranking = quality_ranking.learn_ranking(docs.where(~held_out), labels.where(~held_out))
    scores = quality_ranking.score_documents(docs, ranking)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality_ranking.LIMIT_SCORE).cast("int").alias("predicted"))
