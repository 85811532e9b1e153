"""Quality rules for documents, and verdicts on whole hosts from how often their documents break them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilotrack.plans.outputs import write_table
from kilotrack.session import new_run_dir

MIN_WORDS = 10
#: Largest share, in percent, of words in windows of five that the text repeats.
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
#: A host goes if its documents break the rules at this rate or more, after shrinking.
MAX_HOST_FAILURES = 0.5
#: The prior counts as many documents as this at most, so that a bad host of some hundred is seen even where all others are alike.
MAX_PRIOR_DOCUMENTS = 100.0

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def with_rule_counts(rows: DataFrame, text_column: str = "text") -> DataFrame:
    """``rows`` with the columns COUNTS and base_failed, all from whole texts.

    Words are runs of anything but ASCII white space. n_words and word_chars
    count words and their characters, n_symbols the characters #*$%&|<>,
    n_dup_lines the lines with a word that equal an earlier line, and
    n_repeat_words the words in any window of five words that the text has
    twice or more. Null texts have no words. Windows are compared by 64-bit
    hashes within one text.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumns({"_words": F.array_remove(F.split(text, r"[\x20\x09-\x0D]+", -1), ""), "_lines": lines})
    rows = rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
    })
    # Each step is a column of its own: inside a lambda, Spark would work it out again for every element.
    last = F.size("_hashes") - REPEAT_WINDOW
    starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumn("_windows", F.transform(starts, lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(REPEAT_WINDOW)])))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    rows = rows.withColumn("_sorted", F.when(repeats, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twin = F.transform("_sorted", lambda w, k: F.when((F.get("_sorted", k - 1)["h"] == w["h"]) | (F.get("_sorted", k + 1)["h"] == w["h"]), w["i"]))
    covered = F.aggregate(
        F.array_sort(F.filter(twin, lambda i: i.isNotNull())),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + REPEAT_WINDOW - F.greatest(a["end"], i)).alias("n"), (i + REPEAT_WINDOW).alias("end")),
        lambda a: a["n"],
    )
    rows = rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return rows.withColumn("base_failed", failed).drop("_words", "_lines", "_hashes", "_windows", "_sorted")


def host_verdicts(judged: DataFrame, host_column: str, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """(host, n_docs, n_failed, failure_rate, rejected) for each host of rows with base_failed.

    A host's rate is shrunk towards the rate of all documents with a beta
    prior, fitted to the hosts' own rates by their mean and variance: a host of
    a few documents needs more than a few failures to be rejected. Rates of
    small hosts differ by chance alone; the prior is fitted to what is left of
    the variance without that. Documents without a host belong to none.
    """
    hosts = judged.where(F.col(host_column).isNotNull()).groupBy(F.col(host_column).alias("host")).agg(F.count(F.lit(1)).alias("n_docs"), F.count_if("base_failed").alias("n_failed"))
    hosts = write_table(hosts, new_run_dir(judged.sparkSession, "host_failures"))
    rate = F.col("n_failed") / F.col("n_docs")
    mean = hosts.agg(F.sum("n_failed") / F.nullif(F.sum("n_docs"), F.lit(0))).first()[0] or 0.0
    # A host of n documents with rate r is off by chance with a variance of r (1 - r) / (n - 1); one of a single document tells nothing.
    own = hosts.where("n_docs > 1").agg(F.avg((rate - mean) ** 2 - rate * (1 - rate) / (F.col("n_docs") - 1))).first()[0] or 0.0
    weight = min(max(mean * (1 - mean) / own - 1, 1.0), MAX_PRIOR_DOCUMENTS) if own > 0 else MAX_PRIOR_DOCUMENTS
    shrunk = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.withColumn("failure_rate", shrunk).withColumn("rejected", F.col("failure_rate") >= max_failures)


def judge_documents(docs: DataFrame, host_column: str = "source", id_column: str = "doc_id", text_column: str = "text", max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """(id, host, COUNTS, base_failed, kept) for every row: kept if neither the text nor its host fails.

    The counts are worked out once and written down; hosts are summed in each
    task first, and their verdicts join the narrow rows, so a host with a third
    of all documents moves no text. Null ids and repeated rows are judged like
    any other; a document without a host is judged by its text alone. Other
    columns of ``docs`` are left out.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(host_column).alias("host"), F.col(text_column).alias("text"))
    judged = write_table(with_rule_counts(rows).drop("text"), new_run_dir(docs.sparkSession, "rule_counts"))
    rejected = _rejected_hosts(judged, max_failures)
    kept = judged.join(rejected, "host", "left").withColumn("kept", ~F.col("base_failed") & F.col("rejected").isNull())
    return kept.select(F.col("id").alias(id_column), "host", *COUNTS, "base_failed", "kept")


def keep_good_documents(docs: DataFrame, host_column: str = "source", text_column: str = "text", max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """The rows of ``docs`` that judge_documents keeps, with the same columns. Texts are read twice rather than shuffled."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(host_column).alias("host"), F.col(text_column).alias("text"))
    judged = with_rule_counts(rows)
    rejected = _rejected_hosts(judged.select("host", "base_failed"), max_failures)
    # A row number keeps the filter above the counts. Spark would otherwise write them out
    # inside the filter, one in the other, and work the inner ones out for every element.
    numbered = judged.withColumn("_number", F.monotonically_increasing_id())
    good = numbered.where(~F.col("base_failed") & (F.col("_number") >= 0))
    return good.join(rejected, "host", "left_anti").select("row.*")


def _rejected_hosts(judged: DataFrame, max_failures: float) -> DataFrame:
    """Written out, so that Spark knows the table's size when it picks the join."""
    found = host_verdicts(judged, "host", max_failures).where("rejected").select("host", "rejected")
    return write_table(found, new_run_dir(judged.sparkSession, "rejected_hosts"))
