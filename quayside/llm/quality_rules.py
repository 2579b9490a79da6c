"""Quality rules per document, judged together with the document's host.

Everything runs as DataFrame expressions. Each document is measured inside its
own row. Rule failures are then counted by host (``source``); a host's failure
rate is shrunk towards the rate of all hosts with a beta prior fitted to them,
so a host with few documents isn't judged by chance; and the verdict on the host
is joined back to its documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import WHITE_SPACE, free_names, saved
from quayside.session import table_path

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
HOST_LIMIT = 0.5


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, replacing such columns.

    ``n_repeat_words`` counts the words in runs of five words that occur twice
    or more in the text. A null or empty text measures 0 everywhere.
    """
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    names = [c for c in docs.columns if c not in measures]
    text = F.coalesce("text", F.lit(""))
    words, lines, runs, places = free_names(docs, "words", "lines", "runs", "places")
    with_words = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    hashed = docs.select(
        *names, F.transform(F.filter(F.split(text, r"[ \x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w)).alias(words),
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"), with_words.alias(lines))
    hashed_runs = hashed.select(
        *names, "word_chars", "n_symbols", F.size(words).cast("long").alias("n_words"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.when(F.size(words) >= WINDOW_WORDS, F.transform(
            F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW_WORDS)])))
        .otherwise(F.array().cast("array<bigint>")).alias(runs))
    # Equal runs are neighbours once sorted; most texts have none and skip the sort.
    ordered = hashed_runs.withColumn(runs, F.when(
        F.size(F.array_distinct(runs)) < F.size(runs),
        F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at")))))
        .otherwise(F.array().cast("array<struct<run: bigint, at: int>>")))
    repeated = ordered.withColumn(places, F.sort_array(F.transform(F.filter(runs, lambda r, i: F.coalesce(
        (r["run"] == F.get(runs, i - 1)["run"]) | (r["run"] == F.get(runs, i + 1)["run"]),
        r["run"] == F.get(runs, i - 1)["run"], r["run"] == F.get(runs, i + 1)["run"])), lambda r: r["at"])))
    covered = F.transform(places, lambda at, i: F.least(
        F.lit(WINDOW_WORDS), F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW_WORDS))))
    return repeated.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0), lambda n, x: n + x).cast("long")).select(
        *names, *measures)


def with_host_verdicts(measured: DataFrame, host_limit: float = HOST_LIMIT) -> DataFrame:
    """``measured`` with base_failed, host_failure_rate and kept, replacing such columns.

    A document fails with fewer than 10 words, more than a fifth of its words in
    repeated runs or more than one symbol for three words. A
    host is rejected if its shrunk failure rate is over ``host_limit``. Rows
    without a source form a host of their own. No rows give no rows.
    """
    names = [c for c in measured.columns if c not in ("base_failed", "host_failure_rate", "kept")]
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    failed = base | (3 * F.col("n_symbols") > F.col("n_words"))
    rows = measured.select(*names, base.alias("base_failed"))
    host, = free_names(measured, "host")
    hosts = measured.groupBy(F.col("source").alias(host)).agg(
        F.count("*").alias("n"), F.count_if(failed).alias("failed"))
    rate = F.col("failed") / F.col("n")
    mean, spread = hosts.agg(F.sum("failed") / F.sum("n"), F.var_samp(rate)).first()
    mean = min(max(mean or 0.0, 1e-3), 1 - 1e-3)
    # Beta prior by its moments; equal hosts give a strong prior, at most that of 1,000 documents.
    strength = min(max(mean * (1 - mean) / spread - 1, 1.0), 1000.0) if spread else 1000.0
    judged = hosts.select(host, ((F.col("failed") + mean * strength) / (F.col("n") + strength)).alias("host_failure_rate"))
    return rows.join(judged, F.col("source").eqNullSafe(F.col(host))).select(
        *names, "base_failed", "host_failure_rate",
        (~F.col("base_failed") & (F.col("host_failure_rate") <= host_limit)).alias("kept"))


def quality_judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures and whether it is kept."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "source", "text")
    return with_host_verdicts(saved(with_measures(docs).drop("text"), "measures")).drop("source")
