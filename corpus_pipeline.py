"""The corpus pipeline: raw documents in, tokenized training documents out.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. ``run``
writes every stage's result to shared storage and hands it to the next one, so
a lost executor repeats one stage at most. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.decontamination import benchmark_overlaps
from quayside.llm.line_dedup import without_repeated_lines
from quayside.llm.near_duplicates import near_duplicate_classes
from quayside.llm.pieces import read_vocabulary, with_pieces
from quayside.llm.tables import free_names, saved
from quayside.llm.toxicity import fit_toxicity, labelled_texts, with_toxicity
from quayside.session import table_path

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity is below ``TOXIC_FROM``; the model learns from the labelled ones."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "toxic")
    model = fit_toxicity(labelled_texts(docs, labels))
    score, = free_names(docs, "toxicity")
    return with_toxicity(docs, model, score).where(F.col(score) < TOXIC_FROM).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that several of them share; ``n_chars`` follows the text."""
    kept = without_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id."""
    copies = near_duplicate_classes(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = benchmark_overlaps(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with the ids of their pieces and the number of these."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return with_pieces(docs, vocabulary).withColumn("n_pieces", F.size("pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pieces", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
