"""Every stage of the corpus pipeline on small tables: what it drops, and that clean documents stay whole."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm import pieces
from quayside.session import work_dir
from tests.llm.helpers import documents, words

STAGES = dict(corpus_pipeline.STAGES)


def kept(frame):
    return {r.doc_id: r.text for r in frame.collect()}


def test_toxic_documents_go(spark):
    # Made-up words stand for insults.
    chance = random.Random(1)
    common = "the river runs past old houses where people sell bread fish and paper in early spring".split()
    texts = [" ".join(chance.choices(common, k=40)) + (" you blarghead and snorkface" if i % 4 == 0 else "") for i in range(200)] + [None, ""]
    docs = documents(spark, texts).withColumn("toxicity", F.lit(7.0))
    folder = work_dir(spark, "labels")
    spark.createDataFrame([(i, i % 4 == 0) for i in range(150)], "doc_id long, toxic boolean").write.parquet(f"{folder}/labels.parquet")
    left = STAGES["toxicity"](spark, docs, folder)
    assert left.columns == docs.columns and {r.toxicity for r in left.collect()} == {7.0}
    assert kept(left) == {i: t for i, t in enumerate(texts) if i >= 200 or i % 4}


def test_repeated_lines_go(spark):
    docs = documents(spark, [f"own text {i}\nthis line is in every document" for i in range(4)] + [None, ""])
    left = STAGES["line_dedup"](spark, docs, "unused")
    assert left.columns == docs.columns
    assert kept(left) == {0: "own text 0", 1: "own text 1", 2: "own text 2", 3: "own text 3\nthis line is in every document", 4: "", 5: ""}
    assert all(r.n_chars == len(r.text) for r in left.collect())


def test_one_near_duplicate_stays(spark):
    chance = random.Random(2)
    base, other = words(chance, 300), words(chance, 300)
    docs = documents(spark, [(5, base), (3, base + " end"), (9, base), (1, other), (2, None), (4, ""), (6, None)])
    left = STAGES["near_duplicates"](spark, docs, "unused")
    assert left.columns == docs.columns and sorted(kept(left)) == [1, 2, 3, 4, 6]


def test_documents_with_benchmark_passages_go(spark):
    chance = random.Random(3)
    passage = words(chance, 30)
    folder = work_dir(spark, "benchmark")
    columns = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/benchmark.parquet").schema
    rows = [tuple(passage if f.dataType.simpleString() == "string" else i for f in columns) for i in range(2)]
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/benchmark.parquet")
    texts = [words(chance, 50), f"{words(chance, 20)} {passage} {words(chance, 20)}", None, "", passage]
    left = STAGES["decontamination"](spark, documents(spark, texts), folder)
    assert kept(left) == {i: texts[i] for i in (0, 2, 3)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pieces_give_the_texts_back(spark):
    texts = ["some words\nand é", None, "", "漢字 x"]
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = STAGES["pieces"](spark, documents(spark, texts), "unused").orderBy("doc_id").collect()
    assert [None if r.pieces is None else pieces.decode(r.pieces, vocabulary) for r in rows] == texts
    assert all(r.pieces is None or r.n_pieces == len(r.pieces) for r in rows)
