"""Toxicity, language model, quality rules and decontamination on small built tables."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quayside.llm import language_model
from quayside.llm.decontamination import benchmark_overlaps
from quayside.llm.language_model import scored
from quayside.llm.quality_rules import with_host_verdicts, with_measures
from quayside.llm.toxicity import fit_toxicity, fold, with_toxicity
from tests.llm.helpers import documents, words


def test_disguised_insults_score_high(spark):
    chance = random.Random(1)
    # Made-up labelled texts; every third one has an insult.
    rows = [(words(chance, 30, "p") + (" you idiot, trash" if i % 3 == 0 else " you see"), int(i % 3 == 0)) for i in range(200)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    texts = ["what an idiot he is", "what an 1d1ot he is", "what an іdiоt he is", "what a day it is",
             "put it in the trash can now please", None, ""]
    scores = [r.toxicity for r in with_toxicity(documents(spark, texts), model).orderBy("doc_id").collect()]
    assert min(scores[:3]) > 0.5 > max(scores[3:])
    assert fold("W0rthleѕs!") == fold("worthless.")


def test_without_labels_nothing_is_toxic(spark):
    model = fit_toxicity(spark.createDataFrame([("a", None), ("b", 0)], "text string, toxic int"))
    assert with_toxicity(documents(spark, ["a", None]), model).where("toxicity >= 0.3").count() == 0


def test_base_score_and_training(spark):
    texts = ["the cat sat", "The cat ran\taway", None, "", "a dog sat", "unseen words here"]
    rows = {r.doc_id: r for r in scored(documents(spark, texts), F.col("doc_id") < 5).collect()}
    tokens = [(t or "").lower().split() + [None] for t in texts]
    count = Counter(w for own in tokens[:5] for w in own)
    total, kinds = sum(count.values()), len(count)
    for i, own in enumerate(tokens):
        assert rows[i].n_tokens == len(own) and rows[i].train_tokens == total
        assert rows[i].n_known == sum(count[w] > 0 for w in own)
        assert math.isclose(rows[i].base_score, sum(math.log10((count[w] + 1) / (total + kinds + 1)) for w in own))
        assert rows[i].score < 0
    assert rows[0].score > rows[5].score
    assert scored(documents(spark, texts).limit(0), F.lit(True)).count() == 0


def test_model_beats_word_frequencies_on_held_out_texts(spark):
    chance = random.Random(2)
    names = ["ba", "no", "ti", "ka", "ru", "se", "lo", "mi"]

    def text():
        at, out = chance.randrange(8), []
        for _ in range(60):
            at = (at * 3 + chance.randrange(2)) % 8
            out.append(names[at])
        return " ".join(out)

    held = scored(documents(spark, [text() for _ in range(150)]), F.col("doc_id") % 5 != 0).where("doc_id % 5 = 0").agg(
        F.sum("score").alias("model"), F.sum("base_score").alias("base")).first()
    assert held.model > 0.7 * held.base


def test_word_order_counts(spark):
    # Words with equal ends, so that only whole words tell what follows.
    names = [f"{c}{d}areka" for c in "bdfgk" for d in "aeiou"]
    texts = [" ".join((names * 3)[i % 25:i % 25 + 40]) for i in range(100)]
    mixed_up = texts[0].split()
    random.Random(8).shuffle(mixed_up)
    rows = {r.doc_id: r.score for r in scored(documents(spark, [*texts, texts[0], " ".join(mixed_up)]), F.col("doc_id") < 100).collect()}
    assert rows[100] > 0.5 * rows[101]


def test_words_before_a_rare_word_tell_what_follows(spark):
    # Names after "tall" or "small" and a rare word; the model sees each rare word with one of both only.
    chance = random.Random(9)
    rare = [f"{a}{b}{c}o" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    texts = [" ".join(f"{w} {'north' if rare.index(w) % 2 else 'south'} wind" for w in chance.sample(rare, 20)) for _ in range(100)]
    rows = scored(documents(spark, [*texts, f"{rare[0]} south", f"{rare[0]} north"]), F.col("doc_id") < 100)
    score = {r.doc_id: r.score for r in rows.collect()}
    assert score[100] > score[101] + 1


def test_scores_do_not_depend_on_the_block_size(spark, monkeypatch):
    chance = random.Random(5)
    docs = documents(spark, [" ".join(chance.choice(["ba", "no", "tikaru", f"x{chance.randrange(99)}"]) for _ in range(30)) for _ in range(120)])

    def scores():
        return [r.score for r in scored(docs, F.col("doc_id") % 5 != 0).orderBy("doc_id").collect()]

    whole = scores()
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 500)
    assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(whole, scores(), strict=True))


def test_words_of_a_block_are_found_once(monkeypatch):
    texts = ["The cat sat", "the cat ran", "", "a dog é sat"]
    tokens = [[*t.lower().split(), None] for t in texts]
    pairs = {(a, b) for own in tokens for a, b in zip([None, *own], own)}
    triples = {(a, b, c) for own in tokens for a, b, c in zip([None, None, *own], [None, *own], own)}
    sizes = [len({w for own in tokens for w in own}), len(pairs) + len(triples)]
    packed = [pa.compress(t.encode(), codec="zstd", asbytes=True) for t in texts]
    block = pa.table({"text": pa.array(packed, pa.binary()), "bytes": [len(t.encode()) for t in texts]})
    counts = [language_model._numbers_packed(np.full(n, 7)) for n in sizes]
    sums = pa.table({"part": [0, 0], "single": [True, False], "size": sizes, "n": pa.array(counts, pa.binary())})
    calls, words_of = [], language_model.words_of
    monkeypatch.setattr(language_model, "words_of", lambda column: calls.append(len(column)) or words_of(column))
    model = language_model.WordModel(np.full((64, 64, 64), -6.0), 0.5)
    found, = model.estimates(block, sums, "n", 100, 4)
    assert calls == [4]
    assert found.bounds.tolist() == [0, 4, 8, 9, 14] and set(found.count.tolist()) == {7}


def test_distinct_keys_are_in_order():
    chance = np.random.default_rng(4)
    close = (np.uint64(1) << np.uint64(63)) + chance.integers(0, 9, 3000).astype(np.uint64)  # these differ in their last bits only
    for keys in (chance.integers(0, 1 << 64, 5000, dtype=np.uint64), close, np.concatenate([close, np.arange(50, dtype=np.uint64)]),
                 np.zeros(3, dtype=np.uint64), np.array([2 ** 64 - 1, 0], dtype=np.uint64)):
        for own, expected in zip(language_model.distinct_keys(keys), np.unique(keys, return_inverse=True), strict=True):
            assert own.tolist() == expected.tolist()


def test_measures(spark):
    text = "a b c d e x a b c d e\nline\n line\nline\n\n| # é"
    row = with_measures(documents(spark, [text, None])).orderBy("doc_id").collect()
    assert (row[0].n_words, row[0].word_chars, row[0].n_symbols, row[0].n_dup_lines, row[0].n_repeat_words) == (17, 26, 2, 1, 10)
    assert (row[1].n_words, row[1].n_repeat_words) == (0, 0)


def test_bad_hosts_take_their_documents_along(spark):
    measured = spark.createDataFrame(
        [(i, "bad" if i % 2 else None, 5 if i % 2 and i > 5 else 50, 0, 0) for i in range(80)],
        "doc_id long, source string, n_words long, n_symbols long, n_repeat_words long")
    kept = {r.doc_id: r.kept for r in with_host_verdicts(measured).collect()}
    assert len(kept) == 80 and all(kept[i] == (i % 2 == 0) for i in kept)
    assert with_host_verdicts(measured.limit(0)).count() == 0


def test_passages_are_found_despite_changed_words(spark):
    chance = random.Random(3)
    items = [words(chance, n, "q") for n in (30, 40, 15, 9)]
    changed = items[0].split()
    changed[7] = changed[18] = "other"
    texts = [words(chance, 50) + " " + " ".join(changed) + " tail", items[1].upper() + " x", words(chance, 20) + " " + items[3],
             " ".join(items[2].split()[:9]), words(chance, 200), None, ""]
    benchmark = spark.createDataFrame(list(enumerate([*items, None])), "item_id long, text string")
    for block in (1_000_000, 30):
        found = benchmark_overlaps(documents(spark, texts), benchmark, block_words=block).collect()
        assert {(r.doc_id, r.item_id, r.first_word, r.n_words, r.n_equal) for r in found} == {
            (0, 0, 50, 30, 28), (1, 1, 0, 40, 40), (2, 3, 20, 9, 9)}
    assert benchmark_overlaps(documents(spark, texts), benchmark.limit(0)).count() == 0
