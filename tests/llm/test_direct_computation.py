"""Operators against the plainest computation of the same results, on small and odd tables."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.llm.line_dedup import without_repeated_lines
from quayside.llm.quality_rules import with_host_verdicts, with_measures
from quayside.llm.sequence_models import LinearChain, SemiMarkov
from quayside.llm.spans import apart
from quayside.llm.tables import numbered
from quayside.llm.token_counts import with_token_counts
from tests.llm.helpers import documents

WHITE = " \t\n\x0b\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def weighted(model_weights, chance, names):
    for name in names:
        model_weights.values[name] = [chance.gauss(0, 2) for _ in range(model_weights.labels)]


@pytest.mark.parametrize("seed", range(20))
def test_best_tags_match_all_sequences(seed):
    chance = random.Random(seed)
    model = LinearChain()
    weighted(model.weights, chance, "abcd")
    weighted(model.moves, chance, ["move"])
    tokens = [chance.choices("abcdx", k=2) for _ in range(chance.randint(1, 6))]

    def score(tags):
        if tags[0] == 2 or any(p == (0, 2) for p in itertools.pairwise(tags)):
            return float("-inf")
        own = sum(model.weights.values[f][t] for fs, t in zip(tokens, tags) for f in fs if f != "x")
        return own + sum(model.moves.values["move"][3 * a + b] for a, b in itertools.pairwise(tags))

    best = max(map(score, itertools.product(range(3), repeat=len(tokens))))
    assert score(model.decode(tokens)) == pytest.approx(best)


@pytest.mark.parametrize("seed", range(20))
def test_best_spans_match_all_segmentations(seed):
    chance = random.Random(seed)
    model = SemiMarkov(2, 3)
    weighted(model.weights, chance, "abcd")
    n = chance.randint(1, 7)
    features = {(i, j): tuple(chance.choices("abcdx", k=2)) for i in range(n) for j in range(i + 1, min(i + 3, n) + 1)}

    def own(i, j, kind):
        return sum(model.weights.values[f][kind] for f in features[i, j] if f != "x")

    def best(i):
        if i == n:
            return 0.0
        return max(own(i, j, kind) + best(j) for j in range(i + 1, min(i + 3, n) + 1) for kind in range(j > i + 1, 3))

    found = model.decode(n, lambda i, j: features[i, j])
    inside = {k for i, j, _ in found for k in range(i, j)}
    total = sum(own(*span) for span in found) + sum(own(k, k + 1, 0) for k in range(n) if k not in inside)
    assert total == pytest.approx(best(0))


PLACES = st.lists(st.tuples(st.integers(0, 30), st.integers(1, 8)).map(lambda p: ("x", p[0], sum(p), True)), max_size=8)


@settings(max_examples=300, deadline=None)
@given(PLACES, PLACES)
def test_spans_apart_from_others(found, known):
    assert apart(found, known) == [s for s in found if not any(s[1] < k[2] and k[1] < s[2] for k in known)]


def odd_texts(chance):
    lines = ["a line that many texts share", "A Line That Many Texts Share \t", "another shared line of text", "short", "", " ", "é" * 20, "É" * 20]
    texts = ["\n".join(chance.choices(lines + [f"an own line of text {i}"], k=chance.randrange(1, 12))) for i in range(60)]
    return texts + [None, "", "\n", "one two three four five " * 300, texts[0], texts[0]]


def test_line_dedup_matches_direct_counts(spark):
    texts = odd_texts(random.Random(1))

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(WHITE))

    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    wanted = []
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
        wanted.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    docs = documents(spark, texts).withColumn("gone", F.lit(1)).withColumn("doc", F.lit(2)).withColumn("Kept", F.lit(3))
    rows = without_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in rows] == wanted
    assert {(r.gone, r.doc, r.Kept) for r in rows} == {(1, 2, 3)}


def test_measures_match_direct_counts(spark):
    texts = odd_texts(random.Random(2)) + ["# a|b <c> $ " * 4, "x y z x y z x y z x y z"]
    wanted = []
    for text in texts:
        text = text or ""
        words = WORD.findall(text)
        places = defaultdict(list)
        for i in range(len(words) - 4):
            places[tuple(words[i:i + 5])].append(i)
        lines = [x for x in text.split("\n") if x.strip(WHITE)]
        wanted.append((len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)),
                       len({k for at in places.values() if len(at) > 1 for i in at for k in range(i, i + 5)})))
    docs = documents(spark, texts).withColumn("words", F.lit(1)).withColumn("_runs", F.lit(2)).withColumn("host", F.lit(3))
    rows = with_host_verdicts(with_measures(docs)).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows] == wanted
    assert {(r.words, r._runs, r.host) for r in rows} == {(1, 2, 3)}
    assert all(r.base_failed == (w[0] < 10 or 100 * w[4] > 20 * w[0]) for r, w in zip(rows, wanted, strict=True))


def test_helper_columns_do_not_clash(spark):
    docs = documents(spark, ["b", "a", None]).withColumn("counts", F.lit(1)).withColumn("_range", F.lit(2)).withColumn("start", F.lit(3))
    row = with_token_counts(docs, ["▁a"]).where("doc_id = 1").first()
    assert (row.n_words, row.n_tokens, row.counts) == (1, 1, 1)
    rows = numbered(docs, "place_in_order", F.col("doc_id").desc()).collect()
    assert sorted((r.place_in_order, r.doc_id, r._range, r.start) for r in rows) == [(0, 2, 2, 3), (1, 1, 2, 3), (2, 0, 2, 3)]


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    assert without_repeated_lines(none).count() == with_host_verdicts(with_measures(none)).count() == 0
    assert hashlib.sha256(b"").hexdigest() == without_repeated_lines(documents(spark, [None])).select(F.sha2("text", 256)).first()[0]
