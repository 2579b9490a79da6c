"""Periodic runs against a comparison of all words at every distance."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from quayside.llm.periodic_runs import run_report, runs_of, with_runs
from tests.llm.helpers import documents


def direct_runs(words):
    """(start, length, period) by start, then period, from the definition."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - at + q
            smallest = all(words[at:end + q - r] != words[at + r:end + q] for r in range(1, q))
            if end > at and length >= max(6, 4 * q) and smallest:
                found.append((at, length, q))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_words(chance):
    letters = chance.choice([1, 2, 3, 6])
    words = [f"w{chance.randrange(letters)}" for _ in range(chance.randrange(40))]
    if chance.random() < 0.6:
        words[5:5] = (words[:chance.randrange(1, 9)] or ["x"]) * chance.randrange(3, 9)
    return words


def test_runs_match_the_definition():
    chance = random.Random(3)
    for _ in range(1500):
        words = periodic_words(chance)
        assert [tuple(run) for run in runs_of(words).tolist()] == direct_runs(words), words


def test_reports_of_whole_texts(spark):
    chance = random.Random(4)
    texts = [None, "", " \n\t", "a a a a a", "a a a a a a", "A a A a A a A a", "Ü Ü Ü Ü Ü Ü end"]
    texts += [" ".join(periodic_words(chance)) for _ in range(120)]
    texts += [" ".join(f"v{chance.randrange(9000)}" for _ in range(3000)) + " one two three" * 400 + " last"]
    rows = {r.doc_id: r for r in run_report(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = direct_runs(words) if len(words) < 1000 else [(3000, 1200, 3)]
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        row = rows[i]
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        kept = [w for k, w in enumerate(words) if not any(s + q <= k < s + n for s, n, q in runs)]
        assert row.collapsed_sha256 == hashlib.sha256(b" ".join(kept)).hexdigest()
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()


def test_odd_tables(spark):
    docs = documents(spark, [(None, "b b b b b b"), (1, "b b b b b b"), (1, "b b b b b b")]).withColumns(
        {"runs": F.lit(1), "row": F.lit("kept"), "found": F.lit("kept")})
    found = with_runs(docs)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "row", "found", "runs", "collapsed"]
    assert [(r.row, r.found, r.collapsed, len(r.runs)) for r in found.collect()] == [("kept", "kept", "b", 1)] * 3
    assert run_report(docs.limit(0)).count() == 0
