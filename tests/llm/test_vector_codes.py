"""Vector codes against a comparison of every part with every entry."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from quayside.llm.vector_codes import coded, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def direct_codes(rows, parts, size, rounds):
    kept = sorted((i, [math.floor(256 * x) for x in np.float32(v).tolist()]) for i, v in rows)
    width = len(kept[0][1]) // parts
    codes = {i: "" for i, _ in kept}
    errors, books = dict.fromkeys(codes, 0), []
    for k in range(parts):
        own = {i: v[k * width:(k + 1) * width] for i, v in kept}
        book = [own[i] for i, _ in kept[:size]]
        for turn in range(rounds + 1):
            near = {}
            for i, x in own.items():
                near[i] = min((sum((a - b) ** 2 for a, b in zip(x, entry)), n) for n, entry in enumerate(book))
            if turn < rounds:
                for n in range(len(book)):
                    mine = [own[i] for i in own if near[i][1] == n]
                    book[n] = [sum(col) // len(mine) for col in zip(*mine)] if mine else book[n]
        for i, (distance, n) in near.items():
            codes[i] += f"{n:02x}"
            errors[i] += distance
        books.append(book)
    return codes, errors, books


@pytest.mark.parametrize("spread", [0.01, 0.3])
def test_codes_match_direct_comparison(spark, spread):
    chance = random.Random(7)
    rows = [(i, [chance.gauss(0, spread) for _ in range(12)]) for i in range(5, 300)]
    rows += [(i, rows[3][1]) for i in range(300, 340)]
    codes, errors, books = direct_codes(rows, parts=4, size=8, rounds=2)
    odd = [(1, None), (2, [0.5, None] * 6), (3, [math.nan] * 12), (4, [math.inf] * 12)]
    table = spark.createDataFrame([(i, v, i % 3, "old") for i, v in rows + odd], SCHEMA).repartition(5)
    found, learned = coded(table, parts=4, size=8, rounds=2)
    assert learned.entries.tolist() == books
    assert {r.vec_id: (r.code, r.error) for r in found.collect()} == {i: (codes[i], errors[i]) for i in codes}


def test_long_runs_of_leaves():
    chance = np.random.default_rng(8)
    leaves = np.unique(chance.integers(-9, 9, (20_000, 4)), axis=0)
    entries = chance.integers(-9, 9, (16, 4))
    apart = ((leaves[:, None] - entries) ** 2).sum(axis=2)
    index, distance = nearest_entries(leaves, entries)
    assert (index == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_odd_tables(spark):
    rows = spark.createDataFrame([(1, [0.1] * 4, None, ""), (1, [0.1] * 4, 1, ""), (None, [0.2] * 4, 1, ""), (2, [0.1], 1, "")], SCHEMA)
    found, _ = coded(rows.where("vec_id is not null"), parts=2)
    assert sorted((r.vec_id, r.code or "", r.error) for r in found.collect()) == [(1, "0000", 0), (1, "0000", 0), (2, "", None)]
    empty, books = coded(rows.limit(0))
    assert empty.count() == 0 and books is None
    with pytest.raises(ValueError):
        coded(rows.where("vec_id = 1"), parts=3)
