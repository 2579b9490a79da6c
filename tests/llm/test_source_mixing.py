"""Source targets and copies against the definition."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quayside.llm.source_mixing import mixed, with_copies

SCHEMA = "doc_id long, source string, size long, place string"


def direct_targets(sizes, weights=(5, 2, 1), most=3):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        free = [s for s in order if s not in full]
        left = total - sum(most * sizes[s] for s in full)
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if share[s] > most * sizes[s]}
        if not above:
            return share | {s: most * sizes[s] for s in full}
        full |= above


def rows_of(chance, n):
    names = ["b", "a", None, "é", "Z", "small"]
    return [(i, chance.choices(names, [50, 9, 9, 9, 9, 1])[0], chance.choice([None, 0, *range(1, 200)]), "x") for i in range(n)]


def test_targets_and_copies(spark):
    rows = rows_of(random.Random(6), 3000)
    found = with_copies(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    sizes = {}
    for _, source, size, _ in rows:
        sizes[source] = sizes.get(source, 0) + (size or 0)
    targets, taken, copies = direct_targets(sizes), dict.fromkeys(sizes, 0), {}
    for r in found:
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6 * r.target + 1e-9
        assert r.copies in (int(r.target / r.source_size), int(r.target / r.source_size) + 1) and r.copies <= 3
        taken[r.source] += r.copies * (r["size"] or 0)
        copies[r.doc_id] = r.copies
    assert len(found) == len(rows) and {r.place for r in found} == {"x"}
    assert all(abs(taken[s] - targets[s]) <= 200 for s in sizes)  # the largest row has 199
    again = with_copies(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    assert {r.doc_id: r.copies for r in again} == copies
    assert any({r.doc_id: r.copies for r in with_copies(spark.createDataFrame(rows, SCHEMA), seed=s).collect()} != copies
               for s in (1, 2))


def test_rows_of_the_mix_and_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a", 10, "x"), (1, "a", 10, "x"), (None, "a", 10, "x"), (2, "b", 0, "y"), (3, None, None, None)],
                                 SCHEMA).withColumns({"copies": F.lit("old"), "row": F.lit(1)})
    found = with_copies(docs)
    assert sorted(r.copies for r in found.collect()) == [0, 0, 1, 1, 1]
    assert found.count() == 5 and mixed(docs).columns == docs.columns
    assert with_copies(docs.limit(0)).count() == 0 and mixed(docs.limit(0)).count() == 0
