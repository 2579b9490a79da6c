"""Near duplicates and repeated lines against direct computations."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from quayside.llm import near_duplicates
from quayside.llm.line_dedup import line_keys, without_repeated_lines
from quayside.llm.near_duplicates import near_duplicate_classes
from tests.llm.helpers import documents, words


def components(texts, size, percent=80):
    sets = {}
    for i, text in texts.items():
        own = (text or "").encode().lower().split()
        n = min(size, len(own))
        sets[i] = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if own else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and sets[j]:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in sets}


def copies(chance, text, n, changes):
    """``text`` and edited copies of it."""
    out = [text]
    for _ in range(n):
        own = text.split()
        for _ in range(chance.randrange(changes + 1)):
            own[chance.randrange(len(own))] = f"x{chance.randrange(10_000)}"
        out.append(" ".join(own))
    return out


@pytest.mark.parametrize("size", [2, 5])
def test_components_match_all_pairs(spark, size):
    chance = random.Random(size)
    texts = [None, "", " \n", "one", "ONE", "one two", "one two"]
    texts += copies(chance, words(chance, 100), 60, 12) + copies(chance, words(chance, 40), 5, 4)
    texts += [words(chance, 30) for _ in range(20)] + [words(chance, 3000)] * 2
    found = near_duplicate_classes(documents(spark, texts), shingle_words=size).collect()
    assert {r.doc_id: r.component_id for r in found} == components(dict(enumerate(texts)), size)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_large_groups_are_compared_in_blocks(spark):
    chance = random.Random(5)
    texts = copies(chance, words(chance, 60), 80, 12)
    docs = documents(spark, texts)
    signed = near_duplicates.signatures(docs, 2).selectExpr("doc_id node", "signature", "set_key").dropDuplicates(["set_key"])
    links = near_duplicates.links(docs, signed.select("node", "signature"), 2, 80, block_shingles=900).collect()
    want = components(dict(enumerate(texts)), 2)
    root = {i: i for i in want}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    nodes = {r.node for r in signed.collect()}
    assert len({root[i] for i in nodes}) == len({want[i] for i in nodes})


def test_odd_tables(spark):
    docs = documents(spark, [(None, "a b c"), (3, "a b c"), (3, "a b c"), (1, "A b c")])
    found = near_duplicate_classes(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.kept) for r in found if r.doc_id is not None] == [(1, True), (3, False), (3, False)]
    assert len(found) == 4
    assert near_duplicate_classes(docs.limit(0)).count() == 0
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_lines_shared_by_three_documents_stay_in_the_last(spark):
    line = "This line is long enough to count"
    docs = documents(spark, [f"{line}\nfirst", f"  {line.upper()}\t\nsecond\n{line}", f"third\n{line}\n{line}",
                             "short\nshort", "short", "short", None, ""]).withColumn("n_lines", F.lit("old"))
    rows = {r.doc_id: r for r in without_repeated_lines(docs).collect()}
    assert [rows[i].text for i in range(8)] == [
        "first", "second", f"third\n{line}\n{line}", "short\nshort", "short", "short", "", ""]
    assert [(rows[i].n_lines, rows[i].n_dropped) for i in (0, 1, 2, 6)] == [(2, 1), (3, 2), (3, 0), (1, 0)]


def test_two_documents_keep_their_common_line(spark):
    docs = documents(spark, [(i, "a line that two documents have") for i in (4, 4, 9)])
    assert {r.n_dropped for r in without_repeated_lines(docs).collect()} == {0}


def test_line_keys_are_made_from_bytes(spark, capsys):
    docs = documents(spark, ["\t Ä Line of 20 characters \r\nä line of 20 characters\nÄ LINE OF 20 characters", "é" * 19 + "\n" + "é" * 20, None, ""])
    keys = line_keys(docs, 20)
    lines = [(0, "Ä line of 20 characters"), (0, "ä line of 20 characters"), (1, "é" * 20)]
    assert sorted((r.doc_id, bytes(r.key)) for r in keys.collect()) == sorted((i, hashlib.md5(x.encode()).digest()) for i, x in lines)
    # Replacing letters one by one took most of the time.
    keys.explain()
    assert "translate(" not in capsys.readouterr().out
