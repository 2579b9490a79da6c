"""Periodic runs in texts: stretches that repeat a few words over and over.

A run is a stretch of consecutive words with smallest period q, at least
``max(MIN_WORDS, MIN_EXPONENT * q)`` words long, that no neighbouring word extends.
Every run holds a Lyndon word of length q, the longest one that begins at its place,
in the order of words or in the reversed order. So each place of a text offers two
candidates, and each is extended in both directions as far as the period holds.

How far two places agree is the depth of a common ancestor in a suffix tree. One tree
of the text and one of its reversal are built in linear time (Ukkonen). An Euler tour
of each gives such depths in constant time, from tables of range minima.

A run repeats each of its stretches of five words within a quarter of the text. Only
where a text does so are trees built; the rest can hold no run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.wordhash import shingles_of, words_of

MIN_WORDS, MIN_EXPONENT = 6, 4
_SHINGLE = 5
RUNS = "array<struct<start: long, length: long, period: long>>"
_RUN_ARRAY = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


class SuffixTree:
    """Suffix tree of a list of positive numbers that ends in 0."""

    def __init__(self, text: list[int]):
        self.text, self.size = text, len(text)
        begin, end, link = [0], [0], [0]
        children: list[dict[int, int] | None] = [{}]
        node = edge = along = waiting = 0  # the place where the next suffix goes in, and how many wait
        for at, sign in enumerate(text):
            waiting += 1
            split = 0  # inner node that still lacks its link
            while waiting:
                if not along:
                    edge = at
                below = children[node]
                child = below.get(text[edge])
                if child is None:
                    below[text[edge]] = len(begin)
                    begin.append(at)
                    end.append(self.size)
                    link.append(0)
                    children.append(None)
                    if split:
                        link[split] = node
                        split = 0
                else:
                    first = begin[child]
                    length = min(end[child], at + 1) - first
                    if along >= length:
                        node, edge, along = child, edge + length, along - length
                        continue
                    if text[first + along] == sign:
                        if split:
                            link[split] = node
                        along += 1
                        break
                    inner = len(begin)
                    begin += [first, at]
                    end += [first + along, self.size]
                    link += [0, 0]
                    children += [{text[first + along]: child, sign: inner + 1}, None]
                    begin[child] = first + along
                    below[text[edge]] = inner
                    if split:
                        link[split] = inner
                    split = inner
                waiting -= 1
                if node:
                    node = link[node]
                elif along:
                    along -= 1
                    edge = at - waiting + 1
        self.begin, self.end, self.children = begin, end, children

    def tour(self, reverse: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in alphabetical order, and the depth of the lowest common ancestor of each and the one before it.

        The Euler tour visits the leaves in that order; between two leaves its
        highest node is their common ancestor. ``reverse`` turns the alphabet
        round, but the end of the text stays its first letter.
        """
        begin, end, children = self.begin, self.end, self.children
        suffixes, depths = [], []
        ancestor = -1
        stack = [(0, 0, 0)]
        while stack:
            node, above, depth = stack.pop()
            if ancestor < 0:
                ancestor = above
            below = children[node]
            if below is None:
                suffixes.append(self.size - depth)
                depths.append(ancestor)
                ancestor = -1
                continue
            order = sorted(below, reverse=not reverse)
            if reverse and order[0] == 0:
                order.append(order.pop(0))
            for sign in order:  # the last one is visited first
                child = below[sign]
                stack.append((child, depth, depth + end[child] - begin[child]))
        return np.array(suffixes), np.array(depths)


class Agreement:
    """How many signs from two places on are equal, for many pairs of places at once."""

    def __init__(self, suffixes: np.ndarray, depths: np.ndarray):
        self.rank = np.empty(len(suffixes), dtype=np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.minima = [depths.astype(np.int32)]  # of 1, 2, 4, ... neighbouring depths
        while (width := 1 << len(self.minima)) <= len(depths):
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-(width >> 1)], last[width >> 1:]))

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For places a != b."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(a), dtype=np.int64)
        for k in np.unique(level):
            here = level == k
            table = self.minima[k]
            out[here] = np.minimum(table[low[here]], table[high[here] - (1 << k)])
        return out


def _lyndon_ends(rank: list[int]) -> list[int]:
    """For each place the end of the longest Lyndon word that begins there: the next place with a smaller suffix."""
    size = len(rank) - 1
    ends = [size] * size
    for at in range(size - 2, -1, -1):
        own, end = rank[at], at + 1
        while rank[end] > own:
            end = ends[end]
        ends[at] = end
    return ends


def runs_of(words: list) -> np.ndarray:
    """(start, length, period) of all runs in a list of words, by start, then period."""
    numbers: dict = {}
    text = [numbers.setdefault(w, len(numbers) + 1) for w in words]
    size = len(text)
    if size < MIN_WORDS:
        return np.zeros((0, 3), dtype=np.int64)
    tree = SuffixTree([*text, 0])
    forward = Agreement(*tree.tour())
    turned = np.empty(size + 1, dtype=np.int64)
    turned[tree.tour(reverse=True)[0]] = np.arange(size + 1)
    del tree
    backward = Agreement(*SuffixTree([*reversed(text), 0]).tour())
    found = []
    for rank in (forward.rank, turned):
        ends = np.array(_lyndon_ends(rank.tolist()))
        root = np.flatnonzero(ends < size)
        again = ends[root]
        period = again - root
        after = forward.of(root, again)
        before = np.zeros(len(root), dtype=np.int64)
        inner = root > 0
        before[inner] = backward.of(size - root[inner], size - again[inner])
        length = before + period + after
        long = length >= np.maximum(MIN_WORDS, MIN_EXPONENT * period)
        found.append(np.stack([root - before, length, period], axis=1)[long])
    found = np.unique(np.concatenate(found), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def repeating_stretches(hashes: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the stretches of a text, given as word hashes, that can hold runs. Each run lies within one of them."""
    if len(hashes) < MIN_WORDS:
        return []
    shingles = shingles_of(hashes, _SHINGLE)
    order = np.argsort(shingles, kind="stable")
    near = (np.diff(order) <= len(hashes) // MIN_EXPONENT) & (shingles[order[1:]] == shingles[order[:-1]])
    repeated = np.zeros(len(shingles) + 2, dtype=bool)
    repeated[order[1:][near] + 1] = True
    repeated[order[:-1][near] + 1] = True
    edges = np.flatnonzero(repeated[1:] != repeated[:-1])
    return [(int(a), int(b) + _SHINGLE - 1) for a, b in zip(edges[::2], edges[1::2])]


def _scan(texts: pa.Array) -> Iterator[tuple[list[dict], str]]:
    """Each text's runs, and the text without what they repeat."""
    hashed = words_of(texts)
    for i, text in enumerate(texts):
        words = (text.as_py() or "").encode().split()
        runs, dropped = [], np.zeros(len(words), dtype=bool)
        for begin, end in repeating_stretches(hashed.hashes[hashed.bounds[i]:hashed.bounds[i + 1]]):
            for start, length, period in runs_of(words[begin:end]).tolist():
                runs.append({"start": begin + start, "length": length, "period": period})
                dropped[begin + start + period:begin + start + length] = True
        kept = [words[k] for k in np.flatnonzero(~dropped)] if runs else words
        yield runs, b" ".join(kept).decode()


def with_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs``, the text's periodic runs by start and period, and ``collapsed``, the text without repetitions.

    Words are separated by ASCII white space, numbered from 0 and compared
    exactly. ``collapsed`` joins by single spaces the words that no run contains
    after its first period. A null, empty or blank text has no runs and an empty
    ``collapsed``. Equal rows give equal results, an empty table an empty one.
    A text is worked on by one task, whose memory grows with the text's longest
    repeating stretch, by about 1 KB a word. Existing columns of the two names
    are replaced; all others are kept.
    """

    @F.pandas_udf(f"runs {RUNS}, collapsed string")
    def scan(texts):
        import pandas as pd

        rows = list(_scan(pa.Array.from_pandas(texts, type=pa.string())))
        return pd.DataFrame({"runs": [r for r, _ in rows], "collapsed": [c for _, c in rows]})

    names = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    found = docs.select(F.struct(*names).alias("row"), scan("text").alias("found"))
    return found.select(*[F.col("row")[c].alias(c) for c in names], "found.runs", "found.collapsed")


def highest_run(runs: Column) -> Column:
    """The run with the most repetitions (length / period, exactly); ties go to the smaller start, then period."""

    def before(a: Column, b: Column) -> Column:
        x, y = a["length"] * b["period"], b["length"] * a["period"]
        return (F.when(x != y, F.when(x > y, -1).otherwise(1))
                .when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1))
                .when(a["period"] < b["period"], -1).when(a["period"] > b["period"], 1).otherwise(0))

    return F.get(F.array_sort(runs, before), F.lit(0))


def run_report(docs: DataFrame) -> DataFrame:
    """For each document (doc_id, text) its number of runs, its highest run, and hashes of all runs and of the collapsed text."""
    found = with_runs(docs.select("doc_id", "text")).withColumn("best", highest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
