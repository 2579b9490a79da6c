"""Spans found in texts: the column that holds them and what reports derive from it."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import saved

SPANS = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"

Span = tuple[str, int, int, bool]


def apart(found: list[Span], known: list[Span]) -> list[Span]:
    """The spans of ``found`` that overlap none of ``known``."""
    starts: list[int] = []
    ends: list[int] = []  # the furthest end of a known span that starts here or before
    for _, start, end, _ in sorted(known, key=lambda s: s[1]):
        starts.append(start)
        ends.append(max(end, ends[-1]) if ends else end)

    def free(span: Span) -> bool:
        before = bisect_right(starts, span[2] - 1)
        return not before or ends[before - 1] <= span[1]

    return [s for s in found if free(s)]


def with_spans(docs: DataFrame, name: str, finder: Callable[[], Callable[[str], list[Span]]]) -> DataFrame:
    """``docs`` with the spans of each text in column ``name``; a null text has none.

    ``finder`` makes the function that searches a text, once for each task.
    Places count code points, the end is exclusive.
    """

    @F.pandas_udf(SPANS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        search = finder()
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end", "by_rule"), s, strict=True)) for s in search(t or "")]
                             for t in texts], dtype=object)

    return docs.withColumn(name, find("text"))


def count_of(spans: str, kind: str) -> Column:
    """Number of the spans of a kind that rules found."""
    return F.size(F.filter(spans, lambda s: s["by_rule"] & (s["kind"] == kind))).cast("long")


def listed(spans: Column | str) -> Column:
    """The spans as ``kind:start:end``, joined by commas in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def by_rule(spans: str) -> Column:
    return F.filter(spans, lambda s: s["by_rule"])


def training_texts(docs: DataFrame, rules: Callable[[str], list[Span]], others: str, texts: int) -> Iterator[str]:
    """Up to ``texts`` different texts: half of them with spans by ``rules``, the rest without, matching ``others``.

    If one kind is rare, the other fills its place. All texts are searched;
    each kind is chosen by a hash, so equal texts count once.
    """

    @F.pandas_udf("boolean")
    def found(column: pd.Series) -> pd.Series:
        return column.map(lambda t: bool(rules(t))).astype(bool)

    key = F.xxhash64("text")
    keys = saved(docs.where("text is not null").select(key.alias("key"), found("text").alias("found"), F.col("text").rlike(others).alias("other")).distinct(),
                 "text-keys")
    with_span, without = ([r.key for r in keys.where(kind).orderBy("key").limit(texts).collect()] for kind in ("found", "other and not found"))
    with_span = with_span[:max(texts // 2, texts - len(without))]
    chosen = with_span + without[:texts - len(with_span)]
    rows = docs.select("text", key.alias("key")).where(F.col("key").isin(chosen)).groupBy("key").agg(F.min("text").alias("text"))
    return (r.text for r in rows.orderBy("key").toLocalIterator())
