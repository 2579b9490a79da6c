"""Lines repeated over many documents, found with levelled sorted runs of line hashes.

Documents arrive in batches, largest doc_id first. Each batch reduces its
lines to (key, documents, largest doc_id), drops the keys that the runs have
already settled (found in enough documents) by a merge anti-join, and adds the
rest as a new sorted run. When a level holds ``fan_in`` runs they are compacted
into one run of the next level. A line's keeper is settled when it is first
seen, because later batches hold smaller doc_ids only; so lines shared by very
many documents stop costing anything after the first batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.llm.tables import WHITE_SPACE, free_names, saved
from quayside.session import table_path

_WHITE = WHITE_SPACE.encode()


class LineRuns:
    """Runs of (key, docs, keeper), sorted by key, in levels of growing size."""

    def __init__(self, min_docs: int, fan_in: int = 3):
        self.min_docs, self.fan_in = min_docs, fan_in
        self.levels: list[list[DataFrame]] = []

    def merged(self) -> DataFrame | None:
        """All runs as one table with a row for each key."""
        return self._merge([run for level in self.levels for run in level])

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame | None:
        if not runs:
            return None
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.union(run)
        return rows.groupBy("key").agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper")) if runs[1:] else rows

    def add(self, batch: DataFrame) -> None:
        """Take in the (key, docs, keeper) rows of a batch whose doc_ids are below all earlier ones."""
        known = self.merged()
        if known is not None:
            batch = batch.join(known.where(F.col("docs") >= self.min_docs).select("key").hint("merge"), "key", "left_anti")
        self._place(0, batch)

    def _place(self, level: int, run: DataFrame) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(saved(run.sortWithinPartitions("key"), f"line-run-{level}"))
        if len(self.levels[level]) == self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._place(level + 1, self._merge(full))


def _comparable(text: bytes) -> list[bytes]:
    """The lines of a text without white space at their ends and with A-Z lower-cased."""
    return [line.strip(_WHITE) for line in text.lower().split(b"\n")]


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, key) of each document's distinct lines of ``min_chars`` characters and more."""

    def long_enough(line: bytes) -> bool:
        return len(line) >= min_chars and (line.isascii() or len(line.decode(errors="replace")) >= min_chars)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = {hashlib.md5(line).digest() for line in _comparable(text or b"") if long_enough(line)}
                ids.extend([doc_id] * len(own))
                keys.extend(own)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "key"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        keyed, "doc_id long, key binary").distinct()


@F.pandas_udf(StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long"))
def _without(text: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    out = []
    for whole, keys in zip(text, dropped, strict=True):
        whole = whole or ""
        lines = whole.count("\n") + 1
        if keys is None:
            out.append((whole, lines, 0))
            continue
        keys = set(keys)
        kept = [x for x, line in zip(whole.split("\n"), _comparable(whole.encode()), strict=True)
                if hashlib.md5(line).digest() not in keys]
        out.append(("\n".join(kept), lines, lines - len(kept)))
    return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])


def without_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    Lines are compared without ASCII white space at their ends and without the
    case of A-Z. A line of at least ``min_chars`` characters that occurs in at
    least ``min_docs`` documents stays only in the one with the largest doc_id
    (all its copies there stay). A null text counts as empty: one line, which
    stays. Rows with one doc_id count as one document. Rows without a doc_id
    keep all their lines and are not counted. Columns named ``n_lines`` or
    ``n_dropped`` are replaced; all others are kept.
    """
    keys = saved(line_keys(docs.where("doc_id is not null"), min_chars), "line-keys")
    cuts = sorted(set(keys.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)), reverse=True)
    runs = LineRuns(min_docs)
    upper = None
    for lower in [*cuts, None]:
        part = keys if upper is None else keys.where(F.col("doc_id") <= upper)
        part = part if lower is None else part.where(F.col("doc_id") > lower)
        runs.add(part.groupBy("key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper")))
        upper = lower
    repeated = runs.merged().where(F.col("docs") >= min_docs).select("key", "keeper")
    doc, gone, kept = free_names(docs, "doc", "gone", "kept")
    dropped = keys.join(repeated, "key").where("doc_id != keeper").groupBy("doc_id").agg(
        F.collect_list("key").alias(gone)).withColumnRenamed("doc_id", doc)
    joined = docs.join(dropped, docs["doc_id"].cast("long") == dropped[doc], "left")
    shortened = joined.withColumn(kept, _without("text", gone))
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return shortened.select(*[F.col(f"{kept}.text").alias(c) if c == "text" else F.col(c) for c in names],
                            f"{kept}.n_lines", f"{kept}.n_dropped")


def line_deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's line counts and a hash of the text that is left."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
