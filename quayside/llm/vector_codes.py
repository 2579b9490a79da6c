"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Vectors are cut into equal consecutive parts, and every part position has a codebook
of its own, refined in rounds: parts go to their nearest entry, and each entry moves to
the mean of its parts. All arithmetic is on integers, so results don't depend on how
rows are spread over tasks.

A batch's distinct parts, in lexicographic order, are the leaves of a trie with one level for each
dimension. It is walked depth first, a run of neighbouring leaves at a time, with one
vector of distances to all entries for each node. What the dimensions so far add to the
distances is computed once for all parts that begin alike; leaves take the nearest
entry and count as often as their part occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import saved
from quayside.session import table_path

SCALE = 256
_LEAVES = 4096  # walked at a time; bounds the memory for distances


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry, dimension]``."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all numbers by part, entry and dimension."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def nearest_entries(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry (the lower one of equals) and its squared distance, for sorted distinct parts."""
    index, distance = np.empty(len(leaves), dtype=np.int64), np.empty(len(leaves), dtype=np.int64)
    for at in range(0, len(leaves), _LEAVES):
        run = leaves[at:at + _LEAVES]
        opens = np.zeros(len(run), dtype=bool)  # whether a leaf is the first one below its node
        opens[0] = True
        node, upto = np.zeros(len(run), dtype=np.int64), np.zeros((1, len(entries)), dtype=np.int64)
        for value, entry in zip(run.T, entries.T):
            opens[1:] |= value[1:] != value[:-1]
            first = np.flatnonzero(opens)
            upto = upto[node[first]] + (value[first, None] - entry) ** 2
            node = np.cumsum(opens) - 1
        best = upto.argmin(axis=1)
        index[at:at + len(run)], distance[at:at + len(run)] = best, upto[np.arange(len(run)), best]
    return index, distance


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, and the place of each row among them."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.concatenate([[True], (ordered[1:] != ordered[:-1]).any(axis=1)])
    place = np.empty(len(parts), dtype=np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """``[part, row, dimension]`` of a batch of vectors."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), parts, -1)
    return rows.transpose(1, 0, 2)


def refined(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """The codebooks after one round over the column ``values``. Entries without parts stay as they are."""
    parts, size, width = books.entries.shape
    shared = vectors.sparkSession.sparkContext.broadcast(books.entries)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = shared.value
        sums, counts = np.zeros_like(entries), np.zeros((parts, size), dtype=np.int64)
        for batch in batches:
            for k, own in enumerate(_parts(batch.column(0), parts) if batch.num_rows else ()):
                leaves, place = _distinct(own)
                times = np.bincount(place)
                index, _ = nearest_entries(leaves, entries[k])
                np.add.at(sums[k], index, leaves * times[:, None])
                np.add.at(counts[k], index, times)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "n", "sums"])

    moved = vectors.select("values").mapInArrow(assign, "part long, entry long, n long, sums array<long>").groupBy(
        "part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(i))).alias(f"d{i}") for i in range(width)])
    entries = books.entries.copy()
    for row in moved.collect():  # at most one row for each entry
        entries[row["part"], row["entry"]] = [row[f"d{i}"] // row["n"] for i in range(width)]
    return Codebooks(entries)


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, values) of the rows whose ``embedding`` holds finite numbers only; ``values`` are in 1/256, rounded down."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.coalesce(finite, F.lit(False))).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("values"))


def coded(vectors: DataFrame, parts: int = 16, size: int = 64, rounds: int = 2) -> tuple[DataFrame, Codebooks | None]:
    """(vec_id, label, code, error) of each vector, and the codebooks.

    ``code`` has the entry of each part in two hexadecimal digits, ``error`` is the
    squared distance to these entries. Codebooks begin as the vectors with the
    smallest vec_ids, as many as they have entries. Rows whose vector is null or
    has a null or non-finite component are left out; other columns are ignored.
    Repeated rows count each time. Vectors must have as many dimensions as the one
    with the smallest vec_id, a multiple of ``parts``; rows of another length get
    null. An empty table gives an empty one and no codebooks.
    """
    if size > 256:
        raise ValueError("a codebook has 256 entries at most")
    kept = saved(integer_vectors(vectors), "integer-vectors")
    first = kept.orderBy("vec_id", "values").limit(1).collect()
    schema = "vec_id long, label long, code string, error long"
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), None
    dimensions = len(first[0]["values"])
    if not dimensions or dimensions % parts:
        raise ValueError(f"vectors of {dimensions} dimensions can't be cut into {parts} equal parts")
    alike = kept.where(F.size("values") == dimensions)
    start = [row["values"] for row in alike.orderBy("vec_id", "values").limit(size).collect()]
    books = Codebooks(np.array(start, dtype=np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2))
    for _ in range(rounds):
        books = refined(alike, books)
    shared = vectors.sparkSession.sparkContext.broadcast(books.entries)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, error = np.zeros((batch.num_rows, parts), dtype=np.uint8), np.zeros(batch.num_rows, dtype=np.int64)
            for k, own in enumerate(_parts(batch.column(2), parts) if batch.num_rows else ()):
                leaves, place = _distinct(own)
                index, distance = nearest_entries(leaves, shared.value[k])
                code[:, k] = index[place]
                error += distance[place]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([row.tobytes().hex() for row in code], pa.string()), pa.array(error)],
                ["vec_id", "label", "code", "error"])

    plain = [F.col(c).cast("long").alias(c) for c in ("vec_id", "label")]
    codes = alike.select(*plain, "values").mapInArrow(encode, schema)
    others = kept.where(F.size("values") != dimensions).select(
        *plain, F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    return codes.union(others), books


def vector_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code and error of every vector, the error of all vectors with its label, and a hash of the codebooks."""
    codes, books = coded(spark.read.parquet(table_path(tables_dir, "embeddings")))
    codes = saved(codes, "vector-codes")
    by_label = saved(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest() if books else None).cast("string").alias("codebooks_sha256"))
