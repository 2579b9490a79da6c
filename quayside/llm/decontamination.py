"""Benchmark passages inside documents, found with spaced-seed hashes.

A spaced seed is a mask over consecutive words that ignores some of them, so a
changed word doesn't hide a passage. All masked word groups of the benchmark
form a hash table; each document's groups are looked up in it while the
documents are scanned in place, without a shuffle. Every hit is then verified
on the words around it.

The benchmark is the query set. It is used in blocks of about ``BLOCK_WORDS``
words, each small enough to send to all tasks; a larger benchmark takes more
passes over the documents, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.wordhash import mix, words_of
from quayside.session import table_path

MASKS = ("11011011", "11101011", "1111011")
BLOCK_WORDS = 1_000_000
MIN_WORDS = 13
MISMATCH_COST = 3
TABLE_BITS = 22


def _masked(words: np.ndarray, mask: str) -> np.ndarray:
    """One hash for each place where the whole mask fits."""
    n = len(words) - len(mask) + 1
    out = np.zeros(max(0, n), dtype=np.uint64)
    for i, used in enumerate(mask):
        if used == "1" and n > 0:
            out = out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
    return out


class Passages:
    """The words of some benchmark items and the table of their seeds."""

    def __init__(self, ids: pa.Array, texts: pa.Array, min_words: int):
        words = words_of(texts)
        self.ids, self.words, self.bounds, self.min_words = ids.to_pylist(), words.hashes, words.bounds, min_words
        self.seeds = []
        item = np.repeat(np.arange(len(self.ids)), np.diff(self.bounds))
        for mask in MASKS:
            hashes = _masked(self.words, mask)
            at = np.flatnonzero(item[:len(hashes)] == item[len(mask) - 1:][:len(hashes)])
            at = at[np.argsort(hashes[at], kind="stable")]
            table = np.zeros(1 << TABLE_BITS, dtype=bool)
            table[(mix(hashes[at]) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)] = True
            self.seeds.append((mask, hashes[at], at, item[at], table))

    def _verified(self, own: np.ndarray, item: int, shift: int) -> tuple[int, int, int] | None:
        """The best overlap of a document with an item laid at word ``shift``: (first word, words, equal words)."""
        first, last = self.bounds[item], self.bounds[item + 1]
        begin, end = max(0, shift), min(len(own), shift + last - first)
        equal = own[begin:end] == self.words[first + begin - shift:first + end - shift]
        gain = np.concatenate([[0], np.cumsum(np.where(equal, 1, -MISMATCH_COST))])
        low = np.minimum.accumulate(gain)
        stop = int(np.argmax(gain - low))
        start = int(np.argmin(gain[:stop + 1]))
        if stop - start < min(self.min_words, last - first):
            return None
        return begin + start, stop - start, int(equal[start:stop].sum())

    def found_in(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, first word, words, equal words), the longest overlap of each text and item."""
        hits = []
        for mask, seeds, places, items, table in self.seeds:
            hashes = _masked(words, mask)
            at = np.flatnonzero(table[(mix(hashes) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)])
            low, high = (np.searchsorted(seeds, hashes[at], side=s) for s in ("left", "right"))
            count = high - low
            rows = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
            at = np.repeat(at, count)
            text = np.searchsorted(bounds, at, side="right") - 1
            whole = at + len(mask) <= bounds[text + 1]
            item = items[rows]
            hits.append(np.stack([text, item, at - bounds[text] - (places[rows] - self.bounds[item])], axis=1)[whole])
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, shift in np.unique(np.concatenate(hits), axis=0).tolist():
            span = self._verified(words[bounds[text]:bounds[text + 1]], item, shift)
            if span and span[1] > best.get((text, item), (0, 0, 0))[1]:
                best[text, item] = span
        for (text, item), span in best.items():
            yield text, item, *span


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS,
                       block_words: int = BLOCK_WORDS) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, n_equal): benchmark passages found in documents.

    An overlap is a run of at least ``min_words`` words (the whole item, if it
    is shorter but at least as long as a seed) that starts and ends with equal
    words and in which at most one word in four differs; the longest one of
    each document and item is returned. Case of A-Z is ignored. Null and empty
    texts have no overlap. Repeated rows give repeated results. Other columns
    are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = max(1, -(-total // block_words))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, first_word long, n_words long, n_equal long"
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        passages = docs.sparkSession.sparkContext.broadcast(
            (rows["item_id"].combine_chunks(), rows["text"].combine_chunks()))

        def scan(batches: Iterator[pa.RecordBatch], passages=passages) -> Iterator[pa.RecordBatch]:
            known = Passages(*passages.value, min_words)
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    part = batch.slice(at, 500)
                    words = words_of(part.column(1))
                    spans = list(known.found_in(words.hashes, words.bounds))
                    text, item, first, n, equal = zip(*spans, strict=True) if spans else ((),) * 5
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(text, pa.int64())), pa.array([known.ids[i] for i in item], pa.int64()),
                         *(pa.array(x, pa.int64()) for x in (first, n, equal))],
                        ["doc_id", "item_id", "first_word", "n_words", "n_equal"])

        part = texts.mapInArrow(scan, schema)
        found = part if found is None else found.union(part)
    return found


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage's item and place."""
    return benchmark_overlaps(spark.read.parquet(table_path(tables_dir, "documents")),
                              spark.read.parquet(table_path(tables_dir, "benchmark")))
