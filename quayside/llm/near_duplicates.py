"""Near-duplicate documents: an inverted join over MinHash signature coordinates.

Every document becomes the set of its word shingles and a signature of
``COORDINATES`` minima. Documents with equal sets are one class, so exact
copies cost nothing further. Class representatives are posted under their
(coordinate, value) pairs, and pairs that agree on at least ``MATCHES``
coordinates are confirmed on their full shingle sets.

*Prefix*: two signatures that agree on ``MATCHES`` of ``COORDINATES`` values
must share one of their ``COORDINATES - MATCHES + 1`` rarest values, so only
those are posted; values that very many documents hold are skipped.

*Long posting lists* (a large group of near copies) are not paired out. Lists
with the same central member form one group, cut into blocks of bounded size.
Inside a block components are flooded: a document taken into a component is
compared only with those that are in none yet, so a group of close copies costs
about one comparison per member. Every block also holds the central member,
which joins the blocks. Documents that it doesn't reach are the few that are
then compared with the group's other blocks.

With a true similarity of 0.8, two signatures agree on 32 of 40 coordinates on
average, and on fewer than 21 in about one of 30,000 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.components import smallest_reachable
from quayside.llm.tables import saved
from quayside.llm.wordhash import mix, shingles_of, words_of
from quayside.session import table_path

COORDINATES = 40
MATCHES = 21
LONG_LIST = 16
FILTER_BITS = 1 << 26


def _distinct_shingles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    words = words_of(texts)
    for i in range(len(texts)):
        yield np.unique(shingles_of(words.hashes[words.bounds[i]:words.bounds[i + 1]], size))


def _signature(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Per coordinate the smallest scrambled shingle; long sets are scanned in pieces."""
    low = np.full(len(seeds), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        low = np.minimum(low, mix(shingles[None, at:at + 4096] ^ seeds[:, None]).min(axis=1))
    return low


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, signature) of every document.

    ``set_key`` is a 128-bit hash of the whole set, null for an empty one.
    """
    seeds = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sizes, keys, signs = [], [], []
                for own in _distinct_shingles(part.column(1), shingle_words):
                    sizes.append(len(own))
                    keys.append(np.array([own.sum(), mix(own).sum()], dtype=np.uint64).tobytes() if len(own) else None)
                    signs.append(_signature(own, seeds).view(np.int64) if len(own) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                     pa.array(signs, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "signature"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, n_shingles long, set_key binary, signature array<long>")


def posting_lists(members: DataFrame) -> DataFrame:
    """(list, node, weight) for the rarest signature values of each ``node``; lists of two and more.

    Values are ordered by the number of holders, then by themselves, which is
    the same order for every member. ``weight`` is larger for a node whose
    values are held by many: the centre of a group of near copies.
    """
    values = members.select("node", F.posexplode("signature").alias("place", "value")).select(
        F.xxhash64("place", "value").alias("list"), "node")
    held = values.groupBy("list").agg(F.count("*").alias("holders"))
    ranked = values.join(held, "list").groupBy("node").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("holders", "list"))), 1, COORDINATES - MATCHES + 1).alias("rare"),
        F.sum("holders").alias("weight"))
    return ranked.select("node", "weight", F.explode("rare").alias("rare")).where("rare.holders > 1").select(
        "rare.list", "node", "weight")


def node_filter(nodes: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits (8 MB, however many nodes) with the bit of every node's hash set."""
    bit = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS)) + 1
    parts = nodes.select(F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("bit")).repartition(
        "part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    bitmap = np.zeros((FILTER_BITS // (8 * 4096), 4096), dtype=np.uint8)
    for row in parts:
        bitmap[row.part - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    return bitmap.ravel()


def full_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """(node, shingles) of the documents in ``wanted`` (column ``node``): sorted hashes of all distinct shingles.

    Most documents are in no candidate pair. A bitmap of the wanted ones keeps
    them out of the shuffle; the join afterwards is exact.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(node_filter(wanted))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((bitmap.value[bits >> 3] >> (bits & 7) & 1).astype(bool)))
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                own = [x.tobytes() for x in _distinct_shingles(part.column(1), shingle_words)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(own, pa.binary())], ["node", "shingles"])

    node = F.col("doc_id").cast("long")
    sets = docs.select(node.alias("node"), "text", F.pmod(F.xxhash64(node), F.lit(FILTER_BITS)).alias("bit")).mapInArrow(
        scan, "node long, shingles binary")
    return sets.join(wanted.distinct(), "node").dropDuplicates(["node"])


def _linked(common: np.ndarray, sizes: np.ndarray, size: int, percent: int) -> np.ndarray:
    return common * 100 >= percent * (sizes + size - common)


class _Overlaps:
    """Shingles of some sets turned into lists of their holders, to intersect one set with all at once."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        shingles = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
        order = np.argsort(shingles, kind="stable")
        self.holders = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.shingles, self.first = np.unique(shingles[order], return_index=True)
        self.count = np.diff(np.append(self.first, len(shingles)))

    def with_set(self, own: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.shingles, own), max(0, len(self.shingles) - 1))
        at = at[self.shingles[at] == own] if len(self.shingles) else at[:0]
        count = self.count[at]
        skipped = np.cumsum(count) - count
        rows = np.arange(count.sum()) + np.repeat(self.first[at] - skipped, count)
        return np.bincount(self.holders[rows], minlength=len(self.sizes))


def flood(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first set of its component (sets linked directly or over others)."""
    label = np.full(len(sets), -1, dtype=np.int64)
    open_ = np.arange(len(sets))
    index = _Overlaps(sets)
    for seed in range(len(sets)):
        if label[seed] >= 0:
            continue
        label[seed] = seed
        waiting = [seed]
        while waiting:
            own = sets[waiting.pop()]
            new = open_[_linked(index.with_set(own), index.sizes, len(own), percent)]
            new = new[label[new] < 0]
            label[new] = seed
            waiting.extend(new.tolist())
            left = open_[label[open_] < 0]
            if 2 * len(left) < len(open_):
                open_, index = left, _Overlaps([sets[i] for i in left])
    return label


def _sets_in(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(s, dtype=np.uint64) for s in column.to_pylist()]


def group_links(groups: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Links (a, b) that connect the components of each group.

    ``groups`` has ``pivot``, ``node`` and ``shingles``; the pivot is a member
    of its group. Blocks hold about ``block_shingles`` shingles.
    """
    blocks = groups.groupBy("pivot").agg(
        F.ceil(F.sum(F.length("shingles")) / (8 * block_shingles)).alias("blocks"))
    placed = groups.join(blocks, "pivot").withColumn("block", F.when(
        F.col("node") == F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("node"), "blocks")))).withColumn("block", F.explode("block"))

    def within(table: pa.Table) -> pa.Table:
        table = table.take(pa.compute.sort_indices(pa.compute.not_equal(table["node"], table["pivot"])))
        nodes = table["node"].to_numpy()
        root = nodes[flood(_sets_in(table["shingles"]), percent)]
        return pa.table({"pivot": table["pivot"], "block": table["block"], "node": nodes, "root": root,
                         "blocks": table["blocks"]})

    parts = saved(placed.groupBy("pivot", "block").applyInArrow(
        within, "pivot long, block long, node long, root long, blocks long"), "blocks")
    inside = parts.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b"))

    # What the pivot does not reach is compared with the other blocks of its group.
    apart = parts.where("blocks > 1 and root != pivot").select("pivot", "node", F.col("block").alias("home"), "blocks")
    if apart.isEmpty():
        return inside
    asking = saved(apart.join(groups, ["pivot", "node"])
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("block != home")
              .withColumn("turn", F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")))
              .select("pivot", "block", "turn", "node", "shingles"), "asking")
    turns = asking.select("pivot", "block", "turn").distinct()
    asked = saved(parts.join(groups, ["pivot", "node"]).join(turns, ["pivot", "block"]).select(
        "pivot", "block", "turn", "root", "shingles"), "asked")

    def across(asking: pa.Table, asked: pa.Table) -> pa.Table:
        index, roots = _Overlaps(_sets_in(asked["shingles"])), asked["root"].to_numpy()
        a, b = [], []
        for node, own in zip(asking["node"].to_pylist(), _sets_in(asking["shingles"]), strict=True):
            for root in np.unique(roots[_linked(index.with_set(own), index.sizes, len(own), percent)]).tolist():
                a.append(node)
                b.append(root)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    keys = ["pivot", "block", "turn"]
    return inside.union(asking.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(across, "a long, b long"))


def links(docs: DataFrame, signed: DataFrame, shingle_words: int, percent: int,
          block_shingles: int = 1_000_000) -> DataFrame:
    """Confirmed links between representatives, enough to connect every component.

    ``signed`` has ``node`` and ``signature``, one row for each distinct set.
    """
    lists = saved(posting_lists(signed), "posting-lists")
    sized = lists.groupBy("list").agg(
        F.count("*").alias("n"), F.max(F.struct("weight", (-F.col("node")).alias("node"))).alias("centre"))
    placed = lists.join(sized.select("list", "n", (-F.col("centre.node")).alias("pivot")), "list")
    short = placed.where(F.col("n") <= LONG_LIST).select("list", "node")
    agreeing = F.aggregate(F.zip_with("s", "t", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    pairs = saved(short.toDF("list", "a").join(short.toDF("list", "b"), "list").where("a < b").select("a", "b").distinct()
                  .join(signed.toDF("a", "s"), "a").join(signed.toDF("b", "t"), "b")
                  .where(agreeing >= MATCHES).select("a", "b"), "candidates")
    grouped = saved(placed.where(F.col("n") > LONG_LIST).select("pivot", "node").distinct(), "groups")
    sets = saved(full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")).union(
        grouped.select("node")), shingle_words), "shingle-sets")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            xs, ys = _sets_in(batch.column(2)), _sets_in(batch.column(3))
            keep = [bool(_linked(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent))
                    for x, y in zip(xs, ys, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    confirmed = (pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y")
                 .mapInArrow(confirm, "a long, b long"))
    return confirmed.union(group_links(grouped.join(sets, "node").select("pivot", "node", "shingles"), percent, block_shingles))


def near_duplicate_classes(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row per row of ``docs``.

    Documents are linked when the Jaccard similarity of their shingle sets is
    at least ``percent`` / 100; ``component_id`` is the smallest doc_id
    reachable over links and ``kept`` marks that document. Letter case of A-Z
    is ignored. A null, empty or blank text has no shingles and no links; a
    text of fewer words than a shingle is one shingle. Rows that share a
    doc_id are compared as one document, by one of their texts when these
    differ. A null doc_id is linked with nothing and kept. Other columns are
    ignored.
    """
    signed = saved(signatures(docs, shingle_words), "signatures")
    classes = saved(signed.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("signature").alias("signature")), "classes")
    roots = smallest_reachable(links(docs, classes.select("node", "signature"), shingle_words, percent))
    named = classes.join(roots, "node", "left").select("set_key", F.coalesce("root", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return (signed.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    component.eqNullSafe(F.col("doc_id")).alias("kept")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-duplicate component, on shingles of two words."""
    return near_duplicate_classes(spark.read.parquet(table_path(tables_dir, "documents")), shingle_words=2)
