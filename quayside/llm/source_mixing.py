"""Mixing sources to target weights by systematic sampling.

Each source gets a target size. Dividing it by the source's own size gives the number
of copies expected of each of its documents. These expected copies are summed up over
the source's documents, from the largest to the smallest, and moved on by one random
offset for each source. A document is taken once for every whole number that the sum
passes at it. So the taken copies differ from the expected ones by less than one
anywhere along the source, for large and small documents alike.

No step needs a whole source in one task: the documents are put in order by ranges, and
places within ranges are carried over by a table of range sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import numbered, saved
from quayside.session import table_path

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
_STEPS = 1 << 20  # offsets are whole fractions of it, so that sums stay exact
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, most: float) -> DataFrame:
    """``sources`` (source_size, weight) with ``target``: shares of the whole size by weight.

    No target goes over ``most`` times the source's size. What is cut off goes
    to the other sources by weight, again and again, until none is above.
    """
    limit, level = F.col("source_size") * most, 0.0
    while True:
        full = F.col("weight") * level > limit
        whole, taken, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, limit).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        risen = (whole - taken) / weight if weight else level
        if risen <= level:
            return sources.withColumn("target", F.least(F.col("weight") * level, limit).cast("double"))
        level = risen


def with_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES, seed: int = 0) -> DataFrame:
    """``docs`` (source, size and any other columns) with ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes the row. Sources weigh ``weights`` in
    turn, in the order of their names by code point, a null source last; they share
    the size of all rows. A null size counts as 0. Rows are ordered by size and
    doc_id, so a rerun takes the same rows; of equal rows any may be the one taken.
    An empty table gives an empty one. Existing columns of the three names are
    replaced.
    """
    names = [c for c in docs.columns if c.lower() not in ("source_size", "target", "copies")]
    rows = docs.select(F.struct(*names).alias("row"), "source", F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"),
                       "doc_id")
    placed = saved(numbered(rows, "place", F.asc_nulls_last("source"), F.desc("size"), F.asc("doc_id")), "placed")
    sources = numbered(placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("place").alias("first")),
                       "number", F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    sources = source_targets(saved(sources.withColumn("weight", weight), "sources"), most)

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("of", F.lit(seed)), F.lit(_STEPS)) / _STEPS
    sources = saved(sources.select(F.col("source").alias("of"), "source_size", "target", "first", rate.alias("rate")).withColumn(
        "offset", offset), "targets")
    before = F.col("place") - F.col("first")
    copies = F.floor((before + 1) * F.col("rate") + F.col("offset")) - F.floor(before * F.col("rate") + F.col("offset"))
    return placed.join(sources, F.col("source").eqNullSafe(F.col("of")), "left").select(
        *[F.col("row")[c].alias(c) for c in names], "source_size", "target", copies.alias("copies"))


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES, seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`with_copies` says."""
    taken = with_copies(docs, weights, most, seed)
    repeated = taken.select(F.struct(*docs.columns).alias("row"), F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return repeated.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its words, its source's words and target, and the words that the mix takes of it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    words = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    return with_copies(docs.select("doc_id", "source", words.alias("size"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
