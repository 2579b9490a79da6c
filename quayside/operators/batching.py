"""Spread exported fragments over shards and cut them into ordered batches.

Laws kept by :func:`batch_fragments`:

* every input row, repeats included, lands in exactly one batch;
* a batch holds 1..``batch_size`` fragments; each shard has at most one
  batch under ``batch_size``, so a shard with r rows yields ceil(r / size)
  batches, numbered from 0;
* the result depends only on the multiset of input values and the
  parameters -- not on file splits, partition counts or task retries -- so a
  rerun rebuilds byte-identical messages under the same ``(shard, batch)``
  keys, which is what makes replayed sends deduplicable.

How it scales. Identical values are interchangeable, so the input is first
collapsed to ``(value, count)`` with a map-side combined aggregation; a value
holding a third of all rows becomes one row. Its occurrences are dealt
round-robin over the shards (starting at a hash of the value), which keeps the
shards even however hot a value is, and are then split into chunks of at most
``chunk_size`` occurrences so no single row carries unbounded work.

Batches are cut without a per-shard global sort. Each shard is split into
``sub_buckets`` independent sub-buckets (hash of value and chunk); each
sub-bucket sorts its own weighted rows, emits its full batches locally and
leaves a remainder of fewer than ``batch_size`` occurrences. Full-batch numbers
are offset by a prefix sum over a table of ``shards * sub_buckets`` rows, and
the per-shard remainders (fewer than ``sub_buckets * batch_size`` occurrences
per shard) are cut into the shard's last batches. The only data-sized
shuffles are the value count and the sub-bucket window; both are spread over
all partitions.

Several exports can be cut at once: ``by`` names columns that tell them apart,
among them those with each export's shards and batch size. Every export then has the
batches that it has alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SUB_BUCKETS = 1024
DEFAULT_CHUNK_SIZE = 100_000


def _check_sizes(shards: int | str, batch_size: int | str, sub_buckets: int, chunk_size: int, by: Sequence[str] = ()) -> None:
    for name, v in (("shards", shards), ("batch_size", batch_size),
                    ("sub_buckets", sub_buckets), ("chunk_size", chunk_size)):
        if v in by:
            continue
        if not isinstance(v, int) or isinstance(v, bool) or v < 1:
            raise ValueError(f"{name} must be a positive integer, got {v!r}")


def _number(size: int | str) -> Column:
    """A size that all rows share, or the column that has it."""
    return F.col(size) if isinstance(size, str) else F.lit(size)


def weigh_by_shard(
    fragments: DataFrame,
    value_col: str,
    shards: int | str,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    by: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Collapse rows to weighted ``(value, shard, chunk, k)`` rows.

    ``k`` occurrences of ``value`` go to ``shard``; occurrence i of a value
    with hash offset h is dealt to shard (h + i) mod shards. Each output row
    carries at most ``chunk_size`` occurrences. A row stands for ``weight_col``
    occurrences, or for one.
    """
    _check_sizes(shards, 1, 1, chunk_size, by)
    v, shards = F.col(value_col), _number(shards)
    occurrences = F.sum(weight_col) if weight_col else F.count(F.lit(1))
    counted = fragments.groupBy(*by, v.alias("value")).agg(occurrences.alias("c"))
    h = F.pmod(F.xxhash64("value"), shards)
    per_shard = counted.select(
        *by,
        "value",
        "c",
        h.alias("h"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.least(F.col("c"), shards) - 1)).alias("i"),
    ).select(
        *by,
        "value",
        F.pmod(F.col("h") + F.col("i"), shards).cast("int").alias("shard"),
        (F.floor(F.col("c") / shards)
         + F.when(F.col("i") < F.pmod(F.col("c"), shards), 1).otherwise(0)).cast("long").alias("k"),
    )
    chunked = per_shard.select(
        *by,
        "value",
        "shard",
        "k",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("k") - 1) / chunk_size))).alias("chunk"),
    ).select(
        *by,
        "value",
        "shard",
        "chunk",
        F.least(F.lit(chunk_size).cast("long"), F.col("k") - F.col("chunk") * chunk_size).alias("k"),
    )
    return chunked


def expand_weighted(weighted: DataFrame, partitions: int | None = None) -> DataFrame:
    """Turn weighted rows back into one row per occurrence: ``(value, shard)``.

    Chunk rows are spread over partitions first, so a hot value's occurrences
    are generated by many tasks.
    """
    spread = weighted.repartition(partitions, "value", "shard", "chunk") if partitions else \
        weighted.repartition("value", "shard", "chunk")
    return spread.select(
        "value", "shard", F.explode(F.array_repeat(F.lit(0), F.col("k").cast("int"))).alias("_")
    ).drop("_")


def batch_fragments(
    fragments: DataFrame,
    value_col: str,
    shards: int | str,
    batch_size: int | str,
    *,
    by: Sequence[str] = (),
    weight_col: str | None = None,
    sub_buckets: int = DEFAULT_SUB_BUCKETS,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Cut fragments into batches: ``shard INT, batch INT, n_records INT, fragments ARRAY<STRING>``, after the columns ``by``.

    Within a batch, fragments are in ascending value order (code points).
    ``sub_buckets`` and ``chunk_size`` are part of the batch assignment: keep
    them fixed for the life of an export so reruns rebuild the same batches.
    """
    _check_sizes(shards, batch_size, sub_buckets, chunk_size, by)
    B = _number(batch_size)
    weighted = weigh_by_shard(fragments, value_col, shards, chunk_size, by, weight_col).withColumn(
        "sub", F.pmod(F.xxhash64("value", "chunk", F.lit("sub")), F.lit(sub_buckets)).cast("int")
    )

    # Positions of each weighted row inside its (shard, sub) bucket.
    in_bucket = Window.partitionBy(*by, "shard", "sub").orderBy("value", "chunk")
    whole_bucket = Window.partitionBy(*by, "shard", "sub")
    placed = weighted.select(
        *by, "shard", "sub", "value", "chunk", "k",
        F.sum("k").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("end"),
        F.sum("k").over(whole_bucket).alias("total"),
    ).select(
        "*",
        (F.col("end") - F.col("k")).alias("start"),
        (F.floor(F.col("total") / B) * B).alias("full_len"),
    )

    # Full batches, numbered locally within the bucket.
    full_end = F.least(F.col("end"), F.col("full_len"))
    full_pieces = placed.where(F.col("start") < F.col("full_len")).select(
        *by, "shard", "sub", "value", "chunk", "start", full_end.alias("fend"),
        F.explode(F.sequence(F.floor(F.col("start") / B), F.floor((full_end - 1) / B))).alias("local_batch"),
    ).select(
        *by, "shard", "sub", "local_batch", "value", "chunk",
        (F.least(F.col("fend"), (F.col("local_batch") + 1) * B)
         - F.greatest(F.col("start"), F.col("local_batch") * B)).alias("cnt"),
    )
    full_batches = full_pieces.groupBy(*by, "shard", "sub", "local_batch").agg(
        F.array_sort(F.collect_list(F.struct("value", "chunk", "cnt"))).alias("pieces")
    )

    # Offsets of each bucket's full batches inside its shard: for one export a
    # table of shards * sub_buckets rows, small by construction.
    small = (lambda table: table) if by else F.broadcast
    bucket_sizes = weighted.groupBy(*by, "shard", "sub").agg(F.floor(F.sum("k") / B).alias("nfull"))
    by_sub = Window.partitionBy(*by, "shard").orderBy("sub")
    bucket_offsets = bucket_sizes.select(
        *by, "shard", "sub",
        (F.sum("nfull").over(by_sub.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("nfull")).alias("offset"),
    )
    shard_full = bucket_sizes.groupBy(*by, "shard").agg(F.sum("nfull").alias("shard_full"))

    full_numbered = full_batches.join(small(bucket_offsets), [*by, "shard", "sub"]).select(
        *by, "shard", (F.col("offset") + F.col("local_batch")).alias("batch"), "pieces"
    )

    # Remainders: fewer than B occurrences per bucket, cut per shard.
    rem_start = F.greatest(F.col("start"), F.col("full_len"))
    remainders = placed.where(F.col("end") > F.col("full_len")).select(
        *by, "shard", "sub", "value", "chunk", (F.col("end") - rem_start).alias("rk"),
    )
    in_shard = Window.partitionBy(*by, "shard").orderBy("value", "chunk", "sub")
    rem_placed = remainders.select(
        *by, "shard", "value", "chunk", "rk",
        F.sum("rk").over(in_shard.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("rend"),
    ).select("*", (F.col("rend") - F.col("rk")).alias("rstart"))
    rem_pieces = rem_placed.select(
        *by, "shard", "value", "chunk", "rstart", "rend",
        F.explode(F.sequence(F.floor(F.col("rstart") / B), F.floor((F.col("rend") - 1) / B))).alias("rb"),
    ).select(
        *by, "shard", "rb", "value", "chunk",
        (F.least(F.col("rend"), (F.col("rb") + 1) * B)
         - F.greatest(F.col("rstart"), F.col("rb") * B)).alias("cnt"),
    )
    rem_batches = (
        rem_pieces.groupBy(*by, "shard", "rb")
        .agg(F.array_sort(F.collect_list(F.struct("value", "chunk", "cnt"))).alias("pieces"))
        .join(small(shard_full), [*by, "shard"], "left")
        .select(*by, "shard", (F.coalesce(F.col("shard_full"), F.lit(0)) + F.col("rb")).alias("batch"), "pieces")
    )

    batches = full_numbered.unionByName(rem_batches)
    return batches.select(
        *by,
        F.col("shard").cast("int").alias("shard"),
        F.col("batch").cast("int").alias("batch"),
        F.aggregate("pieces", F.lit(0).cast("long"), lambda acc, p: acc + p["cnt"]).cast("int").alias("n_records"),
        F.flatten(F.transform("pieces", lambda p: F.array_repeat(p["value"], p["cnt"].cast("int")))).alias("fragments"),
    )
