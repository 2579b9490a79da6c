"""Inbound imports: message table -> decoded, key-filtered rows -> landed files.

A message table (or stream) has at least ``payload``; imports also use
``msg_offset`` (unique arrival position), ``message_id``, ``queue_name`` and
``sent_at``. Each delivery is classified (see :mod:`quayside.operators.decode`):
``ok`` rows are landed under the layout, ``empty_key`` rows are dropped and
invalid ones go to a quarantine table with their offset and a reason, or fail
the run when quarantine is off. Error text never carries payloads.

Landing layout below an output folder::

    rows/run_id=<stamp>/attempt=<n>[/<partition>=<value>...]/part-*.parquet|.avro
    summary/run_id=<stamp>/attempt=<n>/part-*.parquet      (rows per partition value)
    quarantine/run_id=<stamp>/attempt=<n>/part-*.parquet
    commits/part-*.parquet                                 (run_id, attempt)

Window partitions are named by the window start in epoch seconds, so paths
do not depend on the session time zone.

Separate runs accumulate side by side. A run that is done again writes a new attempt
beside the old one, and a record in ``commits`` then makes readers follow it: rows,
summary and quarantine change together, also when the new result is empty. An attempt
that fails has no such record and is never seen. Nothing is deleted.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.layouts import Layout
from quayside.operators.decode import classify, is_invalid
from quayside.operators.records import classify_records
from quayside.sources.files import avro_format, check_format

QUARANTINE_TYPES = {"msg_offset": "bigint", "message_id": "string", "sent_at": "timestamp", "payload": "string"}
COMMITS = "run_id bigint, attempt bigint"
QUARANTINE = ", ".join(f"{c} {t}" for c, t in QUARANTINE_TYPES.items()) + ", reason string, " + COMMITS


@dataclass
class ImportCounts:
    messages_read: int = 0
    rows_written: int = 0
    rows_empty_key: int = 0
    rows_invalid: int = 0
    first_offset: int | None = None
    last_offset: int | None = None


@dataclass
class ImportTarget:
    """Where and how an import lands its rows."""

    out_dir: str
    run_id: int
    fmt: str = "parquet"
    on_error: str = "quarantine"
    partition_by: list[str] = field(default_factory=list)
    one_file_per_partition: bool = False
    # What the import wrote; a run without rows leaves no file to take a schema from.
    rows_schema: StructType | None = None
    summary_schema: StructType | None = None

    @property
    def rows_path(self) -> str:
        return f"{self.out_dir}/rows"

    @property
    def quarantine_path(self) -> str:
        return f"{self.out_dir}/quarantine"

    @property
    def commits_path(self) -> str:
        return f"{self.out_dir}/commits"

    @property
    def summary_path(self) -> str:
        return f"{self.out_dir}/summary"

    def __post_init__(self):
        check_format(self.fmt)
        if self.on_error not in ("quarantine", "fail"):
            raise ValueError(f"on_error must be 'quarantine' or 'fail', got {self.on_error!r}")


def queue_deliveries(messages: DataFrame, queue_name: str | None) -> DataFrame:
    """Deliveries of one queue (all queues when None); the filter reaches the scan."""
    return messages if queue_name is None else messages.where(F.col("queue_name") == queue_name)


def invalid_reason() -> Column:
    return F.when(is_invalid(), F.col("status"))


def _fail_on_invalid(df: DataFrame) -> DataFrame:
    bad = is_invalid()
    message = F.concat(
        F.lit("invalid message at offset "), F.coalesce(F.col("msg_offset").cast("string"), F.lit("?")),
        F.lit(": "), F.col("status"),
    )
    return df.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


def _writer(df: DataFrame, target: ImportTarget, partition_cols: list[str]):
    w = df.write.mode("append").partitionBy(*partition_cols)
    if target.fmt == "avro":
        return w.format(avro_format(df.sparkSession))
    return w.format("parquet")


def land(classified: DataFrame, layout: Layout, target: ImportTarget, extra_columns: list[Column] | None = None) -> ImportCounts:
    """Write ``ok`` rows and quarantine invalid ones; return counts observed during the write.

    The classified deliveries are persisted for the writes (the established
    pattern for one input feeding several sinks), so every payload is decoded
    once; the counts come from the import itself, not a second read. With
    ``partition_by``, rows landed per partition value are also written to a
    small summary table (``summary_path``), so reports need not list every
    landed directory.
    """
    obs = Observation("import")
    offset = F.col("msg_offset") if "msg_offset" in classified.columns else F.lit(None).cast("long")
    watched = classified.observe(
        obs,
        F.count(F.lit(1)).alias("read"),
        F.sum(F.when(F.col("status") == "ok", 1).otherwise(0)).alias("ok"),
        F.sum(F.when(F.col("status") == "empty_key", 1).otherwise(0)).alias("empty"),
        F.sum(F.when(is_invalid(), 1).otherwise(0)).alias("invalid"),
        F.min(offset).alias("first"),
        F.max(offset).alias("last"),
    )
    if target.on_error == "fail":
        watched = _fail_on_invalid(watched)
    if "payload" in watched.columns:
        # Only quarantined deliveries need their raw payload: keep the
        # persisted decode small.
        watched = watched.withColumn(
            "payload", F.when(is_invalid(), F.col("payload")))
    cached = watched.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        attempt = time.time_ns()
        stamp = [F.lit(int(target.run_id)).cast("long").alias("run_id"), F.lit(attempt).cast("long").alias("attempt")]
        landed = cached.where(F.col("status") == "ok").select(
            *[F.col(f.name) for f in layout.fields], *(extra_columns or []), *stamp
        )
        target.rows_schema = landed.schema
        rows = landed
        if target.one_file_per_partition and target.partition_by:
            # An explicit partition count keeps adaptive execution from
            # coalescing the windows into a few tasks that write every file.
            n = int(cached.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            rows = rows.repartition(max(n, cached.sparkSession.sparkContext.defaultParallelism), *target.partition_by)
        elif target.partition_by:
            # Files per partition value follow its size: hot values are split,
            # small ones coalesced, instead of one file per task and value.
            rows = rows.hint("rebalance", *target.partition_by)
        _writer(rows, target, ["run_id", "attempt", *target.partition_by]).save(target.rows_path)
        if target.partition_by:
            summary = landed.groupBy("run_id", "attempt", *target.partition_by).agg(F.count(F.lit(1)).alias("rows"))
            target.summary_schema = summary.schema
            summary.write.mode("append").partitionBy("run_id", "attempt").parquet(target.summary_path)
        if target.on_error == "quarantine":
            bad = cached.where(is_invalid()).select(
                *[(F.col(c) if c in cached.columns else F.lit(None)).cast(t).alias(c) for c, t in QUARANTINE_TYPES.items()],
                F.col("status").alias("reason"),
                *stamp,
            )
            bad.write.mode("append").partitionBy("run_id", "attempt").parquet(target.quarantine_path)
        cached.sparkSession.createDataFrame([(int(target.run_id), attempt)], COMMITS).coalesce(1).write.mode("append").parquet(
            target.commits_path)
    finally:
        cached.unpersist()
    m = obs.get
    return ImportCounts(
        messages_read=int(m.get("read") or 0),
        rows_written=int(m.get("ok") or 0),
        rows_empty_key=int(m.get("empty") or 0),
        rows_invalid=int(m.get("invalid") or 0),
        first_offset=m.get("first"),
        last_offset=m.get("last"),
    )


def import_messages(
    messages: DataFrame,
    layout: Layout,
    target: ImportTarget,
    key_field: str | None = "HPAN",
) -> ImportCounts:
    """Decode, key-filter and land a batch of deliveries (one import run)."""
    return land(classify(messages, layout, key_field), layout, target)


def _committed(df: DataFrame, target: ImportTarget) -> DataFrame:
    """The rows of each run's last committed attempt."""
    last = df.sparkSession.read.schema(COMMITS).parquet(target.commits_path).groupBy("run_id").agg(F.max("attempt").alias("attempt"))
    return df.join(last, ["run_id", "attempt"], "left_semi").drop("attempt")


def read_rows(spark: SparkSession, target: ImportTarget, layout: Layout, run_id: int | None = None) -> DataFrame:
    """Read landed rows back under the layout (plus ``run_id`` and partition columns)."""
    reader = spark.read.option("basePath", target.rows_path)
    if target.rows_schema is not None:
        reader = reader.schema(target.rows_schema)
    if target.fmt == "avro":
        df = reader.format(avro_format(spark)).load(target.rows_path)
    else:
        df = reader.parquet(target.rows_path)
    df = _committed(df, target)
    if run_id is not None:
        df = df.where(F.col("run_id") == run_id)
    return df.select(*[F.col(f.name).cast(f.spark_type).alias(f.name) for f in layout.fields],
                     *[c for c in df.columns if c not in layout.names])


def import_records(spark: SparkSession, messages: DataFrame, schema: StructType, target: ImportTarget,
                   key_field: str | None = None) -> DataFrame:
    """Land messages under a record schema of any depth, quarantine those that break it, and read the landed rows back."""
    land(classify_records(messages, schema, key_field), schema, target)
    return _committed(spark.read.schema(target.rows_schema).parquet(target.rows_path), target).select(*schema.names)


def read_summary(spark: SparkSession, target: ImportTarget) -> DataFrame:
    """Rows landed per partition value."""
    reader = spark.read if target.summary_schema is None else spark.read.schema(target.summary_schema)
    return _committed(reader.parquet(target.summary_path), target)


def read_quarantine(spark: SparkSession, target: ImportTarget) -> DataFrame:
    """Quarantined messages with their reasons; no rows if there were none."""
    return _committed(spark.read.schema(QUARANTINE).parquet(target.quarantine_path), target)


def require_time(classified: DataFrame, time_col: str = "sent_at") -> DataFrame:
    """A delivery without a send time cannot be placed in a window: mark it invalid."""
    return classified.withColumn(
        "status",
        F.when(F.col("status").isin("ok", "empty_key") & F.col(time_col).isNull(), F.lit("null_time"))
        .otherwise(F.col("status")),
    )


def window_start(time_col: str, duration: str) -> Column:
    """Start of the epoch-aligned tumbling window of ``duration`` holding the time."""
    return F.window(F.col(time_col), duration).start


def raw_payload_rows(messages: DataFrame, target_field: str = "transaction_scores") -> DataFrame:
    """Store each payload verbatim in one field; a NULL payload is an invalid record."""
    return messages.withColumn(
        "status", F.when(F.col("payload").isNull(), F.lit("null_payload")).otherwise(F.lit("ok"))
    ).withColumn(target_field, F.col("payload"))


def capped_read(messages: DataFrame, after_offset: int | None, cap: int) -> DataFrame:
    """One capped run: the first ``cap`` deliveries after ``after_offset`` in arrival order.

    The cap counts messages read, before any filter. A distributed top-k: each
    partition keeps at most ``cap`` rows.
    """
    if cap < 1:
        raise ValueError("cap must be at least 1")
    pending = messages if after_offset is None else messages.where(F.col("msg_offset") > F.lit(after_offset))
    return pending.orderBy("msg_offset").limit(cap)
