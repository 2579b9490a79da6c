"""Structured Streaming imports and monitors over a message stream.

The stream is any streaming DataFrame with the message-table columns; for a
folder of message files, :func:`message_stream` builds one with Spark's file
source. Every query keeps its progress (and state, where it has any) in a
checkpoint folder, so a restart resumes where the last committed micro-batch
ended and never lands a row twice.

* :class:`StreamImport` decodes each micro-batch with the batch import's
  rules and lands rows and quarantine side by side from ``foreachBatch``,
  into partitions ``run_id=<stamp>/batch_id=<n>`` overwritten dynamically, so
  a replayed micro-batch replaces its own files. The trigger is a parameter:
  a fixed processing-time interval (panes cut on a timer), ``availableNow``
  for finite runs, or a wall-clock-limited run (:meth:`StreamImport.run_for`).
* :func:`first_deliveries` keeps the first delivery of each broker message
  id in checkpointed state.
* :func:`mark_late_in_batch` flags deliveries sent before an earlier arrival
  of the same queue (zero allowed lateness) inside ``foreachBatch`` with the
  distributed arrival-order operator, carrying each queue's greatest send
  time across batches in a one-row-per-queue table.
* :func:`window_counts` and :func:`distinct_cards_per_hour` are streaming
  aggregations over send-time windows (the latter keeps a HyperLogLog sketch
  per window); late rows still count, so they run without a watermark, in
  update mode into an append-only changelog (:func:`run_to_changelog`) read
  through :func:`latest_versions`.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quayside.layouts import Layout
from quayside.operators.decode import classify, is_invalid, spread_part
from quayside.streaming.ranges import OffsetRanges

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def message_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over message files (Parquet) matching ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class StreamImport:
    """Decode, key-filter and land a message stream, micro-batch by micro-batch."""

    def __init__(self, layout: Layout, out_dir: str, run_id: int, key_field: str | None = "HPAN",
                 require_time: bool = False, drop_late: bool = False, keep_columns: tuple[str, ...] = ()):
        """``require_time`` quarantines deliveries without a send time (``null_time``);
        ``drop_late`` drops deliveries sent before an earlier arrival of their
        queue (zero allowed lateness, counted per pane); ``keep_columns`` are
        message columns landed next to the layout fields."""
        self.layout, self.out_dir, self.run_id = layout, out_dir, int(run_id)
        self.key_field, self.require_time, self.drop_late = key_field, require_time or drop_late, drop_late
        self.keep_columns = tuple(keep_columns)
        self.table: DataFrame | None = None
        self.ranges: OffsetRanges | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.out_dir}/_checkpoint"

    @property
    def rows_path(self) -> str:
        return f"{self.out_dir}/rows"

    @property
    def quarantine_path(self) -> str:
        return f"{self.out_dir}/quarantine"

    @property
    def panes_path(self) -> str:
        return f"{self.out_dir}/panes"

    @property
    def lateness_state_path(self) -> str:
        return f"{self.out_dir}/_lateness_state"

    def write(self, batch: DataFrame, batch_id: int | None) -> None:
        """Land one batch of messages; the same ``batch_id`` again replaces what it landed.

        None lands several batches at once: each message then has its own in a column ``batch_id``.
        """
        if batch_id is None and self.drop_late:
            raise ValueError("lateness needs one batch after another")
        spark = batch.sparkSession
        carried = None
        source = None
        if self.drop_late:
            # Lateness reads the micro-batch several times (ranges, marks, state):
            # read the source once.
            source = batch.persist(StorageLevel.MEMORY_AND_DISK)
            carried = carried_max(spark, self.lateness_state_path, batch_id)
            batch = mark_late_in_batch(source, carried)
        cl = classify(batch, self.layout, self.key_field)
        valid = F.col("status").isin("ok", "empty_key")
        status = F.col("status")
        if self.require_time:
            status = F.when(valid & F.col("sent_at").isNull(), F.lit("null_time")).otherwise(status)
        if self.drop_late:
            status = F.when((status == "ok") & F.col("late"), F.lit("late")).otherwise(status)
        cl = cl.withColumn("status", status)
        cl = cl.withColumn("payload", F.when(is_invalid(), F.col("payload")))
        cl = cl.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            number = F.col("batch_id") if batch_id is None else F.lit(int(batch_id))
            stamp = [F.lit(self.run_id).cast("long").alias("run_id"), number.cast("long").alias("batch_id")]
            rows = cl.where(F.col("status") == "ok").select(
                *[F.col(f.name) for f in self.layout.fields], *self.keep_columns, *stamp)
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("run_id", "batch_id").parquet(self.rows_path))
            bad = cl.where(is_invalid()).select(
                "msg_offset", "message_id", "sent_at", "payload", F.col("status").alias("reason"), *stamp)
            (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("run_id", "batch_id").parquet(self.quarantine_path))
            pane = (cl.groupBy("batch_id") if batch_id is None else cl.groupBy()).agg(
                F.count(F.lit(1)).alias("messages_read"),
                F.sum(F.when(F.col("status") == "ok", 1).otherwise(0)).cast("long").alias("rows_written"),
                F.sum(F.when(F.col("status") == "empty_key", 1).otherwise(0)).cast("long").alias("rows_empty_key"),
                F.sum(F.when(is_invalid(), 1).otherwise(0)).cast("long").alias("rows_invalid"),
                F.sum(F.when(F.col("status") == "late", 1).otherwise(0)).cast("long").alias("rows_late"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
            )
            pane = pane.select(*[c for c in pane.columns if c != "batch_id"], *stamp)
            (pane.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("run_id", "batch_id").parquet(self.panes_path))
            if self.drop_late:
                write_carried_max(source, carried, self.lateness_state_path, batch_id)
        finally:
            cl.unpersist()
            if source is not None:
                source.unpersist()

    def in_offset_order(self, messages: DataFrame, rows_per_batch: int, most_rows: int | None = None) -> DataFrame:
        """The stream to start for importing the table ``messages`` in arrival order (see :mod:`quayside.streaming.ranges`).

        With ``most_rows`` micro-batches grow from ``rows_per_batch`` rows to that number. Messages that arrive later are read by calling this and starting again.
        """
        self.table, self.ranges = messages, OffsetRanges(f"{self.out_dir}/_ranges", rows_per_batch, most_rows)
        self.ranges.plan(messages)
        return self.ranges.ticks(messages.sparkSession)

    def _write_range(self, tick: DataFrame, batch_id: int) -> None:
        self.write(spread_part(self.ranges.messages(self.table, tick, batch_id)), batch_id)

    def start(self, stream: DataFrame, trigger: dict | None = None, query_name: str | None = None):
        writer = stream.writeStream.foreachBatch(self._write_range if self.ranges else self.write).option("checkpointLocation", self.checkpoint)
        if query_name:
            writer = writer.queryName(query_name)
        return writer.trigger(**(trigger or {"processingTime": "10 minutes"})).start()

    def run_available(self, stream: DataFrame) -> None:
        """Process everything available now, then stop."""
        self.start(stream, {"availableNow": True}).awaitTermination()

    def run_for(self, stream: DataFrame, seconds: float) -> bool:
        """Run for ``seconds`` of wall-clock time; True when the stream was drained.

        When the time is up, the micro-batch at work is still committed, so
        every run makes progress and ends within one micro-batch of its limit.
        """
        q = self.start(stream, {"availableNow": True})
        finished = q.awaitTermination(seconds)
        done = len(q.recentProgress)
        while not finished and len(q.recentProgress) == done:
            finished = q.awaitTermination(0.05)
        if not finished:
            q.stop()
        return bool(finished)

    def read(self, spark: SparkSession, part: str) -> DataFrame:
        """``rows``, ``quarantine`` or ``panes`` as written so far; no rows if there is nothing yet."""
        stamp = "run_id bigint, batch_id bigint"
        schemas = {
            "quarantine": f"msg_offset bigint, message_id string, sent_at timestamp, payload string, reason string, {stamp}",
            "panes": "messages_read bigint, rows_written bigint, rows_empty_key bigint, rows_invalid bigint, "
                     f"rows_late bigint, first_offset bigint, last_offset bigint, {stamp}",
        }
        if part != "rows":
            return spark.read.schema(schemas[part]).parquet(f"{self.out_dir}/{part}")
        kept = {"msg_offset": "bigint", "sent_at": "timestamp"}
        extra = "".join(f", {c} {kept.get(c, 'string')}" for c in self.keep_columns)
        return spark.read.schema(f"{self.layout.ddl}{extra}, {stamp}").parquet(self.rows_path)


# Pandas state functions; each receives one group's rows of one micro-batch.

FIRST_DELIVERY_SCHEMA = "message_id string, msg_offset bigint, queue_name string, sent_at timestamp, payload string"


def _first_delivery(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    best = None
    for pdf in batches:
        if len(pdf):
            cand = pdf.loc[pdf["msg_offset"].idxmin()]
            if best is None or cand["msg_offset"] < best["msg_offset"]:
                best = cand
    if state.exists or best is None:
        return
    state.update((int(best["msg_offset"]),))
    yield pd.DataFrame([best[["message_id", "msg_offset", "queue_name", "sent_at", "payload"]]])


def _first_delivery_forgetting(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    watermark = state.getCurrentWatermarkMs()
    if state.hasTimedOut or (state.exists and state.get[1] <= watermark):
        # Expired: forget the id (a call with new data does not report the timeout).
        state.remove()
        if state.hasTimedOut:
            return
    best = None
    for pdf in batches:
        if len(pdf):
            cand = pdf.loc[pdf["msg_offset"].idxmin()]
            if best is None or cand["msg_offset"] < best["msg_offset"]:
                best = cand
    if state.exists or best is None:
        return
    sent = best["sent_at"]
    sent_ms = int(pd.Timestamp(sent).value // 1_000_000) if not pd.isna(sent) else 0
    # The id expires once the watermark (greatest send time minus the bound)
    # passes its own send time; never in the past.
    expires = max(sent_ms, watermark + 1)
    state.update((int(best["msg_offset"]), expires))
    state.setTimeoutTimestamp(expires)
    yield pd.DataFrame([best[["message_id", "msg_offset", "queue_name", "sent_at", "payload"]]])


def first_deliveries(stream: DataFrame, forget_after_seconds: int | None = None) -> DataFrame:
    """The first delivery (lowest offset) of each broker message id; later ones are dropped.

    By default every id ever emitted stays in checkpointed state, however far
    apart its deliveries arrive; for large streams use the RocksDB state
    store so that state lives on local disks. With ``forget_after_seconds``
    an id is forgotten once the send-time watermark has moved that far past
    it, which bounds the state at the cost of letting a redelivery that
    arrives later than that through again.
    """
    cols = stream.select("message_id", "msg_offset", "queue_name", "sent_at", "payload")
    if forget_after_seconds is None:
        return cols.groupBy("message_id").applyInPandasWithState(
            _first_delivery, FIRST_DELIVERY_SCHEMA, "first_offset long", "append", GroupStateTimeout.NoTimeout
        )
    watermarked = cols.withWatermark("sent_at", f"{int(forget_after_seconds)} seconds")
    return watermarked.groupBy("message_id").applyInPandasWithState(
        _first_delivery_forgetting, FIRST_DELIVERY_SCHEMA, "first_offset long, expires_ms long",
        "append", GroupStateTimeout.EventTimeTimeout,
    )


def lowest_offsets(stream: DataFrame) -> DataFrame:
    """The lowest offset of each message id so far, as a streaming aggregation (see :func:`run_to_changelog`).

    Unlike :func:`first_deliveries`, which settles an id when it is first seen,
    it also takes files that arrive out of order.
    """
    return stream.groupBy("message_id").agg(F.min("msg_offset").alias("msg_offset"))


def carried_max(spark: SparkSession, state_path: str, batch_id: int) -> DataFrame | None:
    """Per-queue greatest send time seen before micro-batch ``batch_id`` (None before the first).

    The previous batch's state is read by its own path, so the cost does not
    grow with the number of batches; only when that batch left no state (a
    gap) are the stored batches scanned for the latest one before it.
    """
    if batch_id <= 0:
        return None
    schema = "queue_name string, max_sent timestamp"
    try:
        return spark.read.schema(schema).parquet(f"{state_path}/batch={batch_id - 1}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    try:
        state = spark.read.parquet(state_path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = state.where(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
    if last is None:
        return None
    return state.where(F.col("batch") == last).select("queue_name", "max_sent")


def mark_late_in_batch(batch: DataFrame, carried: DataFrame | None) -> DataFrame:
    """Add ``late`` to one micro-batch: sent before an earlier arrival of its queue.

    Earlier arrivals are the batch's lower offsets (distributed range
    operator) and every earlier batch (``carried``, one row per queue).
    """
    from quayside.operators.ordered import is_late, previous_max

    marked = previous_max(batch, "msg_offset", "sent_at", ["queue_name"], out_col="__prev")
    if carried is not None:
        marked = marked.join(F.broadcast(carried), "queue_name", "left").withColumn(
            "__prev", F.greatest(F.col("__prev"), F.col("max_sent"))).drop("max_sent")
    return marked.withColumn("late", is_late(F.col("sent_at"), F.col("__prev"))).drop("__prev")


def write_carried_max(batch: DataFrame, carried: DataFrame | None, state_path: str, batch_id: int) -> None:
    """Store each queue's greatest send time up to and including ``batch_id`` (one row per queue)."""
    now = batch.groupBy("queue_name").agg(F.max("sent_at").alias("max_sent"))
    if carried is not None:
        now = now.unionByName(carried).groupBy("queue_name").agg(F.max("max_sent").alias("max_sent"))
    now.write.mode("overwrite").parquet(f"{state_path}/batch={int(batch_id)}")


def window_counts(classified: DataFrame, duration: str = "30 seconds") -> DataFrame:
    """Deliveries, imported rows, empty keys and invalid messages per queue and send-time window."""
    timed = classified.where(F.col("sent_at").isNotNull())
    return timed.groupBy("queue_name", F.window("sent_at", duration).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(F.when(F.col("status") == "ok", 1).otherwise(0)).cast("long").alias("rows_written"),
        F.sum(F.when(F.col("status") == "empty_key", 1).otherwise(0)).cast("long").alias("rows_empty_key"),
        F.sum(F.when(is_invalid(), 1).otherwise(0)).cast("long").alias("rows_invalid"),
    )


def distinct_cards_per_hour(classified: DataFrame, key_field: str = "HPAN", lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct cards per hour of send time, with the exact number of counted deliveries.

    Uses a mergeable HyperLogLog sketch (Apache DataSketches) of 2^``lg_config_k``
    buckets: small sets are kept as near-exact hash lists, large ones have a
    relative standard error of about 1.04 / sqrt(2^lg_config_k) (0.8% at 14),
    and the state per window is a few kilobytes however many cards it sees.
    """
    counted = classified.where((F.col("status") == "ok") & F.col("sent_at").isNotNull())
    sketched = counted.groupBy(F.window("sent_at", "1 hour").start.alias("window_start")).agg(
        F.hll_sketch_agg(key_field, lg_config_k).alias("sketch"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return sketched.select(
        "window_start", F.hll_sketch_estimate("sketch").cast("double").alias("cards"), "deliveries"
    )


def run_to_changelog(result: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None):
    """Run a streaming aggregation in update mode into an append-only changelog.

    Each micro-batch writes only the groups it changed, stamped with its
    batch id into its own partition (overwritten on replay), so the cost of
    a trigger follows the traffic, not the number of groups ever seen. Read
    the current result with :func:`latest_versions`.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out_path))

    q = (result.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(**(trigger or {"availableNow": True})).start())
    if not trigger:
        q.awaitTermination()
    return q


def latest_versions(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The newest version of every group in a changelog that :func:`run_to_changelog` wrote of a result with ``schema``."""
    log = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return newest.select(*keys, *[F.col("v")[c].alias(c) for c in values])
