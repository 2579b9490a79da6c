"""Panes of a live import, each cut a fixed time after its first message.

A pane opens when its first messages arrive and closes ``seconds`` later by the clock,
also when nothing more comes in. A backlog would make huge panes, so one also closes when it is full. Only
then are its messages decoded and landed, as one set of files.

No message passes through the streaming state. The stream carries ranges of offsets (see
:mod:`quayside.streaming.ranges`), and the state holds the open pane's first range, the next range and the time
it opened. The rows of closed panes are then read from the message table by their offsets, spread over all tasks.
Panes that close together, as those of a backlog do, are landed together, so small ones cost no job each.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quayside.operators.decode import spread_part
from quayside.streaming.imports import StreamImport
from quayside.streaming.ranges import END, OffsetRanges

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLOSED = "pane long, first_range long, last_range long, opened_ms long, closed_ms long"
_STATE = "pane long, first_range long, next_range long, opened_ms long"
_RANGES_PER_FILE, _FILES_PER_TRIGGER = 1000, 1000
_ROWS_AT_ONCE = 1_000_000


def closed_panes(ticks: DataFrame, seconds: float, full: int) -> DataFrame:
    """The panes that a stream of planned ranges makes; each appears when it closes.

    A pane holds ``full`` ranges at most. All ticks meet in one task: there is
    one small row for each range of messages.
    """
    delay, end = round(1000 * seconds), END

    def cut(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        pane, first, upcoming, opened = state.get if state.exists else (0, 0, 0, now)
        closed = []

        def close() -> None:
            nonlocal pane, first
            if upcoming > first:
                closed.append((pane, first, upcoming - 1, opened, now))
                pane, first = pane + 1, upcoming

        if upcoming > first and now >= opened + delay:
            close()
        ids = [] if state.hasTimedOut else [i for batch in batches for i in batch["range_id"]]
        for _ in range(sum(i != end for i in ids)):
            if upcoming == first:
                opened = now
            upcoming += 1
            if upcoming - first == full:
                close()
        if end in ids:
            close()
        state.update((pane, first, upcoming, opened))
        if upcoming > first:
            state.setTimeoutDuration(max(1, opened + delay - now))
        yield pd.DataFrame(closed, columns=["pane", "first_range", "last_range", "opened_ms", "closed_ms"], dtype="int64")

    return ticks.withColumn("all", F.lit(0)).groupBy("all").applyInPandasWithState(
        cut, CLOSED, _STATE, "append", GroupStateTimeout.ProcessingTimeTimeout)


class PaneImport:
    """Lands the messages of a growing table pane by pane, through ``rows`` (a :class:`StreamImport`)."""

    def __init__(self, rows: StreamImport, seconds: float = 600, pane_rows: int = 1_000_000, ranges_per_pane: int = 10):
        self.rows, self.seconds, self.full = rows, seconds, ranges_per_pane
        self.ranges = OffsetRanges(f"{rows.out_dir}/_ranges", max(1, pane_rows // ranges_per_pane), ranges_per_file=_RANGES_PER_FILE)
        self.at_once = max(1, _ROWS_AT_ONCE // pane_rows)
        self.messages: DataFrame | None = None

    def arrived(self, messages: DataFrame) -> int:
        """Hand the table, as read now, to the stream, which may be running; its new messages are taken up."""
        self.messages = messages
        return self.ranges.plan(messages)

    def _land(self, closed: DataFrame, batch_id: int) -> None:
        spark = closed.sparkSession
        panes = [tuple(p) for p in closed.orderBy("pane").collect()]  # a row for each pane
        for i in range(0, len(panes), self.at_once):
            group = panes[i:i + self.at_once]
            messages = self.ranges.grouped_messages(self.messages, [pane[:3] for pane in group], "batch_id")
            if len(group) < spark.sparkContext.defaultParallelism:
                messages = spread_part(messages)
            else:
                messages = messages.repartition(len(group), "batch_id")  # one file for each pane
            self.rows.write(messages, None)
            (spark.createDataFrame(group, CLOSED).coalesce(1).write.mode("overwrite")
             .parquet(f"{self.rows.out_dir}/clock/closed={group[0][0]}"))

    def start(self, trigger: dict | None = None):
        """Run until stopped, once messages have arrived; the trigger says how often the clock is looked at."""
        panes = closed_panes(self.ranges.ticks(self.messages.sparkSession, _FILES_PER_TRIGGER), self.seconds, self.full)
        return (panes.writeStream.outputMode("append").foreachBatch(self._land).option("checkpointLocation", self.rows.checkpoint)
                .trigger(**(trigger or {"processingTime": "10 seconds"})).start())

    def run_available(self, messages: DataFrame) -> None:
        """Land all that has arrived. The last pane closes at once, as nothing more is waited for."""
        self.arrived(messages)
        spark = messages.sparkSession
        self.ranges.end(spark)
        planned = self.ranges.planned(spark).count()
        # A stream with a clock never ends by itself, not even under the availableNow trigger.
        query = self.start({"processingTime": "0 seconds"})
        while self._closed(spark).where(F.col("last_range") == planned - 1).isEmpty():
            query.awaitTermination(0.5)
        query.stop()

    def _closed(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(CLOSED).parquet(f"{self.rows.out_dir}/clock/*")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], CLOSED)

    def clock(self, spark: SparkSession) -> DataFrame:
        """When each landed pane opened and closed."""
        return self._closed(spark).select(
            "pane", F.timestamp_millis("opened_ms").alias("opened_at"), F.timestamp_millis("closed_ms").alias("closed_at"))
