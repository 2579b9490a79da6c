"""Messages sent through a broker, each delivered once however often tasks or runs are repeated.

Spark may run a task twice, and a run may fail half-way. So tasks only stage
their messages: a :class:`Channel` keeps each task's set back and returns a receipt. When all tasks are done,
Spark commits the write, and the sets of the tasks that count are published together. Sets of failed or
repeated tasks are never published. Sending a run again replaces what the run delivered before.

:class:`FolderChannel` delivers into a folder of Parquet files. For a message
broker, write a channel whose ``stage`` fills a transacted session or a holding queue.
"""

from __future__ import annotations

import sys
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from quayside.sinks.outbound import as_message_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Identifies a message: run_id, shard, batch.
Key = tuple[int, int | None, int | None]


class Channel(ABC):
    """Where messages go. Instances travel to the tasks, so they hold settings, not connections."""

    @abstractmethod
    def stage(self, messages: Iterator[tuple[Key, str]]) -> str:
        """Take one task's messages, each with its deduplication key, without delivering them; returns a receipt."""

    @abstractmethod
    def publish(self, run_id: int, receipts: list[str]) -> None:
        """Deliver these sets, all or none, in place of what the run delivered before."""

    def discard(self, receipts: list[str]) -> None:
        """Told about sets of a failed run, which will not be published."""


class FolderChannel(Channel):
    """Delivers into Parquet files below a folder or a URI that all executors share.

    ``sets`` holds what tasks staged; a file in ``published`` names the sets that count for a run, the newest one winning.
    """

    SET = pa.schema([("run_id", pa.int64()), ("shard", pa.int32()), ("batch", pa.int32()), ("payload", pa.string()), ("receipt", pa.string())])
    PUBLISHED = pa.schema([("run_id", pa.int64()), ("at", pa.int64()), ("receipts", pa.list_(pa.string()))])

    def __init__(self, folder: str, rows_at_once: int = 1000):
        self.folder, self.rows_at_once = folder.rstrip("/"), rows_at_once

    def _open(self, part: str, name: str, schema: pa.Schema) -> pq.ParquetWriter:
        if ":/" in self.folder:
            system, folder = fs.FileSystem.from_uri(self.folder)
        else:
            system, folder = fs.LocalFileSystem(), self.folder
        system.create_dir(f"{folder}/{part}", recursive=True)
        return pq.ParquetWriter(f"{folder}/{part}/{name}.parquet", schema, filesystem=system)

    def stage(self, messages: Iterator[tuple[Key, str]]) -> str:
        receipt = uuid.uuid4().hex
        with self._open("sets", receipt, self.SET) as out:
            for some in batched(messages, self.rows_at_once):
                rows = [(*key, payload, receipt) for key, payload in some]
                out.write_table(pa.table(list(map(list, zip(*rows))), schema=self.SET))
        return receipt

    def publish(self, run_id: int, receipts: list[str]) -> None:
        # The record is one small file, so it appears as a whole.
        at = time.time_ns()
        with self._open("published", f"{run_id}-{at}", self.PUBLISHED) as out:
            out.write_table(pa.table([[run_id], [at], [receipts]], schema=self.PUBLISHED))

    def delivered(self, spark: SparkSession) -> DataFrame:
        """All delivered messages: run_id, shard, batch and payload."""
        try:
            published = spark.read.schema("run_id bigint, at bigint, receipts array<string>").parquet(f"{self.folder}/published")
            sets = spark.read.schema("run_id bigint, shard int, batch int, payload string, receipt string").parquet(f"{self.folder}/sets")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], "run_id bigint, shard int, batch int, payload string")
        counted = published.groupBy("run_id").agg(F.max_by("receipts", "at").alias("receipts")).select(F.explode("receipts").alias("receipt"))
        return sets.join(counted, "receipt", "left_semi").select("run_id", "shard", "batch", "payload")


@dataclass
class _Staged(WriterCommitMessage):
    receipt: str


class _ChannelWriter(DataSourceWriter):
    def __init__(self, channel: Channel, run_id: int):
        self.channel, self.run_id = channel, run_id

    def write(self, iterator: Iterator) -> WriterCommitMessage:
        return _Staged(self.channel.stage(((self.run_id, r["shard"], r["batch"]), r["payload"]) for r in iterator))

    def commit(self, messages: list) -> None:
        self.channel.publish(self.run_id, [m.receipt for m in messages if m])

    def abort(self, messages: list) -> None:
        self.channel.discard([m.receipt for m in messages if m])


def send_through(channel: Channel, messages: DataFrame, run_id: int) -> None:
    """Send one run's messages (``shard``, ``batch``, ``payload``); all are delivered or, if the run fails, none."""

    class MessageChannel(DataSource):
        @classmethod
        def name(cls) -> str:
            return "message_channel"

        def writer(self, schema, overwrite) -> DataSourceWriter:
            return _ChannelWriter(channel, int(run_id))

    spark = messages.sparkSession
    spark.dataSource.register(MessageChannel)
    as_message_rows(messages).write.format("message_channel").mode("append").save()
