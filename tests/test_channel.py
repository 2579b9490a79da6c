"""Messages sent through a transactional channel."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quayside.session import work_dir
from quayside.sinks.channel import FolderChannel, send_through


class StopsOnce(FolderChannel):
    """One task fails after it has staged all its messages."""

    def stage(self, messages):
        receipt = super().stage(messages)
        if TaskContext.get().partitionId() == 1:
            raise ConnectionError("lost")
        return receipt


def delivered(channel, spark):
    return sorted((r.run_id, r.shard, r.batch, r.payload) for r in channel.delivered(spark).collect())


def test_messages_are_delivered_once(spark):
    messages = spark.range(2500).select(
        (F.col("id") % 4).alias("shard"), F.floor(F.col("id") / 4).alias("batch"), F.concat(F.lit("<m>,é"), "id").alias("payload")).repartition(3)
    expected = [(i % 4, i // 4, f"<m>,é{i}") for i in range(2500)]
    folder = work_dir(spark, "channel")
    channel = FolderChannel(folder)
    assert delivered(channel, spark) == []
    with pytest.raises(Exception, match="lost"):
        send_through(StopsOnce(folder), messages, 1)
    assert delivered(channel, spark) == []
    for run_id in (1, 1, 2):
        send_through(channel, messages, run_id)
    assert delivered(channel, spark) == sorted((run_id, *m) for run_id in (1, 2) for m in expected)
    # A run that fails leaves what was delivered before; one without messages replaces it.
    with pytest.raises(Exception, match="lost"):
        send_through(StopsOnce(folder), messages, 2)
    send_through(channel, messages.limit(0), 1)
    assert delivered(channel, spark) == sorted((2, *m) for m in expected)
