"""Streamed imports in arrival order, whatever the files look like."""

from __future__ import annotations

import datetime as dt

from quayside.layouts import Layout
from quayside.session import work_dir
from quayside.streaming.imports import StreamImport

LAYOUT = Layout.of("cards", [("HPAN", "string", True)])
SCHEMA = "msg_offset long, message_id string, queue_name string, sent_at timestamp, payload string"


def messages(spark, offsets):
    start = dt.datetime(2026, 3, 2)
    return spark.createDataFrame(
        [(i, f"m{i}", "Q", start + dt.timedelta(seconds=i), '{"HPAN": "c%d"}' % i) for i in offsets], SCHEMA)


def importer(folder):
    return StreamImport(LAYOUT, folder, run_id=1, drop_late=True, keep_columns=("msg_offset", "sent_at"))


def test_later_offsets_in_older_files_lose_nothing(spark):
    table, folder = work_dir(spark, "files"), work_dir(spark, "ordered")
    for i in reversed(range(7)):
        messages(spark, range(10 * i, 10 * i + 10)).coalesce(1).write.mode("append").parquet(table)
    imp = importer(folder)
    imp.run_available(imp.in_offset_order(spark.read.parquet(table), 15))
    assert sorted(r.msg_offset for r in imp.read(spark, "rows").collect()) == list(range(70))
    panes = imp.read(spark, "panes").orderBy("batch_id").collect()
    assert len(panes) > 3 and all(a.last_offset < b.first_offset for a, b in zip(panes, panes[1:]))
    assert sum(p.rows_late for p in panes) == 0

    # Later messages are read by the next start, and none twice.
    messages(spark, range(70, 95)).write.mode("append").parquet(table)
    again = importer(folder)
    again.run_available(again.in_offset_order(spark.read.parquet(table), 15))
    assert sorted(r.msg_offset for r in again.read(spark, "rows").collect()) == list(range(95))


def test_a_time_limit_stops_within_one_file(spark):
    table, folder = work_dir(spark, "one-file"), work_dir(spark, "limited")
    messages(spark, range(60)).coalesce(1).write.parquet(table)
    counts, done = [], False
    while not done:
        imp = importer(folder)
        done = imp.run_for(imp.in_offset_order(spark.read.parquet(table), 10), 0.01)
        counts.append(imp.read(spark, "rows").count())
    assert len(counts) > 1 and counts == sorted(counts) and counts[-1] == 60


def test_an_empty_queue_and_later_messages(spark):
    folder = work_dir(spark, "empty")
    imp = importer(folder)
    imp.run_available(imp.in_offset_order(messages(spark, [1]).limit(0), 10))
    assert imp.read(spark, "rows").count() == 0
    imp = importer(folder)
    imp.run_available(imp.in_offset_order(messages(spark, range(3)), 10))
    assert imp.read(spark, "rows").count() == 3


def test_a_long_queue_takes_few_growing_batches(spark):
    imp = StreamImport(LAYOUT, work_dir(spark, "growing"), run_id=1)
    imp.run_available(imp.in_offset_order(messages(spark, range(1000)), 10, 400))
    sizes = [p.messages_read for p in imp.read(spark, "panes").orderBy("batch_id").collect()]
    assert sum(sizes) == 1000 and 4 < len(sizes) < 10
    assert sizes[0] < 20 and 300 < max(sizes) <= 410


def test_a_batch_that_gets_two_ranges_loses_nothing(spark):
    imp = StreamImport(LAYOUT, work_dir(spark, "two-ranges"), run_id=1)
    imp.in_offset_order(messages(spark, range(50)), 10)
    imp.run_available(imp.ranges.ticks(spark, 2))
    panes = imp.read(spark, "panes").orderBy("batch_id").collect()
    assert sum(p.messages_read for p in panes) == 50 and len(panes) == 3
    assert all(a.last_offset < b.first_offset for a, b in zip(panes, panes[1:]))
