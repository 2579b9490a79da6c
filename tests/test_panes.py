"""Panes of a live import, cut by the clock or when full."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from quayside.layouts import Layout
from quayside.session import work_dir
from quayside.streaming.imports import StreamImport
from quayside.streaming.panes import PaneImport

LAYOUT = Layout.of("cards", [("HPAN", "string", True)])


def messages(spark, n):
    return spark.range(n).select(
        F.col("id").alias("msg_offset"), F.concat(F.lit("m"), "id").alias("message_id"), F.lit("Q").alias("queue_name"),
        F.lit(dt.datetime(2026, 3, 2)).alias("sent_at"), F.concat(F.lit('{"HPAN": "k'), "id", F.lit('"}')).alias("payload"))


def wait_for(condition, seconds=40):
    until = time.time() + seconds
    while not condition():
        assert time.time() < until, "nothing happened"
        time.sleep(0.2)


def test_panes_close_by_the_clock(spark):
    rows = StreamImport(LAYOUT, work_dir(spark, "panes"), run_id=1)
    panes = PaneImport(rows, seconds=3, pane_rows=1000)
    panes.arrived(messages(spark, 20))
    query = panes.start({"processingTime": "200 milliseconds"})
    try:
        wait_for(lambda: panes.clock(spark).count() == 1)  # though no other message came
        panes.arrived(messages(spark, 50))
        wait_for(lambda: panes.clock(spark).count() == 2)
    finally:
        query.stop()
    found = rows.read(spark, "panes").orderBy("batch_id").collect()
    assert [(p.first_offset, p.last_offset, p.rows_written) for p in found] == [(0, 19, 20), (20, 49, 30)]
    assert all(p.closed_at - p.opened_at >= dt.timedelta(seconds=3) for p in panes.clock(spark).collect())


def test_a_backlog_is_cut_into_full_panes(spark):
    rows = StreamImport(LAYOUT, work_dir(spark, "full-panes"), run_id=1)
    panes = PaneImport(rows, pane_rows=100, ranges_per_pane=5)
    panes.run_available(messages(spark, 250))
    panes.run_available(messages(spark, 260))
    found = rows.read(spark, "panes").orderBy("batch_id").collect()
    assert sum(p.rows_written for p in found) == 260 and len(found) == 4
    assert [p.first_offset for p in found] == [0, *[p.last_offset + 1 for p in found[:-1]]]


def test_panes_of_a_backlog_are_landed_together(spark, monkeypatch):
    rows = StreamImport(LAYOUT, work_dir(spark, "many-panes"), run_id=1)
    writes = []
    land = rows.write
    monkeypatch.setattr(rows, "write", lambda *args: writes.append(1) or land(*args))
    panes = PaneImport(rows, pane_rows=20, ranges_per_pane=2)
    panes.run_available(messages(spark, 600))
    found = rows.read(spark, "panes").orderBy("batch_id").collect()
    assert len(found) >= 29 and len(writes) <= 2
    assert [p.first_offset for p in found] == [0, *[p.last_offset + 1 for p in found[:-1]]]
    landed = {r.batch_id: r["count"] for r in rows.read(spark, "rows").groupBy("batch_id").count().collect()}
    assert landed == {p.batch_id: p.messages_read for p in found} and sum(landed.values()) == 600
