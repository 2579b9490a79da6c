"""Imports that go on where earlier ones ended, find nothing, or meet broken messages."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quayside.layouts import Layout
from quayside.operators.decode import classify
from quayside.operators.xml_messages import classify_xml
from quayside.plans import inbound, inbound_jobs, stream_jobs
from quayside.session import work_dir

LAYOUT = Layout.of("cards", [("HPAN", "string", True), ("RESP", "int", True)])
REGISTRY = [("cards", 1, "HPAN", "string", True), ("cards", 2, "RESP", "int", True)]
MESSAGES = "msg_offset long, message_id string, queue_name string, sent_at timestamp, payload string"


def queue(spark, payloads):
    return spark.createDataFrame([(i, f"m{i}", "CARD.TRANS.IN", dt.datetime(2026, 3, 2), p) for i, p in enumerate(payloads)], MESSAGES)


def test_every_malformed_xml_message_is_quarantined(spark):
    bodies = [b"<T><HPAN>a</HPAN><RESP>7</RESP></T>", b"<T><HPAN>a</HPAN>", b"<T><HPAN>a</HPAN><HPAN>b</HPAN></T>",
              b"<T><HPAN>\xff</HPAN></T>", b"<T><HPAN>a</HPAN><RESP>" + b"9" * 5000 + b"</RESP></T>",
              b"<T xmlns='urn:x'><HPAN>n</HPAN></T>"]
    messages = spark.createDataFrame([(i, bytearray(b), "UTF-8") for i, b in enumerate(bodies)], "msg_offset long, body binary, charset string")
    target = inbound.ImportTarget(work_dir(spark, "xml"), run_id=1)
    counts = inbound.land(classify_xml(messages, LAYOUT), LAYOUT, target)
    bad = {r.msg_offset: r for r in inbound.read_quarantine(spark, target).collect()}
    assert {i: r.reason for i, r in bad.items()} == {1: "not_xml", 2: "repeated", 3: "charset", 4: "type"}
    assert bad[3].payload.startswith("base64:")
    assert counts.messages_read == counts.rows_written + counts.rows_empty_key + counts.rows_invalid == 6
    assert {r.HPAN for r in inbound.read_rows(spark, target, LAYOUT).collect()} == {"a", "n"}
    with pytest.raises(Exception, match="invalid message"):
        inbound.land(classify_xml(messages, LAYOUT), LAYOUT, inbound.ImportTarget(work_dir(spark, "xml"), 1, on_error="fail"))


@pytest.mark.parametrize("extra", ["[" * 1200 + "]" * 1200, "1" * 1500, "7" * 5000, '{"%s": 1}' % ("k" * 60_000)])
def test_unknown_fields_never_hide_known_ones(spark, extra):
    row = classify(queue(spark, ['{"X": %s, "HPAN": "a", "RESP": 5}' % extra]), LAYOUT).first()
    assert (row.status, row.HPAN, row.RESP) == ("ok", "a", 5)


@pytest.fixture(scope="module")
def empty_tables(spark, sf001):
    folder = work_dir(spark, "empty-tables")
    for name in ("queue_messages", "xml_messages"):
        spark.read.parquet(f"{sf001}/{name}.parquet").where(F.lit(False)).write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{sf001}/schema_fields.parquet").write.parquet(f"{folder}/schema_fields.parquet")
    return folder


@pytest.mark.parametrize("job", [
    inbound_jobs.import_parquet, inbound_jobs.import_avro, inbound_jobs.import_raw_payload, inbound_jobs.import_windowed_parquet,
    inbound_jobs.import_avro_windowed, inbound_jobs.import_by_destination, inbound_jobs.import_required_layout,
    inbound_jobs.import_xml_messages, inbound_jobs.import_capped_runs, stream_jobs.stream_quarantine,
    stream_jobs.drop_late_messages, stream_jobs.window_message_counts, stream_jobs.approx_distinct_cards_per_window])
def test_an_empty_queue_gives_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).count() == 0


def test_draining_twice_does_nothing_more(spark):
    runs = inbound_jobs.CappedImport(work_dir(spark, "capped"), LAYOUT, cap=2)
    messages = queue(spark, ['{"HPAN": "a"}'] * 3)
    runs.drain(messages)
    runs.drain(messages)
    assert sorted(r.messages_read for r in runs.run_log(spark).collect()) == [1, 2]


def test_a_run_done_again_replaces_everything_it_landed(spark):
    out = work_dir(spark, "again")
    target, other = inbound.ImportTarget(out, run_id=1), inbound.ImportTarget(out, run_id=2)
    messages = queue(spark, ['{"HPAN": "a"}', "bad"])
    for t in (target, other):
        inbound.import_messages(messages, LAYOUT, t)
    assert inbound.read_rows(spark, target, LAYOUT).count() == inbound.read_quarantine(spark, target).count() == 2
    inbound.import_messages(messages.limit(0), LAYOUT, target)
    assert [r.run_id for r in inbound.read_rows(spark, target, LAYOUT).collect()] == [2]
    assert [r.run_id for r in inbound.read_quarantine(spark, target).collect()] == [2]
    # An attempt that fails changes nothing.
    with pytest.raises(Exception, match="invalid message"):
        inbound.import_messages(messages, LAYOUT, inbound.ImportTarget(out, run_id=2, on_error="fail"))
    assert inbound.read_rows(spark, target, LAYOUT).count() == 1
