"""Physical plans keep their scale properties: pushdown, pruning, no single-task stages."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F
from quayside.operators.decode import classify
from quayside.plans import inbound as I
from quayside.plans.inbound_jobs import CARD_QUEUE, card_deliveries


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_import_scan_is_pruned_and_filtered(spark, sf001):
    msgs, layout = card_deliveries(spark, sf001)
    plan = plan_of(classify(msgs.select("msg_offset", "queue_name", "payload"), layout).select("msg_offset", "status"))
    assert "PushedFilters: [IsNotNull(queue_name), EqualTo(queue_name,CARD.TRANS.IN)]" in plan
    assert "ReadSchema: struct<msg_offset:bigint,queue_name:string,payload:string>" in plan
    assert CARD_QUEUE in plan


def test_capped_run_plan_is_a_distributed_take(spark, sf001):
    q = spark.read.parquet(f"{sf001}/queue_messages.parquet")
    plan = plan_of(I.capped_read(q, 0, 1000))
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters: [IsNotNull(msg_offset), GreaterThan(msg_offset,0)]" in plan
