"""Streaming jobs over a folder of lake tables.

Each function takes ``(spark, tables_dir)``, reads ``queue_messages`` as a
stream (imports in arrival order, reports file by file), runs the query over everything available
(trigger ``availableNow``) with its checkpoint below the shared folder, and
returns the query's final output read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.layouts import CARD_LAYOUT
from quayside.operators.decode import classify
from quayside.plans.card_jobs import main_view
from quayside.plans.inbound_jobs import CARD_QUEUE, KEY_FIELD
from quayside.plans.outbound_jobs import layout_of
from quayside.session import table_path, work_dir
from quayside.streaming import imports as S
from quayside.streaming.panes import PaneImport

# Rows of a full pane, and those that a timed import reads before it first looks at the clock.
PANE_ROWS = 10_000
# Rows that a timed import reads at most before it looks at the clock again.
MOST_ROWS = 1_000_000


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int = 64) -> DataFrame:
    """A stream over a Parquet table, stored as one file or as a folder; a micro-batch takes so many files at most."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    return S.message_stream(spark, path[:-1] + "[" + path[-1] + "]", schema, files_per_trigger)


def _card_import(spark: SparkSession, tables_dir: str, name: str, rows_per_batch: int = MOST_ROWS, **options):
    """The card import and the stream that runs it over the queue in arrival order."""
    imp = S.StreamImport(layout_of(spark, tables_dir, CARD_LAYOUT), work_dir(spark, name), run_id=1, key_field=KEY_FIELD, **options)
    queue = spark.read.parquet(table_path(tables_dir, "queue_messages")).where(F.col("queue_name") == CARD_QUEUE)
    return imp, imp.in_offset_order(queue, rows_per_batch, MOST_ROWS)


def import_stream_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live import: the card queue streamed into Parquet files under the wide card layout."""
    imp, stream = _card_import(spark, tables_dir, "import_stream_parquet")
    imp.run_available(stream)
    return main_view(imp.read(spark, "rows"), imp.layout)


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid deliveries of the streamed card import, with offset and reason."""
    imp, stream = _card_import(spark, tables_dir, "stream_quarantine")
    imp.run_available(stream)
    return imp.read(spark, "quarantine").select("msg_offset", "message_id", "sent_at", "payload", "reason")


def processing_time_panes(spark: SparkSession, tables_dir: str, seconds: float = 600) -> DataFrame:
    """The streamed card import cut into panes that close ten minutes after their first message, or when full.

    One row for each pane: the messages it read and landed, its offsets, and when it opened and closed.
    """
    rows = S.StreamImport(layout_of(spark, tables_dir, CARD_LAYOUT), work_dir(spark, "processing_time_panes"), run_id=1, key_field=KEY_FIELD)
    queue = spark.read.parquet(table_path(tables_dir, "queue_messages")).where(F.col("queue_name") == CARD_QUEUE)
    panes = PaneImport(rows, seconds, PANE_ROWS)
    panes.run_available(queue)
    return rows.read(spark, "panes").join(panes.clock(spark), F.col("batch_id") == F.col("pane")).select(
        "pane", "opened_at", "closed_at", "messages_read", "rows_written", "rows_empty_key", "rows_invalid", "first_offset", "last_offset")


def import_time_capped(spark: SparkSession, tables_dir: str, seconds: float = 60.0) -> DataFrame:
    """The streamed card import run for a fixed wall-clock time per run, resumed until drained.

    One row per run with the panes it committed; the pane at work when the
    time is up is the run's last. Panes start small and grow, so a long queue
    is not held up by the cost of starting each.
    """
    imp, stream = _card_import(spark, tables_dir, "import_time_capped", PANE_ROWS)
    seen: set[int] = set()
    runs = []
    run = 0
    while True:
        run += 1
        drained = imp.run_for(stream, seconds)
        panes = imp.read(spark, "panes").select("batch_id", "messages_read", "rows_written").collect()
        new = [p for p in panes if p["batch_id"] not in seen]
        seen.update(p["batch_id"] for p in new)
        runs.append((run, len(new), sum(p["messages_read"] for p in new), sum(p["rows_written"] for p in new)))
        if drained:
            break
    return spark.createDataFrame(runs, "run_seq int, panes bigint, messages_read bigint, rows_written bigint")


def drop_late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed card import that drops deliveries sent before an earlier arrival (zero lateness).

    Each micro-batch is assessed with the distributed arrival-order operator,
    so a hot queue is spread over all tasks, with each queue's greatest send
    time carried between batches (see :class:`quayside.streaming.imports.StreamImport`).
    Dropped late deliveries are counted per pane.
    """
    imp, stream = _card_import(spark, tables_dir, "drop_late_messages", drop_late=True, keep_columns=("msg_offset", "sent_at"))
    imp.run_available(stream)
    return imp.read(spark, "rows").select("msg_offset", "sent_at")


def dedupe_redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery with the lowest offset of every broker message id, all queues.

    The stream keeps one offset per id in its state; payloads are joined back
    from the table.
    """
    out = work_dir(spark, "dedupe_redelivered_messages")
    result = S.lowest_offsets(table_stream(spark, tables_dir, "queue_messages"))
    S.run_to_changelog(result, f"{out}/changes", f"{out}/_checkpoint")
    firsts = S.latest_versions(spark, f"{out}/changes", ["message_id"], result.schema)
    queue = spark.read.parquet(table_path(tables_dir, "queue_messages"))
    same = queue["message_id"].eqNullSafe(firsts["message_id"]) & (queue["msg_offset"] == firsts["msg_offset"])
    return queue.join(firsts, same, "left_semi").select(
        "message_id", "msg_offset", "queue_name", "sent_at", "payload").dropDuplicates(["message_id"])


def window_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming per-queue, per-30-second-window delivery and import counts."""
    layout = layout_of(spark, tables_dir, CARD_LAYOUT)
    out = work_dir(spark, "window_message_counts")
    cl = classify(table_stream(spark, tables_dir, "queue_messages"), layout, KEY_FIELD)
    result = S.window_counts(cl, "30 seconds")
    S.run_to_changelog(result, f"{out}/changes", f"{out}/_checkpoint")
    return S.latest_versions(spark, f"{out}/changes", ["queue_name", "window_start"], result.schema)


def approx_distinct_cards_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming estimate of distinct cards per hour of send time (within 5%)."""
    layout = layout_of(spark, tables_dir, CARD_LAYOUT)
    out = work_dir(spark, "approx_distinct_cards_per_window")
    cl = classify(table_stream(spark, tables_dir, "queue_messages"), layout, KEY_FIELD)
    result = S.distinct_cards_per_hour(cl, KEY_FIELD)
    S.run_to_changelog(result, f"{out}/changes", f"{out}/_checkpoint")
    return S.latest_versions(spark, f"{out}/changes", ["window_start"], result.schema)


# Expected-result SQL (DuckDB, over the lake tables registered as views by name).
FIRST_DELIVERIES_SQL = """
SELECT message_id, min(msg_offset) AS msg_offset,
       arg_min(queue_name, msg_offset) AS queue_name,
       arg_min(sent_at, msg_offset) AS sent_at,
       arg_min(payload, msg_offset) AS payload
FROM queue_messages
GROUP BY message_id
"""
