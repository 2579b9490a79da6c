"""Outbound jobs over a folder of lake tables.

Each function takes ``(spark, tables_dir)``: ``tables_dir`` holds
``<table>.parquet`` datasets, including the layout registry
``schema_fields``. Score summaries are exported as ``<score>`` fragments
inside ``<batch>`` messages, 8 shards of at most 100 fragments per message;
landed card transactions export merchant names as ``<merchant>`` fragments
inside ``<merchants>``, 16 shards of at most 500.

Jobs that send write into a fresh message table below the shared folder
(see :mod:`quayside.session`) and return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.charset import repaired_utf8
from quayside.layouts import CARD_LAYOUT, SCORE_LAYOUT, Layout, read_layouts
from quayside.operators.conform import fail_on_missing_required
from quayside.plans import export as E
from quayside.sinks.channel import FolderChannel, send_through
from quayside.sinks.outbound import read_message_table, send_to_table
from quayside.session import table_path, work_dir

SCORE_EXPORT = E.ExportOptions(source_field="transaction_scores", target_field="score", root_tag="batch",
                               shards=8, batch_size=100)
MERCHANT_EXPORT = E.ExportOptions(source_field="ADDRESS_NAME", target_field="merchant", root_tag="merchants",
                                  shards=16, batch_size=500)


def layout_of(spark: SparkSession, tables_dir: str, name: str) -> Layout:
    layouts = read_layouts(spark, table_path(tables_dir, "schema_fields"))
    if name not in layouts:
        raise ValueError(f"unknown layout {name!r}")
    return layouts[name]


def score_summaries(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Layout]:
    layout = layout_of(spark, tables_dir, SCORE_LAYOUT)
    return E.read_export_source(spark, table_path(tables_dir, "score_summaries"), "parquet", layout), layout


def _score_messages(spark: SparkSession, tables_dir: str, options: E.ExportOptions) -> DataFrame:
    records, layout = score_summaries(spark, tables_dir)
    options.validate(layout)
    return E.export_messages(fail_on_missing_required(records, layout), options)


def _send_and_read_back(spark: SparkSession, messages: DataFrame, name: str, kind: str = "data") -> DataFrame:
    table = work_dir(spark, name)
    send_to_table(messages, table, run_id=1, kind=kind)
    return read_message_table(spark, table)


def export_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score summaries as XML batch messages, appended to the outbound message table."""
    sent = _send_and_read_back(spark, _score_messages(spark, tables_dir, SCORE_EXPORT), "export_data")
    return sent.select("shard", "batch", F.col("n_records").cast("int").alias("n_records"), "payload")


def export_data_keep_commas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`export_data` but values travel with their commas unaltered."""
    options = E.ExportOptions(**{**SCORE_EXPORT.__dict__, "rewrite_commas": False})
    sent = _send_and_read_back(spark, _score_messages(spark, tables_dir, options), "export_data_keep_commas")
    return sent.select("shard", "batch", F.col("n_records").cast("int").alias("n_records"), "payload")


def export_records_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count control message for the score summaries."""
    records, _ = score_summaries(spark, tables_dir)
    sent = _send_and_read_back(spark, E.records_count_message_frame(records), "export_records_count", "count")
    return sent.select("n_records", "payload")


def export_final_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end-of-transfer marker; the layout and the dataset path are still checked."""
    records, layout = score_summaries(spark, tables_dir)
    SCORE_EXPORT.validate(layout)
    records.inputFiles()  # the dataset must exist even though no row is read
    sent = _send_and_read_back(spark, E.final_marker_frame(spark), "export_final_marker", "final")
    return sent.select("payload")


def export_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole transfer of the score summaries: data messages, then the count, then the marker."""
    records, layout = score_summaries(spark, tables_dir)
    session = E.ExportSession(spark, work_dir(spark, "export_session"), run_id=1)
    return session.send(records, SCORE_EXPORT, layout)


def reconcile_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that data messages, the count message and the source agree on the row count."""
    records, layout = score_summaries(spark, tables_dir)
    session = E.ExportSession(spark, work_dir(spark, "reconcile_export"), run_id=1)
    sent = session.send(records, SCORE_EXPORT, layout)
    return E.reconcile(sent, records, SCORE_EXPORT.tag)


def send_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send the score messages as run 1, resend run 1, then send run 2: one row per delivered message."""
    messages = _score_messages(spark, tables_dir, SCORE_EXPORT)
    channel = FolderChannel(work_dir(spark, "send_messages"))
    for run_id in (1, 1, 2):  # a replay replaces run 1 instead of doubling it
        send_through(channel, messages, run_id)
    return channel.delivered(spark)


def export_batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard rows, messages, full messages and largest payload of the score export."""
    return E.batch_stats(_score_messages(spark, tables_dir, SCORE_EXPORT), SCORE_EXPORT.batch_size)


def export_wire_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score values the wire format alters (commas) or strict XML rejects (control characters)."""
    records, _ = score_summaries(spark, tables_dir)
    return E.wire_audit(records, "transaction_scores", SCORE_EXPORT.tag)


def fragment_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wire-size quantiles of score fragments, for choosing a batch size under the broker limit."""
    records, _ = score_summaries(spark, tables_dir)
    return E.fragment_size_quantiles(records, "transaction_scores", SCORE_EXPORT.tag)


def assign_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per score summary: its fragment and send shard."""
    from quayside.operators.batching import expand_weighted, weigh_by_shard

    records, layout = score_summaries(spark, tables_dir)
    frags = E.render_fragments(fail_on_missing_required(records, layout), SCORE_EXPORT)
    weighted = weigh_by_shard(frags, "fragment", SCORE_EXPORT.shards, SCORE_EXPORT.chunk_size)
    return expand_weighted(weighted).select(F.col("value").alias("fragment"), "shard")


def group_into_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score fragments cut into per-shard batches of at most 100, in send order."""
    records, layout = score_summaries(spark, tables_dir)
    return E.export_batches(fail_on_missing_required(records, layout), SCORE_EXPORT)


def export_card_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant names of landed card transactions as XML batch messages."""
    layout = layout_of(spark, tables_dir, CARD_LAYOUT)
    records = E.read_export_source(spark, table_path(tables_dir, "card_transactions"), "parquet", layout)
    MERCHANT_EXPORT.validate(layout)
    messages = E.export_messages(records, MERCHANT_EXPORT)
    sent = _send_and_read_back(spark, messages, "export_card_field")
    return sent.select("shard", "batch", F.col("n_records").cast("int").alias("n_records"), "payload")


def export_transaction_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed card transactions as whole XML records, all 88 fields of each, in batches of at most 100."""
    layout = layout_of(spark, tables_dir, CARD_LAYOUT)
    records = E.read_export_source(spark, table_path(tables_dir, "card_transactions"), "parquet", layout)
    messages = E.export_records(records, layout, "Transaction", "transactions", shards=16, batch_size=100)
    sent = _send_and_read_back(spark, messages, "export_transaction_records")
    return sent.select("shard", "batch", F.col("n_records").cast("int").alias("n_records"), "payload")


def export_repaired_scores(spark: SparkSession, records: DataFrame, layout: Layout) -> DataFrame:
    """Score summaries sent as by :func:`export_data`, after UTF-8 text that was stored as ISO-8859-1 is repaired."""
    field = SCORE_EXPORT.source_field
    repaired = fail_on_missing_required(records, layout).withColumn(field, repaired_utf8(F.col(field)))
    sent = _send_and_read_back(spark, E.export_messages(repaired, SCORE_EXPORT.validate(layout)), "export_repaired_charset")
    return sent.select("shard", "batch", F.col("n_records").cast("int").alias("n_records"), "payload")


def export_avro_dataset(spark: SparkSession, path_glob: str, layout: Layout) -> DataFrame:
    """Export an Avro dataset matched by a glob exactly as the score export does."""
    records = E.read_export_source(spark, path_glob, "avro", layout)
    SCORE_EXPORT.validate(layout)
    messages = E.export_messages(fail_on_missing_required(records, layout), SCORE_EXPORT)
    sent = _send_and_read_back(spark, messages, "export_from_avro")
    return sent.select("shard", "batch", F.col("n_records").cast("int").alias("n_records"), "payload")


# Expected-result SQL (DuckDB, over the lake tables registered as views by name)
# stating the results of the fully determined jobs above; tests compare.


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def xml_escape_sql(expr: str) -> str:
    """The XML text escaping rule as nested DuckDB ``replace`` calls ('&' first)."""
    out = expr
    for ch, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        out = f"replace({out}, {_sql_str(ch)}, {_sql_str(ent)})"
    for code in range(0x20):
        out = f"replace({out}, chr({code}), '&#x{code:x};')"
    return out


def _fragment_sql(value: str, tag: str) -> str:
    return (f"CASE WHEN {value} IS NULL THEN '<{tag}>null</{tag}>' WHEN {value} = '' THEN '<{tag}/>' "
            f"ELSE '<{tag}>' || {xml_escape_sql(value)} || '</{tag}>' END")


def _wire_sql(expr: str) -> str:
    return f"replace(replace(replace({expr}, ',', ';'), '<bytes>', ''), '</bytes>', '')"


RECORDS_COUNT_SQL = """
SELECT count(*)::BIGINT AS n_records,
       '<records_count>' || count(*)::VARCHAR || '</records_count>' AS payload
FROM score_summaries
"""

FINAL_MARKER_SQL = "SELECT '<final/>' AS payload"

WIRE_AUDIT_SQL = f"""
SELECT transaction_scores, fragment, sent, sent <> fragment AS lossy,
       coalesce(regexp_matches(transaction_scores, '[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]'), false) AS illegal_xml
FROM (
  SELECT transaction_scores, fragment, {_wire_sql('fragment')} AS sent
  FROM (SELECT transaction_scores, {_fragment_sql('transaction_scores', 'score')} AS fragment FROM score_summaries)
)
"""
