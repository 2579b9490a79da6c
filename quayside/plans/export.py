"""Outbound transfers: lake dataset -> XML batch messages -> message table.

A transfer has three kinds of message, sent in this order:

1. data: one column of every row rendered as an XML fragment, fragments
   spread over shards and cut into batches, each batch wrapped in a root
   element (:func:`export_messages`);
2. count: ``<records_count>N</records_count>`` with the dataset's row count
   (:func:`records_count_message_frame`);
3. final: the end-of-transfer marker ``<final/>``.

Options are validated before any data is read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import xml as X
from quayside.layouts import Layout
from quayside.operators.batching import DEFAULT_CHUNK_SIZE, DEFAULT_SUB_BUCKETS, batch_fragments
from quayside.operators.conform import fail_on_missing_required
from quayside.sinks.outbound import read_message_table, send_to_table
from quayside.sources.files import check_format, read_dataset


@dataclass(frozen=True)
class ExportOptions:
    """Parameters of a data export.

    ``target_field`` is the XML tag of each fragment; empty or None means the
    source field's name. ``shards`` is the number of send shards (the unit of
    send parallelism), ``batch_size`` the most fragments per message.
    """

    source_field: str
    shards: int
    batch_size: int
    root_tag: str
    target_field: str | None = None
    rewrite_commas: bool = True
    sub_buckets: int = DEFAULT_SUB_BUCKETS
    chunk_size: int = DEFAULT_CHUNK_SIZE

    @property
    def tag(self) -> str:
        return self.target_field or self.source_field

    def validate(self, layout: Layout) -> "ExportOptions":
        if not layout.has_field(self.source_field):
            raise ValueError(f"source field {self.source_field!r} is not a field of layout {layout.name!r}")
        for name, tag in (("target tag", self.tag), ("root tag", self.root_tag)):
            if not X.is_xml_name(tag):
                raise ValueError(f"{name} {tag!r} is not a valid XML name")
        for name, v in (("shards", self.shards), ("batch_size", self.batch_size)):
            if not isinstance(v, int) or isinstance(v, bool) or v < 1:
                raise ValueError(f"{name} must be a positive integer, got {v!r}")
        return self


def read_export_source(spark: SparkSession, path: str, fmt: str, layout: Layout) -> DataFrame:
    """Read the dataset to export with its layout as the reader schema (nothing is inferred)."""
    check_format(fmt)
    return read_dataset(spark, path, fmt, layout)


def render_fragments(records: DataFrame, options: ExportOptions) -> DataFrame:
    """One ``fragment`` per record: the source field rendered under the target tag."""
    return records.select(X.xml_fragment(F.col(options.source_field), options.tag).alias("fragment"))


def export_records(records: DataFrame, layout: Layout, record_tag: str, root_tag: str, shards: int, batch_size: int) -> DataFrame:
    """Data messages of whole records: every layout field of each row, in layout order, inside ``record_tag``."""
    fragments = records.select(X.xml_record(layout.struct_type(), record_tag).alias("fragment"))
    options = ExportOptions(source_field=layout.fields[0].name, root_tag=root_tag, shards=shards, batch_size=batch_size).validate(layout)
    return messages_from_batches(batch_fragments(fragments, "fragment", shards, batch_size), options)


def messages_from_batches(batches: DataFrame, options: ExportOptions) -> DataFrame:
    body = F.array_join(F.col("fragments"), "")
    payload = X.clean_wire_text(X.wrap_root(body, options.root_tag), rewrite_commas=options.rewrite_commas)
    return batches.select("shard", "batch", "n_records", payload.alias("payload"))


def export_batches(records: DataFrame, options: ExportOptions) -> DataFrame:
    """Batches of rendered fragments: ``shard, batch, n_records, fragments``."""
    return batch_fragments(
        render_fragments(records, options),
        "fragment",
        options.shards,
        options.batch_size,
        sub_buckets=options.sub_buckets,
        chunk_size=options.chunk_size,
    )


def export_messages(records: DataFrame, options: ExportOptions) -> DataFrame:
    """Data messages: ``shard INT, batch INT, n_records INT, payload STRING``."""
    return messages_from_batches(export_batches(records, options), options)


def export_runs(records: DataFrame, runs: dict[int, ExportOptions]) -> DataFrame:
    """``run_id`` and the data messages of several exports of one dataset, each as by :func:`export_messages`.

    The dataset is read once, and equal values of a field are counted and escaped once for all runs that send it.
    """
    spark = records.sparkSession
    fields = sorted({o.source_field for o in runs.values()})
    options = F.broadcast(spark.createDataFrame(
        [(run_id, o.source_field, o.tag, o.root_tag, o.shards, o.batch_size) for run_id, o in runs.items()],
        "run_id bigint, field string, tag string, root_tag string, shards int, batch_size int"))
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("text")) for f in fields])
    counted = records.select(F.explode(pairs).alias("pair")).groupBy("pair.field", "pair.text").agg(F.count(F.lit(1)).alias("n"))
    # Each value becomes a fragment for every run, so few values must not end up in few tasks.
    spread = counted.select("field", X.escape_xml(F.col("text")).alias("text"), "n").repartition(
        4 * spark.sparkContext.defaultParallelism, "field", "text")
    own = ["run_id", "shards", "batch_size"]
    fragments = spread.join(options, "field").select(*own, "n", X.xml_fragments(F.col("text"), F.col("tag")).alias("fragment"))
    batches = batch_fragments(fragments, "fragment", "shards", "batch_size", by=own, weight_col="n")
    root = F.col("root_tag")
    payload = F.concat(F.lit("<"), root, F.lit(">"), F.array_join("fragments", ""), F.lit("</"), root, F.lit(">"))
    return batches.join(options.select("run_id", "root_tag"), "run_id").select(
        "run_id", "shard", "batch", "n_records", X.clean_wire_text(payload).alias("payload"))


def records_count_message_frame(records: DataFrame) -> DataFrame:
    """One row ``n_records BIGINT, payload STRING``; an empty dataset counts 0."""
    counted = records.agg(F.count(F.lit(1)).alias("n_records"))
    return counted.select("n_records", X.records_count_message(F.col("n_records")).alias("payload"))


def final_marker_frame(spark: SparkSession) -> DataFrame:
    return spark.range(1).select(F.lit(X.FINAL_MARKER).alias("payload"))


@dataclass
class ExportSession:
    """Run a whole transfer into a message table: data, then count, then marker.

    Each step is a separate Spark action; the count is sent only after the
    data write has committed, and the marker last. Resending the same
    ``run_id`` replaces that run's messages, so a retried session never
    duplicates a message.
    """

    spark: SparkSession
    table_path: str
    run_id: int

    def send(self, records: DataFrame, options: ExportOptions, layout: Layout) -> DataFrame:
        options.validate(layout)
        checked = fail_on_missing_required(records, layout)
        send_to_table(export_messages(checked, options), self.table_path, self.run_id, "data")
        send_to_table(records_count_message_frame(records), self.table_path, self.run_id, "count")
        send_to_table(final_marker_frame(self.spark), self.table_path, self.run_id, "final")
        return self.sent()

    def sent(self) -> DataFrame:
        """The run's messages in send order: ``seq, kind, shard, batch, n_records, payload``.

        Data messages are numbered in (shard, batch) order, offset by the
        message counts of lower shards (a table of at most ``shards`` rows),
        then come the count and the marker.
        """
        msgs = read_message_table(self.spark, self.table_path).where(F.col("run_id") == self.run_id)
        data = msgs.where(F.col("kind") == "data")
        # At most `shards` rows: the message count of each shard.
        per_shard = sorted((r["shard"], r["m"]) for r in data.groupBy("shard").agg(F.count(F.lit(1)).alias("m")).collect())
        offsets, running = {}, 0
        for shard, m in per_shard:
            offsets[shard] = running
            running += m
        offset_of = F.create_map(*[F.lit(x) for kv in offsets.items() for x in kv]) if offsets else None
        data_seq = (offset_of[F.col("shard")] if offset_of is not None else F.lit(0)) + F.col("batch") + 1
        seq = F.when(F.col("kind") == "data", data_seq).when(F.col("kind") == "count", F.lit(running + 1)).otherwise(
            F.lit(running + 2)
        )
        return msgs.select(
            seq.cast("int").alias("seq"),
            "kind",
            "shard",
            "batch",
            F.col("n_records").cast("long").alias("n_records"),
            "payload",
        )


def batch_stats(messages: DataFrame, batch_size: int) -> DataFrame:
    """Per shard: rows, messages, full messages and the largest payload in UTF-8 bytes."""
    return messages.groupBy("shard").agg(
        F.sum("n_records").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(F.col("n_records") == batch_size, 1).otherwise(0)).cast("long").alias("full_messages"),
        F.max(F.octet_length("payload")).cast("long").alias("max_payload_bytes"),
    )


def wire_audit(records: DataFrame, source_field: str, tag: str) -> DataFrame:
    """Per value: its fragment, the text actually sent, and whether the wire alters it or strict XML rejects it."""
    v = F.col(source_field)
    fragment = X.xml_fragment(v, tag)
    return records.select(
        v.alias(source_field),
        fragment.alias("fragment"),
    ).select(
        source_field,
        "fragment",
        X.clean_wire_text(F.col("fragment")).alias("sent"),
    ).select(
        "*",
        (F.col("sent") != F.col("fragment")).alias("lossy"),
        F.coalesce(X.has_illegal_xml_char(F.col(source_field)), F.lit(False)).alias("illegal_xml"),
    )


def fragment_size_quantiles(
    records: DataFrame, source_field: str, tag: str, probabilities=(0.5, 0.9, 0.99, 0.999, 1.0), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of the wire size (UTF-8 bytes) of exported fragments.

    One pass with a mergeable quantile sketch; rank error is at most
    n / ``accuracy``. The maximum (p = 1.0) and n are exact.
    """
    size = F.octet_length(X.clean_wire_text(X.xml_fragment(F.col(source_field), tag)))
    stats = records.select(size.alias("b")).agg(
        F.percentile_approx("b", list(probabilities), accuracy).alias("q"),
        F.max("b").alias("mx"),
        F.count(F.lit(1)).alias("n"),
    )
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return stats.select(F.posexplode(probs).alias("i", "p"), "q", "mx", "n").select(
        "p",
        F.when(F.col("p") >= 1.0, F.col("mx")).otherwise(F.element_at("q", F.col("i") + 1)).cast("long").alias("bytes"),
        F.col("n").cast("long").alias("n"),
    )


def reconcile(sent: DataFrame, source_rows: DataFrame, tag: str) -> DataFrame:
    """Compare a transfer's data messages, count message and the source table (one row)."""
    spark = sent.sparkSession
    frags = X.count_occurrences(F.col("payload"), f"<{tag}>") + X.count_occurrences(F.col("payload"), f"<{tag}/>")
    is_data = F.col("kind") == "data"
    m = sent.agg(
        F.sum(F.when(is_data, 1).otherwise(0)).alias("data_messages"),
        F.sum(F.when(is_data, frags).otherwise(0)).alias("data_fragments"),
        F.max(F.when(F.col("kind") == "count", F.regexp_extract(
            "payload", r"^<records_count>([0-9]+)</records_count>$", 1).cast("long"))).alias("count_value"),
        F.max_by("kind", "seq").alias("last_kind"),
    ).first()
    input_rows = source_rows.count()
    data_fragments = int(m["data_fragments"] or 0)
    final_seen = m["last_kind"] == "final"
    ok = input_rows == data_fragments and m["count_value"] == input_rows and final_seen
    return spark.createDataFrame(
        [(input_rows, int(m["data_messages"] or 0), data_fragments, m["count_value"], final_seen, ok)],
        "input_rows bigint, data_messages bigint, data_fragments bigint, count_value bigint, final_seen boolean, ok boolean",
    )
