"""Inbound jobs and queue reports over a folder of lake tables.

Each function takes ``(spark, tables_dir)``. The card import reads queue
``CARD.TRANS.IN`` of ``queue_messages``, decodes JSON under the wide card
layout with key field ``HPAN``, drops empty keys and quarantines invalid
deliveries. Landing jobs write below the shared folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.layouts import CARD_LAYOUT, CARD_REQUIRED_LAYOUT, SCORE_LAYOUT, Layout
from quayside.operators import ordered
from quayside.operators.conform import conform
from quayside.operators.decode import classify, spread_for_decoding
from quayside.plans import inbound as I
from quayside.plans.outbound_jobs import layout_of
from quayside.session import table_path, work_dir
from quayside.sources.files import read_dataset

CARD_QUEUE = "CARD.TRANS.IN"
KEY_FIELD = "HPAN"
CAP = 1000


def queue_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "queue_messages"))


def queue_to_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The queue table spread over all cores, for jobs that decode payloads."""
    return spread_for_decoding(queue_messages(spark, tables_dir))


def card_deliveries(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Layout]:
    layout = layout_of(spark, tables_dir, CARD_LAYOUT)
    return I.queue_deliveries(queue_to_decode(spark, tables_dir), CARD_QUEUE), layout


def _import(spark: SparkSession, tables_dir: str, name: str, layout_name: str = CARD_LAYOUT, **target_args):
    layout = layout_of(spark, tables_dir, layout_name)
    msgs = I.queue_deliveries(queue_to_decode(spark, tables_dir), CARD_QUEUE)
    target = I.ImportTarget(work_dir(spark, name), run_id=1, **target_args)
    counts = I.import_messages(msgs, layout, target, KEY_FIELD)
    return target, layout, counts


def import_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the card queue into Parquet under the wide layout; returns the landed rows."""
    target, layout, _ = _import(spark, tables_dir, "import_parquet")
    return I.read_rows(spark, target, layout).drop("run_id")


def import_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the card queue into run-stamped Avro files under the wide layout; returns the landed rows."""
    target, layout, _ = _import(spark, tables_dir, "import_avro", fmt="avro")
    return I.read_rows(spark, target, layout).drop("run_id")


def import_run_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of one uncapped card import, observed while it wrote."""
    _, _, c = _import(spark, tables_dir, "import_run_count")
    return spark.createDataFrame(
        [(c.messages_read, c.rows_written, c.rows_empty_key, c.rows_invalid)],
        "messages_read bigint, rows_written bigint, rows_empty_key bigint, rows_invalid bigint",
    )


def import_required_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the card queue under the strict 56-field layout where every field is required."""
    target, layout, _ = _import(spark, tables_dir, "import_required_layout", layout_name=CARD_REQUIRED_LAYOUT)
    return I.read_rows(spark, target, layout).drop("run_id")


def classify_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every delivery of every queue under the card import's rules."""
    layout = layout_of(spark, tables_dir, CARD_LAYOUT)
    return classify(queue_to_decode(spark, tables_dir), layout, KEY_FIELD).select("msg_offset", "queue_name", "status")


def message_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily delivery counts per queue and status (UTC day of the send time)."""
    layout = layout_of(spark, tables_dir, CARD_LAYOUT)
    cl = classify(queue_to_decode(spark, tables_dir).select("queue_name", "sent_at", "payload"), layout, KEY_FIELD)
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("sent_at")) / 86400).cast("int"))  # UTC day
    return cl.groupBy("queue_name", day.alias("day"), "status").agg(F.count(F.lit(1)).alias("messages"))


def top_cards_by_messages(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The cards with the most imported deliveries and their share of all of them.

    Per-card counts are combined map-side, so a hot card costs no more than a
    cold one; the top-k is a distributed take.
    """
    layout = layout_of(spark, tables_dir, CARD_LAYOUT)
    cl = classify(queue_to_decode(spark, tables_dir).select("payload"), layout, KEY_FIELD)
    per_card = cl.where(F.col("status") == "ok").groupBy(F.col(KEY_FIELD).alias("hpan")).agg(
        F.count(F.lit(1)).alias("deliveries"))
    # The total is observed during the same pass that takes the top k.
    obs = Observation("ok_deliveries")
    leaders = (per_card.observe(obs, F.sum("deliveries").alias("total"))
               .orderBy(F.col("deliveries").desc(), F.col("hpan").asc()).limit(top).collect())
    total = obs.get.get("total") or 0
    rows = [(i + 1, r["hpan"], r["deliveries"], r["deliveries"] / total) for i, r in enumerate(leaders)]
    return spark.createDataFrame(rows, "rank int, hpan string, deliveries bigint, share double")


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per queue: deliveries, distinct messages, flagged redeliveries, repeated ids, worst repeat."""
    q = queue_messages(spark, tables_dir).select("queue_name", "message_id", "redelivered")
    per_id = q.groupBy("queue_name", "message_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("redelivered").cast("int")).alias("flag")
    )
    return per_id.groupBy("queue_name").agg(
        F.sum("n").cast("long").alias("deliveries"),
        F.count(F.lit(1)).cast("long").alias("messages"),
        F.coalesce(F.sum("flag"), F.lit(0)).cast("long").alias("flagged"),
        F.sum(F.when(F.col("n") > 1, 1).otherwise(0)).cast("long").alias("repeated_ids"),
        F.max("n").cast("long").alias("max_deliveries"),
    )


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per queue: timed deliveries, late ones (sent before an earlier arrival) and the worst lateness."""
    q = queue_messages(spark, tables_dir).select("queue_name", "msg_offset", "sent_at").where(
        F.col("sent_at").isNotNull()
    )
    marked = ordered.previous_max(q, "msg_offset", "sent_at", ["queue_name"])
    late = ordered.is_late(F.col("sent_at"), F.col("prev_max"))
    lateness = F.when(late, F.unix_micros(F.col("prev_max")) - F.unix_micros(F.col("sent_at"))) / 1e6
    return marked.groupBy("queue_name").agg(
        F.count(F.lit(1)).alias("timed"),
        F.sum(late.cast("int")).cast("long").alias("late"),
        F.coalesce(F.max(lateness), F.lit(0.0)).cast("double").alias("max_late_seconds"),
    )


def import_windowed_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card import grouped into 15-minute send-time windows, one directory and file per window."""
    msgs, layout = card_deliveries(spark, tables_dir)
    target = I.ImportTarget(work_dir(spark, "import_windowed_parquet"), run_id=1,
                            partition_by=["window_start"], one_file_per_partition=True)
    cl = I.require_time(classify(msgs, layout, KEY_FIELD))
    I.land(cl, layout, target, extra_columns=[
        F.unix_seconds(I.window_start("sent_at", "15 minutes")).alias("window_start")])
    return _window_summary(spark, target, "15 MINUTES")


def _window_summary(spark: SparkSession, target: I.ImportTarget, length: str) -> DataFrame:
    """Rows landed per window, from the import's summary table."""
    summary = I.read_summary(spark, target)
    start = F.timestamp_seconds(F.col("window_start").cast("long"))
    return summary.groupBy(start.alias("window_start")).agg(F.sum("rows").cast("long").alias("rows")).select(
        "window_start", (F.col("window_start") + F.expr(f"INTERVAL {length}")).alias("window_end"), "rows"
    )


def import_avro_windowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card import into Avro files grouped by 30-second send-time windows, one directory and file per window."""
    msgs, layout = card_deliveries(spark, tables_dir)
    target = I.ImportTarget(work_dir(spark, "import_avro_windowed"), run_id=1, fmt="avro",
                            partition_by=["window_start"], one_file_per_partition=True)
    cl = I.require_time(classify(msgs, layout, KEY_FIELD))
    I.land(cl, layout, target, extra_columns=[
        F.unix_seconds(I.window_start("sent_at", "30 seconds")).alias("window_start")])
    return _window_summary(spark, target, "30 SECONDS")


def import_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card import routed to one directory per switch date (NULL dates share their own)."""
    msgs, layout = card_deliveries(spark, tables_dir)
    target = I.ImportTarget(work_dir(spark, "import_by_destination"), run_id=1, partition_by=["destination"])
    I.land(classify(msgs, layout, KEY_FIELD), layout, target,
           extra_columns=[F.col("SWITCH_DATE").alias("destination")])
    summary = I.read_summary(spark, target)
    return summary.groupBy(F.col("destination").cast("int").alias("switch_date")).agg(
        F.sum("rows").cast("long").alias("rows"))


def import_raw_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card queue payloads landed verbatim in the score layout's one field."""
    layout = layout_of(spark, tables_dir, SCORE_LAYOUT)
    msgs = I.queue_deliveries(queue_to_decode(spark, tables_dir), CARD_QUEUE)
    target = I.ImportTarget(work_dir(spark, "import_raw_payload"), run_id=1)
    I.land(I.raw_payload_rows(msgs, layout.fields[0].name), layout, target)
    return I.read_rows(spark, target, layout).drop("run_id")


def import_capped_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The card queue imported in runs of at most 1,000 messages until drained; one row per run."""
    msgs, layout = card_deliveries(spark, tables_dir)
    out = work_dir(spark, "import_capped_runs")
    runs = CappedImport(out, layout, cap=CAP)
    runs.drain(msgs)
    return runs.run_log(spark)


RUN_LOG = ("run_seq int, first_offset bigint, last_offset bigint, messages_read bigint, rows_written bigint, "
           "rows_empty_key bigint, rows_invalid bigint")


class CappedImport:
    """Repeated capped imports that resume after the highest offset read.

    All pending runs are planned in one distributed pass: the arrival index
    of each pending delivery (see :func:`quayside.operators.ordered.global_index`)
    divided by the cap gives its run, which is what running the capped reads
    one after another would give. Rows and quarantine are written under each
    run's own stamp; the run log (offsets read and counts per run) is written
    with them, so a restart resumes after the last committed run, and a run
    that did not commit is planned again with the same messages.
    """

    def __init__(self, out_dir: str, layout: Layout, cap: int = CAP, key_field: str = KEY_FIELD):
        if cap < 1:
            raise ValueError("cap must be at least 1")
        self.out_dir, self.layout, self.cap, self.key_field = out_dir, layout, cap, key_field
        self.target = I.ImportTarget(out_dir, run_id=0)

    @property
    def log_path(self) -> str:
        return f"{self.out_dir}/runs"

    def _committed(self, spark: SparkSession):
        try:
            last = spark.read.parquet(self.log_path).agg(F.max("run_seq"), F.max("last_offset")).first()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, None
        return (last[0] or 0), last[1]

    def drain(self, messages: DataFrame) -> None:
        spark = messages.sparkSession
        done_runs, after = self._committed(spark)
        pending = messages if after is None else messages.where(F.col("msg_offset") > F.lit(after))
        if done_runs and pending.isEmpty():
            return
        indexed = ordered.global_index(pending, "msg_offset", out_col="arrival")
        planned = indexed.withColumn("run_seq", (F.floor(F.col("arrival") / self.cap) + 1 + done_runs).cast("int"))
        cl = classify(planned, self.layout, self.key_field).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stamp = F.col("run_seq").cast("long").alias("run_id")
            rows = cl.where(F.col("status") == "ok").select(*[F.col(f.name) for f in self.layout.fields], stamp)
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("run_id").parquet(self.target.rows_path))
            bad = cl.where(I.invalid_reason().isNotNull()).select(
                "msg_offset", "message_id", "sent_at", "payload", F.col("status").alias("reason"), stamp)
            (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("run_id").parquet(self.target.quarantine_path))
            log = cl.groupBy("run_seq").agg(
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
                F.count(F.lit(1)).alias("messages_read"),
                F.sum(F.when(F.col("status") == "ok", 1).otherwise(0)).cast("long").alias("rows_written"),
                F.sum(F.when(F.col("status") == "empty_key", 1).otherwise(0)).cast("long").alias("rows_empty_key"),
                F.sum(F.when(I.invalid_reason().isNotNull(), 1).otherwise(0)).cast("long").alias("rows_invalid"),
            )
            log.write.mode("append").parquet(self.log_path)
        finally:
            cl.unpersist()

    def run_log(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(RUN_LOG).parquet(self.log_path).select(
            F.col("run_seq").cast("int"), "first_offset", "last_offset", "messages_read", "rows_written",
            "rows_empty_key", "rows_invalid")


def run_import_launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All valid import launches in launch order, each taking the next messages of the card queue."""
    from quayside.plans import launches as L

    launches, registry = (spark.read.parquet(table_path(tables_dir, t)) for t in ("job_launches", "schema_fields"))
    queue = I.queue_deliveries(queue_messages(spark, tables_dir), CARD_QUEUE)
    return L.run_import_launches(spark, launches, registry, work_dir(spark, "run_import_launches"), queue)


def conform_required_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed card transactions narrowed to the strict required layout; failing rows are quarantined."""
    wide = layout_of(spark, tables_dir, CARD_LAYOUT)
    strict = layout_of(spark, tables_dir, CARD_REQUIRED_LAYOUT)
    rows = read_dataset(spark, table_path(tables_dir, "card_transactions"), "parquet", wide)
    good, bad = conform(rows, strict, on_error="quarantine")
    bad.write.parquet(work_dir(spark, "conform_required_schema") + "/quarantine")
    return good


def duplicate_landed_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions landed more than once, and whether all copies are identical.

    Repeated ids are found with a count over the id column alone; only the
    rows of those ids (a small share, joined back with a semi join that Spark
    broadcasts when the id set is measured small) are then grouped by every
    column, NULLs equal. Identical copies combine map-side, so a transaction
    landed many times costs one row per distinct version.
    """
    ct = spark.read.parquet(table_path(tables_dir, "card_transactions"))
    others = [c for c in ct.columns if c != "utrnno"]
    repeated = (ct.where(F.col("utrnno").isNotNull()).groupBy("utrnno").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1))
    dup_rows = ct.join(repeated.select("utrnno"), "utrnno", "left_semi")
    versions = dup_rows.groupBy("utrnno", *others).agg(F.count(F.lit(1)).alias("n"))
    per_txn = versions.groupBy("utrnno").agg(F.count(F.lit(1)).alias("versions"))
    return repeated.join(per_txn, "utrnno").select(
        "utrnno", F.col("copies").cast("long"), (F.col("versions") == 1).alias("identical"))


XML_FIELDS = ["TRANS_TYPE", "HPAN", "UTRNNO", "UDATE", "TIME", "RESP", "RESPCODE", "REQAMT", "CURRENCY",
              "MERCHANT", "ADDRESS_NAME", "ADDRESS_CITY", "CARDHOLDER_NAME"]


def xml_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_for_decoding(spark.read.parquet(table_path(tables_dir, "xml_messages")))


def xml_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each inbound XML card message reshaped into one flat JSON object."""
    from quayside.operators.xml_messages import xml_to_json as convert

    return convert(xml_messages(spark, tables_dir))


def repair_mislabelled_charset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """XML bodies decoded with their charset, ISO-8859-1 labels on UTF-8 bytes repaired."""
    from quayside.operators.xml_messages import repair_charsets

    return repair_charsets(xml_messages(spark, tables_dir))


def import_xml_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import XML card messages into Parquet under the wide layout; invalid bodies are quarantined."""
    from quayside.operators.xml_messages import classify_xml

    layout = layout_of(spark, tables_dir, CARD_LAYOUT)
    target = I.ImportTarget(work_dir(spark, "import_xml_messages"), run_id=1)
    I.land(classify_xml(xml_messages(spark, tables_dir), layout, KEY_FIELD), layout, target,
           extra_columns=[F.col("msg_offset")])
    return I.read_rows(spark, target, layout).select("msg_offset", *XML_FIELDS)


def import_mapped_xml(spark: SparkSession, messages: DataFrame, layout: Layout, paths: dict[str, str], folder: str) -> DataFrame:
    """Import XML messages (``body``, ``charset``) of a sender with its own element names; the mapped fields of what landed.

    ``paths`` maps layout fields to places in the document and is checked before any message
    is read. Files hold the whole layout; invalid messages are quarantined with a reason.
    """
    from quayside.operators.xml_messages import classify_xml

    target = I.ImportTarget(folder, run_id=1)
    I.land(classify_xml(messages, layout, KEY_FIELD, paths), layout, target)
    return I.read_rows(spark, target, layout).select(*paths)


def validate_launch_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per launch: the job its parameters select and whether every check for it passes."""
    from quayside.plans.launches import validate_launches

    launches = spark.read.parquet(table_path(tables_dir, "job_launches"))
    registry = spark.read.parquet(table_path(tables_dir, "schema_fields"))
    return validate_launches(launches, registry).select("run_id", "job", "valid")


# Expected-result SQL (DuckDB, over the lake tables registered as views by name)
# stating the results of the fully determined jobs above; tests compare.
REDELIVERY_REPORT_SQL = """
SELECT queue_name,
       sum(n)::BIGINT AS deliveries,
       count(*)::BIGINT AS messages,
       coalesce(sum(flag), 0)::BIGINT AS flagged,
       count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_ids,
       max(n)::BIGINT AS max_deliveries
FROM (
  SELECT queue_name, message_id, count(*) AS n, sum(CASE WHEN redelivered THEN 1 ELSE 0 END) AS flag
  FROM queue_messages GROUP BY queue_name, message_id
)
GROUP BY queue_name
"""

LATE_MESSAGE_REPORT_SQL = """
SELECT queue_name,
       count(*)::BIGINT AS timed,
       count(*) FILTER (WHERE sent_at < prev_max)::BIGINT AS late,
       coalesce(max(CASE WHEN sent_at < prev_max THEN epoch_us(prev_max) - epoch_us(sent_at) END) / 1e6, 0.0)::DOUBLE
         AS max_late_seconds
FROM (
  SELECT queue_name, sent_at,
         max(sent_at) OVER (PARTITION BY queue_name ORDER BY msg_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM queue_messages WHERE sent_at IS NOT NULL
)
GROUP BY queue_name
"""

DUPLICATE_LANDED_SQL = """
SELECT utrnno, count(*)::BIGINT AS copies, count(DISTINCT t) = 1 AS identical
FROM card_transactions t
WHERE utrnno IS NOT NULL
GROUP BY utrnno
HAVING count(*) > 1
"""

RAW_PAYLOAD_SQL = """
SELECT payload AS transaction_scores
FROM queue_messages
WHERE queue_name = 'CARD.TRANS.IN' AND payload IS NOT NULL
"""

# Field names of the strict card layout, in layout order.
REQUIRED_CARD_FIELDS = (
    "PLASTIC_ID UDATE TIME ATMID TERMINAL_TYPE ORGID TRANS_TYPE_MQ TRANS_TYPE RESP RESPCODE CURR_TRANS MSGTYPE "
    "HPAN EXPRDATE ACCT1 CURRENCY CNVT_CURRENCY UTRNNO REVERSAL REFNUM AUTHIDRESP ACQ_INST ISS_INST "
    "POS_DATA_CODE SEQNO CARDACCIDC MERCHANT ACQINSTCC SWITCH_TIME SWITCH_DATE SW_CURRENCY FINTRAN "
    "ADDRESS_NAME ADDRESS_STREET ADDRESS_STATE ADDRESS_COUNTRY ADDRESS_POSTAL_CODE ACQ_SCHM BPC_ADDLDATA "
    "SERVICE_ID SV_TRACE TRANS_CLASS UTRNNO_MQ MOBILE_PHONE INST_ID CUSTOMER_ID PERSON_ID ACCT_TYPE "
    "ISSUE_DT CD_CAPT_OLD CD_CAPT_NEW CARRIER SRV_STAT_OLD SRV_STAT_NEW PHONE_CHANGED USER_LOGIN"
).split()

CONFORM_REQUIRED_SQL = (
    "SELECT " + ", ".join(f"{n.lower()} AS {n}" for n in REQUIRED_CARD_FIELDS)
    + " FROM card_transactions WHERE " + " AND ".join(f"{n.lower()} IS NOT NULL" for n in REQUIRED_CARD_FIELDS)
)

