"""Jobs on landed card transactions: reading them all, merging import runs, and joining them with their scores.

Each function takes ``(spark, tables_dir)``. Transactions are returned with their most used
fields as columns and the layout's other fields as text in one array, ``other_fields``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.xml import first_line
from quayside.layouts import CARD_LAYOUT, Layout
from quayside.plans.outbound_jobs import layout_of
from quayside.session import table_path, work_dir

# Fields of the wide card layout that have columns of their own.
MAIN_FIELDS = (
    "TRANS_TYPE SWITCH_DATE SWITCH_TIME HPAN UTRNNO PLASTIC_ID INST_ID TRANS_TYPE_MQ TRANS_CLASS UDATE TIME ATMID "
    "TERMINAL_TYPE ORGID RESP RESPCODE CURR_TRANS MSGTYPE EXPRDATE ACCT1 REQAMT CURRENCY CNVT_CURRENCY ACTAMT REVERSAL "
    "REFNUM AUTHIDRESP ACQ_INST ISS_INST POS_DATA_CODE SEQNO CARDACCIDC MERCHANT ACQINSTCC SW_CURRENCY FINTRAN "
    "ADDRESS_NAME ADDRESS_CITY ADDRESS_COUNTRY SV_TRACE"
).split()


def main_view(rows: DataFrame, layout: Layout) -> DataFrame:
    """The main fields as columns, the others in layout order as text."""
    others = [F.col(f.name).cast("string") for f in layout.fields if f.name not in MAIN_FIELDS]
    return rows.select(*[F.col(name).alias(name) for name in MAIN_FIELDS], F.array(*others).alias("other_fields"))


def scan_transactions(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Every row of the Parquet files that ``path`` (a folder or a pattern) matches, under ``layout``.

    Files may hold their columns in any order and case, lack some, or have others. A
    field that a file lacks is NULL there. A value that does not fit its field's type
    fails the run, and so does a path without files.
    """
    stored = spark.read.option("mergeSchema", True).parquet(path)
    names = {c.lower(): c for c in stored.columns}
    return stored.select(*[
        (_fitting(F.col(f"`{names[f.name.lower()]}`"), f.sql_type, f.name) if f.name.lower() in names else F.lit(None).cast(f.spark_type))
        .alias(f.name) for f in layout.fields])


def _fitting(value, sql_type: str, name: str):
    typed = value.try_cast(sql_type)
    unfit = value.isNotNull() & typed.isNull()
    return F.when(unfit, F.raise_error(F.lit(f"a stored value does not fit field {name}")).cast(sql_type)).otherwise(typed)


def scan_card_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed card transactions under the wide card layout."""
    layout = layout_of(spark, tables_dir, CARD_LAYOUT)
    return main_view(scan_transactions(spark, table_path(tables_dir, "card_transactions"), layout), layout)


def compact_runs(rows: DataFrame, layout: Layout, folder: str) -> DataFrame:
    """Write the different rows of ``rows`` to ``folder``, a directory for each SWITCH_DATE, and read them back.

    Equal rows are one transaction that landed several times. Files follow the amount of data: hot
    dates are split, small ones make one file each. The files that ``rows`` come from stay as they are.
    """
    merged = rows.select(*layout.names).distinct().withColumn("landed_date", F.col("SWITCH_DATE"))
    merged.hint("rebalance", "landed_date").write.partitionBy("landed_date").parquet(folder)
    return rows.sparkSession.read.schema(merged.schema).parquet(folder).select(*layout.names)


def compact_landed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What import runs have landed, merged into one dataset without transactions that landed twice."""
    layout = layout_of(spark, tables_dir, CARD_LAYOUT)
    landed = scan_transactions(spark, table_path(tables_dir, "card_transactions"), layout)
    return main_view(compact_runs(landed, layout, work_dir(spark, "compact_landed_runs") + "/rows"), layout)


def unscored_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction numbers that no score summary has, with the number of their landed rows."""
    landed = spark.read.parquet(table_path(tables_dir, "card_transactions")).where(F.col("utrnno").isNotNull())
    scored = spark.read.parquet(table_path(tables_dir, "score_summaries")).select("utrnno")
    return landed.groupBy("utrnno").agg(F.count("*").alias("copies")).join(scored, "utrnno", "left_anti")


def scored_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed transaction with the number of its scores and the first line of the newest one.

    Scores are reduced to one row for each transaction before the join.
    """
    landed = spark.read.parquet(table_path(tables_dir, "card_transactions")).select("utrnno", "hpan", "reqamt")
    scores = spark.read.parquet(table_path(tables_dir, "score_summaries")).where(F.col("utrnno").isNotNull())
    newest = scores.groupBy("utrnno").agg(
        F.count("*").alias("scores"), F.max(F.struct("scored_at", first_line(F.col("transaction_scores")).alias("line"))).alias("newest"))
    return landed.join(newest, "utrnno", "left").select(
        "utrnno", "hpan", "reqamt", F.coalesce("scores", F.lit(0)).cast("long").alias("scores"), F.col("newest.scored_at").alias("scored_at"),
        F.col("newest.line").alias("score_line"))


UNSCORED_SQL = """
SELECT utrnno, count(*) AS copies
FROM card_transactions
WHERE utrnno IS NOT NULL AND utrnno NOT IN (SELECT utrnno FROM score_summaries WHERE utrnno IS NOT NULL)
GROUP BY utrnno
"""

SCORED_SQL = r"""
WITH lines AS (
  SELECT utrnno, scored_at, regexp_extract(transaction_scores, '^[^\r\n]*') AS line FROM score_summaries
), newest AS (
  SELECT utrnno, count(*) AS scores, max(scored_at) AS scored_at FROM lines GROUP BY utrnno
)
SELECT t.utrnno, t.hpan, t.reqamt, coalesce(n.scores, 0)::BIGINT AS scores, n.scored_at,
       (SELECT max(line) FROM lines l WHERE l.utrnno = n.utrnno AND l.scored_at = n.scored_at) AS score_line
FROM card_transactions t LEFT JOIN newest n ON t.utrnno = n.utrnno
"""
