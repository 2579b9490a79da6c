"""Tables kept between the steps of a job, and small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import work_dir

WHITE_SPACE = " \t\n\x0b\f\r"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the cluster's shared storage and read back.

    Cuts the lineage: a later step survives a lost executor without redoing
    the work, and several readers do it only once.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each with underscores before it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        free.append(name)
    return free


def numbered(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """``rows`` with a column ``name``, each row's place in ``order``, from 0.

    Tasks number ranges of the order; how many rows come before a range is
    carried over in a table with one row for each range. Equal rows are
    numbered in any order.
    """
    own_range, start, place = free_names(rows, "range", "start", "place")
    ranged = saved(rows.repartitionByRange(*order).withColumn(own_range, F.spark_partition_id()), "ranges")
    before, starts = 0, []
    for own in sorted(ranged.groupBy(own_range).count().collect()):
        starts.append((own[own_range], before))
        before += own["count"]
    starts = rows.sparkSession.createDataFrame(starts, f"`{own_range}` int, `{start}` long")
    within = F.row_number().over(Window.partitionBy(own_range).orderBy(*order)) - 1
    return ranged.withColumn(place, within).join(F.broadcast(starts), own_range).select(
        *rows.columns, (F.col(start) + F.col(place)).alias(name))
