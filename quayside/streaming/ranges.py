"""A message table streamed in arrival order, whatever its files look like.

Files say nothing of arrival order: one file may hold the whole queue, and later
offsets may lie in older files. So the stream does not follow files. The offsets that have not been
read yet are cut into ranges of about equal size, and the plan of ranges is stored next to the
checkpoint. Every micro-batch takes the next range and reads just those rows of the
table, with the bounds pushed down to the scan. A restart goes on with the first range that did not commit.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PLAN = "range_id long, after_offset long, upto_offset long"
_MORE = "batch long, more long"
# In place of a range's number: nothing more is planned for now.
END = -1


class OffsetRanges:
    """The plan of ranges below ``folder``; one micro-batch for each, or for some of them.

    Ranges have about ``rows_per_range`` rows. With ``most_rows`` each has twice the rows of the one before, up to
    that number: a long queue then takes few micro-batches, and a short one is still cut. The stream
    gets the ranges in files of ``ranges_per_file``.
    """

    def __init__(self, folder: str, rows_per_range: int, most_rows: int | None = None, ranges_per_file: int = 1):
        if rows_per_range < 1:
            raise ValueError("rows_per_range must be at least 1")
        self.folder, self.rows_per_range, self.ranges_per_file = folder, rows_per_range, ranges_per_file
        self.most_rows = max(rows_per_range, most_rows or 0)

    def planned(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(PLAN).parquet(self.folder).where(F.col("range_id") != END)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], PLAN)

    def plan(self, messages: DataFrame) -> int:
        """Plan ranges for the messages after the last planned offset; returns their number.

        Bounds come from a quantile sketch, so the number of rows in a range is not exact.
        """
        spark = messages.sparkSession
        ranges, after = self.planned(spark).agg(F.count("*"), F.max("upto_offset")).first()
        new = messages if after is None else messages.where(F.col("msg_offset") > after)
        rows, first, last = new.agg(F.count("*"), F.min("msg_offset"), F.max("msg_offset")).first()
        if not rows:
            if not ranges:  # an empty range, so that the stream finds a plan
                self._add(spark, [(0, None, None)])
            return 0
        shares = self._shares(rows)
        inner = new.approxQuantile("msg_offset", shares, 1 / (4 * -(-rows // self.rows_per_range))) if shares else []
        bounds = sorted({int(x) for x in inner if first <= x < last} | {last})
        starts = [first - 1 if after is None else after, *bounds[:-1]]
        added = [(ranges + i, a, b) for i, (a, b) in enumerate(zip(starts, bounds))]
        self._add(spark, added)
        return len(added)

    def _shares(self, rows: int) -> list[float]:
        """The share of ``rows`` that lies before each range but the first."""
        ends, size = [], self.rows_per_range
        while size < self.most_rows and sum(ends[-1:]) + size < rows:
            ends.append(sum(ends[-1:]) + size)
            size = min(2 * size, self.most_rows)
        done = sum(ends[-1:])
        parts = -(-(rows - done) // size)
        return [end / rows for end in ends] + [(done + (rows - done) * i / parts) / rows for i in range(1, parts)]

    def _add(self, spark: SparkSession, ranges: list[tuple]) -> None:
        """The stream takes whole files, so they are kept small."""
        (spark.createDataFrame(ranges, PLAN).coalesce(1).write.option("maxRecordsPerFile", self.ranges_per_file).mode("append")
         .parquet(self.folder))

    def end(self, spark: SparkSession) -> None:
        """Tell the stream that no ranges follow for now."""
        self._add(spark, [(END, None, None)])

    def ticks(self, spark: SparkSession, per_trigger: int = 1) -> DataFrame:
        """A stream of the planned ranges, by default with one micro-batch for each file of them."""
        return spark.readStream.schema(PLAN).option("maxFilesPerTrigger", per_trigger).parquet(self.folder)

    def messages(self, table: DataFrame, tick: DataFrame, batch_id: int) -> DataFrame:
        """The rows of ``table`` that are the part of a micro-batch, which got the ranges in ``tick``.

        It takes as many ranges as it got, after those of the batches before it, so ranges are read in order,
        whichever files woke it. That is one, unless a stop came while Spark was planning: the next batch
        then gets two files, which is noted for the batches after it.
        """
        spark = table.sparkSession
        more = tick.count() - 1
        if more:
            (spark.createDataFrame([(batch_id, more)], _MORE).coalesce(1).write.mode("overwrite")
             .parquet(f"{self.folder}_more/of={batch_id}"))
        try:
            noted = spark.read.schema(_MORE).parquet(f"{self.folder}_more/*").where(F.col("batch") < batch_id)
            first = batch_id + (noted.agg(F.sum("more")).first()[0] or 0)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            first = batch_id
        own = self.planned(spark).where(F.col("range_id").between(first, first + more)).agg(
            F.min("after_offset").alias("after_offset"), F.max("upto_offset").alias("upto_offset")).first()
        return between(table, own["after_offset"], own["upto_offset"])

    def grouped_messages(self, table: DataFrame, groups: list[tuple[int, int, int]], name: str) -> DataFrame:
        """The rows of ``table`` in groups of ranges (number, first range, last range), with their group's number as ``name``.

        The groups follow one another, so the table is read once for all of them.
        """
        spark = table.sparkSession
        wanted = spark.createDataFrame(groups, f"{name} long, first_range long, last_range long")
        plan = self.planned(spark)
        bounds = wanted.join(plan.select(F.col("range_id").alias("first_range"), "after_offset"), "first_range").join(
            plan.select(F.col("range_id").alias("last_range"), "upto_offset"), "last_range").select(
            name, "after_offset", "upto_offset").collect()
        inside = (F.col("msg_offset") > F.col("after_offset")) & (F.col("msg_offset") <= F.col("upto_offset"))
        rows = between(table, min(b["after_offset"] for b in bounds), max(b["upto_offset"] for b in bounds))
        return rows.join(F.broadcast(spark.createDataFrame(bounds, f"{name} long, after_offset long, upto_offset long")), inside).select(
            *table.columns, name)


def between(table: DataFrame, after: int | None, upto: int | None) -> DataFrame:
    """Messages with offsets above ``after`` up to ``upto``; the scan gets both bounds."""
    return table.where((F.col("msg_offset") > F.lit(after)) & (F.col("msg_offset") <= F.lit(upto)))
