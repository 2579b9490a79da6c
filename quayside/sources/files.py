"""Lake file sources: Parquet and Avro datasets read under a fixed layout.

The layout is always the reader schema -- nothing is inferred. Columns are
matched to layout fields by name (case-insensitively, Spark's default), so a
table stored with lower-case column names reads under an upper-case layout.
A glob that matches no file fails the read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quayside.layouts import Layout

# Avro ships with Spark as an external module; when its short name is not
# registered, the file format class is still loadable by name.
AVRO_FORMAT_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"

SUPPORTED_FORMATS = ("parquet", "avro")


def check_format(fmt: str | None) -> str:
    """Dataset formats are case-sensitive: ``parquet`` or ``avro``."""
    if fmt not in SUPPORTED_FORMATS:
        raise ValueError(f"unknown dataset format {fmt!r}; expected one of {SUPPORTED_FORMATS}")
    return fmt


_avro_format_name: str | None = None


def avro_format(spark: SparkSession) -> str:
    """Format name for Avro: the short name when registered, else the class name."""
    global _avro_format_name
    if _avro_format_name is None:
        try:
            spark.read.format("avro").schema("x int").load("/nonexistent/quayside-avro-probe")
            _avro_format_name = "avro"
        except AnalysisException as e:
            missing_source = "data source" in str(e).lower() and "avro" in str(e).lower()
            _avro_format_name = AVRO_FORMAT_CLASS if missing_source else "avro"
    return _avro_format_name


def read_dataset(spark: SparkSession, path: str, fmt: str, layout: Layout) -> DataFrame:
    """Read every file matching ``path`` as ``fmt`` with ``layout`` as reader schema."""
    check_format(fmt)
    if fmt == "parquet":
        return spark.read.schema(layout.struct_type()).parquet(path)
    return spark.read.format(avro_format(spark)).schema(layout.struct_type()).load(path)


def write_avro(df: DataFrame, path: str, layout: Layout | None = None, mode: str = "errorifexists") -> None:
    """Write a plain (unwindowed) Avro dataset, optionally holding rows to a layout."""
    if layout is not None:
        df = df.select(*[df[f.name].cast(f.spark_type).alias(f.name) for f in layout.fields])
    df.write.format(avro_format(df.sparkSession)).mode(mode).save(path)
