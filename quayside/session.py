"""Session helpers: the shared working folder and table paths.

Jobs that land files (imports, the outbound message table, stream
checkpoints) write below the cluster's shared checkpoint folder, read from the
session setting ``spark.checkpoint.dir``. Only a local-mode session without
that setting gets a fresh folder of its own, since there the local disk is the
whole cluster; a cluster session without it is an error rather than a silent
write to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set for local sessions when unset."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: configure a shared folder for checkpoints and landed files"
            )
        base = tempfile.mkdtemp(prefix="quayside-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared root for one job run."""
    return f"{shared_root(spark)}/quayside/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
