"""Session helpers: the shared checkpoint folder and materialized intermediates."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session. Only a local session without one gets a fresh
    folder of its own; a cluster session without one is an error, since a
    machine-local folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="railpunct-checkpoints-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Used where one expensive intermediate (such as the staged rows)
    feeds several branches or jobs. The rows are computed exactly
    once, later stages read a short lineage of columnar files, and a lost
    executor recomputes from those files rather than from the raw inputs.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "materialized")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint folder for tables a job writes."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
