"""Scratch space in the shared folder configured by `spark.checkpoint.dir`."""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count

from skyledger.sources import storage

MAX_BROADCAST_ROWS = 500_000


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="skyledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique workspace path in the shared folder."""
    return storage.qualify_path(
        spark, f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` with `materialize` and count its rows in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(df.observe(observation, count("*").alias("rows")))
    return checkpointed_df, observation.get["rows"]


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if `row_count` is small enough. Assumes narrow rows."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df
