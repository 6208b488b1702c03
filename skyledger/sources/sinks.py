"""Parquet table writers. Except for appends, all can be retried without duplicating rows."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from skyledger.session import WIDE_ROW_SETTINGS, unless_configured
from skyledger.sources import storage

# A task can write to this many partitions concurrently without sorting its rows first.
OPEN_PARTITIONS_PER_TASK = 32

_OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

# A task that reaches its concurrent writer limit sorts all its remaining rows, uncompressed. For
# data spread over many partitions, allow four times as many writers, each with a sixteenth of
# Parquet's default row group and page size.
SMALL_WRITERS = {
    _OPEN_WRITERS: str(4 * OPEN_PARTITIONS_PER_TASK),
    "parquet.block.size": str(8 << 20),
    "parquet.page.size": str(64 << 10),
}


def append(rows: DataFrame, path: str, schema: StructType) -> None:
    """Conform rows to `schema` and append them to a log table, creating it if needed."""
    rows.select(*schema.names).to(schema).write.mode("append").parquet(path)


def append_atomically(rows: DataFrame, path: str) -> None:
    """Append rows by writing them to a hidden subdirectory and renaming it once complete."""
    spark = rows.sparkSession
    dir_name = uuid.uuid4().hex
    rows.write.parquet(f"{path}/_{dir_name}")
    storage.rename_folder(spark, f"{path}/_{dir_name}", f"{path}/{dir_name}")


def create_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new table and read it back. Raises if `path` already exists."""
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in `rows`, using dynamic partition overwrite.

    Spark writes to a staging directory, so readers do not see uncommitted files.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def replace_partitions_with_journal(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Like `replace_partitions`, but safe for rows derived from the partitions being overwritten.

    A crash during Spark's commit can leave a partition missing, losing the input needed for a
    retry. The rows are therefore first written to a journal next to the table. Call
    `replay_journal` before using the table as input.
    """
    journal_path = _journal_path(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(f"{journal_path}/rows")
    pending = {"partition_by": list(partition_by), "schema": rows.schema.jsonValue()}
    storage.write_note(f"{journal_path}/pending.json", pending)
    replay_journal(rows.sparkSession, path)


def replay_journal(spark: SparkSession, path: str) -> None:
    """Apply the pending partition overwrite from the table's journal, if there is one."""
    journal_path = _journal_path(spark, path)
    if pending := storage.read_job_state(f"{journal_path}/pending.json"):
        reader = spark.read.schema(StructType.fromJson(pending["schema"]))
        replace_partitions(
            reader.parquet(f"{journal_path}/rows"), path, pending["partition_by"]
        )
        storage.write_note(f"{journal_path}/pending.json", {})


def _journal_path(spark: SparkSession, path: str) -> str:
    return f"{storage.qualify_path(spark, path)}.journal"


def write_batch(
    rows: DataFrame, path: str, batch: int | str, partition_by: Sequence[str] = ()
) -> None:
    """Write a micro-batch to its own `batch` partition, which is overwritten on replay."""
    replace_partitions(
        rows.withColumn("batch", lit(batch)), path, [*partition_by, "batch"]
    )


def process_available_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    output_mode: str = "append",
    writers: dict[str, str] | None = None,
) -> None:
    """Call `process_batch` on every micro-batch available since the checkpoint, then stop.

    `writers` holds file writer settings for `process_batch`; session settings take precedence.
    """
    settings = {_OPEN_WRITERS: str(OPEN_PARTITIONS_PER_TASK)} | (writers or {})

    def process_with_settings(rows: DataFrame, batch: int) -> None:
        # Each micro-batch runs in the streaming query's cloned session.
        with unless_configured(rows.sparkSession, settings):
            process_batch(rows, batch)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_with_settings
    )
    with unless_configured(
        stream_df.sparkSession, _stream_settings(stream_df.sparkSession)
    ):
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    # By default, Spark launches one listing task per file in a batch.
    num_tasks = str(2 * spark.sparkContext.defaultParallelism)
    return WIDE_ROW_SETTINGS | {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks
    }
