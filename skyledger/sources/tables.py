"""Batch and streaming readers for Parquet tables with explicit schemas."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.sources import storage

# Table schemas by name. Each table is a file or directory called NAME.parquet in the data directory.
TABLES = {
    "flights_raw": schemas.BRONZE,
    "landing_files": schemas.LANDING_FILES,
    "feed_files": schemas.LANDING_FILES,
    "source_downloads": schemas.DOWNLOADS,
    "ingestion_events": schemas.ACQUISITION_EVENTS,
    "flow_events": schemas.FLOW_EVENTS,
    "run_reports": schemas.RUN_REPORTS,
    "steward_rules": schemas.STEWARD_RULES,
}

# By default, a file stream ignores files over a week older than the newest one it has seen and
# stops tracking them as processed. Neither behavior suits monthly or backfilled data.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Maximum files per micro-batch. Limits the work lost if a job fails while processing a backlog.
FILES_PER_BATCH = 50_000


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory."""
    return spark.read.schema(TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory as a stream."""
    return read_parquet_stream(
        spark, f"{data_dir}/{table_name}.parquet", TABLES[table_name]
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files under `path`, at most `files_per_batch` per micro-batch."""
    reader = spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read a table in `schema` column order, or return an empty DataFrame if it is missing."""
    if not storage.exists(storage.qualify_path(spark, path)):
        return create_local_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(path)
        .selectExpr(*schema.names)
    )


def create_local_df(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
