"""The bronze layer: every landed CSV row, typed, with its source file and load metadata.

A load first enqueues new file versions with its ingestion timestamp. A stream then processes the
queue batch by batch: it parses the files, writes their rows, records the files as loaded, and
commits. An interrupted load therefore resumes with exactly the same files, and any that have landed
since belong to the next load.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct, when
from pyspark.sql.types import StructType

from skyledger.functions.months import load_month
from skyledger.operators.flow_log import DROPPING_EXPECTATION
from skyledger.schemas import (
    BRONZE,
    FILING,
    EXTRA_FIELDS_TYPE,
    LONG,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from skyledger.session import unless_configured
from skyledger.sources import filings, landing, sinks, storage
from skyledger.sources.scratch import materialize, new_workspace
from skyledger.sources.tables import (
    FILES_PER_BATCH,
    create_local_df,
    read_or_empty,
    read_parquet_stream,
)
from skyledger.sources.tally import ReportCallback, BatchCountStore

# Data quality expectations. Rows failing the first are dropped; the second is only counted.
EXPECTATIONS = {
    DROPPING_EXPECTATION: "ingest_year IS NOT NULL AND ingest_month IS NOT NULL",
    "has_flight_date": "flightdate IS NOT NULL",
}

# Approximate CSV bytes per batch. Limits the work lost if a job fails while processing a backlog.
BYTES_PER_BATCH = 512 << 30

_COUNT_COLUMNS = ["lines", *EXPECTATIONS]
_QUEUED_FILES_SCHEMA = build_schema(landing.FILE_VERSION_SCHEMA, ingested_at=TIMESTAMP)
_LOADED_FILES_SCHEMA = build_schema(
    _QUEUED_FILES_SCHEMA, problem=TEXT, **dict.fromkeys(_COUNT_COLUMNS, LONG)
)


class Bronze:
    """The append-only bronze table under `root`, with a log of the files loaded into it.

    CSV fields are mapped by position, following the filing schema or `file_columns`, where names
    outside that schema are ignored. With `by_header`, fields are mapped by each file's header
    instead, and extra columns are stored in the `further` map column.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_columns: Sequence[str] | None = None,
        by_header: bool = False,
    ):
        root = storage.qualify_path(spark, root)
        self.spark = spark
        self.schema = (
            build_schema(BRONZE, further=EXTRA_FIELDS_TYPE) if by_header else BRONZE
        )
        self._layout = (
            None if by_header else filings.validate_layout(file_columns or FILING.names)
        )
        self._tables = f"{root}/tables"
        self.path = f"{self._tables}/table=flights"
        self._queue = f"{root}/queue"
        self._loaded_files = f"{root}/loaded_files"
        self._checkpoint = f"{root}/queue_checkpoint"
        self._import_checkpoint = f"{root}/import_checkpoint"
        self._loads = BatchCountStore(f"{root}/load.json")
        self._imports = BatchCountStore(f"{root}/import.json")

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._committed(self.path, self.schema)

    def dropped(self) -> DataFrame:
        """Read the rows excluded from bronze because their source path contains no month."""
        return self._committed(f"{self._tables}/table=dropped", self.schema)

    def loaded_files(self) -> DataFrame:
        """Return every processed file version with its row counts per expectation.

        `problem` gives the reason a file could not be read. Every later load retries such files.
        """
        return self._committed(self._loaded_files, _LOADED_FILES_SCHEMA)

    def _committed(self, path: str, schema: StructType) -> DataFrame:
        """Read a table, excluding batches that were in progress while its files were listed."""
        uncommitted_batches = set(self._unfinished())
        df = read_or_empty(self.spark, path, schema, recursiveFileLookup="true")
        for batch_id in (
            uncommitted_batches.union(self._unfinished())
            if storage.exists(path)
            else ()
        ):
            df = df.filter(~col("_metadata.file_path").contains(f"/batch={batch_id}/"))
        return df

    def _unfinished(self) -> list[str]:
        return self._loads.unfinished() + self._imports.unfinished()

    def stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read all rows as a stream."""
        self.settle()
        return read_parquet_stream(self.spark, self.path, self.schema, files_per_batch)

    def settle(self) -> None:
        """Check that all batches are committed and replay the journal before downstream reads.

        An uncommitted batch is rewritten on retry, so a stream would otherwise read it twice.
        """
        if self._unfinished():
            raise RuntimeError("a bronze load broke off; run it again first")
        storage.make_folder(self.path)
        sinks.replay_journal(self.spark, self.path)

    def expectation_results(self) -> DataFrame:
        """Return passed and failed row counts per expectation for each non-empty loaded file."""

        def build_result_struct(name: str) -> Column:
            return struct(
                lit(name).alias("expectation"),
                lit("drop" if name == DROPPING_EXPECTATION else "warn").alias("action"),
                col(name).alias("passed_records"),
                (col("lines") - col(name)).alias("failed_records"),
            )

        files_df = self.loaded_files().filter(col("lines") > 0)
        return files_df.select(
            col("source_file").alias("path"),
            inline(array(*map(build_result_struct, EXPECTATIONS))),
            col(DROPPING_EXPECTATION).alias("kept_records"),
        )

    def load(
        self,
        landing_dir: str,
        bytes_per_batch: int = BYTES_PER_BATCH,
        report: ReportCallback | None = None,
    ) -> Counter:
        """Ingest each new or replaced file in `landing_dir` exactly once.

        All rows in a load share one `ingested_at`, so a month's files form a single version.
        Returns, and passes to `report`, the counts of `lines` read, rows passing each expectation,
        and `unreadable` files, including batches committed by an interrupted load.
        """
        landing_dir = storage.qualify_path(self.spark, landing_dir)
        sinks.replay_journal(self.spark, self.path)

        def process_batch(queued_df: DataFrame, batch_number: int) -> None:
            batch_id = f"landed-{batch_number}"
            if not self._loads.has_finished(batch_id):
                self._loads.begin(batch_id)
                self._loads.finish(
                    batch_id, self._store(queued_df, landing_dir, batch_id)
                )

        def drain_queue() -> None:
            queue_stream = read_parquet_stream(
                self.spark, self._queue, _QUEUED_FILES_SCHEMA, files_per_batch=1
            )
            sinks.process_available_batches(
                queue_stream, process_batch, self._checkpoint
            )

        if storage.exists(self._queue):
            drain_queue()
        if self._queue_unseen(landing_dir, bytes_per_batch):
            drain_queue()
        return self._loads.close(report)

    def _queue_unseen(self, landing_dir: str, bytes_per_batch: int) -> int:
        """Enqueue file versions not yet loaded, one queue file per batch; return their count."""
        new_files_df = landing.list_files(self.spark, landing_dir)
        observation = Observation()
        if storage.exists(self._loaded_files):
            loaded_df = self.loaded_files().filter(col("problem").isNull())
            new_files_df = new_files_df.join(
                loaded_df, landing.FILE_VERSION_SCHEMA.names, "left_anti"
            )
        metrics = F.count("*").alias("files"), F.sum("file_bytes").alias("bytes")
        new_files_df = materialize(new_files_df.observe(observation, *metrics))
        if num_files := observation.get["files"]:
            num_batches = math.ceil(
                max(
                    observation.get["bytes"] / bytes_per_batch,
                    num_files / FILES_PER_BATCH,
                )
            )
            timestamped_df = new_files_df.withColumn(
                "ingested_at", lit(datetime.now(UTC))
            )
            partitioned_df = timestamped_df.repartitionByRange(
                min(num_batches, num_files), "source_file"
            )
            sinks.append_atomically(partitioned_df, self._queue)
        return num_files

    def _store(self, queued_df: DataFrame, landing_dir: str, batch_id: str) -> dict:
        """Write the rows from a batch of files without a shuffle, then record the files."""
        files = landing.open_files(
            queued_df, landing_dir, new_workspace(self.spark, "renamed")
        ).toArrow()
        readable_files = files.filter(files["problem"].is_null())
        if len(readable_files):
            is_valid = expr(EXPECTATIONS[DROPPING_EXPECTATION])
            target_table = when(is_valid, "flights").otherwise("dropped").alias("table")
            # Use the streaming query's cloned session.
            spark = queued_df.sparkSession
            parsed_df = self._parse(spark, readable_files).select(
                "*", target_table, load_month()
            )
            with unless_configured(spark, filings.scan_settings(spark, readable_files)):
                sinks.write_batch(
                    parsed_df, self._tables, batch_id, ["table", "load_month"]
                )
        return self._record(files, batch_id)

    def _parse(self, spark: SparkSession, files: pa.Table) -> DataFrame:
        if self._layout is None:
            return filings.read_by_header(spark, files)
        return filings.read_by_position(spark, files, self._layout)

    def _record(self, files: pa.Table, batch_id: str) -> dict:
        """Record per-file row counts, reading back a few output columns to avoid caching."""
        if batch_dirs := storage.glob_paths(
            self.spark, self._tables, f"*/*/batch={batch_id}"
        ):
            reader = self.spark.read.schema(BRONZE).option(
                "recursiveFileLookup", "true"
            )
            written_df = reader.parquet(*batch_dirs)
        else:
            written_df = create_local_df(self.spark, [], BRONZE)
        passed_counts = [
            count_if(expr(condition)).alias(name)
            for name, condition in EXPECTATIONS.items()
        ]
        counts_df = written_df.groupBy("source_file").agg(
            F.count("*").alias("lines"), *passed_counts
        )
        unreadable_count = count_if(col("problem") != landing.FILE_MISSING).alias(
            "unreadable"
        )
        observation = Observation()
        file_stats_df = (
            self.spark.createDataFrame(
                files.select([*_QUEUED_FILES_SCHEMA.names, "problem"])
            )
            .join(counts_df, "source_file", "left")
            .withColumn("problem", when(col("lines").isNull(), col("problem")))
            .fillna(0, _COUNT_COLUMNS)
            .observe(
                observation,
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
                unreadable_count,
            )
        )
        sinks.write_batch(file_stats_df.coalesce(1), self._loaded_files, batch_id)
        return {name: count or 0 for name, count in observation.get.items()}

    def import_rows(self, stream_df: DataFrame) -> None:
        """Import a stream that already has the bronze columns, writing each row exactly once.

        Use this to backfill a data lake from an earlier bronze table.
        """

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            batch_id = f"imported-{batch_number}"
            if not self._imports.has_finished(batch_id):
                self._imports.begin(batch_id)
                sinks.write_batch(batch_df, self.path, batch_id, ["load_month"])
                self._imports.finish(batch_id, {})

        with_month_df = stream_df.selectExpr(*BRONZE.names).select("*", load_month())
        sinks.process_available_batches(
            with_month_df, process_batch, self._import_checkpoint
        )
        self._imports.close()

    def thin_out(
        self, months: Sequence[str], filter_rows: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the given load months (YYYY-MM), keeping the rows that `filter_rows` returns.

        No other month is read or written.
        """
        self.settle()
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        df = reader.parquet(*(f"{self.path}/load_month={month}" for month in months))
        retained_df = filter_rows(df).select("*", load_month())
        sinks.replace_partitions_with_journal(retained_df, self.path, ["load_month"])
