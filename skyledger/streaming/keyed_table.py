"""Upserts into a Parquet table by rewriting only the partitions that a batch affects."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_format, lit, month, year
from pyspark.sql.types import StructType

from skyledger.session import overridden, min_partition_settings
from skyledger.sources.tables import create_local_df
from skyledger.sources.versioned import VersionedTable

# Approximate maximum number of rows per write task.
ROWS_PER_WRITER = 1_000_000


def as_period(value: Column) -> Column:
    """Convert a calendar value, such as a year or a month, to the `period` partition column."""
    return coalesce(value.cast("string"), lit("unknown")).alias("period")


def flight_month_period() -> Column:
    """Return a monthly `period` column derived from `flightdate`."""
    return as_period(year("flightdate") * 100 + month("flightdate"))


def flight_day_period() -> Column:
    """Return `flightdate` as a `period`, for tables too large to rewrite a month per late filing."""
    return as_period(date_format("flightdate", "yyyyMMdd"))


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse within the context. Lost partitions are recomputed."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def _get_num_write_tasks(spark: SparkSession, rows: int) -> int:
    """Return the number of write tasks for a row count: one, or a multiple of the core count."""
    num_tasks = math.ceil(rows / ROWS_PER_WRITER)
    num_cores = spark.sparkContext.defaultParallelism
    return 1 if num_tasks <= 1 else num_cores * math.ceil(num_tasks / num_cores)


def repartition_for_write(
    rows: DataFrame, period: Column, num_shuffled_rows: int = 0
) -> DataFrame:
    """Add the `period` column and repartition so the output file count scales with the data size.

    Rebalancing by period takes an extra shuffle, and sharing a range shuffle with deduplication
    would send all duplicates of a hot key to one task. So when deduplication has already shuffled
    many rows by key (`num_shuffled_rows`), only coalesce; each task then writes a file per period.
    """
    rows, num_tasks = rows.select("*", period), _get_num_write_tasks(
        rows.sparkSession, num_shuffled_rows
    )
    return (
        rows.hint("rebalance", "period") if num_tasks == 1 else rows.coalesce(num_tasks)
    )


def get_distinct_periods(rows: DataFrame, period: Column) -> list[str]:
    """Collect the distinct periods in `rows`. These are calendar values, so the result is small."""
    return [row.period for row in rows.select(period).distinct().collect()]


class KeyedTable:
    """A table with one row per key, partitioned by a `period` derived from the key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, period: Column
    ):
        self._table = VersionedTable(spark, path)
        self._schema = schema
        self._period = period

    def read(self, periods: Sequence[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given periods."""
        if not self._table.exists():
            return create_local_df(self._table.spark, [], self._schema)
        df = self._table.read()
        if periods is not None:
            df = df.filter(col("period").isin(periods))
        return df.drop("period")

    def replace(self, rows: DataFrame, num_shuffled_rows: int = 0) -> None:
        """Atomically overwrite the partitions present in `rows` with a single write."""
        spark = rows.sparkSession
        output_df = repartition_for_write(rows, self._period, num_shuffled_rows)
        # A write task sorts whole shuffle partitions, so there must be at least one per task.
        with overridden(
            spark,
            min_partition_settings(
                spark, _get_num_write_tasks(spark, num_shuffled_rows)
            ),
        ):
            self._table.publish(output_df, ["period"], keep_others=True)

    def merge(
        self, updates_df: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> list[str] | None:
        """Upsert `updates_df` and return the rewritten periods, or None if the table is new.

        `deduplicate` reduces existing and new rows, distinguished by `is_new`, to one row per key.
        """
        combined_df = updates_df.withColumn("is_new", lit(True))
        affected_periods = None
        if self._table.exists():
            affected_periods = get_distinct_periods(updates_df, self._period)
            combined_df = combined_df.unionByName(
                self.read(affected_periods).withColumn("is_new", lit(False))
            )
        self.replace(deduplicate(combined_df), combined_df.count())
        return affected_periods
