"""Helpers for creating and configuring Spark sessions and running independent jobs concurrently."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Tuning for full-width filing rows. Streaming jobs apply these settings in any session.
WIDE_ROW_SETTINGS = {
    # Filings compress so well that a few megabytes justify several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Whole-stage codegen over all columns would emit a method that the JIT compiles late or never.
    "spark.sql.codegen.maxFields": "30",
}

# Filings decompress to about 40x their Parquet size. A task that sorts or groups them buffers its
# entire input, so cap each input split at this size, or one row group if that is larger.
WIDE_ROW_SPLITS = {"spark.sql.files.maxPartitionBytes": 8 << 20}

# Target rows per shuffle partition. Each task sorts its whole partition, at about 400 bytes per
# filing, so Spark may only coalesce small partitions up to roughly the same size.
ROWS_PER_SORT = 250_000
_COALESCE_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 << 20}

# When initialPartitionNum is set, adaptive execution uses it instead of shuffle.partitions.
_PARTITION_COUNTS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

_SETTINGS = WIDE_ROW_SETTINGS | {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One update generates several hundred classes; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation, each stream gets its own class loader and recompiles the generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Build a session for unattended jobs. Without `master`, spark-submit chooses the cluster."""
    builder = SparkSession.builder.appName("skyledger").config(
        map=_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def unless_configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set in the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def capped_size_settings(spark: SparkSession, limits: dict[str, int]) -> dict[str, str]:
    """Return overrides that cap the session's size settings at `limits`, given in bytes."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return {
        key: str(limit)
        for key, limit in limits.items()
        if parse_bytes(spark.conf.get(key)) > limit
    }


def min_partition_settings(spark: SparkSession, min_partitions: int) -> dict[str, str]:
    """Return overrides that raise the shuffle partition count to at least `min_partitions`."""
    counts = {key: spark.conf.get(key) for key in _PARTITION_COUNTS}
    return {
        key: str(min_partitions)
        for key, count in counts.items()
        if count and int(count) < min_partitions
    }


def bounded_sort_settings(spark: SparkSession, row_count: int) -> dict[str, str]:
    """Return overrides that bound input and shuffle partition sizes to sort `row_count` filings."""
    size_settings = capped_size_settings(spark, WIDE_ROW_SPLITS | _COALESCE_SETTINGS)
    return size_settings | min_partition_settings(
        spark, math.ceil(row_count / ROWS_PER_SORT)
    )


def with_size_limits(
    spark: SparkSession, limits: dict[str, int]
) -> AbstractContextManager[None]:
    """Temporarily cap the session's size settings at `limits`."""
    return overridden(spark, capped_size_settings(spark, limits))


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session config with `settings`, restoring it on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Clone the session with `settings` applied, leaving the original unchanged."""
    cloned_session = spark.newSession()
    for key, value in (spark.conf.getAll | settings).items():
        if cloned_session.conf.isModifiable(key):
            cloned_session.conf.set(key, value)
    return cloned_session


def with_cloned_session(df: DataFrame, settings: dict[str, str]) -> DataFrame:
    """Return `df` bound to a cloned session with `settings`, leaving the original unchanged.

    SQL expressions passed to `selectExpr` on the result use these settings.
    """
    spark = df.sparkSession
    view = f"private_{uuid.uuid4().hex}"
    cloned_session = clone_session(spark, settings)
    df.createGlobalTempView(view)
    try:
        return cloned_session.sql(
            f"SELECT * FROM {spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item in a thread pool, so straggler tasks do not leave cores idle.

    Results preserve the order of `items`. All jobs finish before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
