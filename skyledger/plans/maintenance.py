"""Maintenance jobs for existing lake data. The next update propagates their changes to gold."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from skyledger.functions.months import load_month
from skyledger.operators import file_audit, steward_rules, versions
from skyledger.operators.rules import RULES, Rule
from skyledger.plans.acquisition import Acquisition, MonthRange, acquire
from skyledger.plans.lake import Lake
from skyledger.plans.update import run_update, update_bronze, update_gold, update_silver
from skyledger.sources import sinks
from skyledger.sources.downloads import MIN_BYTES
from skyledger.sources.scratch import materialize
from skyledger.streaming.silver import Silver

# A month is worth compacting if it has many files and their average size is below this threshold.
SMALL_FILE_BYTES = 8 << 20


def drop_superseded_versions(lake: Lake) -> DataFrame:
    """Keep only the latest version of each load month in bronze, and rebuild silver to match.

    Use this for months that were reloaded in full: older rows are deleted whatever their source
    file. Returns each month's pre-cleanup `versions`, `kept_ingested_at` and `superseded_rows`.
    """
    lake.bronze.settle()
    version_summary = materialize(versions.superseded_by_month(lake.bronze.read()))
    _rewrite_bronze_partitions(
        lake, version_summary.filter(col("versions") > 1), versions.latest_version
    )
    lake.silver.catch_up(lake.bronze.stream())
    return version_summary


def drop_replaced_files(lake: Lake) -> DataFrame:
    """Keep only the latest load of each file in bronze, and rebuild silver to match.

    Use this for individual feeds that were reloaded or arrived late. Returns the deleted loads.
    """
    deleted_loads = _drop_replaced_from_bronze(lake)
    lake.silver.catch_up(lake.bronze.stream())
    return deleted_loads


def reprocess_months(
    lake: Lake,
    downloads: DataFrame,
    month_range: MonthRange,
    run_date: date,
    min_bytes: int = MIN_BYTES,
) -> Acquisition:
    """Land and load corrected months, drop the rows they replace, and restate gold.

    The update runs for any outcome, and a file without a valid download keeps its existing rows.
    """
    acquisition = acquire(lake, downloads, run_date, month_range, min_bytes)
    steps = (
        update_bronze,
        lambda *_: _drop_replaced_from_bronze(lake),
        update_silver,
        update_gold,
    )
    run_update(lake, steps)
    return acquisition


def compact_bronze(lake: Lake, min_files: int = 64) -> DataFrame:
    """Compact the load months with at least `min_files` small files, and rebuild silver.

    Every load adds new files to a partition, even for a few rows. Returns the compacted months.
    """
    lake.bronze.settle()
    files = lake.bronze.read().select(
        load_month(), "_metadata.file_path", "_metadata.file_size"
    )
    months_to_compact = materialize(
        files.distinct()
        .groupBy("load_month")
        .agg(count("*").alias("files"), avg("file_size").alias("mean_bytes"))
        .filter((col("files") >= min_files) & (col("mean_bytes") < SMALL_FILE_BYTES))
    )
    _rewrite_bronze_partitions(
        lake, months_to_compact, lambda df: df.hint("rebalance", *versions.LOAD_MONTH)
    )
    lake.silver.catch_up(lake.bronze.stream())
    return months_to_compact


def _drop_replaced_from_bronze(lake: Lake) -> DataFrame:
    lake.bronze.settle()
    replaced = versions.file_versions(lake.bronze.read()).filter(
        col("state") == "replaced"
    )
    _rewrite_bronze_partitions(lake, replaced, versions.latest_file_version)
    return replaced.drop("state")


def _rewrite_bronze_partitions(
    lake: Lake, affected: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Rewrite the load month partitions listed in `affected` by applying `transform`.

    Silver is marked outdated first so that, if the job is interrupted at any step, the next run
    rebuilds silver instead of treating the rewritten bronze files as new rows.
    """
    months = [
        row.load_month for row in affected.select("load_month").distinct().collect()
    ]
    if months:
        lake.silver.mark_outdated()
        lake.bronze.thin_out(months, transform)


def apply_steward_rules(
    silver: Silver, rules_table: DataFrame, bronze: DataFrame, bronze_stream: DataFrame
) -> list[Rule]:
    """Rebuild silver with the standard rules followed by the valid steward rules in `rules_table`.

    Rules are validated on all of `bronze` before anything is replaced. Returns the accepted rules.
    """
    candidate_rules = steward_rules.read_rules(rules_table)
    failure_counts = steward_rules.count_failures(bronze, candidate_rules)
    accepted_rules = [rule for rule in candidate_rules if rule in failure_counts]
    silver.rebuild(bronze_stream, [*RULES, *accepted_rules])
    return accepted_rules


def quarantine_malformed_records(chunks: DataFrame, path: str) -> DataFrame:
    """Write the values and lines in `chunks` that ingestion discards to a new table at `path`."""
    return sinks.create_table(file_audit.find_rescued_values(chunks), path)
