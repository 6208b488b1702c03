"""The scheduled monthly run: acquire data, update all layers, and write the run report."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from skyledger.plans.acquisition import Acquisition, MonthRange, acquire
from skyledger.plans.lake import Lake
from skyledger.plans.report import ReportSources, write_report
from skyledger.plans.update import run_update
from skyledger.sources.downloads import MIN_BYTES

ACQUISITION_RETRIES = 2

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MonthlyRun:
    """A run's result. If every acquisition fails, the update is skipped and `update_id` is None."""

    attempts: list[Acquisition]
    update_id: str | None
    report: DataFrame


def run_month(
    lake: Lake,
    downloads: DataFrame,
    run_date: date,
    reprocess_range: MonthRange | None = None,
    min_bytes: int = MIN_BYTES,
) -> MonthlyRun:
    """Land the due months (or `reprocess_range`), update all layers, and append the run report.

    A failed acquisition keeps any files it landed and is retried. The report is always written,
    since it matters most after a failure; an update error propagates once it has been written.
    """
    attempts = []

    def try_acquire() -> bool:
        try:
            attempts.append(
                acquire(lake, downloads, run_date, reprocess_range, min_bytes)
            )
        except Exception:
            logger.exception("acquisition broke off")
            return False
        return not attempts[-1].failed

    try:
        acquired = any(try_acquire() for _ in range(1 + ACQUISITION_RETRIES))
        update_id = run_update(lake) if acquired else None
    finally:
        report = write_report(
            ReportSources.of(lake), lake.run_reports_path, run_date=run_date
        )
    return MonthlyRun(attempts, update_id, report)


def table_row_counts(lake: Lake) -> DataFrame:
    """Return the row count of each data table in the lake, or 0 if it was never written."""
    table_names = ["acquisition_events", "bronze", "silver_clean", "silver_rejected"]
    tables = lake.tables()
    empty_df = lake.spark.range(0)
    row_count = count("*").alias("row_count")
    table_counts = [
        tables.get(name, empty_df).agg(lit(name).alias("table_name"), row_count)
        for name in [*table_names, *lake.gold.catalog().names]
    ]
    return reduce(DataFrame.union, table_counts)
