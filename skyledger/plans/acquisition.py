"""Acquisition: extract the months that are due from staged archives into the landing folder.

No cursor is stored. Every run determines its progress by listing the landing folder, and the
event log is informational only.
"""

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    current_timestamp,
    format_number,
    lit,
    substring,
    when,
)

from skyledger.functions import months
from skyledger.operators.ordering import keep_latest_records
from skyledger.plans.lake import Lake
from skyledger.schemas import ACQUISITION_EVENTS
from skyledger.sources import landing, sinks
from skyledger.sources.downloads import (
    FAILED,
    MIN_BYTES,
    NOT_PUBLISHED,
    validate_downloads,
)
from skyledger.sources.scratch import materialize

# The first month to acquire when the landing folder is empty.
FIRST_MONTH = "2025-01"


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of month indexes, from `start` to `end`."""

    start: int
    end: int

    @classmethod
    def due(cls, latest_landed: str | None, run_date: date) -> "MonthRange":
        """Return the months after `latest_landed`, up to the latest expected to be published.

        The range always includes at least one month. Earlier gaps are not backfilled.
        """
        if latest_landed is None:
            start = months.parse_month(FIRST_MONTH)
        else:
            start = months.parse_month(latest_landed) + 1
        return cls(start, max(start, months.latest_published_month(run_date)))

    @classmethod
    def requested(
        cls, start: str | None, end: str | None, run_date: date
    ) -> "MonthRange":
        """Parse a YYYY-MM range to reprocess. `end` defaults to the month of `run_date`."""
        if not start:
            raise ValueError("landing months again needs a start month")
        start_index = months.parse_month(start)
        end_index = (
            months.parse_month(end) if end else months.date_to_month_index(run_date)
        )
        if start_index > end_index:
            raise ValueError(
                f"start {start} is after end {months.format_month(end_index)}"
            )
        return cls(start_index, end_index)

    def contains(self, month_key: Column) -> Column:
        """Return a predicate that checks whether a YYYY-MM column is within the range."""
        return month_key.between(
            months.format_month(self.start), months.format_month(self.end)
        )

    def spine(self, spark: SparkSession) -> DataFrame:
        """Return a date spine with one `month_key` row per month in the range."""
        indexes = spark.range(self.start, self.end + 1, numPartitions=1)
        return indexes.select(months.month_label(col("id")).alias("month_key"))


@dataclass(frozen=True)
class Acquisition:
    """The result of an acquisition run: one outcome per month and feed, and whether any failed."""

    run_id: str
    outcomes: DataFrame
    failed: bool


def _snapshot_landed_files(
    spark: SparkSession, landing_dir: str
) -> tuple[DataFrame, str | None, str | None]:
    """Return a materialized listing of the landed files, plus their earliest and latest month."""
    observation = Observation()
    files = landing.list_month_files(spark, landing_dir).observe(
        observation,
        F.min("month_key").alias("earliest"),
        F.max("month_key").alias("latest"),
    )
    return materialize(files), observation.get["earliest"], observation.get["latest"]


def plan_acquisition(lake: Lake, run_date: date) -> DataFrame:
    """Classify each month up to the end of the next run's range as landed, gap or pending."""
    files, earliest, latest = _snapshot_landed_files(lake.spark, lake.landing)
    due_range = MonthRange.due(latest, run_date)
    plan_range = MonthRange(
        months.parse_month(earliest) if earliest else due_range.start, due_range.end
    )
    state = (
        when(due_range.contains(col("month_key")), "pending")
        .when(col("files").isNotNull(), "landed")
        .otherwise("gap")
    )
    calendar = plan_range.spine(lake.spark).join(
        landing.landed_months(files), "month_key", "left"
    )
    return calendar.select(
        "month_key",
        state.alias("state"),
        lit(months.format_month(due_range.start)).alias("window_start"),
        lit(months.format_month(due_range.end)).alias("window_end"),
    )


def acquire(
    lake: Lake,
    downloads: DataFrame,
    run_date: date,
    reprocess_range: MonthRange | None = None,
    min_bytes: int = MIN_BYTES,
) -> Acquisition:
    """Land the due months, or all of `reprocess_range` even if already landed, and log outcomes.

    Only the latest download per month and feed is used. Executors extract valid downloads into
    the landing folder; any other outcome leaves the folder unchanged.
    """
    files, _, latest_landed = _snapshot_landed_files(lake.spark, lake.landing)
    month_range = reprocess_range or MonthRange.due(latest_landed, run_date)
    latest_downloads = keep_latest_records(
        downloads.filter(month_range.contains(months.month_key())),
        keys=["year", "month", "feed"],
        order_by=["fetched_at", "download_id"],
    )
    # Evaluation writes the files as a side effect, so it must run exactly once and in full.
    validated = materialize(
        validate_downloads(latest_downloads, lake.lander(), min_bytes)
    )
    outcomes = (
        month_range.spine(lake.spark)
        .join(validated.select("month_key").distinct(), "month_key", "left_anti")
        .withColumns({"status": lit(NOT_PUBLISHED), "reason": lit("no_download")})
        .unionByName(validated, allowMissingColumns=True)
        .select("month_key", "feed", "status", "reason", "csv_bytes", "path")
    )
    run_id = str(uuid.uuid4())
    failure_count = _log_outcomes(lake, run_id, outcomes)
    existing = files.select("path", lit(True).alias("replaced"))
    with_replaced = outcomes.join(existing, "path", "left").fillna({"replaced": False})
    return Acquisition(
        run_id, with_replaced.select(*outcomes.columns, "replaced"), failure_count > 0
    )


def _log_outcomes(lake: Lake, run_id: str, outcomes: DataFrame) -> int:
    """Append one event per outcome, and return the number of failures."""
    size_text = concat(format_number("csv_bytes", 0), lit(" bytes"))
    observation = Observation()
    events = (
        outcomes.select(
            lit(run_id).alias("run_id"),
            substring("month_key", 1, 4).alias("year"),
            substring("month_key", 6, 2).alias("month"),
            "status",
            concat_ws(", ", "feed", "reason", size_text).alias("detail"),
            current_timestamp().alias("event_time"),
        )
        .hint("rebalance")
        .observe(observation, count_if(col("status") == FAILED).alias("failures"))
    )
    sinks.append(events, lake.acquisition_events_path, ACQUISITION_EVENTS)
    return observation.get["failures"]
