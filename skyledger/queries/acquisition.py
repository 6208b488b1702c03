"""Queries for monthly source acquisition, the acquisition log, and the end-to-end monthly run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from skyledger.operators import acquisition_log
from skyledger.plans.acquisition import MonthRange, acquire, plan_acquisition
from skyledger.plans.maintenance import reprocess_months
from skyledger.plans.monthly_run import run_month, table_row_counts
from skyledger.plans.update import run_update
from skyledger.queries.common import RUN_DATE, count_sql, create_lake_with_landing
from skyledger.sources import downloads, landing
from skyledger.sources.tables import read_table


def landed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed months, based on a listing of the landing directory."""
    lake = create_lake_with_landing(spark, data_dir)
    return landing.landed_months(landing.list_month_files(spark, lake.landing))


LANDED_MONTHS_SQL = """
SELECT path[6:9] || '-' || path[17:18] AS month_key, count(*) AS files,
  sum(size)::BIGINT AS total_bytes
FROM (SELECT path, arg_max(strlen(content), modified_at) AS size FROM landing_files GROUP BY path)
WHERE regexp_full_match(path, 'year=[0-9]{4}/month=(0[1-9]|1[0-2])/[^/]+')
  AND ends_with(path, 'flights_' || path[6:9] || '_' || path[17:18] || '.csv')
GROUP BY month_key
"""


def acquisition_plan(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the months the next run will fetch and the gaps that require a backfill."""
    return plan_acquisition(create_lake_with_landing(spark, data_dir), run_date)


ACQUISITION_PLAN_SQL = f"""
WITH landed AS (SELECT (month_key || '-01')::DATE AS first_day FROM ({LANDED_MONTHS_SQL})),
calendar AS (
  SELECT ifnull(max(first_day) + INTERVAL 1 MONTH, DATE '2025-01-01') AS opens,
    greatest(opens, DATE '{RUN_DATE}' - INTERVAL 2 MONTH) AS closes,
    unnest(generate_series(ifnull(min(first_day), opens), closes, INTERVAL 1 MONTH)) AS day
  FROM landed
)
SELECT strftime(day, '%Y-%m') AS month_key,
  CASE WHEN day >= opens THEN 'pending' WHEN day IN (FROM landed) THEN 'landed' ELSE 'gap' END
    AS state,
  strftime(opens, '%Y-%m') AS window_start, strftime(closes, '%Y-%m') AS window_end
FROM calendar
"""


def download_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged download and classify it as landed, not yet published, or failed."""
    return downloads.validate_downloads(
        read_table(spark, data_dir, "source_downloads")
    ).drop("path")


def acquire_incremental(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Land the months that are due, and return the outcome per month and feed."""
    staged_df = read_table(spark, data_dir, "source_downloads")
    return acquire(
        create_lake_with_landing(spark, data_dir), staged_df, run_date
    ).outcomes.drop("replaced")


def acquire_reprocess(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-02",
    end: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Reacquire a range of months and return the outcomes, including the replaced files."""
    month_range = MonthRange.requested(start, end, run_date)
    staged_df = read_table(spark, data_dir, "source_downloads")
    return acquire(
        create_lake_with_landing(spark, data_dir), staged_df, run_date, month_range
    ).outcomes


def monthly_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the monthly job (acquire, update, report) and return each data table's row count."""
    lake = create_lake_with_landing(spark, data_dir)
    run_month(lake, read_table(spark, data_dir, "source_downloads"), run_date)
    return table_row_counts(lake)


def reprocess_run(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-02",
    end: str | None = "2025-04",
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build the lake, reprocess a range of months, and return the trend before and after."""
    lake = create_lake_with_landing(spark, data_dir)
    staged_df = read_table(spark, data_dir, "source_downloads")
    metrics = ["total_flights", "on_time_pct", "mom_otp_change", "otp_rank"]

    def read_trend(label: str) -> DataFrame:
        # A struct join key is null-safe, so rows with a null year still match.
        key = struct("year", "month", "reporting_airline").alias("key")
        return lake.gold.read("monthly_trend").select(
            key, struct(*metrics).alias(label)
        )

    run_update(lake)
    before_df = read_trend("before")
    reprocess_months(
        lake, staged_df, MonthRange.requested(start, end, run_date), run_date
    )
    columns = [
        f"{label}.{name} AS {name}_{label}"
        for name in metrics
        for label in ("before", "after")
    ]
    return before_df.join(read_trend("after"), "key", "full").selectExpr(
        "key.*", *columns
    )


def acquisition_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes by status for each acquisition run and flag failed runs."""
    return acquisition_log.run_outcomes(read_table(spark, data_dir, "ingestion_events"))


ACQUISITION_STATUS_COUNTS_SQL = f"""
SELECT run_id, count(*) AS attempted, {count_sql("status = 'landed'")} AS landed,
  {count_sql("status = 'not_published'")} AS not_published,
  {count_sql("status = 'failed'")} AS failed,
  min(year || '-' || month) AS first_month, max(year || '-' || month) AS last_month,
  max(event_time) AS finished_at, bool_or(status = 'failed') AS run_failed
FROM ingestion_events GROUP BY run_id
"""


def acquisition_month_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempt counts, first landing time and latest status per source month."""
    return acquisition_log.month_health(read_table(spark, data_dir, "ingestion_events"))


ACQUISITION_MONTH_HEALTH_SQL = f"""
SELECT month_key, count(*) AS runs, {count_sql("status = 'landed'")} AS landings,
  {count_sql("status = 'failed'")} AS failures,
  min(event_time) FILTER (status = 'landed') AS first_landed_at,
  (timezone('UTC', first_landed_at)::DATE - last_day((month_key || '-01')::DATE))::INT
    AS days_to_land,
  last(status ORDER BY event_time, run_id) AS last_status
FROM (SELECT DISTINCT *, year || '-' || month AS month_key FROM ingestion_events)
GROUP BY month_key
"""
