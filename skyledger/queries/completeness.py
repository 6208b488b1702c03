"""Checks for misplaced or incomplete deliveries that row-level validation does not catch."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import completeness, file_audit
from skyledger.queries.common import LOAD_MONTH, read_bronze, count_sql, percent_sql
from skyledger.schemas import FILING
from skyledger.sources.landing import month_file_parts
from skyledger.sources.tables import read_table

_PATHS = """
SELECT DISTINCT path, path[6:9] || '-' || path[17:18] AS month_key, path[20:-20] AS prefix,
  regexp_full_match(path, 'year=[0-9]{4}/month=(0[1-9]|1[0-2])/[^/]+')
    AND ends_with(path, 'flights_' || path[6:9] || '_' || path[17:18] || '.csv') AS in_place
FROM landing_files
"""


def _read_landing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files").select("path").distinct()


def landing_path_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load month of each landed path and flag misplaced files."""
    return file_audit.classify_paths(_read_landing_paths(spark, data_dir))


LANDING_PATH_AUDIT_SQL = f"""
SELECT path,
  nullif(regexp_extract(path, 'year=([0-9]{{4}})', 1), '') || '-'
    || nullif(regexp_extract(path, 'month=([0-9]{{2}})', 1), '') AS load_month,
  if(in_place, 'in_place', if(load_month IS NULL, 'stray_dropped', 'stray_loaded')) AS placement
FROM ({_PATHS})
"""


def missing_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feeds missing from a landed month that were present in the previous one."""
    return completeness.find_missing_feeds(
        _read_landing_paths(spark, data_dir).withColumns(month_file_parts())
    )


MISSING_FEEDS_SQL = f"""
WITH deliveries AS (
  SELECT DISTINCT month_key, regexp_replace(prefix, '_$', '') AS feed,
    dense_rank() OVER (ORDER BY month_key) AS nth
  FROM ({_PATHS}) WHERE in_place
)
SELECT later.month_key, earlier.feed, earlier.month_key AS last_delivered
FROM deliveries earlier
JOIN (SELECT DISTINCT month_key, nth FROM deliveries) later ON later.nth = earlier.nth + 1
WHERE NOT EXISTS (FROM deliveries d WHERE d.nth = later.nth AND d.feed = earlier.feed)
"""


def bronze_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day coverage of each loaded file to detect truncated files."""
    return completeness.day_coverage(read_bronze(spark, data_dir))


BRONZE_DAY_COVERAGE_SQL = f"""
SELECT load_month, ingested_at, source_file, count(*) AS row_count,
  count(DISTINCT own_day)::INT AS days_covered, (month_length - days_covered)::INT AS days_missing,
  max(own_day)::INT AS last_day, ifnull(max(own_day), 0) < month_length AS ends_early
FROM (
  SELECT *, {LOAD_MONTH} AS load_month, day(last_day((load_month || '-01')::DATE)) AS month_length,
    if(strftime(flightdate, '%Y-%m') = load_month, day(flightdate), NULL) AS own_day
  FROM flights_raw)
GROUP BY load_month, ingested_at, source_file, month_length
"""


def bronze_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null rates per column and load month to detect columns no longer populated."""
    return completeness.null_profile(read_bronze(spark, data_dir))


_NULL_COUNTS = " UNION ALL ".join(f"""
    SELECT {LOAD_MONTH} AS load_month, '{name}' AS column_name, count(*) AS total_rows,
      {count_sql(f"{name} IS NULL")} AS null_rows
    FROM flights_raw GROUP BY ALL
    """ for name in FILING.names)

BRONZE_NULL_PROFILE_SQL = f"""
SELECT *, round(null_pct - trailing_pct, 2) AS rise_pp, if(rise_pp > 5, 'WARN', 'INFO') AS severity
FROM (
  SELECT *, {percent_sql("null_rows", "total_rows")} AS null_pct,
    {percent_sql("sum(null_rows) OVER history", "sum(total_rows) OVER history")} AS trailing_pct
  FROM ({_NULL_COUNTS})
  WINDOW history AS (
    PARTITION BY column_name ORDER BY load_month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING))
"""
