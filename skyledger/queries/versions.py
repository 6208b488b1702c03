"""Queries for reloaded months, duplicate flights and late-arriving filings."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import coverage, versions
from skyledger.plans.maintenance import drop_superseded_versions
from skyledger.queries.common import (
    FILING_COLUMNS,
    HAS_KEY,
    KEY_COLUMNS,
    LOAD_MONTH,
    OPERATED,
    read_bronze,
    read_clean,
    count_sql,
    create_empty_lake,
    percent_sql,
)
from skyledger.queries.silver import SILVER_CLEAN_SQL, SILVER_SCORED_SQL
from skyledger.sources.tables import read_table_stream

_LATEST_FLAGGED_SQL = f"""
SELECT *, ingested_at = max(ingested_at) OVER (PARTITION BY ingest_year, ingest_month) AS kept
FROM ({SILVER_SCORED_SQL})
"""

LATEST_CLEAN_SQL = (
    f"SELECT * FROM ({_LATEST_FLAGGED_SQL}) WHERE kept AND rejection_reason IS NULL"
)


def bronze_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loads of each month to identify months with multiple versions in bronze."""
    return versions.list_versions(read_bronze(spark, data_dir))


BRONZE_BATCHES_SQL = """
SELECT ingest_year, ingest_month, ingested_at, count(*) AS row_count,
  count(DISTINCT source_file) AS files, (row_number() OVER loads)::INT AS version,
  ingested_at = max(ingested_at) OVER (PARTITION BY ingest_year, ingest_month) AS is_latest,
  count(*) - lag(count(*)) OVER loads AS row_change
FROM flights_raw GROUP BY ingest_year, ingest_month, ingested_at
WINDOW loads AS (PARTITION BY ingest_year, ingest_month ORDER BY ingested_at)
"""


def bronze_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loads of each file to preview what dropping superseded versions would delete."""
    return versions.file_versions(read_bronze(spark, data_dir))


BRONZE_FILE_VERSIONS_SQL = f"""
WITH loads AS (
  SELECT {LOAD_MONTH} AS load_month, source_file, ingested_at, count(*) AS row_count
  FROM flights_raw GROUP BY ALL
)
SELECT loads.*,
  CASE WHEN bool_or(later.source_file = loads.source_file) THEN 'replaced'
       WHEN count(later.source_file) > 0 THEN 'left_behind' ELSE 'current' END AS state
FROM loads LEFT JOIN loads later
  ON later.load_month = loads.load_month AND later.ingested_at > loads.ingested_at
GROUP BY ALL
"""


def bronze_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows from the latest version of each month."""
    return versions.latest_version(read_bronze(spark, data_dir))


BRONZE_LATEST_VERSION_SQL = (
    f"SELECT * EXCLUDE (rejection_reason, kept) FROM ({_LATEST_FLAGGED_SQL}) WHERE kept"
)


def reland_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each reloaded version of a month against the previous version."""
    return versions.version_changes(read_bronze(spark, data_dir))


RELAND_DIFF_SQL = f"""
WITH filings AS MATERIALIZED (
  SELECT {LOAD_MONTH} AS load_month, ingested_at, {FILING_COLUMNS},
    dense_rank() OVER (PARTITION BY ingest_year, ingest_month ORDER BY ingested_at) AS nth
  FROM flights_raw
),
loads AS (SELECT DISTINCT load_month, nth, ingested_at FROM filings),
now AS (SELECT load_month, nth, {FILING_COLUMNS} FROM filings),
prev AS (SELECT load_month, nth + 1 AS nth, {FILING_COLUMNS} FROM filings),
keys_now AS (SELECT load_month, nth, {KEY_COLUMNS} FROM now WHERE {HAS_KEY}),
keys_prev AS (SELECT load_month, nth, {KEY_COLUMNS} FROM prev WHERE {HAS_KEY}),
one_sided AS ((FROM now EXCEPT FROM prev) UNION (FROM prev EXCEPT FROM now)),
findings AS (
  SELECT load_month, nth, 'unchanged' AS kind FROM (FROM now INTERSECT ALL FROM prev)
  UNION ALL SELECT load_month, nth, 'added' FROM (FROM now EXCEPT ALL FROM prev)
  UNION ALL SELECT load_month, nth, 'removed' FROM (FROM prev EXCEPT ALL FROM now)
  UNION ALL SELECT load_month, nth, 'new' FROM (FROM keys_now EXCEPT FROM keys_prev)
  UNION ALL SELECT load_month, nth, 'gone' FROM (FROM keys_prev EXCEPT FROM keys_now)
  UNION ALL SELECT load_month, nth, 'changed' FROM (
    FROM keys_now INTERSECT FROM keys_prev
    INTERSECT SELECT load_month, nth, {KEY_COLUMNS} FROM one_sided)
)
SELECT load_month, loads.ingested_at, earlier.ingested_at AS previous_ingested_at,
  count(*) FILTER (kind = 'unchanged') AS unchanged_rows,
  count(*) FILTER (kind = 'added') AS added_rows,
  count(*) FILTER (kind = 'removed') AS removed_rows,
  count(*) FILTER (kind = 'new') AS new_flights,
  count(*) FILTER (kind = 'gone') AS gone_flights,
  count(*) FILTER (kind = 'changed') AS changed_flights
FROM loads JOIN (SELECT * REPLACE (nth + 1 AS nth) FROM loads) earlier USING (load_month, nth)
LEFT JOIN findings USING (load_month, nth) GROUP BY ALL
"""


def duplicate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights duplicated within a load, which pass validation but inflate gold metrics."""
    return versions.duplicate_flights(read_bronze(spark, data_dir))


DUPLICATE_FLIGHTS_SQL = f"""
SELECT {LOAD_MONTH} AS load_month, ingested_at, {KEY_COLUMNS}, count(*) AS copies,
  count(DISTINCT row({FILING_COLUMNS})) AS variants, if(variants = 1, 'repeat', 'conflict') AS kind
FROM flights_raw WHERE {HAS_KEY} GROUP BY load_month, ingested_at, {KEY_COLUMNS} HAVING copies > 1
"""


def late_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the flight months in each monthly load and how late they were filed."""
    return versions.late_filings(read_clean(spark, data_dir))


LATE_FILINGS_SQL = f"""
SELECT *, {percent_sql("flights", "sum(flights) OVER (PARTITION BY year, month)")} AS share_pct
FROM (
  SELECT {LOAD_MONTH} AS load_month, year, month,
    (ingest_year::INT - year) * 12 + ingest_month::INT - month AS months_late,
    count(*) AS flights, count(DISTINCT reporting_airline) AS airlines
  FROM ({SILVER_CLEAN_SQL}) WHERE year IS NOT NULL GROUP BY ALL)
"""


def kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published airline KPIs before and after dropping superseded month versions."""
    return versions.kpi_restatement(read_bronze(spark, data_dir))


def _on_time_pct_sql(predicate: str) -> str:
    is_operated = f"{predicate} AND {OPERATED}"
    return percent_sql(
        count_sql(f"{is_operated} AND arrdelay <= 15"), count_sql(is_operated)
    )


KPI_RESTATEMENT_SQL = f"""
SELECT year, month, reporting_airline, count(*) AS flights_before,
  {count_sql("kept")} AS flights_after, {_on_time_pct_sql("true")} AS on_time_pct_before,
  {_on_time_pct_sql("kept")} AS on_time_pct_after,
  round(on_time_pct_after - on_time_pct_before, 2) AS on_time_change
FROM ({_LATEST_FLAGGED_SQL}) WHERE rejection_reason IS NULL
GROUP BY year, month, reporting_airline HAVING flights_after < flights_before
"""


def reprocess_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import bronze into a new lake, drop superseded month versions and rebuild silver.

    Returns the deleted row count and the remaining bronze, clean and rejected row counts for each
    load month.
    """
    lake = create_empty_lake(spark)
    lake.bronze.import_rows(read_table_stream(spark, data_dir, "flights_raw"))
    lake.silver.catch_up(lake.bronze.stream())
    deleted_counts_df = drop_superseded_versions(lake).withColumnRenamed(
        "superseded_rows", "deleted_rows"
    )
    layer_counts_df = coverage.count_layers(
        lake.bronze.read(), lake.silver.clean(), lake.silver.rejected()
    )
    return deleted_counts_df.join(layer_counts_df, "load_month")


REPROCESS_MONTH_SQL = f"""
SELECT {LOAD_MONTH} AS load_month, count(DISTINCT ingested_at) AS versions,
  max(ingested_at) AS kept_ingested_at, {count_sql("NOT kept")} AS deleted_rows,
  {count_sql("kept")} AS bronze_rows,
  {count_sql("kept AND rejection_reason IS NULL")} AS clean_rows,
  {count_sql("kept AND rejection_reason IS NOT NULL")} AS rejected_rows
FROM ({_LATEST_FLAGGED_SQL}) GROUP BY ALL
"""
