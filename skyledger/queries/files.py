"""Queries over landed CSV files: bronze ingestion, file audits, and end-to-end updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from skyledger.operators import file_audit, flow_log
from skyledger.plans.maintenance import quarantine_malformed_records
from skyledger.plans.update import BRONZE_FLOW, run_update, update_bronze
from skyledger.queries.common import (
    LOAD_MONTH,
    file_lines_sql,
    create_lake_with_landing,
    read_landed_chunks,
    try_cast_sql,
)
from skyledger.queries.gold import GOLD_TABLE_SQL, MONTHLY_TREND_SQL
from skyledger.queries.silver import SILVER_CLEAN_SQL, SILVER_REJECTED_SQL
from skyledger.schemas import FILING
from skyledger.sources.scratch import new_workspace

_TYPES = {field.name: field.dataType.simpleString() for field in FILING}

FILE_LINES_SQL = file_lines_sql("landing_files")

_LINES = f"""
lines AS MATERIALIZED (SELECT * FROM ({FILE_LINES_SQL}) WHERE is_newest),
data_lines AS (SELECT * FROM lines WHERE line_no > 1),
cells AS (
  SELECT path, line_no, unnest(fields) AS text, generate_subscripts(fields, 1)::INT AS position
  FROM lines
),
headings AS (
  SELECT path, position, lower(text) AS column_name FROM cells WHERE line_no = 1 AND text <> ''
),
filled AS (SELECT * FROM cells WHERE line_no > 1 AND text <> '')
"""


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed CSV files into bronze and return the bronze table."""
    lake = create_lake_with_landing(spark, data_dir)
    lake.bronze.load(lake.landing)
    return lake.bronze.read()


# Expected output of `bronze_ingest`, excluding the ingestion timestamp.
LOADED_FILINGS_SQL = f"""
WITH {_LINES}
SELECT {", ".join(_TYPES)}, source_file, ingest_year, ingest_month
FROM data_lines WHERE {LOAD_MONTH} IS NOT NULL
"""


def bronze_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze and return passed and failed record counts per file and expectation."""
    lake = create_lake_with_landing(spark, data_dir)
    run_update(lake, [update_bronze])
    return lake.bronze.expectation_results()


BRONZE_EXPECTATIONS_SQL = f"""
WITH {_LINES},
files AS (
  SELECT path, count(*) AS total, count({LOAD_MONTH}) AS placed, count(flightdate) AS dated
  FROM data_lines GROUP BY path
)
SELECT path, 'valid_partition' AS expectation, 'drop' AS action, placed AS passed_records,
  total - placed AS failed_records, placed AS kept_records
FROM files
UNION ALL SELECT path, 'has_flight_date', 'warn', dated, total - dated, placed FROM files
"""


def bronze_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from each month's files for comparison with the declared schema."""
    return file_audit.infer_schema(read_landed_chunks(spark, data_dir))


BRONZE_SCHEMA_INFERENCE_SQL = f"""
WITH {_LINES}
SELECT load_month, column_name,
  CASE count(text)
    WHEN 0 THEN 'string'
    WHEN count({try_cast_sql("text", "int")}) FILTER (text NOT LIKE '+%') THEN 'int'
    WHEN count({try_cast_sql("text", "bigint")}) FILTER (text NOT LIKE '+%') THEN 'bigint'
    WHEN count(*) FILTER (regexp_full_match(text, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
    WHEN count({try_cast_sql("text", "date")}) THEN 'date'
    ELSE 'string'
  END AS inferred_type,
  count(text) AS filled_values
FROM (SELECT DISTINCT path, {LOAD_MONTH} AS load_month FROM lines)
JOIN headings USING (path) LEFT JOIN filled USING (path, position)
WHERE load_month IS NOT NULL GROUP BY load_month, column_name
"""


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added and missing columns per file, and count non-empty values in the added ones."""
    return file_audit.detect_schema_drift(read_landed_chunks(spark, data_dir))


BRONZE_SCHEMA_DRIFT_SQL = f"""
WITH {_LINES},
added AS (
  SELECT path, column_name, min(position) AS position FROM headings
  WHERE column_name NOT IN {FILING.names} GROUP BY ALL
)
SELECT path, column_name, 'added' AS change, position, count(text) AS filled_values
FROM added LEFT JOIN filled USING (path, position) GROUP BY ALL
UNION ALL SELECT *, 'missing', NULL, 0 FROM (
  SELECT path, unnest({FILING.names}) FROM lines WHERE line_no = 1
  EXCEPT SELECT path, column_name FROM headings)
"""


def bronze_rescued_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine data a typed load would lose: failed casts and lines with a wrong field count."""
    return quarantine_malformed_records(
        read_landed_chunks(spark, data_dir), new_workspace(spark, "quarantine")
    )


_BAD_VALUES_SQL = " UNION ALL ".join(f"""
    SELECT path, line_no, 'bad_value' AS problem, '{name}' AS column_name,
      fields[{position}] AS raw_value
    FROM data_lines WHERE fields[{position}] <> '' AND {name} IS NULL
    """ for position, name in enumerate(_TYPES, start=1))

BRONZE_RESCUED_VALUES_SQL = f"""
WITH {_LINES}
{_BAD_VALUES_SQL}
UNION ALL
SELECT path, line_no, if(len(fields) < width, 'too_few_fields', 'too_many_fields'), NULL, line
FROM data_lines JOIN (SELECT path, len(fields) AS width FROM lines WHERE line_no = 1) USING (path)
WHERE len(fields) <> width
"""

_TREND_COLUMNS = [
    "year",
    "month",
    "reporting_airline",
    "total_flights",
    "operated_flights",
    "cancelled_flights",
    "on_time_pct",
    "cancellation_rate",
    "avg_arr_delay_min",
    "mom_otp_change",
    "yoy_otp_change",
    "otp_rank",
    "volume_rank",
    "otp_trend_direction",
]


def files_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end update from the landed files and return the main monthly trend columns."""
    lake = create_lake_with_landing(spark, data_dir)
    run_update(lake)
    return lake.gold.read("monthly_trend").select(*_TREND_COLUMNS)


FILES_TO_GOLD_SQL = f"""
WITH flights_raw AS MATERIALIZED ({LOADED_FILINGS_SQL})
SELECT {", ".join(_TREND_COLUMNS)} FROM ({MONTHLY_TREND_SQL})
"""


def update_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end update and return per-flow metrics from its event log."""
    lake = create_lake_with_landing(spark, data_dir)
    run_update(lake)
    events_df = lake.flow_events()
    failures_df = (
        flow_log.expectation_totals(events_df)
        .groupBy(lit(BRONZE_FLOW).alias("flow_name"))
        .pivot("expectation", ["valid_partition", "has_flight_date"])
        .sum("failed")
        .toDF("flow_name", "dropped_rows", "undated_rows")
    )
    flows_df = flow_log.flow_metrics(events_df).select(
        "flow_name", "rows_out", "seconds"
    )
    metrics_df = flows_df.unionByName(failures_df, allowMissingColumns=True)
    return metrics_df.groupBy("flow_name").agg(
        *(F.max(c).alias(c) for c in metrics_df.columns[1:])
    )


_FLOW_SQL = {
    "lake.silver.flights_clean": SILVER_CLEAN_SQL,
    "lake.silver.flights_rejected": SILVER_REJECTED_SQL,
    **{f"lake.gold.{name}": sql for name, sql in GOLD_TABLE_SQL.items()},
}

# Expected output of `update_event_log`, excluding the durations.
FLOW_ROW_COUNTS_SQL = f"""
WITH {_LINES}, flights_raw AS MATERIALIZED ({LOADED_FILINGS_SQL})
SELECT '{BRONZE_FLOW}' AS flow_name, count({LOAD_MONTH}) AS rows_out,
  count(*) - rows_out AS dropped_rows, count(*) - count(flightdate) AS undated_rows
FROM data_lines
{"".join(f" UNION ALL SELECT '{f}', count(*), NULL, NULL FROM ({q})" for f, q in _FLOW_SQL.items())}
"""
