"""Streaming queries over a data directory. Each processes available data and returns its table."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries.common import (
    FILING_COLUMNS,
    HAS_KEY,
    KEY_COLUMNS,
    count_sql,
    percent_sql,
)
from skyledger.queries.gold import AIRLINE_MONTHLY_KPI_SQL
from skyledger.queries.operations import EVENTS_SQL
from skyledger.queries.silver import SILVER_CLEAN_SQL, SILVER_SCORED_SQL
from skyledger.schemas import BRONZE
from skyledger.sources.scratch import new_workspace
from skyledger.sources.tables import read_table_stream
from skyledger.streaming import monitors
from skyledger.streaming.flights import (
    AirportDepartures,
    CurrentFlights,
    DistinctFilings,
)


def flights_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load by flight key and return the latest record for each flight."""
    job = CurrentFlights(spark, new_workspace(spark, "current_flights"))
    job.catch_up(read_table_stream(spark, data_dir, "flights_raw"))
    return job.read()


FLIGHTS_UPSERT_SQL = f"""
SELECT * EXCLUDE (rejection_reason) FROM ({SILVER_CLEAN_SQL}) WHERE {HAS_KEY}
QUALIFY 1 = row_number() OVER (
  PARTITION BY {KEY_COLUMNS}
  ORDER BY ingested_at DESC, {", ".join(f"{name} DESC NULLS LAST" for name in BRONZE.names)})
"""


def stream_airport_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily departure metrics per airport, using the latest filing of each flight."""
    job = AirportDepartures(spark, new_workspace(spark, "airport_departures"))
    job.catch_up(read_table_stream(spark, data_dir, "flights_raw"))
    return job.read()


STREAM_AIRPORT_DEPARTURES_SQL = f"""
SELECT origin, flightdate, count(*) AS flights, {count_sql("cancelled = 1")} AS cancelled_flights,
  {count_sql("cancelled = 0 AND depdelay > 15")} AS delayed_flights,
  sum(if(cancelled = 0 AND depdelay > 15, depdelay, 0)) AS delay_minutes
FROM ({FLIGHTS_UPSERT_SQL}) GROUP BY ALL
"""


def stream_distinct_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate filings within and across loads."""
    job = DistinctFilings(spark, new_workspace(spark, "distinct_filings"))
    job.catch_up(read_table_stream(spark, data_dir, "flights_raw"))
    return job.read()


STREAM_DISTINCT_FILINGS_SQL = f"SELECT DISTINCT {FILING_COLUMNS} FROM flights_raw"


def stream_airline_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly airline KPIs incrementally, without recomputing history."""
    bronze_df = read_table_stream(spark, data_dir, "flights_raw")
    return monitors.track_airline_headlines(
        bronze_df, new_workspace(spark, "airline_headlines")
    )


STREAM_AIRLINE_KPI_SQL = f"""
SELECT year, month, reporting_airline, total_flights, operated_flights, cancelled_flights,
  on_time_pct, avg_arr_delay_min
FROM ({AIRLINE_MONTHLY_KPI_SQL})
"""


def stream_rejection_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejection rate of every loaded file, flagged where it is above the ceiling."""
    bronze_df = read_table_stream(spark, data_dir, "flights_raw")
    return monitors.track_file_rejections(
        bronze_df, new_workspace(spark, "file_rejections")
    )


STREAM_REJECTION_MONITOR_SQL = f"""
SELECT source_file, ingested_at, count(*) AS total_rows, count(rejection_reason) AS rejected_rows,
  {count_sql("regexp_matches(rejection_reason, 'DQ0[1-4]')")} AS critical_rows,
  {percent_sql("rejected_rows", "total_rows")} AS rejection_pct, rejection_pct > 5 AS breached
FROM ({SILVER_SCORED_SQL}) GROUP BY source_file, ingested_at
"""


def stream_flow_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log into daily counts of events, errors, warnings and output rows per flow."""
    events_df = read_table_stream(spark, data_dir, "flow_events")
    return monitors.track_flow_health(events_df, new_workspace(spark, "flow_health"))


STREAM_FLOW_HEALTH_SQL = f"""
SELECT timezone('UTC', event_time)::DATE AS event_date, flow_name, count(*) AS events,
  {count_sql("level = 'ERROR'")} AS errors, {count_sql("level = 'WARN'")} AS warnings,
  sum(written)::BIGINT AS rows_out, max(event_time) AS last_event_time
FROM ({EVENTS_SQL}) GROUP BY ALL
"""


def stream_report_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per report with a warning or error, so none is missed between checks."""
    reports_df = read_table_stream(spark, data_dir, "run_reports")
    return monitors.track_report_alerts(
        reports_df, new_workspace(spark, "report_alerts")
    )


STREAM_REPORT_ALERTS_SQL = f"""
SELECT generated_at, any_value(run_id) AS run_id, max(severity_rank) AS max_severity_rank,
  {count_sql("severity_rank >= 2")} AS flagged_lines
FROM run_reports GROUP BY generated_at HAVING flagged_lines > 0
"""
