"""Queries that compute each of the eight gold tables and refresh the gold layer."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.gold import audit
from skyledger.gold.catalog import Catalog
from skyledger.gold.store import Gold
from skyledger.operators import volume
from skyledger.queries.common import (
    OPERATED,
    read_clean,
    count_sql,
    create_empty_lake,
    percent_sql,
    ratio_sql,
)
from skyledger.queries.silver import SILVER_CLEAN_SQL


def _compute_gold_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Catalog.standard().compute(name, read_clean(spark, data_dir))


def _count_operated_sql(condition: str = "true") -> str:
    return count_sql(f"{OPERATED} AND {condition}")


def _on_time_pct_sql(condition: str = "true") -> str:
    return percent_sql(
        _count_operated_sql(f"arrdelay <= 15 AND {condition}"),
        _count_operated_sql(condition),
    )


def _mean_sql(column: str, condition: str = "cancelled = 0") -> str:
    return ratio_sql(
        f"sum({column}) FILTER ({condition})", f"count({column}) FILTER ({condition})"
    )


def _percentile_sql(percentile: int) -> str:
    sorted_delays = (
        f"list(arrdelay ORDER BY arrdelay) FILTER ({OPERATED} AND arrdelay IS NOT NULL)"
    )
    return f"({sorted_delays})[({percentile} * len({sorted_delays}) + 99) // 100]"


_CANCELLED = count_sql("cancelled = 1")
_CANCELLATION_RATE = percent_sql(_CANCELLED, "count(*)")
_HAULS = {
    "short": "distance < 500",
    "medium": "distance >= 500 AND distance < 1500",
    "long": "distance >= 1500",
}
_CAUSES = {
    "carrier": "carrierdelay",
    "weather": "weatherdelay",
    "nas": "nasdelay",
    "security": "securitydelay",
    "late_aircraft": "lateaircraftdelay",
}
_PLACED_FLIGHTS = f"""
SELECT *, ifnull(origincityname, origin) AS origin_city, concat(originstatename) AS origin_state,
  ifnull(destcityname, dest) AS dest_city, concat(deststatename) AS dest_state
FROM ({SILVER_CLEAN_SQL})
"""
_ROUTE = """
year, month, origin, origin_city, origin_state, dest, dest_city, dest_state,
origin || '-' || dest AS route
"""
_DISTANCE_GROUP = """
['Short-haul (<500 mi)', 'Medium-haul (500-1500 mi)', 'Long-haul (>1500 mi)']
[1 + (avg(distance) >= 500)::INT + (avg(distance) >= 1500)::INT] AS distance_group
"""
_ROUTE_PERFORMANCE = f"""
{_on_time_pct_sql()} AS on_time_pct, {_CANCELLATION_RATE} AS cancellation_rate,
{_mean_sql("depdelay")} AS avg_dep_delay_min, {_mean_sql("arrdelay")} AS avg_arr_delay_min,
{_percentile_sql(90)} AS p90_arr_delay_min,
{_mean_sql("airtime")} AS avg_airtime_min, {_mean_sql("distance")} AS avg_distance_miles
"""


def airline_monthly_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly airline KPIs for punctuality, cancellations, delays, taxi time and distance."""
    return _compute_gold_table(spark, data_dir, "airline_monthly_kpi")


AIRLINE_MONTHLY_KPI_SQL = f"""
SELECT year, month, reporting_airline, count(*) AS total_flights,
  {_count_operated_sql()} AS operated_flights, {_CANCELLED} AS cancelled_flights,
  {count_sql("diverted = 1")} AS diverted_flights, {_count_operated_sql("arrdelay <= 15")} AS on_time_flights,
  {_on_time_pct_sql()} AS on_time_pct, {_CANCELLATION_RATE} AS cancellation_rate,
  {percent_sql(_count_operated_sql(), "count(*)")} AS completion_factor,
  {_mean_sql("depdelay")} AS avg_dep_delay_min, {_mean_sql("arrdelay")} AS avg_arr_delay_min,
  {_percentile_sql(50)} AS p50_arr_delay_min, {_percentile_sql(90)} AS p90_arr_delay_min,
  {_count_operated_sql("arrdelay <= 0")} AS flights_early_or_ontime,
  {_count_operated_sql("arrdelay > 0")} - {_count_operated_sql("arrdelay > 15")} AS flights_delayed_1_to_15,
  {_count_operated_sql("arrdelay > 15")} - {_count_operated_sql("arrdelay > 60")} AS flights_delayed_16_to_60,
  {_count_operated_sql("arrdelay > 60")} - {_count_operated_sql("arrdelay > 120")} AS flights_delayed_61_to_120,
  {_count_operated_sql("arrdelay > 120")} AS flights_delayed_over_120,
  {_mean_sql("taxiout")} AS avg_taxi_out_min, {_mean_sql("taxiin")} AS avg_taxi_in_min,
  {_mean_sql("airtime")} AS avg_airtime_min, {_mean_sql("distance")} AS avg_distance_miles,
  ifnull(round(sum(distance) FILTER (cancelled = 0)), 0) AS total_miles_flown,
  {", ".join(f"{_count_operated_sql(condition)} AS operated_{haul}_haul" for haul, condition in _HAULS.items())},
  {", ".join(f"{_on_time_pct_sql(condition)} AS otp_{haul}_haul" for haul, condition in _HAULS.items())}
FROM ({SILVER_CLEAN_SQL}) GROUP BY ALL
"""


def route_monthly_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs per airline and origin-destination pair."""
    return _compute_gold_table(spark, data_dir, "route_monthly_kpi")


ROUTE_MONTHLY_KPI_SQL = f"""
SELECT {_ROUTE}, reporting_airline, {_DISTANCE_GROUP}, count(*) AS total_flights,
  {_count_operated_sql()} AS operated_flights, {_ROUTE_PERFORMANCE}
FROM ({_PLACED_FLIGHTS}) GROUP BY ALL
"""


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly traffic, KPIs, carrier count and top carrier share per directed route."""
    return _compute_gold_table(spark, data_dir, "route_summary")


ROUTE_SUMMARY_SQL = f"""
WITH flights AS (
  SELECT *, row(year, month, origin, dest, reporting_airline) AS service FROM ({_PLACED_FLIGHTS})
),
services AS (SELECT service, count(*) AS service_size FROM flights GROUP BY service)
SELECT {_ROUTE}, {_DISTANCE_GROUP}, count(*) AS total_flights, {_count_operated_sql()} AS operated_flights,
  {_CANCELLED} AS cancelled_flights, {_ROUTE_PERFORMANCE}, count(DISTINCT service) AS num_carriers,
  {percent_sql("max(service_size)", "count(*)")} AS top_carrier_market_share
FROM flights JOIN services USING (service) GROUP BY ALL
"""


def airport_daily_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily departure and arrival metrics per airport.

    Covers punctuality, taxi time, and the number of carriers and connected airports.
    """
    return _compute_gold_table(spark, data_dir, "airport_daily_ops")


AIRPORT_DAILY_OPS_SQL = " UNION ALL ".join(
    f"""
    SELECT year, month, dayofmonth AS day_of_month, flightdate AS flight_date,
      CASE WHEN dayofweek BETWEEN 1 AND 7 THEN dayname(DATE '2023-12-31' + dayofweek)
           ELSE 'Unknown' END AS day_of_week_name,
      if(dayofweek BETWEEN 6 AND 7, 'Weekend', 'Weekday') AS is_weekend,
      {airport_col} AS airport, {airport_col}_city AS airport_city, {airport_col}_state AS airport_state,
      '{direction}' AS direction, count(*) AS total_flights, {_count_operated_sql()} AS operated_flights,
      {_CANCELLED} AS cancelled_flights,
      {percent_sql(_count_operated_sql(f"{delay_col} <= 15"), _count_operated_sql())} AS on_time_pct,
      {_mean_sql(delay_col)} AS avg_delay_min, {_mean_sql(taxi_col)} AS avg_taxi_min,
      count(DISTINCT reporting_airline) AS num_carriers,
      count(DISTINCT {connected_airport_col}) AS num_connected_airports
    FROM ({_PLACED_FLIGHTS}) GROUP BY ALL
    """
    for direction, airport_col, connected_airport_col, delay_col, taxi_col in [
        ("Departure", "origin", "dest", "depdelay", "taxiout"),
        ("Arrival", "dest", "origin", "arrdelay", "taxiin"),
    ]
)


def delay_cause_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly delay minutes per airline by cause and by whether it is controllable."""
    return _compute_gold_table(spark, data_dir, "delay_cause_analysis")


def _delay_minutes_sql(*causes: str) -> str:
    return " + ".join(f"ifnull(sum({_CAUSES[cause]}), 0)" for cause in causes)


DELAY_CAUSE_ANALYSIS_SQL = f"""
SELECT year, month, reporting_airline, count(*) AS total_delayed_flights,
  {", ".join(f"{_mean_sql(c, 'true')} AS avg_{cause}_delay_min" for cause, c in _CAUSES.items())},
  {", ".join(f"round({_delay_minutes_sql(cause)}) AS total_{cause}_delay_min" for cause in _CAUSES)},
  {", ".join(f"{count_sql(f'{c} > 0')} AS flights_{cause}_delay" for cause, c in _CAUSES.items())},
  round({_delay_minutes_sql("carrier", "late_aircraft")}) AS total_controllable_delay_min,
  round({_delay_minutes_sql("weather", "nas", "security")}) AS total_uncontrollable_delay_min,
  {percent_sql(_delay_minutes_sql("carrier", "late_aircraft"), _delay_minutes_sql(*_CAUSES))} AS controllable_delay_pct
FROM ({SILVER_CLEAN_SQL}) WHERE {OPERATED} AND arrdelay > 15 GROUP BY ALL
"""


def time_block_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly airline performance by scheduled departure hour."""
    return _compute_gold_table(spark, data_dir, "time_block_performance")


TIME_BLOCK_PERFORMANCE_SQL = f"""
SELECT year, month, reporting_airline, deptimeblk AS dep_time_block, dep_hour,
  CASE WHEN dep_hour IS NULL OR dep_hour < 6 OR dep_hour > 19 THEN 'Off-Peak (20-5)'
       WHEN dep_hour < 10 THEN 'Morning Peak (6-9)' WHEN dep_hour < 15 THEN 'Midday (10-14)'
       ELSE 'Evening Peak (15-19)' END AS time_period,
  count(*) AS total_flights, {_count_operated_sql()} AS operated_flights, {_on_time_pct_sql()} AS on_time_pct,
  {_mean_sql("depdelay")} AS avg_dep_delay_min, {_mean_sql("arrdelay")} AS avg_arr_delay_min,
  {_mean_sql("taxiout")} AS avg_taxi_out_min, {_CANCELLATION_RATE} AS cancellation_rate
FROM (
  SELECT *, try_cast(regexp_extract(deptimeblk[:2], '^ *[+-]?[0-9]+ *$') AS INT) AS dep_hour
  FROM ({SILVER_CLEAN_SQL}) WHERE length(deptimeblk) > 0)
GROUP BY ALL
"""


def cancellation_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly cancellations per airline and reason.

    Each count is also given as a percentage of the airline's flights and of its cancellations.
    """
    return _compute_gold_table(spark, data_dir, "cancellation_analysis")


CANCELLATION_ANALYSIS_SQL = f"""
SELECT year, month, reporting_airline,
  ifnull(map(['A', 'B', 'C', 'D'], ['Carrier', 'Weather', 'National Air System', 'Security'])
         [cancellationcode], 'Unknown') AS cancellation_reason,
  cancellationcode AS cancellation_code, count(*) AS cancelled_flights,
  {percent_sql("count(*)", "max(filed)")} AS cancellation_rate_pct,
  {percent_sql("count(*)", "max(called_off)")} AS reason_share_pct,
  max(filed) AS airline_total_flights, max(called_off) AS airline_total_cancelled
FROM (
  SELECT *, count(*) OVER airline AS filed, {_CANCELLED} OVER airline AS called_off
  FROM ({SILVER_CLEAN_SQL}) WINDOW airline AS (PARTITION BY year, month, reporting_airline))
WHERE cancelled = 1 AND year IS NOT NULL GROUP BY ALL
"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airline KPIs with period-over-period changes, monthly ranks and a trend label."""
    return _compute_gold_table(spark, data_dir, "monthly_trend")


def _rank_sql(higher_rank_condition: str) -> str:
    same_month = "rival.year IS NOT DISTINCT FROM now.year AND rival.month = now.month"
    return f"(SELECT count(*)::INT + 1 FROM scorecard rival WHERE {same_month} AND {higher_rank_condition})"


MONTHLY_TREND_SQL = f"""
WITH scorecard AS MATERIALIZED (
  SELECT *, row_number() OVER (
    PARTITION BY reporting_airline ORDER BY year NULLS FIRST, month) AS nth
  FROM ({AIRLINE_MONTHLY_KPI_SQL})
)
SELECT now.* EXCLUDE (nth), prev.on_time_pct AS prev_month_otp,
  round(now.on_time_pct - prev.on_time_pct, 2) AS mom_otp_change,
  round(now.cancellation_rate - prev.cancellation_rate, 2) AS mom_cancel_rate_change,
  round(now.avg_arr_delay_min - prev.avg_arr_delay_min, 2) AS mom_arr_delay_change,
  {percent_sql("now.total_flights - prev.total_flights", "prev.total_flights")}
    AS mom_volume_change_pct,
  old.on_time_pct AS yoy_otp, round(now.on_time_pct - old.on_time_pct, 2) AS yoy_otp_change,
  {_rank_sql("rival.on_time_pct > ifnull(now.on_time_pct, -1)")} AS otp_rank,
  {_rank_sql("rival.cancellation_rate < now.cancellation_rate")} AS cancellation_rank,
  {_rank_sql("rival.total_flights > now.total_flights")} AS volume_rank,
  if(abs(mom_otp_change) > 1, if(mom_otp_change > 0, 'Improving', 'Declining'), 'Stable')
    AS otp_trend_direction
FROM scorecard now
LEFT JOIN scorecard prev
  ON prev.reporting_airline = now.reporting_airline AND prev.nth = now.nth - 1
LEFT JOIN scorecard old
  ON old.reporting_airline = now.reporting_airline AND old.nth = now.nth - 12
"""


def monthly_trend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year changes per airline.

    Uses calendar offsets so that missing months do not shift the comparison period.
    """
    return volume.calendar_trend(volume.airline_headlines(read_clean(spark, data_dir)))


MONTHLY_TREND_CALENDAR_SQL = f"""
WITH scorecard AS MATERIALIZED (
  SELECT reporting_airline, year * 12 + month - 1 AS nth, total_flights AS flights, on_time_pct
  FROM ({AIRLINE_MONTHLY_KPI_SQL}) WHERE year IS NOT NULL
),
calendar AS (
  SELECT reporting_airline, unnest(generate_series(min(nth), max(nth))) AS nth
  FROM scorecard GROUP BY reporting_airline
)
SELECT (nth // 12)::INT AS year, (nth % 12 + 1)::INT AS month, reporting_airline,
  ifnull(now.flights, 0) AS total_flights, now.on_time_pct,
  round(now.on_time_pct - prev.on_time_pct, 2) AS mom_otp_change,
  round(now.on_time_pct - old.on_time_pct, 2) AS yoy_otp_change,
  {percent_sql("total_flights - prev.flights", "prev.flights")} AS mom_volume_change_pct,
  {percent_sql("total_flights - old.flights", "old.flights")} AS yoy_volume_change_pct
FROM calendar
LEFT JOIN scorecard now USING (reporting_airline, nth)
LEFT JOIN (SELECT * REPLACE (nth + 1 AS nth) FROM scorecard) prev USING (reporting_airline, nth)
LEFT JOIN (SELECT * REPLACE (nth + 12 AS nth) FROM scorecard) old USING (reporting_airline, nth)
"""

GOLD_TABLE_SQL = {
    "airline_monthly_kpi": AIRLINE_MONTHLY_KPI_SQL,
    "route_monthly_kpi": ROUTE_MONTHLY_KPI_SQL,
    "route_summary": ROUTE_SUMMARY_SQL,
    "airport_daily_ops": AIRPORT_DAILY_OPS_SQL,
    "delay_cause_analysis": DELAY_CAUSE_ANALYSIS_SQL,
    "time_block_performance": TIME_BLOCK_PERFORMANCE_SQL,
    "cancellation_analysis": CANCELLATION_ANALYSIS_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
}


def build_gold_tables(spark: SparkSession, data_dir: str) -> Gold:
    """Build all gold tables in a new lake from the clean rows in `data_dir`."""
    gold = create_empty_lake(spark).gold
    gold.refresh(read_clean(spark, data_dir))
    return gold


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all gold tables from their SQL files and return monthly row and flight counts."""
    return audit.build_inventory(build_gold_tables(spark, data_dir)).drop("written_at")


GOLD_REFRESH_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, year, month, count(*) AS row_count,
      sum({audit.FLIGHT_COUNT_COLUMNS[name]})::BIGINT AS flights
    FROM ({sql}) GROUP BY ALL
    """ for name, sql in GOLD_TABLE_SQL.items())
