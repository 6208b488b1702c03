"""Analytics beyond the gold tables: routes, networks, journeys, approximations and models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import flight_outcomes, peer_groups, volume_forecast
from skyledger.operators import journeys, networks, routes, rules, sketches, versions
from skyledger.queries.common import KEY_COLUMNS, OPERATED, read_bronze, read_clean
from skyledger.queries.silver import SILVER_CLEAN_SQL
from skyledger.queries.streams import FLIGHTS_UPSERT_SQL
from skyledger.queries.versions import LATEST_CLEAN_SQL
from skyledger.session import clone_session, bounded_sort_settings
from skyledger.sources.scratch import new_workspace

# Default cutoff: models train on flights before this date and predict the rest.
CUTOFF = date(2025, 5, 1)


def _read_latest_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.clean_rows(versions.latest_version(read_bronze(spark, data_dir)))


def _read_current_flights(
    spark: SparkSession, data_dir: str, through: str
) -> DataFrame:
    # Partitioning is decided at execution time, using the config of the session that read the files.
    read_session = clone_session(
        spark, bounded_sort_settings(spark, read_bronze(spark, data_dir).count())
    )
    return versions.current_flights(read_bronze(read_session, data_dir), through)


def top_delay_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten routes by total arrival delay, with their leading cause."""
    return routes.top_delay_routes(_read_latest_clean(spark, data_dir))


TOP_DELAY_ROUTES_SQL = f"""
SELECT year, month,
  row_number() OVER (PARTITION BY year, month ORDER BY delay_minutes DESC, origin, dest)::INT
    AS position,
  origin, dest, delayed_flights, delay_minutes,
  100 * delay_minutes / sum(delay_minutes) OVER (PARTITION BY year, month) AS share_pct,
  if(list_max(sums) > 0, {routes.DELAY_CAUSES}[list_position(sums, list_max(sums))], NULL)
    AS main_cause
FROM (
  SELECT year, month, origin, dest, count(*) AS delayed_flights, sum(arrdelay) AS delay_minutes,
    [{", ".join(f"sum(ifnull({cause}, 0))" for cause in routes.DELAY_CAUSES)}] AS sums
  FROM ({LATEST_CLEAN_SQL}) WHERE year IS NOT NULL AND {OPERATED} AND arrdelay > 15 GROUP BY ALL)
QUALIFY position <= 10
"""


def route_network_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes each airline opened or dropped month over month."""
    return routes.network_changes(_read_latest_clean(spark, data_dir))


ROUTE_NETWORK_CHANGES_SQL = f"""
WITH services AS MATERIALIZED (
  SELECT year, month, reporting_airline, origin, dest, count(*) AS flights,
    dense_rank() OVER (ORDER BY year, month) AS nth
  FROM ({LATEST_CLEAN_SQL}) WHERE year IS NOT NULL
  GROUP BY year, month, reporting_airline, origin, dest
)
SELECT months.year, months.month, reporting_airline, origin, dest,
  if(prev.flights IS NULL, 'opened', 'dropped') AS change,
  ifnull(now.flights, prev.flights) AS flights
FROM services now
FULL JOIN (SELECT * REPLACE (nth + 1 AS nth) FROM services) prev
  USING (nth, reporting_airline, origin, dest)
JOIN (SELECT DISTINCT year, month, nth FROM services WHERE nth > 1) months USING (nth)
WHERE now.flights IS NULL OR prev.flights IS NULL
"""


def delay_recovery_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of arrival delay on departure delay per airline and route."""
    return routes.delay_recovery(
        _read_current_flights(spark, data_dir, through="diverted")
    )


DELAY_RECOVERY_FIT_SQL = f"""
SELECT reporting_airline, origin, dest, count(*) AS flights,
  covar_pop(arrdelay, depdelay) / var_pop(depdelay) AS slope,
  avg(arrdelay) - slope * avg(depdelay) AS intercept,
  if(count(DISTINCT arrdelay) > 1, corr(arrdelay, depdelay) ** 2, NULL) AS r_squared
FROM ({FLIGHTS_UPSERT_SQL}) WHERE {OPERATED} AND depdelay IS NOT NULL AND arrdelay IS NOT NULL
GROUP BY reporting_airline, origin, dest HAVING count(DISTINCT depdelay) > 1
"""


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles over a cube of destination and year."""
    return sketches.delay_percentiles(read_clean(spark, data_dir))


APPROX_DELAY_PERCENTILES_SQL = f"""
SELECT dest, year, len(delays) AS flights,
  {", ".join(f"delays[({p} * flights + 99) // 100] AS p{p}" for p in sketches.PERCENTILES)}
FROM (
  SELECT dest, year, list(arrdelay ORDER BY arrdelay) AS delays FROM ({SILVER_CLEAN_SQL})
  WHERE {OPERATED} AND year IS NOT NULL AND arrdelay IS NOT NULL
  GROUP BY CUBE (dest, year) HAVING count(*) > 0)
"""


def approx_airport_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct carriers, connected airports and aircraft per airport and year."""
    return sketches.airport_reach(read_clean(spark, data_dir))


def approx_reload_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct flights per load month as a cheap check for duplicate loads."""
    return sketches.reload_overlap(read_bronze(spark, data_dir))


def delay_propagation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace late-aircraft delays through each aircraft's daily rotation to the root flight."""
    return journeys.trace_delay_chains(
        _read_current_flights(spark, data_dir, through="lateaircraftdelay")
    )


DELAY_PROPAGATION_CHAINS_SQL = f"""
WITH RECURSIVE legs AS MATERIALIZED (
  SELECT *, row_number() OVER (ORDER BY tail_number, flightdate, crsdeptime, {KEY_COLUMNS}) AS id
  FROM ({FLIGHTS_UPSERT_SQL})
  WHERE {OPERATED} AND tail_number IS NOT NULL AND crsdeptime IS NOT NULL
),
heirs AS MATERIALIZED (
  SELECT leg.* FROM legs leg JOIN legs prev
    ON prev.id = leg.id - 1 AND prev.tail_number = leg.tail_number
    AND prev.flightdate = leg.flightdate AND prev.dest = leg.origin
  WHERE prev.arrdelay > 0 AND leg.lateaircraftdelay > 0
),
chains AS (
  SELECT id AS root, id FROM legs ANTI JOIN heirs USING (id)
  UNION ALL SELECT root, heirs.id FROM chains JOIN heirs ON heirs.id = chains.id + 1
)
SELECT {KEY_COLUMNS}, tail_number, arrdelay AS root_arrdelay, knock_on.* EXCLUDE (root)
FROM legs JOIN (
  SELECT root, count(*) AS knock_on_flights, sum(lateaircraftdelay) AS knock_on_minutes,
    arg_max(dest, id) AS last_dest
  FROM chains JOIN heirs USING (id) GROUP BY root
) knock_on ON root = id
"""


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every airport in each month's route network."""
    return networks.hub_rank(read_clean(spark, data_dir))


def airline_min_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest path lengths, in legs, on each airline's yearly network."""
    return networks.min_legs(read_clean(spark, data_dir))


AIRLINE_MIN_LEGS_SQL = f"""
WITH RECURSIVE routes AS MATERIALIZED (
  SELECT DISTINCT reporting_airline, year, origin, dest FROM ({SILVER_CLEAN_SQL})
  WHERE {OPERATED} AND year IS NOT NULL
),
reach(reporting_airline, year, origin, dest, legs)
USING KEY (reporting_airline, year, origin, dest) AS (
  SELECT *, 1 FROM routes
  UNION
  SELECT * FROM (
    SELECT r.reporting_airline, r.year, r.origin, onward.dest, r.legs + 1
    FROM reach r JOIN routes onward ON onward.origin = r.dest
      AND onward.reporting_airline = r.reporting_airline AND onward.year = r.year
    WHERE onward.dest <> r.origin
  ) ANTI JOIN recurring.reach USING (reporting_airline, year, origin, dest)
)
SELECT * FROM reach
"""


def hub_earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest possible arrival at each airport from the busiest hub, per day."""
    return journeys.earliest_arrivals(
        _read_current_flights(spark, data_dir, through="actualelapsedtime")
    )


HUB_EARLIEST_ARRIVALS_SQL = f"""
WITH RECURSIVE legs AS MATERIALIZED (
  SELECT flightdate, origin, dest, crsdeptime // 100 * 60 + crsdeptime % 100 + depdelay AS leaves,
    leaves + actualelapsedtime AS arrives
  FROM ({FLIGHTS_UPSERT_SQL})
  WHERE {OPERATED} AND depdelay IS NOT NULL AND crsdeptime BETWEEN 0 AND 2400
    AND actualelapsedtime > 0
),
trips AS (
  SELECT flightdate, origin AS hub, dest, arrives, true AS nonstop FROM legs
  WHERE origin = (SELECT origin FROM legs GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1)
  UNION
  SELECT t.flightdate, hub, onward.dest, onward.arrives, false
  FROM trips t JOIN legs onward
    ON onward.flightdate = t.flightdate AND onward.origin = t.dest
    AND onward.leaves >= t.arrives + 45
)
SELECT flightdate, dest AS airport, hub, min(arrives) AS arrival_minute,
  min(arrives) FILTER (nonstop) AS nonstop_minute
FROM trips WHERE dest <> hub GROUP BY ALL
"""


def late_arrival_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Train on flights before `cutoff` and predict late-arrival probability for the rest."""
    workspace_dir = new_workspace(spark, "late_arrival_model")
    flights_df = _read_current_flights(spark, data_dir, through="diverted")
    return flight_outcomes.predict_late_arrivals(flights_df, cutoff, workspace_dir)


def block_time_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict block (gate-to-gate) times and schedule padding for flights on or after `cutoff`."""
    workspace_dir = new_workspace(spark, "block_time_model")
    flights_df = _read_current_flights(spark, data_dir, through="distance")
    return flight_outcomes.predict_block_times(flights_df, cutoff, workspace_dir)


def airport_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports into four peer groups by size and departure performance."""
    return peer_groups.airport_peer_groups(
        _read_current_flights(spark, data_dir, through="cancelled")
    )


def seasonal_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, horizon: int = 12
) -> DataFrame:
    """Forecast monthly departures per airline and airport, starting in the month of `cutoff`."""
    clean_df = _read_latest_clean(spark, data_dir)
    return volume_forecast.forecast_departures(clean_df, f"{cutoff:%Y-%m}", horizon)
