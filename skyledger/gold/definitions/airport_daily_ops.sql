-- Daily departures and arrivals per airport, with punctuality, taxi time, carriers and peers.
-- refresh: by month
--
-- Flights are read once and summed per day, route and airline. Only these sums are booked at both
-- ends of the route, so a hub's group is as large as its route map, not as its traffic.
WITH services AS (
  SELECT
    year, month, dayofmonth, flightdate, reporting_airline,
    if(dayofweek BETWEEN 1 AND 7, dayofweek, 8) AS weekday,
    origin, nvl(origincityname, origin) AS origin_city, nvl(originstatename, '') AS origin_state,
    dest, nvl(destcityname, dest) AS dest_city, nvl(deststatename, '') AS dest_state,
    count(*) AS flights,
    count_if(cancelled = 0 AND diverted = 0) AS operated,
    count_if(cancelled = 1) AS cancellations,
    count_if(cancelled = 0 AND diverted = 0 AND depdelay <= 15) AS left_on_time,
    count_if(cancelled = 0 AND diverted = 0 AND arrdelay <= 15) AS came_on_time,
    sum(depdelay) FILTER (WHERE cancelled = 0) AS depdelay_sum,
    count(depdelay) FILTER (WHERE cancelled = 0) AS depdelay_count,
    sum(arrdelay) FILTER (WHERE cancelled = 0) AS arrdelay_sum,
    count(arrdelay) FILTER (WHERE cancelled = 0) AS arrdelay_count,
    sum(taxiout) FILTER (WHERE cancelled = 0) AS taxiout_sum,
    count(taxiout) FILTER (WHERE cancelled = 0) AS taxiout_count,
    sum(taxiin) FILTER (WHERE cancelled = 0) AS taxiin_sum,
    count(taxiin) FILTER (WHERE cancelled = 0) AS taxiin_count
  FROM {flights_clean}
  GROUP BY ALL
),
movements AS (
  SELECT
    *,
    stack(
      2,
      'Departure', origin, origin_city, origin_state, dest,
      left_on_time, depdelay_sum, depdelay_count, taxiout_sum, taxiout_count,
      'Arrival', dest, dest_city, dest_state, origin,
      came_on_time, arrdelay_sum, arrdelay_count, taxiin_sum, taxiin_count
    ) AS (
      direction, airport, city, state, peer,
      on_time, delay_sum, delay_count, taxi_sum, taxi_count
    )
  FROM services
),
-- The highest dense rank is the number of distinct values. Two DISTINCT aggregates would triple
-- the rows and shuffle them once more.
numbered AS (
  SELECT
    *,
    dense_rank() OVER (
      PARTITION BY flightdate, airport, direction, year, month, dayofmonth, weekday, city, state
      ORDER BY reporting_airline
    ) AS nth_carrier,
    dense_rank() OVER (
      PARTITION BY flightdate, airport, direction, year, month, dayofmonth, weekday, city, state
      ORDER BY peer
    ) AS nth_peer
  FROM movements
)
SELECT
  year, month, dayofmonth AS day_of_month, flightdate AS flight_date,
  elt(weekday, 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday',
      'Unknown') AS day_of_week_name,
  if(weekday IN (6, 7), 'Weekend', 'Weekday') AS is_weekend,
  airport, city AS airport_city, state AS airport_state, direction,
  sum(flights) AS total_flights,
  sum(operated) AS operated_flights,
  sum(cancellations) AS cancelled_flights,
  round(try_divide(100 * sum(on_time), sum(operated)), 2) AS on_time_pct,
  round(try_divide(sum(delay_sum), sum(delay_count)), 2) AS avg_delay_min,
  round(try_divide(sum(taxi_sum), sum(taxi_count)), 2) AS avg_taxi_min,
  bigint(max(nth_carrier)) AS num_carriers,
  bigint(max(nth_peer)) AS num_connected_airports
FROM numbered
GROUP BY flightdate, airport, direction, year, month, dayofmonth, weekday, city, state
