-- Monthly scorecard per airline: punctuality, cancellations, delays, taxi times and hauls.
-- refresh: by month
--
-- Flights are first counted per minute of arrival delay. The quality rules confine that delay to
-- about 1,500 minutes, so even the largest airline shrinks to a few thousand cells before the
-- shuffle, and the percentiles can be read off the cells exactly.
WITH cells AS (
  SELECT
    year, month, reporting_airline, cancelled, diverted, arrdelay,
    CASE WHEN distance < 500 THEN 'short' WHEN distance < 1500 THEN 'medium' ELSE 'long' END
      AS haul,
    count(*) AS flights,
    sum(distance) AS miles,
    sum(depdelay) AS depdelay_sum, count(depdelay) AS depdelay_count,
    sum(taxiout) AS taxiout_sum, count(taxiout) AS taxiout_count,
    sum(taxiin) AS taxiin_sum, count(taxiin) AS taxiin_count,
    sum(airtime) AS airtime_sum, count(airtime) AS airtime_count
  FROM {flights_clean}
  GROUP BY ALL
),
classified AS (
  SELECT
    *,
    cancelled = 0 AS flown,
    if(flown AND diverted = 0, flights, 0) AS operated,
    if(arrdelay <= 15, operated, 0) AS on_time,
    if(arrdelay IS NULL, 0, operated) AS timed
  FROM cells
),
ranked AS (
  SELECT *, try_divide(sum(timed) OVER so_far, sum(timed) OVER in_all) AS share_no_later
  FROM classified
  WINDOW
    so_far AS (
      PARTITION BY reporting_airline, year, month
      ORDER BY arrdelay ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
    ),
    in_all AS (
      PARTITION BY reporting_airline, year, month
      ORDER BY arrdelay ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
)
SELECT
  year, month, reporting_airline,
  sum(flights) AS total_flights,
  sum(operated) AS operated_flights,
  sum(if(cancelled = 1, flights, 0)) AS cancelled_flights,
  sum(if(diverted = 1, flights, 0)) AS diverted_flights,
  sum(on_time) AS on_time_flights,
  round(try_divide(100 * on_time_flights, operated_flights), 2) AS on_time_pct,
  round(100 * cancelled_flights / total_flights, 2) AS cancellation_rate,
  round(100 * operated_flights / total_flights, 2) AS completion_factor,
  round(try_divide(sum(depdelay_sum) FILTER (WHERE flown),
                   sum(depdelay_count) FILTER (WHERE flown)), 2) AS avg_dep_delay_min,
  round(sum(arrdelay * flights) FILTER (WHERE flown)
        / sum(flights) FILTER (WHERE flown AND arrdelay IS NOT NULL), 2) AS avg_arr_delay_min,
  min(arrdelay) FILTER (WHERE share_no_later >= 0.5) AS p50_arr_delay_min,
  min(arrdelay) FILTER (WHERE share_no_later >= 0.9) AS p90_arr_delay_min,
  sum(if(arrdelay <= 0, operated, 0)) AS flights_early_or_ontime,
  sum(if(arrdelay > 0 AND arrdelay <= 15, operated, 0)) AS flights_delayed_1_to_15,
  sum(if(arrdelay > 15 AND arrdelay <= 60, operated, 0)) AS flights_delayed_16_to_60,
  sum(if(arrdelay > 60 AND arrdelay <= 120, operated, 0)) AS flights_delayed_61_to_120,
  sum(if(arrdelay > 120, operated, 0)) AS flights_delayed_over_120,
  round(try_divide(sum(taxiout_sum) FILTER (WHERE flown),
                   sum(taxiout_count) FILTER (WHERE flown)), 2) AS avg_taxi_out_min,
  round(try_divide(sum(taxiin_sum) FILTER (WHERE flown),
                   sum(taxiin_count) FILTER (WHERE flown)), 2) AS avg_taxi_in_min,
  round(try_divide(sum(airtime_sum) FILTER (WHERE flown),
                   sum(airtime_count) FILTER (WHERE flown)), 2) AS avg_airtime_min,
  round(sum(miles) FILTER (WHERE flown) / sum(flights) FILTER (WHERE flown), 2)
    AS avg_distance_miles,
  round(sum(if(flown, miles, 0))) AS total_miles_flown,
  sum(if(haul = 'short', operated, 0)) AS operated_short_haul,
  sum(if(haul = 'medium', operated, 0)) AS operated_medium_haul,
  sum(if(haul = 'long', operated, 0)) AS operated_long_haul,
  round(try_divide(100 * sum(on_time) FILTER (WHERE haul = 'short'), operated_short_haul), 2)
    AS otp_short_haul,
  round(try_divide(100 * sum(on_time) FILTER (WHERE haul = 'medium'), operated_medium_haul), 2)
    AS otp_medium_haul,
  round(try_divide(100 * sum(on_time) FILTER (WHERE haul = 'long'), operated_long_haul), 2)
    AS otp_long_haul
FROM ranked
GROUP BY year, month, reporting_airline
