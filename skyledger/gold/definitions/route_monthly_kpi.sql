-- Monthly performance of each airline on each directed route.
-- refresh: by month
SELECT
  year, month, origin, origin_city, origin_state, dest, dest_city, dest_state, route,
  reporting_airline,
  CASE
    WHEN miles / flights < 500 THEN 'Short-haul (<500 mi)'
    WHEN miles / flights < 1500 THEN 'Medium-haul (500-1500 mi)'
    ELSE 'Long-haul (>1500 mi)'
  END AS distance_group,
  flights AS total_flights,
  operated AS operated_flights,
  round(try_divide(100 * on_time, operated), 2) AS on_time_pct,
  round(100 * cancellations / flights, 2) AS cancellation_rate,
  round(try_divide(depdelay_sum, depdelay_count), 2) AS avg_dep_delay_min,
  round(arrdelay_sum / arrdelay_count, 2) AS avg_arr_delay_min,
  airline_p90 AS p90_arr_delay_min,
  round(try_divide(airtime_sum, airtime_count), 2) AS avg_airtime_min,
  round(flown_miles / flown_flights, 2) AS avg_distance_miles
FROM {route_services}
