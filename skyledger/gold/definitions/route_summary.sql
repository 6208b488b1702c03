-- Monthly traffic and performance of each directed route, with its carriers and their leader.
-- refresh: by month
--
-- Two spellings of a city split a route into two rows, while an airline's flights on the route are
-- counted under all spellings. The leader's share can therefore pass 100.
-- One shuffle of the services by route serves the window and the final grouping.
WITH services AS (
  SELECT
    *,
    sum(flights) OVER (PARTITION BY route, year, month, origin, dest, reporting_airline)
      AS airline_flights
  FROM (SELECT * FROM {route_services} DISTRIBUTE BY year, month, origin, dest)
)
SELECT
  year, month, origin, origin_city, origin_state, dest, dest_city, dest_state, route,
  CASE
    WHEN sum(miles) / sum(flights) < 500 THEN 'Short-haul (<500 mi)'
    WHEN sum(miles) / sum(flights) < 1500 THEN 'Medium-haul (500-1500 mi)'
    ELSE 'Long-haul (>1500 mi)'
  END AS distance_group,
  sum(flights) AS total_flights,
  sum(operated) AS operated_flights,
  sum(cancellations) AS cancelled_flights,
  round(try_divide(100 * sum(on_time), operated_flights), 2) AS on_time_pct,
  round(100 * cancelled_flights / total_flights, 2) AS cancellation_rate,
  round(try_divide(sum(depdelay_sum), sum(depdelay_count)), 2) AS avg_dep_delay_min,
  round(sum(arrdelay_sum) / sum(arrdelay_count), 2) AS avg_arr_delay_min,
  min(route_p90_bound) AS p90_arr_delay_min,
  round(try_divide(sum(airtime_sum), sum(airtime_count)), 2) AS avg_airtime_min,
  round(sum(flown_miles) / sum(flown_flights), 2) AS avg_distance_miles,
  count(*) AS num_carriers,
  round(100 * max(airline_flights) / total_flights, 2) AS top_carrier_market_share
FROM services
GROUP BY route, year, month, origin, dest, origin_city, origin_state, dest_city, dest_state
