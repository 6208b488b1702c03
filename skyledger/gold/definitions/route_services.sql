-- Each airline's monthly sums on each directed route, for both route tables.
-- shared step
-- refresh: by month
--
-- As in airline_monthly_kpi, percentiles are read off flights counted per minute of delay. One
-- shuffle of the cells by route serves the route's percentile, each airline's, and the sums. The
-- route's percentile is the least `route_p90_bound` among its airlines.
WITH classified AS (
  SELECT
    *,
    origin || '-' || dest AS route,
    cancelled = 0 AS flown,
    if(flown AND diverted = 0, flights, 0) AS operated,
    if(arrdelay <= 15, operated, 0) AS on_time,
    if(arrdelay IS NULL, 0, operated) AS timed
  FROM {route_cells}
),
ranked_in_route AS (
  SELECT *, try_divide(sum(timed) OVER so_far, sum(timed) OVER in_all) AS route_share_no_later
  FROM classified
  WINDOW
    so_far AS (
      PARTITION BY route, year, month, origin, dest,
                   origin_city, origin_state, dest_city, dest_state
      ORDER BY arrdelay ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
    ),
    in_all AS (
      PARTITION BY route, year, month, origin, dest,
                   origin_city, origin_state, dest_city, dest_state
      ORDER BY arrdelay ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
),
ranked AS (
  SELECT *, try_divide(sum(timed) OVER so_far, sum(timed) OVER in_all) AS share_no_later
  FROM ranked_in_route
  WINDOW
    so_far AS (
      PARTITION BY route, year, month, reporting_airline, origin, dest,
                   origin_city, origin_state, dest_city, dest_state
      ORDER BY arrdelay ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
    ),
    in_all AS (
      PARTITION BY route, year, month, reporting_airline, origin, dest,
                   origin_city, origin_state, dest_city, dest_state
      ORDER BY arrdelay ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
)
SELECT
  year, month, origin, origin_city, origin_state, dest, dest_city, dest_state, route,
  reporting_airline,
  sum(flights) AS flights,
  sum(operated) AS operated,
  sum(on_time) AS on_time,
  sum(if(cancelled = 1, flights, 0)) AS cancellations,
  sum(miles) AS miles,
  sum(flights) FILTER (WHERE flown) AS flown_flights,
  sum(miles) FILTER (WHERE flown) AS flown_miles,
  sum(depdelay_sum) FILTER (WHERE flown) AS depdelay_sum,
  sum(depdelay_count) FILTER (WHERE flown) AS depdelay_count,
  sum(arrdelay * flights) FILTER (WHERE flown) AS arrdelay_sum,
  sum(flights) FILTER (WHERE flown AND arrdelay IS NOT NULL) AS arrdelay_count,
  sum(airtime_sum) FILTER (WHERE flown) AS airtime_sum,
  sum(airtime_count) FILTER (WHERE flown) AS airtime_count,
  min(arrdelay) FILTER (WHERE share_no_later >= 0.9) AS airline_p90,
  min(arrdelay) FILTER (WHERE route_share_no_later >= 0.9) AS route_p90_bound
FROM ranked
GROUP BY ALL
