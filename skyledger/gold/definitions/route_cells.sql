-- Flights counted per route, airline, month, outcome and minute of delay, for both route tables.
-- shared step
-- refresh: by month
SELECT
  year, month, reporting_airline, cancelled, diverted, arrdelay,
  origin, nvl(origincityname, origin) AS origin_city, nvl(originstatename, '') AS origin_state,
  dest, nvl(destcityname, dest) AS dest_city, nvl(deststatename, '') AS dest_state,
  count(*) AS flights,
  sum(distance) AS miles,
  sum(depdelay) AS depdelay_sum, count(depdelay) AS depdelay_count,
  sum(airtime) AS airtime_sum, count(airtime) AS airtime_count
FROM {flights_clean}
GROUP BY ALL
