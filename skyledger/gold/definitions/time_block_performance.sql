-- Monthly performance of each airline by scheduled departure hour. A block that does not start
-- with an hour keeps its row and counts as off-peak.
-- refresh: by month
WITH blocks AS (
  SELECT
    year, month, reporting_airline, deptimeblk,
    sum(flights) AS flights,
    sum(if(cancelled = 1, flights, 0)) AS cancellations,
    sum(if(cancelled = 0 AND diverted = 0, flights, 0)) AS operated,
    sum(if(cancelled = 0 AND diverted = 0 AND NOT late, flights, 0)) AS on_time,
    try_divide(sum(depdelay_sum) FILTER (WHERE cancelled = 0),
               sum(depdelay_count) FILTER (WHERE cancelled = 0)) AS mean_depdelay,
    try_divide(sum(arrdelay_sum) FILTER (WHERE cancelled = 0),
               sum(arrdelay_count) FILTER (WHERE cancelled = 0)) AS mean_arrdelay,
    try_divide(sum(taxiout_sum) FILTER (WHERE cancelled = 0),
               sum(taxiout_count) FILTER (WHERE cancelled = 0)) AS mean_taxiout
  FROM {airline_cells}
  WHERE deptimeblk <> ''
  GROUP BY ALL
)
SELECT
  year, month, reporting_airline,
  deptimeblk AS dep_time_block,
  try_cast(left(deptimeblk, 2) AS INT) AS dep_hour,
  CASE
    WHEN dep_hour BETWEEN 6 AND 9 THEN 'Morning Peak (6-9)'
    WHEN dep_hour BETWEEN 10 AND 14 THEN 'Midday (10-14)'
    WHEN dep_hour BETWEEN 15 AND 19 THEN 'Evening Peak (15-19)'
    ELSE 'Off-Peak (20-5)'
  END AS time_period,
  flights AS total_flights,
  operated AS operated_flights,
  round(try_divide(100 * on_time, operated), 2) AS on_time_pct,
  round(mean_depdelay, 2) AS avg_dep_delay_min,
  round(mean_arrdelay, 2) AS avg_arr_delay_min,
  round(mean_taxiout, 2) AS avg_taxi_out_min,
  round(100 * cancellations / flights, 2) AS cancellation_rate
FROM blocks
