-- Monthly cancellations per airline and reason, against all its flights and cancellations.
-- refresh: by month
--
-- Flights that were not cancelled form one more group, so a single scan also yields the totals.
WITH outcomes AS (
  SELECT
    year, month, reporting_airline,
    cancelled <=> 1 AS is_cancelled,
    cancellation_code,
    sum(flights) AS flights
  FROM {airline_cells}
  WHERE year IS NOT NULL
  GROUP BY ALL
),
with_totals AS (
  SELECT
    *,
    sum(flights) OVER airline_month AS airline_total_flights,
    sum(if(is_cancelled, flights, 0)) OVER airline_month AS airline_total_cancelled
  FROM outcomes
  WINDOW airline_month AS (PARTITION BY year, month, reporting_airline)
)
SELECT
  year, month, reporting_airline,
  decode(cancellation_code,
         'A', 'Carrier', 'B', 'Weather', 'C', 'National Air System', 'D', 'Security',
         'Unknown') AS cancellation_reason,
  cancellation_code,
  flights AS cancelled_flights,
  round(100 * flights / airline_total_flights, 2) AS cancellation_rate_pct,
  round(100 * flights / airline_total_cancelled, 2) AS reason_share_pct,
  airline_total_flights,
  airline_total_cancelled
FROM with_totals
WHERE is_cancelled
