-- The airline scorecard with its changes over time, monthly ranks and a trend label.
--
-- "Previous" and "a year ago" go by rows, so a month without flights shifts them;
-- monthly_trend_calendar goes by the calendar instead. Rows depend on other months, so this table
-- is always rebuilt whole, from the small scorecard.
WITH history AS (
  SELECT
    *,
    lag(struct(on_time_pct, cancellation_rate, avg_arr_delay_min, total_flights))
      OVER airline_months AS previous,
    lag(on_time_pct, 12) OVER airline_months AS year_ago
  FROM {airline_monthly_kpi}
  WINDOW airline_months AS (PARTITION BY reporting_airline ORDER BY year NULLS FIRST, month)
),
changes AS (
  SELECT
    * EXCEPT (previous, year_ago),
    previous.on_time_pct AS prev_month_otp,
    round(on_time_pct - previous.on_time_pct, 2) AS mom_otp_change,
    round(cancellation_rate - previous.cancellation_rate, 2) AS mom_cancel_rate_change,
    round(avg_arr_delay_min - previous.avg_arr_delay_min, 2) AS mom_arr_delay_change,
    round(try_divide(100 * (total_flights - previous.total_flights), previous.total_flights), 2)
      AS mom_volume_change_pct,
    year_ago AS yoy_otp,
    round(on_time_pct - year_ago, 2) AS yoy_otp_change
  FROM history
)
SELECT
  *,
  rank() OVER (PARTITION BY year, month ORDER BY on_time_pct DESC NULLS LAST) AS otp_rank,
  rank() OVER (PARTITION BY year, month ORDER BY cancellation_rate) AS cancellation_rank,
  rank() OVER (PARTITION BY year, month ORDER BY total_flights DESC) AS volume_rank,
  CASE
    WHEN mom_otp_change > 1 THEN 'Improving'
    WHEN mom_otp_change < -1 THEN 'Declining'
    ELSE 'Stable'
  END AS otp_trend_direction
FROM changes
