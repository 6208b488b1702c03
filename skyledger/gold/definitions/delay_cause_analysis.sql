-- Each airline's monthly delay minutes by cause. Carrier and late-aircraft delay count as
-- controllable; weather, air system and security do not.
-- refresh: by month
WITH late_flights AS (
  SELECT
    *,
    nvl(carrier_sum, 0) + nvl(late_aircraft_sum, 0) AS controllable,
    nvl(weather_sum, 0) + nvl(nas_sum, 0) + nvl(security_sum, 0) AS uncontrollable
  FROM {airline_cells}
  WHERE cancelled = 0 AND diverted = 0 AND late
)
SELECT
  year, month, reporting_airline,
  sum(flights) AS total_delayed_flights,
  round(try_divide(sum(carrier_sum), sum(carrier_count)), 2) AS avg_carrier_delay_min,
  round(try_divide(sum(weather_sum), sum(weather_count)), 2) AS avg_weather_delay_min,
  round(try_divide(sum(nas_sum), sum(nas_count)), 2) AS avg_nas_delay_min,
  round(try_divide(sum(security_sum), sum(security_count)), 2) AS avg_security_delay_min,
  round(try_divide(sum(late_aircraft_sum), sum(late_aircraft_count)), 2)
    AS avg_late_aircraft_delay_min,
  nvl(round(sum(carrier_sum)), 0) AS total_carrier_delay_min,
  nvl(round(sum(weather_sum)), 0) AS total_weather_delay_min,
  nvl(round(sum(nas_sum)), 0) AS total_nas_delay_min,
  nvl(round(sum(security_sum)), 0) AS total_security_delay_min,
  nvl(round(sum(late_aircraft_sum)), 0) AS total_late_aircraft_delay_min,
  sum(carrier_flights) AS flights_carrier_delay,
  sum(weather_flights) AS flights_weather_delay,
  sum(nas_flights) AS flights_nas_delay,
  sum(security_flights) AS flights_security_delay,
  sum(late_aircraft_flights) AS flights_late_aircraft_delay,
  round(sum(controllable)) AS total_controllable_delay_min,
  round(sum(uncontrollable)) AS total_uncontrollable_delay_min,
  round(try_divide(100 * sum(controllable), sum(controllable + uncontrollable)), 2)
    AS controllable_delay_pct
FROM late_flights
GROUP BY ALL
