-- Flights summed per airline, month, departure block and outcome, so that one scan serves the
-- tables on delay causes, time blocks and cancellations. `late` is null without an arrival delay.
-- shared step
-- refresh: by month
SELECT
  year, month, reporting_airline, deptimeblk, cancelled, diverted,
  if(cancelled = 1, cancellationcode, NULL) AS cancellation_code,
  arrdelay > 15 AS late,
  count(*) AS flights,
  sum(depdelay) AS depdelay_sum, count(depdelay) AS depdelay_count,
  sum(arrdelay) AS arrdelay_sum, count(arrdelay) AS arrdelay_count,
  sum(taxiout) AS taxiout_sum, count(taxiout) AS taxiout_count,
  sum(carrierdelay) AS carrier_sum, count(carrierdelay) AS carrier_count,
  sum(weatherdelay) AS weather_sum, count(weatherdelay) AS weather_count,
  sum(nasdelay) AS nas_sum, count(nasdelay) AS nas_count,
  sum(securitydelay) AS security_sum, count(securitydelay) AS security_count,
  sum(lateaircraftdelay) AS late_aircraft_sum, count(lateaircraftdelay) AS late_aircraft_count,
  count_if(carrierdelay > 0) AS carrier_flights,
  count_if(weatherdelay > 0) AS weather_flights,
  count_if(nasdelay > 0) AS nas_flights,
  count_if(securitydelay > 0) AS security_flights,
  count_if(lateaircraftdelay > 0) AS late_aircraft_flights
FROM {flights_clean}
GROUP BY ALL
