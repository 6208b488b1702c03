-- Where diverted flights landed first, how many went on to their destination, and how late.
-- refresh: by month
--
-- It reads the publisher's further columns, which a lake keeps if it binds fields by header.
WITH diverted AS (
  SELECT
    year, month, dest,
    further['div1airport'] AS diversion_airport,
    transform(
      array(further['divreacheddest'], further['divarrdelay']),
      text -> try_cast(regexp_substr(text, r'^-?[0-9]+(\.[0-9]+)?\z') AS DECIMAL(28, 10))
    ) AS numbers
  FROM {flights_clean}
  WHERE diverted = 1
)
SELECT
  year, month, dest, diversion_airport,
  count(*) AS diverted_flights,
  count_if(numbers[0] = 1) AS reached_flights,
  double(round(avg(numbers[1]) FILTER (WHERE numbers[0] = 1), 2)) AS avg_arr_delay_min
FROM diverted
GROUP BY year, month, dest, diversion_airport
