"""Monthly data quality checks on rejected rows, flight volume and coverage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import coverage, quality, rules, volume
from skyledger.queries.common import (
    LOAD_MONTH,
    RUN_DATE,
    read_bronze,
    read_clean,
    percent_sql,
    read_scored,
)
from skyledger.queries.silver import SILVER_CLEAN_SQL, SILVER_SCORED_SQL

_VIOLATIONS = f"""
violations AS MATERIALIZED (
  SELECT *, left(rule_name, 4) AS rule_code,
    CASE WHEN rule_code <= 'DQ04' THEN 'Critical' WHEN rule_code <= 'DQ10' THEN 'Major'
         ELSE 'Logical' END AS category
  FROM (
    SELECT row_id, {LOAD_MONTH} AS load_month, reporting_airline,
      unnest(string_split(rejection_reason, ' | ')) AS rule_name
    FROM (SELECT *, row_number() OVER () AS row_id FROM ({SILVER_SCORED_SQL})))
),
load_months AS (SELECT DISTINCT {LOAD_MONTH} AS load_month FROM flights_raw)
"""


def dq_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the quality rules by violation count within each load month."""
    return quality.rule_counts(read_scored(spark, data_dir))


DQ_RULE_COUNTS_SQL = f"""
WITH {_VIOLATIONS}
SELECT load_month, rule_code, rule_name, category, count(*) AS violations,
  row_number() OVER (PARTITION BY load_month ORDER BY count(*) DESC, rule_code)::INT AS rule_rank
FROM violations GROUP BY load_month, rule_code, rule_name, category
"""


def dq_rule_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each rule's predicate, violation history and count of rows that fail only that rule."""
    return quality.rule_catalog(rules.rejected_rows(read_bronze(spark, data_dir)))


_RULE_VALUES = ", ".join(
    str((r.code, r.name, r.category, r.predicate)) for r in rules.RULES
)

DQ_RULE_CATALOG_SQL = f"""
WITH {_VIOLATIONS}
SELECT listed.*, count(row_id) AS violations, count(*) FILTER (broken = 1) AS sole_cause_rows,
  count(DISTINCT load_month) AS months_fired, min(load_month) AS first_month,
  max(load_month) AS last_month
FROM (VALUES {_RULE_VALUES}) listed(rule_code, rule_name, category, predicate)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY row_id) AS broken FROM violations) hits
  ON hits.rule_code = listed.rule_code
GROUP BY ALL
"""


def dq_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rule violations by load month and category."""
    return quality.severity_counts(read_scored(spark, data_dir))


DQ_SEVERITY_COUNTS_SQL = f"""
WITH {_VIOLATIONS}
SELECT load_month, category, count(row_id) AS violations,
  count(DISTINCT row_id) AS affected_rows, count(DISTINCT rule_code) AS rules_fired
FROM (SELECT load_month, unnest(['Critical', 'Major', 'Logical']) AS category FROM load_months)
LEFT JOIN violations USING (load_month, category) GROUP BY ALL
"""


def dq_silent_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rules with no violations in each load month."""
    return quality.silent_rules(read_scored(spark, data_dir))


DQ_SILENT_RULES_SQL = f"""
WITH {_VIOLATIONS},
silent AS (
  SELECT load_month, printf('DQ%02d', unnest(range(1, 16))) AS rule_code FROM load_months
  EXCEPT SELECT load_month, rule_code FROM violations
)
SELECT load_month, count(rule_code)::INT AS silent_count,
  coalesce(string_agg(rule_code, ', ' ORDER BY rule_code), 'all rules fired') AS silent_rules
FROM load_months LEFT JOIN silent USING (load_month) GROUP BY load_month
"""


def dq_new_failure_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules violated in a load month but not the previous one, suggesting a source change."""
    return quality.new_failure_modes(read_scored(spark, data_dir))


DQ_NEW_FAILURE_MODES_SQL = f"""
WITH {_VIOLATIONS},
month_before AS (
  SELECT strftime((load_month || '-01')::DATE + INTERVAL 1 MONTH, '%Y-%m') AS load_month, rule_code
  FROM violations
)
SELECT load_month, rule_code, count(*) AS violations
FROM violations ANTI JOIN month_before USING (load_month, rule_code)
WHERE load_month IN (SELECT load_month FROM month_before) GROUP BY ALL
"""


def dq_rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each load month's rejection rate against the 5% threshold."""
    return quality.rejection_rate(read_scored(spark, data_dir))


DQ_REJECTION_RATE_SQL = f"""
SELECT {LOAD_MONTH} AS load_month, count(*) AS total_rows,
  count(*) - count(rejection_reason) AS clean_rows, count(rejection_reason) AS rejected_rows,
  {percent_sql("rejected_rows", "total_rows")} AS rejection_pct,
  if(rejection_pct > 5, 'ERROR', 'INFO') AS severity
FROM ({SILVER_SCORED_SQL}) GROUP BY load_month
"""


def dq_rejection_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each load month's rejection rate against the mean of up to six earlier months."""
    return quality.rejection_drift(read_scored(spark, data_dir))


DQ_REJECTION_DRIFT_SQL = f"""
SELECT *, round(rejection_pct - trailing_pct, 2) AS drift_pp,
  if(drift_pp > 1, 'WARN', 'INFO') AS severity
FROM (
  SELECT load_month, rejection_pct, (count(*) OVER history)::INT AS prior_months,
    round(avg(round(rejection_pct * 100)) OVER history) / 100 AS trailing_pct
  FROM ({DQ_REJECTION_RATE_SQL}) WHERE clean_rows > 0
  WINDOW history AS (ORDER BY load_month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING))
"""


def dq_rule_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of rules violated by the same rows, suggesting a shared root cause."""
    return quality.rule_pairs(rules.rejected_rows(read_bronze(spark, data_dir)))


DQ_RULE_PAIRS_SQL = f"""
WITH {_VIOLATIONS},
counted AS (SELECT *, count(*) OVER (PARTITION BY rule_code) AS total FROM violations)
SELECT a.rule_code AS rule_a, b.rule_code AS rule_b, count(*) AS both_rows,
  a.total AS a_rows, b.total AS b_rows, count(*) / (a.total + b.total - count(*)) AS overlap
FROM counted a JOIN counted b ON a.row_id = b.row_id AND a.rule_code < b.rule_code
GROUP BY a.rule_code, b.rule_code, a.total, b.total
"""


def dq_airline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejection counts and the most violated rule per load month and reporting airline."""
    return quality.airline_scorecard(read_scored(spark, data_dir))


DQ_AIRLINE_SCORECARD_SQL = f"""
WITH {_VIOLATIONS},
top AS (
  SELECT load_month, reporting_airline, rule_code, count(*) AS hits
  FROM violations GROUP BY load_month, reporting_airline, rule_code
  QUALIFY 1 = row_number() OVER (
    PARTITION BY load_month, reporting_airline ORDER BY hits DESC, rule_code)
),
airlines AS (
  SELECT {LOAD_MONTH} AS load_month, reporting_airline, count(*) AS total_rows,
    count(rejection_reason) AS rejected_rows,
    count(rejection_reason) FILTER (cancelled = 1) AS rejected_cancellations
  FROM ({SILVER_SCORED_SQL}) GROUP BY ALL
)
SELECT a.*, {percent_sql("rejected_rows", "total_rows")} AS rejection_pct,
  rule_code AS top_rule, coalesce(hits, 0) AS top_rule_rows
FROM airlines a LEFT JOIN top
  ON a.load_month = top.load_month
  AND a.reporting_airline IS NOT DISTINCT FROM top.reporting_airline
"""


def volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's flight count to the average of up to six prior months.

    Large deviations suggest a partial or duplicate load.
    """
    return volume.volume_anomaly(volume.airline_headlines(read_clean(spark, data_dir)))


VOLUME_ANOMALY_SQL = f"""
SELECT year, month, flights, prior_months, earlier / prior_months AS trailing_avg,
  100 * (flights * prior_months - earlier) / earlier AS deviation_pct,
  CASE WHEN abs(deviation_pct) >= 40 THEN 'ERROR' WHEN abs(deviation_pct) >= 30 THEN 'WARN'
       ELSE 'INFO' END AS severity
FROM (
  SELECT *, (count(*) OVER history)::INT AS prior_months, sum(flights) OVER history AS earlier
  FROM (
    SELECT year, month, count(*) AS flights FROM ({SILVER_CLEAN_SQL})
    WHERE year IS NOT NULL GROUP BY ALL)
  WINDOW history AS (ORDER BY year, month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING))
"""


def carriers_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airlines that reported in one month but are missing from the next."""
    return volume.carriers_dropped(
        volume.airline_headlines(read_clean(spark, data_dir))
    )


CARRIERS_DROPPED_SQL = f"""
WITH present AS (
  SELECT year, month, reporting_airline, count(*) AS flights,
    dense_rank() OVER (ORDER BY year, month) AS nth
  FROM ({SILVER_CLEAN_SQL}) WHERE year IS NOT NULL GROUP BY year, month, reporting_airline
)
SELECT m.year, m.month, p.reporting_airline, p.year AS previous_year, p.month AS previous_month,
  p.flights AS previous_flights
FROM present p JOIN (SELECT DISTINCT year, month, nth FROM present) m ON m.nth = p.nth + 1
WHERE NOT EXISTS (FROM present q WHERE q.nth = m.nth AND q.reporting_airline = p.reporting_airline)
"""


def coverage_months(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Label each month from the first loaded to the latest expected as present, gap or overdue."""
    return coverage.coverage_months(read_bronze(spark, data_dir), run_date)


COVERAGE_MONTHS_SQL = f"""
WITH loaded AS (
  SELECT ({LOAD_MONTH} || '-01')::DATE AS first_day, count(*) AS loaded_rows
  FROM flights_raw GROUP BY ALL
),
calendar AS (
  SELECT max(first_day) AS latest, unnest(generate_series(
    min(first_day), greatest(max(first_day), DATE '{RUN_DATE}' - INTERVAL 2 MONTH), INTERVAL 1 MONTH
  )) AS first_day
  FROM loaded
)
SELECT strftime(first_day, '%Y-%m') AS load_month, coalesce(loaded_rows, 0) AS row_count,
  CASE WHEN row_count > 0 THEN 'present' WHEN first_day > latest THEN 'overdue' ELSE 'gap' END
    AS state
FROM calendar LEFT JOIN loaded USING (first_day)
"""
