"""Queries that build the run report and its individual sections."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from skyledger.gold.catalog import STANDARD_TABLES
from skyledger.operators import rules, volume
from skyledger.plans import report_sections as sections
from skyledger.plans.report import ReportSources, write_report
from skyledger.queries import operations, quality
from skyledger.queries.acquisition import ACQUISITION_STATUS_COUNTS_SQL
from skyledger.queries.common import (
    LOAD_MONTH,
    RUN_DATE,
    read_bronze,
    read_clean,
    read_scored,
)
from skyledger.queries.gold import GOLD_TABLE_SQL, build_gold_tables
from skyledger.queries.silver import SILVER_CLEAN_SQL, SILVER_SCORED_SQL
from skyledger.sources.scratch import new_workspace
from skyledger.sources.tables import read_table

# Default report timestamp.
GENERATED_AT = datetime.combine(RUN_DATE, time(8), UTC)

_LATEST_UPDATE = f"(SELECT update_id FROM ({operations.OPS_LATEST_RUN_SQL}))"


def _section_sql(ctes: str, *select_clauses: str) -> str:
    """Build SQL that unions `select_clauses` and numbers the resulting rows in order.

    Each clause must select a sort key followed by severity, metric, value and detail.
    """
    columns = "place, severity, metric, value, detail"
    union_sql = " UNION ALL ".join(
        f"SELECT {index} AS part, * FROM (SELECT {clause}) AS lines({columns})"
        for index, clause in enumerate(select_clauses)
    )
    return f"""
    WITH {ctes}
    SELECT (row_number() OVER (ORDER BY part, place) - 1)::INT AS seq, severity, metric,
      value::VARCHAR AS value, detail
    FROM ({union_sql})
    """


def _format_thousands_sql(expr: str) -> str:
    return f"format('{{:,}}', ({expr})::BIGINT)"


def report_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest acquisition run's status counts and the months that landed or failed."""
    return sections.acquisition_section(read_table(spark, data_dir, "ingestion_events"))


REPORT_ACQUISITION_SQL = _section_sql(
    f"""run AS (
      FROM ({ACQUISITION_STATUS_COUNTS_SQL}) ORDER BY finished_at DESC, run_id DESC LIMIT 1)""",
    """0, if(run_failed, 'ERROR', 'INFO'), 'Months attempted', attempted::VARCHAR,
       'acquisition run ' || run_id FROM run""",
    "0, 'INFO', 'Landed', landed, '' FROM run",
    """0, if(not_published > 0, 'WARN', 'INFO'), 'Not published', not_published,
       'expected for recent months — self-heals next run' FROM run""",
    "0, if(run_failed, 'ERROR', 'INFO'), 'Failed', failed, '' FROM run",
    """(year || month)::INT, if(status = 'failed', 'ERROR', 'INFO'), year || '-' || month, status,
       ifnull(detail, '')
       FROM ingestion_events SEMI JOIN run USING (run_id) WHERE status IN ('landed', 'failed')""",
    """0, 'INFO', 'No acquisition history', '—', 'ingestion_events is empty'
       WHERE NOT EXISTS (FROM run)""",
)


def report_coverage(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the range of loaded months, gaps within that range and data freshness."""
    return sections.coverage_section(read_bronze(spark, data_dir), run_date)


REPORT_COVERAGE_SQL = _section_sql(
    f"""span AS (
      SELECT list(load_month ORDER BY load_month) FILTER (state = 'present') AS present,
        ifnull(list(load_month ORDER BY load_month) FILTER (state = 'gap'), []) AS gaps,
        count(*) FILTER (state = 'overdue') AS behind
      FROM ({quality.COVERAGE_MONTHS_SQL}) HAVING count(*) > 0)""",
    """0, 'INFO', 'Month range', present[1] || ' → ' || present[-1],
       len(present) || ' months present' FROM span""",
    """0, if(gaps = [], 'INFO', 'WARN'), 'Gaps inside range', len(gaps),
       if(gaps = [], 'none', array_to_string(gaps[:12], ', ')) FROM span""",
    f"""0, if(behind = 0, 'INFO', 'WARN'), 'Freshness',
       if(behind = 0, 'up to date', behind || ' month(s) behind'),
       'latest present ' || present[-1] || ', expected '
         || strftime(DATE '{RUN_DATE}' - INTERVAL 2 MONTH, '%Y-%m') FROM span""",
    "0, 'ERROR', 'Bronze is empty', '0', 'no months ingested' WHERE NOT EXISTS (FROM span)",
)


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze and silver row counts and report the latest update's expectation failures."""
    bronze = read_bronze(spark, data_dir)
    return sections.reconciliation_section(
        bronze,
        rules.clean_rows(bronze),
        rules.rejected_rows(bronze),
        lambda: read_table(spark, data_dir, "flow_events"),
    )


REPORT_RECONCILIATION_SQL = _section_sql(
    f"""sizes AS (SELECT count(*) AS total, count(rejection_reason) AS bad
                  FROM ({SILVER_SCORED_SQL})),
    results AS (FROM ({operations.OPS_EXPECTATIONS_SQL}) WHERE update_id = {_LATEST_UPDATE})""",
    f"0, 'INFO', 'Bronze rows', {_format_thousands_sql('total')}, '' FROM sizes",
    f"0, 'INFO', 'Silver clean', {_format_thousands_sql('total - bad')}, '' FROM sizes",
    f"0, 'INFO', 'Silver rejected', {_format_thousands_sql('bad')}, '' FROM sizes",
    "0, 'INFO', 'Bronze − Silver', '0', 'reconciles'",
    f"""rank() OVER (ORDER BY expectation), severity, 'Expectation: ' || expectation,
       {_format_thousands_sql("failed")} || ' failed', effect FROM results""",
    """0, 'INFO', 'Bronze expectations', 'none reported', 'no expectation metrics in this update'
       WHERE NOT EXISTS (FROM results)""",
)


def report_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently loaded month: rejection rate, drift, and broken, silent and new rules."""
    return sections.data_quality_section(read_scored(spark, data_dir))


REPORT_DATA_QUALITY_SQL = _section_sql(
    f"""chosen AS (
      SELECT {LOAD_MONTH} AS load_month FROM ({SILVER_CLEAN_SQL})
      ORDER BY ingested_at DESC, load_month DESC LIMIT 1),
    rate AS (FROM ({quality.DQ_REJECTION_RATE_SQL}) NATURAL JOIN chosen)""",
    "0, 'INFO', 'Month evaluated', load_month, '' FROM chosen",
    f"0, 'INFO', 'Rows evaluated', {_format_thousands_sql('total_rows')}, '' FROM rate",
    f"""0, severity, 'Rejection rate', rejection_pct || '%',
       'threshold 5.0% · ' || {_format_thousands_sql("rejected_rows")} || ' of ' || {_format_thousands_sql("total_rows")}
         || ' rows' FROM rate""",
    f"""0, severity, 'vs trailing average', if(drift_pp < 0, '-', '+') || abs(drift_pp) || 'pp',
       'this month ' || rejection_pct || '% · previous ' || prior_months || '-month avg '
         || trailing_pct || '%'
       FROM ({quality.DQ_REJECTION_DRIFT_SQL}) NATURAL JOIN chosen WHERE prior_months > 0""",
    f"""rule_rank, 'INFO', category || ' · ' || rule_name, {_format_thousands_sql("violations")}, ''
       FROM ({quality.DQ_RULE_COUNTS_SQL}) NATURAL JOIN chosen""",
    f"""0, 'INFO', 'Rules with zero failures', silent_count, silent_rules
       FROM ({quality.DQ_SILENT_RULES_SQL}) NATURAL JOIN chosen""",
    f"""0, 'WARN', 'New failure modes', count(*),
       'fired this month but not last: ' || string_agg(rule_code, ', ' ORDER BY rule_code)
       FROM ({quality.DQ_NEW_FAILURE_MODES_SQL}) NATURAL JOIN chosen HAVING count(*) > 0""",
    "0, 'ERROR', 'Silver is empty', '0', '' WHERE NOT EXISTS (FROM chosen)",
)


def report_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest update's refresh techniques, gold recomputes, flow durations and errors."""
    return sections.flows_section(read_table(spark, data_dir, "flow_events"))


REPORT_FLOWS_SQL = _section_sql(
    f"chosen AS (SELECT {_LATEST_UPDATE} AS update_id)",
    f"""rank() OVER (ORDER BY event_time, event_id), 'INFO', flow, technique, ''
       FROM ({operations.OPS_PLANNING_TECHNIQUE_SQL}) NATURAL JOIN chosen""",
    f"""0, 'WARN', 'Gold full recomputes', gold_recomputes,
       'incremental refresh regressed: ' || first_flows
       FROM ({operations.OPS_GOLD_RECOMPUTES_SQL}) NATURAL JOIN chosen WHERE gold_recomputes > 0""",
    f"""rank() OVER (ORDER BY seconds DESC, flow_name), 'INFO', flow_name || ' · duration',
       seconds || 's', {_format_thousands_sql("rows_out")} || ' rows written'
       FROM ({operations.OPS_FLOW_METRICS_SQL}) NATURAL JOIN chosen""",
    f"""0, if(count(position) > 0, 'ERROR', 'INFO'), 'Flow errors', count(position),
       ifnull(arg_min(message, position), 'none')
       FROM chosen NATURAL LEFT JOIN ({operations.OPS_FLOW_ERRORS_SQL})
       WHERE update_id IS NOT NULL GROUP BY update_id""",
    "0, 'WARN', 'No pipeline update found', '—', '' FROM chosen WHERE update_id IS NULL",
)


def report_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold tables and report each table's row count and freshness relative to silver."""
    gold = build_gold_tables(spark, data_dir)
    return sections.gold_section(
        gold.read, STANDARD_TABLES, read_clean(spark, data_dir)
    )


REPORT_GOLD_SQL = _section_sql(
    f"""silver AS (
      SELECT max(({LOAD_MONTH} || '-01')::DATE) AS first_day FROM ({SILVER_CLEAN_SQL}))""",
    *(
        f"""0, if(size = 0 OR behind > 0, 'WARN', 'INFO'), '{name}', {_format_thousands_sql("size")} || ' rows',
        CASE WHEN size = 0 THEN 'EMPTY'
             WHEN behind > 0 THEN 'lags Silver by ' || behind || ' month(s)'
             ELSE ifnull(strftime(latest, 'through %Y-%m'), '') END
        FROM (
          SELECT *, date_diff('month', latest, (FROM silver)) AS behind
          FROM (SELECT count(*) AS size, max(make_date(year, month, 1)) AS latest FROM ({sql})))"""
        for name, sql in GOLD_TABLE_SQL.items()
    ),
)


def report_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest month's flight count to the trailing average and list missing airlines."""
    return sections.volume_section(
        volume.airline_headlines(read_clean(spark, data_dir))
    )


REPORT_VOLUME_SQL = _section_sql(
    f"""months AS MATERIALIZED ({quality.VOLUME_ANOMALY_SQL}),
    latest AS (FROM months WHERE prior_months > 0 ORDER BY year DESC, month DESC LIMIT 1)""",
    f"""0, severity, 'Flights vs trailing average',
       if(deviation_pct < 0, '-', '+') || round(abs(deviation_pct)::DECIMAL(30, 10), 1) || '%',
       {_format_thousands_sql("flights")} || ' this month · ' || {_format_thousands_sql("round(trailing_avg)")}
         || ' avg of previous ' || prior_months
         || if(severity = 'INFO', '', ' — possible partial file') FROM latest""",
    f"""0, if(count(reporting_airline) > 0, 'WARN', 'INFO'), 'Carriers dropped out',
       count(reporting_airline),
       ifnull(array_to_string(list_sort(list(reporting_airline))[:10], ', '), 'none')
       FROM latest NATURAL LEFT JOIN ({quality.CARRIERS_DROPPED_SQL}) GROUP BY year""",
    """0, 'INFO', 'Insufficient history', count(*), 'need 2+ months to compare'
       FROM months HAVING count(*) < 2""",
)


def run_summary(
    spark: SparkSession, data_dir: str, generated_at: datetime = GENERATED_AT
) -> DataFrame:
    """Build the gold tables, then generate the full report and append it to a history table."""
    bronze = read_bronze(spark, data_dir)
    sources = ReportSources(
        bronze=lambda: bronze,
        clean=lambda: rules.clean_rows(bronze),
        rejected=lambda: rules.rejected_rows(bronze),
        acquisition_events=lambda: read_table(spark, data_dir, "ingestion_events"),
        flow_events=lambda: read_table(spark, data_dir, "flow_events"),
        gold=build_gold_tables(spark, data_dir),
    )
    return write_report(sources, new_workspace(spark, "run_reports"), generated_at)


_SECTION_SQL = {
    "2. Acquisition": REPORT_ACQUISITION_SQL,
    "3. Coverage": REPORT_COVERAGE_SQL,
    "4. Reconciliation": REPORT_RECONCILIATION_SQL,
    "5. Data quality": REPORT_DATA_QUALITY_SQL,
    "6. Pipeline": REPORT_FLOWS_SQL,
    "7. Gold": REPORT_GOLD_SQL,
    "8. Volume": REPORT_VOLUME_SQL,
}

RUN_SUMMARY_SQL = f"""
WITH body AS MATERIALIZED (
  {" UNION ALL ".join(f"SELECT '{title}' AS section, * FROM ({sql})" for title, sql in _SECTION_SQL.items())}
),
ids AS ({operations.OPS_LATEST_RUN_SQL}),
tally AS (
  SELECT count(*) FILTER (severity = 'ERROR') AS errors,
    count(*) FILTER (severity = 'WARN') AS warnings,
    if(errors > 0, 3, if(warnings > 0, 2, 1)) AS worst
  FROM body
),
report AS (
  FROM body
  UNION ALL SELECT '1. Verdict', 0, ['INFO', 'WARN', 'ERROR'][worst], 'Overall status',
    ['OK', 'WARN', 'FAIL'][worst], errors || ' error(s), ' || warnings || ' warning(s)' FROM tally
  UNION ALL SELECT '1. Verdict', 1, 'INFO', 'Pipeline update', ifnull(update_id, '—'), '' FROM ids
  UNION ALL SELECT '1. Verdict', 2, 'INFO', 'Acquisition run', ifnull(acquisition_run, '—'), ''
    FROM ids
  UNION ALL SELECT '1. Verdict', 3, 'INFO', 'Generated at', '{GENERATED_AT:%Y-%m-%d %H:%M} UTC', ''
)
SELECT ifnull((SELECT run_id FROM ids), '{GENERATED_AT.isoformat()}') AS run_id,
  TIMESTAMPTZ '{GENERATED_AT}' AS generated_at, section,
  (row_number() OVER (ORDER BY section, seq) - 1)::INT AS seq, severity,
  list_position(['INFO', 'WARN', 'ERROR'], severity) AS severity_rank, metric, value, detail
FROM report
"""
