"""Monitoring and alerting queries over the pipeline event log and run report history."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import alerts, flow_log
from skyledger.sources.tables import read_table

# Flatten the event log's origin struct, null out invalid JSON and extract output row counts.
EVENTS_SQL = """
SELECT *, origin.update_id, origin.flow_name, if(json_valid(details), details, NULL) AS document,
  document -> '$.flow_progress.metrics.num_output_rows' AS reported,
  if(event_type = 'flow_progress' AND regexp_full_match(reported, '-?[0-9]+|"[0-9]+"'),
     ifnull(try_cast(trim(reported, '"') AS BIGINT), 0), 0) AS written
FROM flow_events
"""


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_events")


def _read_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_reports")


def ops_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest pipeline update and acquisition run, which a new report would cover."""
    acquisition_events = read_table(spark, data_dir, "ingestion_events")
    return flow_log.latest_run(_events(spark, data_dir), acquisition_events)


OPS_LATEST_RUN_SQL = """
SELECT ifnull(update_id, acquisition_run) AS run_id, *
FROM (
  SELECT last(origin.update_id ORDER BY event_time, event_id) AS update_id,
    max(event_time) AS update_time
  FROM flow_events)
POSITIONAL JOIN (
  SELECT last(run_id ORDER BY event_time, run_id) AS acquisition_run,
    max(event_time) AS acquisition_time
  FROM ingestion_events)
"""


def ops_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum passed and failed record counts per update and expectation."""
    return flow_log.expectation_totals(_events(spark, data_dir))


def _records(field: str) -> str:
    extract_integer_sql = f"regexp_extract(entry -> '{field}', '^-?[0-9]+$')"
    return f"ifnull(sum(try_cast({extract_integer_sql} AS BIGINT)), 0)::BIGINT"


OPS_EXPECTATIONS_SQL = f"""
SELECT update_id, entry ->> 'name' AS expectation,
  {_records("passed_records")} AS passed, {_records("failed_records")} AS failed,
  if(failed = 0, 'INFO', 'WARN') AS severity,
  CASE WHEN failed = 0 THEN 'clean'
       WHEN expectation = 'valid_partition' THEN 'rows DROPPED before Silver'
       ELSE 'retained, warning only' END AS effect
FROM (
  SELECT update_id, unnest(document -> '$.flow_progress.data_quality.expectations[*]') AS entry
  FROM ({EVENTS_SQL}) WHERE event_type = 'flow_progress' AND update_id IS NOT NULL)
WHERE expectation IS NOT NULL GROUP BY update_id, expectation
"""


def ops_planning_technique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the flow name and refresh technique from each planning message."""
    return flow_log.planning_techniques(_events(spark, data_dir))


OPS_PLANNING_TECHNIQUE_SQL = """
SELECT event_id, event_time, origin.update_id,
  ifnull(string_split(text, '''')[2], text[:60]) AS flow,
  ifnull(string_split(string_split(text, 'executed as ')[2:][-1], '.')[1], '?') AS technique,
  technique = 'COMPLETE_RECOMPUTE' AND contains(flow, '.gold.') AS gold_recompute
FROM (SELECT *, ifnull(message, '') AS text FROM flow_events)
WHERE event_type = 'planning_information'
"""


def ops_gold_recomputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gold table refreshes that fell back to a full recompute in each update."""
    return flow_log.gold_recomputes(_events(spark, data_dir))


OPS_GOLD_RECOMPUTES_SQL = f"""
SELECT update_id, count(*) AS plans, count(*) FILTER (gold_recompute) AS gold_recomputes,
  ifnull(array_to_string(
    (list(flow ORDER BY event_time, event_id) FILTER (gold_recompute))[:6], ', '), '')
    AS first_flows,
  if(gold_recomputes > 0, 'WARN', 'INFO') AS severity
FROM ({OPS_PLANNING_TECHNIQUE_SQL}) WHERE update_id IS NOT NULL GROUP BY update_id
"""


def ops_flow_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and output row count per update and flow."""
    return flow_log.flow_metrics(_events(spark, data_dir))


OPS_FLOW_METRICS_SQL = f"""
SELECT update_id, flow_name, count(*) AS events, min(event_time) AS started_at,
  (epoch_us(max(event_time)) - epoch_us(started_at)) // 1000000 AS seconds,
  sum(written)::BIGINT AS rows_out
FROM ({EVENTS_SQL})
WHERE event_type = 'flow_progress' AND update_id IS NOT NULL AND flow_name IS NOT NULL
GROUP BY update_id, flow_name
"""


def ops_flow_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent error messages for each update."""
    return flow_log.flow_errors(_events(spark, data_dir))


OPS_FLOW_ERRORS_SQL = f"""
SELECT update_id,
  row_number() OVER (PARTITION BY update_id ORDER BY event_time DESC, event_id DESC)::INT
    AS position,
  event_id, event_time, flow_name, ifnull(message, '')[:300] AS message,
  count(*) OVER (PARTITION BY update_id) AS update_errors
FROM ({EVENTS_SQL}) WHERE level = 'ERROR' AND update_id IS NOT NULL QUALIFY position <= 5
"""


def ops_flow_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each flow's duration to its trailing six-run average and add its refresh technique."""
    return flow_log.flow_slowdowns(_events(spark, data_dir))


OPS_FLOW_SLOWDOWNS_SQL = f"""
SELECT update_id, flow_name, seconds,
  avg(seconds) OVER (PARTITION BY flow_name ORDER BY started_at, update_id
                     ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS trailing_seconds,
  seconds / nullif(trailing_seconds, 0) AS slowdown, technique
FROM ({OPS_FLOW_METRICS_SQL}) LEFT JOIN (
  SELECT update_id, flow AS flow_name, last(technique ORDER BY event_time, event_id) AS technique
  FROM ({OPS_PLANNING_TECHNIQUE_SQL}) GROUP BY ALL
) USING (update_id, flow_name)
"""


def alert_latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run report, sorted and formatted for the alert message."""
    return alerts.alert_message(_read_run_reports(spark, data_dir))


_ALERT_LINES = """
SELECT * FROM run_reports QUALIFY rank() OVER (ORDER BY generated_at DESC) = 1
ORDER BY seq LIMIT 100
"""

ALERT_LATEST_REPORT_SQL = f"""
SELECT seq, ifnull(map(['ERROR', 'WARN'], ['🔴', '🟡'])[severity], '🟢') AS status,
  section, metric, value, detail, severity_rank
FROM ({_ALERT_LINES}) ORDER BY seq
"""


def alert_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the latest report triggers an alert at each of the three severity thresholds."""
    return alerts.alert_condition(_read_run_reports(spark, data_dir))


ALERT_CONDITION_SQL = f"""
SELECT threshold, threshold = 2 AS configured, * EXCLUDE (threshold),
  ifnull(max_severity_rank >= threshold, false) AS fires
FROM (
  SELECT unnest([1, 2, 3]) AS threshold, any_value(run_id) AS run_id,
    any_value(generated_at) AS generated_at, max(severity_rank) AS max_severity_rank
  FROM ({_ALERT_LINES}))
"""


def report_history_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per run with its verdict and rejection rate, for a dashboard."""
    return alerts.history_trend(_read_run_reports(spark, data_dir))


REPORT_HISTORY_TREND_SQL = """
WITH runs AS (
  SELECT run_id, generated_at, count(*) OVER (PARTITION BY run_id) AS reports,
    arg_min(value, seq) FILTER (metric = 'Overall status') AS verdict,
    count(*) FILTER (severity = 'ERROR' AND section <> '1. Verdict') AS errors,
    count(*) FILTER (severity = 'WARN' AND section <> '1. Verdict') AS warnings,
    try_cast(regexp_extract(arg_min(value, seq) FILTER (metric = 'Rejection rate'),
                            '^([0-9]+([.][0-9]+)?)%$', 1) AS DECIMAL(18, 9)) AS rate
  FROM run_reports GROUP BY run_id, generated_at
  QUALIFY generated_at = max(generated_at) OVER (PARTITION BY run_id)
)
SELECT * EXCLUDE (rate), rate::DOUBLE AS rejection_pct,
  round(rate - lag(rate IGNORE NULLS) OVER (ORDER BY generated_at), 2)::DOUBLE AS rejection_change
FROM runs
"""
