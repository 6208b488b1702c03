"""Alerts and run-over-run trends derived from the run report history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    regexp_extract,
    sequence,
    struct,
    when,
)

from skyledger.functions.severity import ERROR, SEVERITIES, WARN
from skyledger.operators.ordering import with_trailing_aggregates

MAX_ALERT_LINES = 100
ALERT_THRESHOLD = 2

# Section and metric labels used to look up lines in stored reports.
VERDICT_SECTION = "1. Verdict"
VERDICT_METRIC = "Overall status"
REJECTION_METRIC = "Rejection rate"


def _latest_report_lines(reports: DataFrame) -> DataFrame:
    """Return the first lines of the latest report, chosen by time because reruns share a run_id."""
    latest_time = reports.agg(F.max("generated_at")).scalar()
    return (
        reports.filter(col("generated_at") == latest_time)
        .orderBy("seq")
        .limit(MAX_ALERT_LINES)
    )


def alert_message(reports: DataFrame) -> DataFrame:
    """Format the latest report as ordered alert lines, each with a status icon."""
    severity = col("severity")
    status_icon = (
        when(severity == ERROR, "🔴").when(severity == WARN, "🟡").otherwise("🟢")
    )
    return _latest_report_lines(reports).select(
        "seq",
        status_icon.alias("status"),
        "section",
        "metric",
        "value",
        "detail",
        "severity_rank",
    )


def alert_condition(
    reports: DataFrame, configured_threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Evaluate whether the latest report fires the alert at each severity rank threshold."""
    report_summary = _latest_report_lines(reports).agg(
        F.max("run_id").alias("run_id"),
        F.max("generated_at").alias("generated_at"),
        F.max("severity_rank").alias("max_severity_rank"),
    )
    threshold = col("threshold")
    thresholds = sequence(lit(1), lit(len(SEVERITIES)))
    return report_summary.withColumn("threshold", explode(thresholds)).select(
        threshold,
        (threshold == configured_threshold).alias("configured"),
        *report_summary.columns,
        coalesce(col("max_severity_rank") >= threshold, lit(False)).alias("fires"),
    )


def report_alerts(reports: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Return one alert per report with a line at or above `threshold`. Supports streaming input."""
    flagged = reports.filter(col("severity_rank") >= threshold)
    return flagged.groupBy("generated_at", "run_id").agg(
        F.max("severity_rank").alias("max_severity_rank"),
        count("*").alias("flagged_lines"),
    )


def _first_metric_value(metric: str) -> Column:
    return min_by("value", when(col("metric") == metric, col("seq")))


def history_trend(reports: DataFrame) -> DataFrame:
    """One line per run, from its newest report: verdict, findings and the rejection rate."""
    is_finding = col("section") != VERDICT_SECTION
    summary = struct(
        "generated_at",
        _first_metric_value(VERDICT_METRIC).alias("verdict"),
        count_if(is_finding & (col("severity") == ERROR)).alias("errors"),
        count_if(is_finding & (col("severity") == WARN)).alias("warnings"),
        regexp_extract(
            _first_metric_value(REJECTION_METRIC), r"^([0-9]+(\.[0-9]+)?)%\z", 1
        ).alias("rate"),
    )
    runs = (
        reports.groupBy("run_id", "generated_at")
        .agg(summary.alias("summary"))
        .groupBy("run_id")
        .agg(count("*").alias("reports"), F.max("summary").alias("newest"))
        .select("run_id", "reports", "newest.*")
        .withColumn("rejection_pct", col("rate").try_cast("double"))
        .withColumn("has_rate", col("rejection_pct").isNotNull())
        .withColumn("rate", col("rate").try_cast("decimal(37,18)"))
    )
    runs = with_trailing_aggregates(
        runs, ["has_rate"], ["generated_at"], 1, {"previous": F.max("rate")}
    )
    return runs.select(
        "run_id",
        "generated_at",
        "reports",
        "verdict",
        "errors",
        "warnings",
        "rejection_pct",
        F.round(col("rate") - col("previous"), 2)
        .cast("double")
        .alias("rejection_change"),
    )
