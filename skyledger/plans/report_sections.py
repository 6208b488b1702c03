"""The sections of the run report.

Each section builder returns its lines as (seq, severity, metric, value, detail), with `seq`
starting at 0. Keep the labels stable: dashboards and the report history use them as lookup keys.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    format_number,
    format_string,
    lit,
    max_by,
    min_by,
    posexplode,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from skyledger.functions.flights import sum_if
from skyledger.functions.months import format_month, latest_published_month, month_key
from skyledger.functions.severity import ERROR, INFO, WARN, severity_if
from skyledger.operators import coverage, flow_log, quality, volume
from skyledger.operators.acquisition_log import latest_acquisition, outcome_counts
from skyledger.operators.alerts import REJECTION_METRIC
from skyledger.operators.ordering import with_row_index
from skyledger.operators.rules import RULES, Rule, get_rule_category, code_of
from skyledger.sources.downloads import FAILED, LANDED, NOT_PUBLISHED
from skyledger.sources.scratch import materialize, materialize_counted

EMPTY_PLACEHOLDER = "—"
MAX_LISTED_GAPS = 12
MAX_LISTED_CARRIERS = 10
SHORT_ERROR_CHARS = 200

Text = Column | str

# Returns the ID of the latest run in an event log.
IdFinder = Callable[[DataFrame], str | None]


def line(metric: Text, value: Text, detail: Text = "", severity: Text = INFO) -> Column:
    """Build one report line as a struct. Strings are treated as literals, not column names."""
    field_values = {
        "severity": severity,
        "metric": metric,
        "value": value,
        "detail": detail,
    }
    fields = [
        lit(field_value).cast("string").alias(name)
        for name, field_value in field_values.items()
    ]
    return struct(*fields).alias("line")


def build_static_section(spark: SparkSession, *lines: Column) -> DataFrame:
    """Build a section from lines that do not depend on any table."""
    return _explode_section_lines(spark.range(1, numPartitions=1), array(*lines))


def _explode_section_lines(summary: DataFrame, lines: Column) -> DataFrame:
    """Explode the `lines` array of a single-row summary into a section, skipping nulls."""
    numbered = summary.select(posexplode(array_compact(lines)).alias("seq", "line"))
    return numbered.select("seq", "line.*")


def _concat_section_parts(*parts: DataFrame) -> DataFrame:
    """Concatenate parts into a section. Each has a `line` column and is sorted by the others."""
    keyed_parts = []
    for index, part in enumerate(parts):
        sort_key = struct(lit(0), *(name for name in part.columns if name != "line"))
        keyed_parts.append(part.select("line", sort_key.alias(f"order_{index}")))
    lines = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), keyed_parts
    )
    order_by = [asc_nulls_last(name) for name in lines.columns[1:]]
    return with_row_index(lines, order_by, "seq").select(
        col("seq").cast("int"), "line.*"
    )


def _format_thousands(number: Text) -> Column:
    return format_number(number, 0)


def _format_decimal(number: Text, sign: str = "") -> Column:
    """Format a number with two decimal places, dropping the second if it is zero."""
    return regexp_replace(format_string(f"%{sign}.2f", number), "0$", "")


def _format_list(items: Column, limit: int) -> Column:
    joined = array_join(F.slice(sort_array(items), 1, limit), ", ")
    return when(size(items) > 0, joined).otherwise("none")


def acquisition_section(
    events: DataFrame, find_run_id: IdFinder = latest_acquisition
) -> DataFrame:
    """Report the latest acquisition's counts by outcome, then the months that landed or failed."""
    run_id = find_run_id(events)
    if run_id is None:
        no_history_line = line(
            "No acquisition history", EMPTY_PLACEHOLDER, "ingestion_events is empty"
        )
        return build_static_section(events.sparkSession, no_history_line)

    run_events = events.filter(col("run_id") == run_id)
    failure_severity = severity_if(col(FAILED) > 0, ERROR)
    count_lines = array(
        line(
            "Months attempted",
            col("attempted"),
            f"acquisition run {run_id}",
            failure_severity,
        ),
        line("Landed", col(LANDED)),
        line(
            "Not published",
            col(NOT_PUBLISHED),
            "expected for recent months — self-heals next run",
            severity_if(col(NOT_PUBLISHED) > 0, WARN),
        ),
        line("Failed", col(FAILED), severity=failure_severity),
    )
    status = col("status")
    detail = coalesce("detail", lit(""))
    outcome_line = line(
        month_key(), status, detail, severity_if(status == FAILED, ERROR)
    )
    return _concat_section_parts(
        run_events.agg(*outcome_counts()).select(
            posexplode(count_lines).alias("place", "line")
        ),
        run_events.filter(status.isin(LANDED, FAILED)).select(
            "year", "month", "status", "detail", outcome_line
        ),
    )


def coverage_section(bronze: DataFrame, run_date: date) -> DataFrame:
    """Report the range of loaded months, any gaps in it, and how far it lags the publisher."""

    def collect_months(state: str) -> Column:
        return collect_list(when(col("state") == state, col("load_month"))).alias(state)

    summary = coverage.coverage_months(bronze, run_date).agg(
        *map(collect_months, ("present", "gap", "overdue"))
    )
    first_month = array_min("present")
    last_month = array_max("present")
    gap_count = size("gap")
    months_behind = size("overdue")
    expected_month = format_month(latest_published_month(run_date))
    lines = array(
        line(
            "Month range",
            format_string("%s → %s", first_month, last_month),
            format_string("%d months present", size("present")),
        ),
        line(
            "Gaps inside range",
            gap_count,
            _format_list(col("gap"), MAX_LISTED_GAPS),
            severity_if(gap_count > 0, WARN),
        ),
        line(
            "Freshness",
            when(months_behind == 0, "up to date").otherwise(
                format_string("%d month(s) behind", months_behind)
            ),
            format_string(f"latest present %s, expected {expected_month}", last_month),
            severity_if(months_behind > 0, WARN),
        ),
    )
    no_data_lines = array(line("Bronze is empty", "0", "no months ingested", ERROR))
    return _explode_section_lines(
        summary, when(last_month.isNull(), no_data_lines).otherwise(lines)
    )


def reconciliation_section(
    bronze: DataFrame,
    clean: DataFrame,
    rejected: DataFrame,
    read_log: Callable[[], DataFrame],
    find_update_id: IdFinder = flow_log.latest_update,
) -> DataFrame:
    """Reconcile bronze and silver row counts, then report the latest update's expectation results.

    The flow event log is read here so that the counts are still reported if it is unreadable.
    """
    layer_counts = coverage.count_layers(bronze, clean, rejected)
    totals = layer_counts.agg(
        *(sum_if(lit(True), name).alias(name) for name in layer_counts.columns[1:])
    )
    row_count_diff = col("bronze_rows") - col("clean_rows") - col("rejected_rows")
    count_lines = array(
        line("Bronze rows", _format_thousands("bronze_rows")),
        line("Silver clean", _format_thousands("clean_rows")),
        line("Silver rejected", _format_thousands("rejected_rows")),
        line(
            "Bronze − Silver",
            _format_thousands(row_count_diff),
            when(row_count_diff == 0, "reconciles").otherwise(
                "silver must hold every bronze row once"
            ),
            severity_if(row_count_diff != 0, ERROR),
        ),
    )
    return _concat_section_parts(
        totals.select(posexplode(count_lines).alias("place", "line")),
        _expectation_lines(bronze.sparkSession, read_log, find_update_id),
    )


def _expectation_lines(
    spark: SparkSession, read_log: Callable[[], DataFrame], find_update_id: IdFinder
) -> DataFrame:
    try:
        events = read_log()
        update_events = events.filter(col("origin.update_id") == find_update_id(events))
        totals, expectation_count = materialize_counted(
            flow_log.expectation_totals(update_events)
        )
    except Exception as error:
        fallback_line = line(
            "Bronze expectations", "unavailable", str(error)[:SHORT_ERROR_CHARS], WARN
        )
    else:
        if expectation_count:
            metric = format_string("Expectation: %s", "expectation")
            value = format_string("%s failed", _format_thousands("failed"))
            result_line = line(metric, value, col("effect"), col("severity"))
            return totals.select("expectation", result_line)
        fallback_line = line(
            "Bronze expectations",
            "none reported",
            "no expectation metrics in this update",
        )
    return spark.range(1, numPartitions=1).select(fallback_line)


def data_quality_section(scored: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The month that last got clean rows: its rejection rate, drift, and the rules it broke."""
    monthly_stats = quality.monthly_quality(scored, rules).filter(col("clean_rows") > 0)
    latest_month = max_by(
        struct(*monthly_stats.columns), struct("last_clean_load", "load_month")
    )
    summary = monthly_stats.agg(latest_month.alias("month")).select("month.*")

    rejection_rate = _format_decimal("rejection_pct")
    total_rows = _format_thousands("total_rows")
    rate_detail = format_string(
        f"threshold {quality.REJECTION_CEILING_PCT}%% · %s of %s rows",
        _format_thousands("rejected_rows"),
        total_rows,
    )
    drift_detail = format_string(
        "this month %s%% · previous %d-month avg %s%%",
        rejection_rate,
        "prior_months",
        _format_decimal("trailing_pct"),
    )
    drift = format_string("%spp", _format_decimal("drift_pp", sign="+"))
    overview_lines = array(
        line("Month evaluated", col("load_month")),
        line("Rows evaluated", total_rows),
        line(
            REJECTION_METRIC,
            format_string("%s%%", rejection_rate),
            rate_detail,
            col("rate_severity"),
        ),
        when(
            col("prior_months") > 0,
            line("vs trailing average", drift, drift_detail, col("drift_severity")),
        ),
    )
    no_data_lines = array(line("Silver is empty", "0", severity=ERROR))
    lines = concat(overview_lines, _rule_lines(rules))
    return _explode_section_lines(
        summary, when(col("load_month").isNull(), no_data_lines).otherwise(lines)
    )


def _rule_lines(rules: Sequence[Rule]) -> Column:
    def build_violation_line(rule: Column) -> Column:
        category = get_rule_category(code_of(rule.rule_name), rules)
        return line(
            concat_ws(" · ", category, rule.rule_name),
            _format_thousands(rule.violations),
        )

    new_codes = array_join(sort_array(transform("new_rules.rule_name", code_of)), ", ")
    new_failure_detail = format_string("fired this month but not last: %s", new_codes)
    new_failure_count = size("new_rules")
    summary_lines = array(
        line(
            "Rules with zero failures",
            size("silent_codes"),
            quality.format_silent_rules(),
        ),
        when(
            new_failure_count > 0,
            line("New failure modes", new_failure_count, new_failure_detail, WARN),
        ),
    )
    return concat(transform("broken_rules", build_violation_line), summary_lines)


def flows_section(
    events: DataFrame, find_update_id: IdFinder = flow_log.latest_update
) -> DataFrame:
    """Report the latest update's refresh techniques, full gold recomputes, durations and errors."""
    update_id = find_update_id(events)
    if update_id is None:
        no_update_line = line(
            "No pipeline update found", EMPTY_PLACEHOLDER, severity=WARN
        )
        return build_static_section(events.sparkSession, no_update_line)

    update_events = materialize(events.filter(col("origin.update_id") == update_id))
    techniques = flow_log.planning_techniques(update_events).select(
        "event_time", "event_id", line(col("flow"), col("technique"))
    )
    recompute_detail = format_string("incremental refresh regressed: %s", "first_flows")
    recomputes = (
        flow_log.gold_recomputes(update_events)
        .filter(col("gold_recomputes") > 0)
        .select(
            line("Gold full recomputes", col("gold_recomputes"), recompute_detail, WARN)
        )
    )
    duration_line = line(
        format_string("%s · duration", "flow_name"),
        format_string("%ds", "seconds"),
        format_string("%s rows written", _format_thousands("rows_out")),
    )
    durations = flow_log.flow_metrics(update_events).select(
        (-col("seconds")).alias("longest_first"), "flow_name", duration_line
    )
    error_count = count("*")
    latest_message = coalesce(min_by("message", "position"), lit("none"))
    errors = flow_log.flow_errors(update_events).agg(
        line(
            "Flow errors",
            error_count,
            latest_message,
            severity_if(error_count > 0, ERROR),
        )
    )
    return _concat_section_parts(techniques, recomputes, durations, errors)


def gold_section(
    read_table: Callable[[str], DataFrame], table_names: Sequence[str], clean: DataFrame
) -> DataFrame:
    """Report each gold table's row count and its freshness relative to the latest silver load."""
    state = col("state")
    row_count_text = format_string("%s rows", _format_thousands("row_count"))
    detail = (
        when(state == "unreadable", substring("error", 1, SHORT_ERROR_CHARS))
        .when(state == "empty", "EMPTY")
        .when(
            state == "lagging",
            format_string("lags Silver by %d month(s)", "lag_months"),
        )
        .otherwise(coalesce(concat(lit("through "), "latest_month"), lit("")))
    )
    return coverage.gold_freshness(read_table, table_names, clean).select(
        (array_position(lit(list(table_names)), col("table_name")) - 1)
        .cast("int")
        .alias("seq"),
        "severity",
        col("table_name").alias("metric"),
        when(state == "unreadable", state).otherwise(row_count_text).alias("value"),
        detail.alias("detail"),
    )


def volume_section(scorecard: DataFrame) -> DataFrame:
    """Compare the latest month's flights with the trailing average, and list dropped carriers."""
    scorecard = materialize(
        scorecard.select("year", "month", "reporting_airline", "total_flights")
    )
    month_window = Window.partitionBy("year", "month").orderBy("reporting_airline")
    listed_carrier = when(col("place") <= MAX_LISTED_CARRIERS, col("reporting_airline"))
    dropped_carriers = (
        volume.carriers_dropped(scorecard)
        .withColumn("place", row_number().over(month_window))
        .groupBy("year", "month")
        .agg(count("*").alias("gone"), collect_list(listed_carrier).alias("dropped"))
    )
    monthly_stats = volume.volume_anomaly(scorecard).join(
        dropped_carriers, ["year", "month"], "left"
    )
    latest_month = max_by(
        struct(*monthly_stats.columns), struct("year", "month")
    ).alias("latest")
    summary = monthly_stats.agg(count("*").alias("months"), latest_month).select(
        "months", "latest.*"
    )

    severity = col("severity")
    deviation = col("deviation_pct")
    sign = when(deviation < 0, "-").otherwise("+")
    comparison = format_string(
        "%s this month · %s avg of previous %d%s",
        _format_thousands("flights"),
        _format_thousands(F.round("trailing_avg")),
        "prior_months",
        when(severity == INFO, "").otherwise(" — possible partial file"),
    )
    dropped_count = coalesce("gone", lit(0))
    lines = array(
        line(
            "Flights vs trailing average",
            format_string("%s%.1f%%", sign, F.round(F.abs(deviation), 1)),
            comparison,
            severity,
        ),
        line(
            "Carriers dropped out",
            dropped_count,
            _format_list(col("dropped"), MAX_LISTED_CARRIERS),
            severity_if(dropped_count > 0, WARN),
        ),
    )
    insufficient_history_lines = array(
        line("Insufficient history", col("months"), "need 2+ months to compare")
    )
    return _explode_section_lines(
        summary, when(col("months") < 2, insufficient_history_lines).otherwise(lines)
    )
