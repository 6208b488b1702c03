"""Analyses of the flow event log.

An update refreshes all layers once; a flow writes one table within it. The log can be heavily
skewed towards one update, so an update's events are only aggregated or limited to the top N, both
of which Spark does before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    max_by,
    row_number,
    sort_array,
    split_part,
    struct,
    substring,
    substring_index,
    try_divide,
    try_sum,
    try_variant_get,
    when,
)

from skyledger.functions.event_details import (
    expectation_entries,
    integer_field,
    rows_written,
)
from skyledger.functions.months import utc_date
from skyledger.functions.severity import ERROR, WARN, severity_if
from skyledger.operators.acquisition_log import run_recency
from skyledger.operators.ordering import with_trailing_aggregates

PROGRESS = "flow_progress"
PLANNING = "planning_information"
COMPLETE_RECOMPUTE = "COMPLETE_RECOMPUTE"
TECHNIQUE_MARKER = "executed as "
DROPPING_EXPECTATION = "valid_partition"

MAX_LISTED_ERRORS = 5
MAX_LISTED_RECOMPUTES = 6
ERROR_MESSAGE_CHARS = 300
UNNAMED_FLOW_CHARS = 60


def _flatten_origin(events: DataFrame) -> DataFrame:
    return events.select("*", "origin.update_id", "origin.flow_name")


def _filter_update_events(events: DataFrame, condition: Column) -> DataFrame:
    return _flatten_origin(events).filter(condition & col("update_id").isNotNull())


def expectation_totals(events: DataFrame) -> DataFrame:
    """Count the records that passed and failed each expectation, per update."""
    entry = col("entry")
    totals = (
        _filter_update_events(events, col("event_type") == PROGRESS)
        .select("update_id", explode(expectation_entries()).alias("entry"))
        .withColumn("expectation", try_variant_get(entry, "$.name", "string"))
        .filter(col("expectation").isNotNull())
        .groupBy("update_id", "expectation")
        .agg(
            try_sum(integer_field(entry, "passed_records")).alias("passed"),
            try_sum(integer_field(entry, "failed_records")).alias("failed"),
        )
    )
    effect = (
        when(col("failed") == 0, "clean")
        .when(col("expectation") == DROPPING_EXPECTATION, "rows DROPPED before Silver")
        .otherwise("retained, warning only")
    )
    return totals.withColumns(
        {"severity": severity_if(effect != "clean", WARN), "effect": effect}
    )


def planning_techniques(events: DataFrame) -> DataFrame:
    """Parse the flow name and refresh technique from each planning message."""
    message = coalesce("message", lit(""))
    quoted_name = split_part(message, lit("'"), lit(2))
    flow = when(message.contains("'"), quoted_name).otherwise(
        substring(message, 1, UNNAMED_FLOW_CHARS)
    )
    parsed_technique = substring_index(
        substring_index(message, TECHNIQUE_MARKER, -1), ".", 1
    )
    technique = when(message.contains(TECHNIQUE_MARKER), parsed_technique).otherwise(
        "?"
    )
    return events.filter(col("event_type") == PLANNING).select(
        "event_id",
        "event_time",
        "origin.update_id",
        flow.alias("flow"),
        technique.alias("technique"),
        ((technique == COMPLETE_RECOMPUTE) & flow.contains(".gold.")).alias(
            "gold_recompute"
        ),
    )


def gold_recomputes(events: DataFrame) -> DataFrame:
    """Count the fully recomputed gold flows per update and list the first few."""
    plans = planning_techniques(events).filter(col("update_id").isNotNull())
    counts = plans.groupBy("update_id").agg(
        count("*").alias("plans"), count_if("gold_recompute").alias("gold_recomputes")
    )
    oldest_first = Window.partitionBy("update_id").orderBy("event_time", "event_id")
    flows = sort_array(collect_list(struct("place", "flow")))["flow"]
    first_flows = (
        plans.filter("gold_recompute")
        .withColumn("place", row_number().over(oldest_first))
        .filter(col("place") <= MAX_LISTED_RECOMPUTES)
        .groupBy("update_id")
        .agg(array_join(flows, ", ").alias("first_flows"))
    )
    return (
        counts.join(first_flows, "update_id", "left")
        .fillna({"first_flows": ""})
        .withColumn("severity", severity_if(col("gold_recomputes") > 0, WARN))
    )


def flow_metrics(events: DataFrame) -> DataFrame:
    """Compute the duration in whole seconds and the rows written, per update and flow."""
    is_flow_progress = (col("event_type") == PROGRESS) & col("flow_name").isNotNull()
    by_flow = _filter_update_events(events, is_flow_progress).groupBy(
        "update_id", "flow_name"
    )
    return by_flow.agg(
        count("*").alias("events"),
        F.min("event_time").alias("started_at"),
        expr(
            "(unix_micros(max(event_time)) - unix_micros(min(event_time))) div 1000000"
        ).alias("seconds"),
        try_sum(rows_written()).alias("rows_out"),
    )


def flow_errors(events: DataFrame) -> DataFrame:
    """Return the latest few error messages for each update, with its total error count."""
    errors = _filter_update_events(events, col("level") == ERROR)
    newest_first = Window.partitionBy("update_id").orderBy(
        desc("event_time"), desc("event_id")
    )
    latest_errors = errors.select(
        "update_id",
        row_number().over(newest_first).alias("position"),
        "event_id",
        "event_time",
        "flow_name",
        substring(coalesce("message", lit("")), 1, ERROR_MESSAGE_CHARS).alias(
            "message"
        ),
    ).filter(col("position") <= MAX_LISTED_ERRORS)
    totals = errors.groupBy("update_id").agg(count("*").alias("update_errors"))
    return latest_errors.join(totals, "update_id")


def flow_slowdowns(events: DataFrame, lookback: int = 6) -> DataFrame:
    """Compare each flow's duration with its mean over `lookback` prior runs; add its technique."""
    join_keys = ["update_id", "flow_name"]
    runs = with_trailing_aggregates(
        flow_metrics(events).select(*join_keys, "started_at", "seconds"),
        group_by=["flow_name"],
        order_by=["started_at", "update_id"],
        lookback=lookback,
        aggregates={"trailing_seconds": avg("seconds")},
    )
    techniques = (
        planning_techniques(events)
        .groupBy("update_id", col("flow").alias("flow_name"))
        .agg(max_by("technique", struct("event_time", "event_id")).alias("technique"))
    )
    return runs.join(techniques, join_keys, "left").select(
        *join_keys,
        "seconds",
        "trailing_seconds",
        try_divide("seconds", "trailing_seconds").alias("slowdown"),
        "technique",
    )


def daily_flow_health(events: DataFrame) -> DataFrame:
    """Count events, errors, warnings and rows written per UTC day and flow. Supports streaming."""
    rows_out = when(col("event_type") == PROGRESS, rows_written()).otherwise(0)
    by_day_and_flow = _flatten_origin(events).groupBy(
        utc_date("event_time").alias("event_date"), "flow_name"
    )
    return by_day_and_flow.agg(
        count("*").alias("events"),
        count_if(col("level") == ERROR).alias("errors"),
        count_if(col("level") == WARN).alias("warnings"),
        try_sum(rows_out).alias("rows_out"),
        F.max("event_time").alias("last_event_time"),
    )


def _update_recency() -> Column:
    return struct("event_time", "event_id", "origin.update_id")


def latest_update(events: DataFrame) -> str | None:
    """Return the latest event's update ID, or None if it has none or the log is empty."""
    return events.agg(F.max(_update_recency())["update_id"]).first()[0]


def latest_run(flow_events: DataFrame, acquisition_events: DataFrame) -> DataFrame:
    """Return one row identifying the latest update and the latest acquisition run.

    `run_id` is the update ID, as the update produced the data, falling back to the acquisition run.
    """
    updates = flow_events.select(_update_recency().alias("update"))
    acquisitions = acquisition_events.select(run_recency().alias("acquisition"))
    latest = updates.unionByName(acquisitions, allowMissingColumns=True).agg(
        F.max("update").alias("update"), F.max("acquisition").alias("acquisition")
    )
    return latest.select(
        coalesce("update.update_id", "acquisition.run_id").alias("run_id"),
        "update.update_id",
        col("update.event_time").alias("update_time"),
        col("acquisition.run_id").alias("acquisition_run"),
        col("acquisition.event_time").alias("acquisition_time"),
    )
