"""Analyses of the acquisition event log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_diff,
    last_day,
    lit,
    make_date,
    struct,
    when,
)

from skyledger.functions.months import month_key, utc_date
from skyledger.sources.downloads import FAILED, LANDED, NOT_PUBLISHED


def run_recency() -> Column:
    """Return a sort key that orders events by time, breaking ties by run id."""
    return struct("event_time", "run_id")


def latest_acquisition(events: DataFrame) -> str | None:
    """Return the run id of the latest event, or None if there are no events."""
    return events.agg(F.max(run_recency())["run_id"]).first()[0]


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count all events (`attempted`) and each known status."""
    statuses = (LANDED, NOT_PUBLISHED, FAILED)
    status_counts = [
        count_if(col("status") == status).alias(status) for status in statuses
    ]
    return [count("*").alias("attempted"), *status_counts]


def run_outcomes(events: DataFrame) -> DataFrame:
    """Count each acquisition run's events by status. Unpublished months never fail a run."""
    first_month = F.min(month_key())
    last_month = F.max(month_key())
    runs = events.groupBy("run_id").agg(
        *outcome_counts(),
        first_month.alias("first_month"),
        last_month.alias("last_month"),
        F.max("event_time").alias("finished_at"),
    )
    return runs.withColumn("run_failed", col(FAILED) > 0)


def month_health(events: DataFrame) -> DataFrame:
    """Summarise each source month's run counts, first landing time and latest status."""
    attempts = events.groupBy("year", "month", "run_id").agg(
        F.min(when(col("status") == LANDED, col("event_time"))).alias("landed_at"),
        bool_or(col("status") == FAILED).alias("failed"),
        F.max(struct("event_time", "run_id", "status")).alias("last_event"),
    )
    month_end = last_day(make_date("year", "month", lit(1)))
    months = attempts.groupBy("year", "month").agg(
        month_key(),
        count("*").alias("runs"),
        count("landed_at").alias("landings"),
        count_if("failed").alias("failures"),
        F.min("landed_at").alias("first_landed_at"),
        date_diff(utc_date(F.min("landed_at")), month_end).alias("days_to_land"),
        F.max("last_event")["status"].alias("last_status"),
    )
    return months.drop("year", "month")
