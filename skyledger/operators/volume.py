"""Checks on monthly flight volume and airline coverage.

A truncated file passes every row-level rule, so it can only be detected from aggregate counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    posexplode,
    sequence,
    try_divide,
    when,
)

from skyledger.functions.flights import on_time, operated, percent
from skyledger.functions.months import month_index, month_of, year_of
from skyledger.functions.severity import ERROR, INFO, WARN
from skyledger.sources.scratch import materialize

HISTORY_MONTHS = 6
WARN_DEVIATION_PCT = 30
ERROR_DEVIATION_PCT = 40


def airline_headlines(clean: DataFrame) -> DataFrame:
    """Compute the main KPIs of the gold airline scorecard from a batch or streaming DataFrame.

    The other functions in this module accept this result or the stored table as `scorecard`.
    """
    non_cancelled_delay = when(col("cancelled") == 0, col("arrdelay"))
    return clean.groupBy("year", "month", "reporting_airline").agg(
        count("*").alias("total_flights"),
        count_if(operated()).alias("operated_flights"),
        count_if(col("cancelled") == 1).alias("cancelled_flights"),
        percent(count_if(on_time()), count_if(operated())).alias("on_time_pct"),
        F.round(avg(non_cancelled_delay), 2).alias("avg_arr_delay_min"),
    )


def volume_anomaly(scorecard: DataFrame) -> DataFrame:
    """Compare each month's flight count with the trailing mean of the preceding months.

    Thresholds use integer arithmetic, so a deviation of exactly 30 or 40 percent triggers them.
    """
    trailing_window = Window.orderBy("year", "month").rowsBetween(-HISTORY_MONTHS, -1)
    monthly_totals = (
        scorecard.filter(col("year").isNotNull())
        .groupBy("year", "month")
        .agg(F.sum("total_flights").alias("flights"))
        .withColumn("prior_months", count("*").over(trailing_window).cast("int"))
        .withColumn("prior_flights", F.sum("flights").over(trailing_window))
    )
    prior_flights = col("prior_flights")
    scaled_deviation = (col("flights") * col("prior_months") - prior_flights) * 100
    severity = (
        when(F.abs(scaled_deviation) >= prior_flights * ERROR_DEVIATION_PCT, ERROR)
        .when(F.abs(scaled_deviation) >= prior_flights * WARN_DEVIATION_PCT, WARN)
        .otherwise(INFO)
    )
    return monthly_totals.withColumns(
        {
            "trailing_avg": try_divide(prior_flights, "prior_months"),
            "deviation_pct": try_divide(scaled_deviation, prior_flights),
            "severity": severity,
        }
    ).drop("prior_flights")


def presence_changes(monthly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag when each key appears in or disappears from a table with one row per month and `keys`.

    Each month is compared with the nearest earlier and later months that have data. `is_new` is
    true if the key is absent from the previous month; `gone_in` is the index of the next month if
    the key is absent from it.
    """
    monthly_df = materialize(
        monthly_df.filter(col("year").isNotNull()).withColumn("index", month_index())
    )
    month_window = Window.orderBy("index")
    adjacent_months = (
        monthly_df.select("index")
        .distinct()
        .withColumn("before", lag("index").over(month_window))
        .withColumn("after", lead("index").over(month_window))
    )
    key_window = Window.partitionBy(*keys).orderBy("index")
    in_previous_month = lag("index").over(key_window).eqNullSafe(col("before"))
    in_next_month = lead("index").over(key_window).eqNullSafe(col("after"))
    return (
        monthly_df.join(adjacent_months, "index")
        .withColumns(
            {
                "is_new": ~in_previous_month,
                "gone_in": when(~in_next_month, col("after")),
            }
        )
        .drop("index", "before", "after")
    )


def carriers_dropped(scorecard: DataFrame) -> DataFrame:
    """Return airlines that reported in one month but are absent from the next month with flights."""
    monthly_df = scorecard.select("year", "month", "reporting_airline", "total_flights")
    dropped = presence_changes(monthly_df, ["reporting_airline"]).filter(
        col("gone_in").isNotNull()
    )
    return dropped.select(
        year_of(col("gone_in")).alias("year"),
        month_of(col("gone_in")).alias("month"),
        "reporting_airline",
        col("year").alias("previous_year"),
        col("month").alias("previous_month"),
        col("total_flights").alias("previous_flights"),
    )


def calendar_trend(scorecard: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year changes for each airline.

    Missing months are gap-filled with zero-flight rows, so a lag of N rows equals N calendar
    months.
    """
    airline_window = Window.partitionBy("reporting_airline").orderBy("index")
    span_end = coalesce(lead("index").over(airline_window) - 1, col("index"))
    is_reported = col("months_after") == 0
    gap_filled = (
        scorecard.filter(col("year").isNotNull())
        .withColumn("index", month_index())
        .withColumn("span", sequence("index", span_end))
        .drop("index")
        .select("*", posexplode("span").alias("months_after", "index"))
        .withColumn(
            "total_flights", when(is_reported, col("total_flights")).otherwise(0)
        )
        .withColumn("on_time_pct", when(is_reported, col("on_time_pct")))
    )

    def otp_change(lag_months: int):
        return F.round(
            col("on_time_pct") - lag("on_time_pct", lag_months).over(airline_window), 2
        )

    def volume_change(lag_months: int):
        previous_flights = lag("total_flights", lag_months).over(airline_window)
        return percent(col("total_flights") - previous_flights, previous_flights)

    return gap_filled.select(
        year_of(col("index")).alias("year"),
        month_of(col("index")).alias("month"),
        "reporting_airline",
        "total_flights",
        "on_time_pct",
        otp_change(1).alias("mom_otp_change"),
        otp_change(12).alias("yoy_otp_change"),
        volume_change(1).alias("mom_volume_change_pct"),
        volume_change(12).alias("yoy_volume_change_pct"),
    )
