"""Completeness checks for missing feeds, days and values that row-level validation cannot catch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    day,
    expr,
    length,
    lit,
    month,
    nullif,
    try_to_date,
    when,
    year,
)

from skyledger.functions.flights import percent
from skyledger.functions.months import (
    label_to_month_index,
    load_month,
    month_label,
    month_of,
    year_of,
)
from skyledger.functions.severity import WARN, severity_if
from skyledger.operators.versions import LOAD_MONTH, VERSION
from skyledger.operators.volume import HISTORY_MONTHS, presence_changes
from skyledger.schemas import FILING

NULL_RISE_LIMIT_PP = 5.0


def find_missing_feeds(month_files: DataFrame) -> DataFrame:
    """Find feeds present in one landed month but not the next, using `month_key` and `feed`.

    A month counts as landed once any feed has delivered it, so no scheduled run fetches the rest.
    """
    month_index = label_to_month_index("month_key")
    deliveries = month_files.select(
        year_of(month_index).alias("year"),
        month_of(month_index).alias("month"),
        "month_key",
        "feed",
    )
    missing_feeds = presence_changes(deliveries.distinct(), ["feed"]).filter(
        col("gone_in").isNotNull()
    )
    return missing_feeds.select(
        month_label(col("gone_in")).alias("month_key"),
        "feed",
        col("month_key").alias("last_delivered"),
    )


def day_coverage(bronze: DataFrame) -> DataFrame:
    """Count the days of its load month on which each loaded file has flights.

    A truncated file lacks the last days of the month, so it can be detected without a historical
    baseline. Days are aggregated into a bitmask to avoid the shuffle of a distinct count.
    """
    first_day = try_to_date(load_month(), "yyyy-MM")
    in_load_month = (year("flightdate") == col("ingest_year").try_cast("int")) & (
        month("flightdate") == col("ingest_month").try_cast("int")
    )
    day_bit = when(in_load_month, expr("shiftleft(1L, day(flightdate))")).otherwise(0)
    file_stats = bronze.groupBy(*VERSION, "source_file").agg(
        count("*").alias("row_count"), bit_or(day_bit).alias("days")
    )
    days_in_month = day(F.last_day(first_day))
    last_day = length(F.bin("days")) - 1
    return file_stats.select(
        load_month(),
        "ingested_at",
        "source_file",
        "row_count",
        bit_count("days").alias("days_covered"),
        (days_in_month - bit_count("days")).alias("days_missing"),
        nullif(last_day, lit(0)).alias("last_day"),
        (last_day < days_in_month).alias("ends_early"),
    )


def null_profile(bronze: DataFrame) -> DataFrame:
    """Compare each column's null rate per load month with its rate over the preceding months.

    Most columns are nullable, so one that the source stops populating still passes validation.
    """
    non_null_counts = [count(name).alias(name) for name in FILING.names]
    trailing_window = (
        Window.partitionBy("column_name")
        .orderBy("load_month")
        .rowsBetween(-HISTORY_MONTHS, -1)
    )
    trailing_pct = percent(
        F.sum("null_rows").over(trailing_window),
        F.sum("total_rows").over(trailing_window),
    )
    return (
        bronze.groupBy(*LOAD_MONTH)
        .agg(load_month(), count("*").alias("total_rows"), *non_null_counts)
        .unpivot(["load_month", "total_rows"], FILING.names, "column_name", "filled")
        .selectExpr(
            "load_month",
            "column_name",
            "total_rows",
            "total_rows - filled AS null_rows",
        )
        .withColumn("null_pct", percent(col("null_rows"), col("total_rows")))
        .withColumn("trailing_pct", trailing_pct)
        .withColumn("rise_pp", F.round(col("null_pct") - col("trailing_pct"), 2))
        .withColumn("severity", severity_if(col("rise_pp") > NULL_RISE_LIMIT_PP, WARN))
    )
