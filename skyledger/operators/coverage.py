"""Month coverage, row count reconciliation and freshness checks across the layers."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    when,
)

from skyledger.functions.flights import ROW_WEIGHT_COLUMN, weighted_row_count, sum_if
from skyledger.functions.months import (
    latest_published_month,
    load_month,
    month_index,
    month_label,
)
from skyledger.functions.severity import ERROR, WARN, severity_if
from skyledger.operators.versions import LOAD_MONTH
from skyledger.schemas import LONG, TEXT, build_schema
from skyledger.session import run_concurrently
from skyledger.sources.tables import create_local_df

ALL_MONTHS = "all"

_TABLE_STATS_SCHEMA = build_schema(
    table_name=TEXT, row_count=LONG, latest=LONG, error=TEXT
)


def monthly_counts(bronze: DataFrame) -> DataFrame:
    """Count rows per load month, as pre-aggregated input for coverage and layer counts."""
    return bronze.groupBy(*LOAD_MONTH).agg(count("*").alias(ROW_WEIGHT_COLUMN))


def coverage_months(bronze: DataFrame, run_date: date) -> DataFrame:
    """Classify each month from the first loaded to the last due as present, gap or overdue."""
    loaded_months = (
        bronze.groupBy(*LOAD_MONTH)
        .agg(weighted_row_count(bronze).alias("count"))
        .withColumn("loaded", month_index(*LOAD_MONTH))
        .withColumn("next_loaded", lead("loaded").over(Window.orderBy("loaded")))
    )
    last_due = greatest("loaded", lit(latest_published_month(run_date)))
    range_end = coalesce(col("next_loaded") - 1, last_due)
    is_present = col("index") == col("loaded")
    state = when(is_present, "present").when(col("next_loaded").isNull(), "overdue")
    return loaded_months.withColumn(
        "index", explode(sequence("loaded", range_end))
    ).select(
        month_label(col("index")).alias("load_month"),
        when(is_present, col("count")).otherwise(0).alias("row_count"),
        state.otherwise("gap").alias("state"),
    )


def count_layers(bronze: DataFrame, clean: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count bronze, clean and rejected rows independently per load month."""
    tables = {"bronze_rows": bronze, "clean_rows": clean, "rejected_rows": rejected}
    counts = [
        table.groupBy(*LOAD_MONTH).agg(
            weighted_row_count(table).alias("count"), lit(name).alias("layer")
        )
        for name, table in tables.items()
    ]
    by_month = reduce(DataFrame.unionByName, counts).groupBy(load_month())
    return by_month.agg(
        *(sum_if(col("layer") == name, "count").alias(name) for name in tables)
    )


def reconcile_layers(
    bronze: DataFrame, clean: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Check that bronze = clean + rejected, per load month and overall; a mismatch is an ERROR."""
    counts = count_layers(bronze, clean, rejected)
    layers = counts.columns[1:]
    # The row of zeros keeps the total in the result when all three tables are empty.
    zero_row = {"load_month": ALL_MONTHS, **dict.fromkeys(layers, 0)}
    difference = col("bronze_rows") - col("clean_rows") - col("rejected_rows")
    return (
        counts.withColumn("load_month", explode(array("load_month", lit(ALL_MONTHS))))
        .unionByName(create_local_df(bronze.sparkSession, [zero_row], counts.schema))
        .groupBy("load_month")
        .agg(*(F.sum(layer).alias(layer) for layer in layers))
        .withColumns(
            {"difference": difference, "severity": severity_if(difference != 0, ERROR)}
        )
    )


def gold_freshness(
    read_table: Callable[[str], DataFrame], table_names: Sequence[str], clean: DataFrame
) -> DataFrame:
    """Classify each gold table as unreadable, empty, lagging behind `clean`, or current.

    Each table is loaded with `read_table` and aggregated in a separate job, so that a broken one
    cannot fail the others. The failure message is returned in the `error` column.
    """

    def collect_table_stats(name: str) -> dict:
        try:
            stats = read_table(name).agg(count("*"), F.max(month_index())).first()
        except Exception as error:
            return {"table_name": name, "error": str(error)}
        return {"table_name": name, "row_count": stats[0], "latest": stats[1]}

    spark = clean.sparkSession
    table_stats = create_local_df(
        spark,
        run_concurrently(spark, collect_table_stats, table_names),
        _TABLE_STATS_SCHEMA,
    )
    last_load = clean.agg(F.max(month_index(*LOAD_MONTH))).scalar()
    latest = col("latest")
    lag = when(latest.isNotNull(), greatest(last_load - latest, lit(0)))
    state = (
        when(col("error").isNotNull(), "unreadable")
        .when(col("row_count") == 0, "empty")
        .when(col("lag") > 0, "lagging")
        .otherwise("current")
    )
    return table_stats.withColumn("lag", lag).select(
        "table_name",
        "row_count",
        month_label(latest).alias("latest_month"),
        col("lag").try_cast("int").alias("lag_months"),
        state.alias("state"),
        severity_if(state != "current", WARN).alias("severity"),
        "error",
    )
