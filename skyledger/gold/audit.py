"""Inventory of the standard gold tables and reconciliation against silver."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from skyledger.functions.flights import DELAY_THRESHOLD_MINUTES, operated
from skyledger.functions.severity import ERROR, severity_if
from skyledger.gold.catalog import STANDARD_TABLES
from skyledger.gold.store import Gold

# The flight count column of each gold table.
FLIGHT_COUNT_COLUMNS = dict.fromkeys(STANDARD_TABLES, "total_flights") | {
    "delay_cause_analysis": "total_delayed_flights",
    "cancellation_analysis": "cancelled_flights",
}

_TABLE_MONTH_KEY = ["table_name", "year", "month"]


def _list_audited_tables(gold: Gold) -> list[str]:
    return [name for name in gold.catalog().names if name in FLIGHT_COUNT_COLUMNS]


def build_inventory(gold: Gold) -> DataFrame:
    """Return the row count, flight count and last write time per gold table and month."""
    tables = [
        gold.read(name).select(
            lit(name).alias("table_name"),
            "year",
            "month",
            col(FLIGHT_COUNT_COLUMNS[name]).alias("flights"),
            col("_metadata.file_modification_time").alias("written_at"),
        )
        for name in _list_audited_tables(gold)
    ]
    by_table_month = reduce(DataFrame.union, tables).groupBy(*_TABLE_MONTH_KEY)
    return by_table_month.agg(
        count("*").alias("row_count"),
        F.sum("flights").alias("flights"),
        F.max("written_at").alias("written_at"),
    )


def _expected_flight_counts() -> dict[str, Column]:
    """Map each table to the aggregate over clean flights that gives its expected flight count."""
    return dict.fromkeys(STANDARD_TABLES, count("*")) | {
        "airport_daily_ops": 2 * count("*"),
        "delay_cause_analysis": count_if(
            operated() & (col("arrdelay") > DELAY_THRESHOLD_MINUTES)
        ),
        "time_block_performance": count_if(col("deptimeblk") != ""),
        "cancellation_analysis": count_if(
            (col("cancelled") == 1) & col("year").isNotNull()
        ),
    }


def reconcile(gold: Gold, clean_flights: DataFrame) -> DataFrame:
    """Compare gold and silver flight counts per table and month, flagging mismatches as ERROR.

    Unlike a freshness check on the latest month, this detects older months that are missing
    late-arriving data.
    """
    count_exprs = _expected_flight_counts()
    expected = (
        clean_flights.groupBy("year", "month")
        .agg(*(count_exprs[name].alias(name) for name in _list_audited_tables(gold)))
        .unpivot(["year", "month"], None, "table_name", "silver_flights")
    )
    actual = build_inventory(gold).select(
        *_TABLE_MONTH_KEY, col("flights").alias("gold_flights")
    )
    count_columns = ["silver_flights", "gold_flights"]
    difference = col("silver_flights") - col("gold_flights")
    return (
        expected.unionByName(actual, allowMissingColumns=True)
        .fillna(0, count_columns)
        .groupBy(*_TABLE_MONTH_KEY)
        .agg(*(F.sum(column).alias(column) for column in count_columns))
        .withColumns(
            {"difference": difference, "severity": severity_if(difference != 0, ERROR)}
        )
    )
