"""Predicates and aggregation helpers for flight metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, try_divide, when

from skyledger.schemas import FLIGHT_KEY

# A flight counts as delayed when it is more than this many minutes behind schedule.
DELAY_THRESHOLD_MINUTES = 15

# In a pre-aggregated table, this column holds the number of source rows that each row represents.
ROW_WEIGHT_COLUMN = "stands_for"


def operated() -> Column:
    """Match flights that were neither cancelled nor diverted."""
    return (col("cancelled") == 0) & (col("diverted") == 0)


def on_time() -> Column:
    """Match operated flights that arrived within the delay threshold."""
    return operated() & (col("arrdelay") <= DELAY_THRESHOLD_MINUTES)


def has_flight_key() -> Column:
    """Match rows where all flight key columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in FLIGHT_KEY))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage rounded to two decimals, or null if `denominator` is 0.

    Multiplying before dividing avoids floating-point error on ties, so they round away from zero.
    """
    return F.round(try_divide(numerator * 100, denominator), 2)


def weighted_row_count(df: DataFrame) -> Column:
    """Count the rows in a group, summing row weights if `df` is pre-aggregated."""
    return F.sum(ROW_WEIGHT_COLUMN) if ROW_WEIGHT_COLUMN in df.columns else count("*")


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))
