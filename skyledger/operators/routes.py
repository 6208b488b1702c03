"""Route-level analyses: delay rankings, delay recovery, and opened or dropped routes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    create_map,
    desc,
    explode,
    get,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    when,
)

from skyledger.functions.flights import DELAY_THRESHOLD_MINUTES, operated
from skyledger.functions.months import month_index, month_of, year_of
from skyledger.operators.volume import presence_changes

DELAY_CAUSES = [
    "carrierdelay",
    "weatherdelay",
    "nasdelay",
    "securitydelay",
    "lateaircraftdelay",
]
AIRLINE_ROUTE_KEY = ["reporting_airline", "origin", "dest"]

_EPSILON = 1e-9


def top_delay_routes(clean: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's `top_n` routes by total arrival delay, with their main delay cause."""
    delayed_flights = clean.filter(
        col("year").isNotNull()
        & operated()
        & (col("arrdelay") > DELAY_THRESHOLD_MINUTES)
    )
    route_delays = delayed_flights.groupBy("year", "month", "origin", "dest").agg(
        count("*").alias("delayed_flights"),
        F.sum("arrdelay").alias("delay_minutes"),
        array(*(F.sum(cause) for cause in DELAY_CAUSES)).alias("cause_minutes"),
    )
    month_window = Window.partitionBy("year", "month")
    rank_window = month_window.orderBy(desc("delay_minutes"), "origin", "dest")
    max_minutes = array_max("cause_minutes")
    main_cause = get(
        lit(DELAY_CAUSES), array_position("cause_minutes", max_minutes).cast("int") - 1
    )
    return route_delays.select(
        "year",
        "month",
        row_number().over(rank_window).alias("position"),
        "origin",
        "dest",
        "delayed_flights",
        "delay_minutes",
        (col("delay_minutes") * 100 / F.sum("delay_minutes").over(month_window)).alias(
            "share_pct"
        ),
        when(max_minutes > 0, main_cause).alias("main_cause"),
    ).filter(col("position") <= top_n)


def network_changes(clean: DataFrame) -> DataFrame:
    """Return the routes each airline opened or dropped since the previous month with flights."""
    monthly_routes = clean.groupBy("year", "month", *AIRLINE_ROUTE_KEY).agg(
        count("*").alias("flights")
    )
    month_by_change = create_map(
        lit("opened"), when(col("is_new"), month_index()), lit("dropped"), "gone_in"
    )
    return (
        presence_changes(monthly_routes, AIRLINE_ROUTE_KEY)
        .select(
            *AIRLINE_ROUTE_KEY,
            "flights",
            explode(month_by_change).alias("change", "index"),
        )
        .filter(col("index").isNotNull())
        .select(
            year_of(col("index")).alias("year"),
            month_of(col("index")).alias("month"),
            *AIRLINE_ROUTE_KEY,
            "change",
            "flights",
        )
    )


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)


def _varies(column: str) -> Column:
    return F.min(column) < F.max(column)


def delay_recovery(flights: DataFrame) -> DataFrame:
    """Fit a least-squares regression of arrival delay on departure delay per airline and route.

    A slope below 1 or a negative intercept means that flights recover time en route.
    """
    valid_flights = flights.filter(operated()).dropna(subset=["depdelay", "arrdelay"])
    regressions = valid_flights.groupBy(*AIRLINE_ROUTE_KEY).agg(
        count("*").alias("flights"),
        _zero_if_negligible(regr_slope("arrdelay", "depdelay")).alias("slope"),
        _zero_if_negligible(regr_intercept("arrdelay", "depdelay")).alias("intercept"),
        when(
            _varies("arrdelay"), _zero_if_negligible(regr_r2("arrdelay", "depdelay"))
        ).alias("r_squared"),
        _varies("depdelay").alias("has_line"),
    )
    return regressions.filter("has_line").drop("has_line")
