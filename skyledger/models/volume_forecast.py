"""Forecast each airline's monthly departures per airport, with seasonality and trend.

A single series is too short and noisy to estimate its seasonality. Seasonality and trend are
therefore fitted on the whole network, and each series is modelled as a share of it. Shares jump
when timetables change, so recent months are weighted most, with mean reversion at longer horizons.

Such jumps would also look like missing flights. Partial files are therefore detected from the more
stable month and airline totals, using prediction intervals based on their historical variance.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    percentile,
    sequence,
    size,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from skyledger.functions.months import month_index, month_of, parse_month, year_of
from skyledger.sources.scratch import materialize

SERIES_KEY = ["reporting_airline", "origin"]

# Months below this fraction of the rolling median count as incomplete and are not trained on.
COMPLETE_MONTH_SHARE = 0.75
NEIGHBOUR_MONTHS = 3

# Monthly decay factor of the exponentially weighted average that gives a series' recent share.
WEIGHT_DECAY = 0.3

# Fraction of the gap between the recent and the mean share that remains after each forecast month.
DAMPING = 0.9

# A total is a shortfall if it is this many standard deviations below the forecast on a log scale.
PREDICTION_INTERVAL_WIDTH = 3.0

# Prior variance of the network's log flights, weighted as one month of history. It determines the
# estimate until some calendar month has been observed twice.
PRIOR_VARIANCE = 0.05**2


def _fit_network_baseline(
    monthly: DataFrame, start_index: int, end_index: int
) -> DataFrame:
    """Estimate the network's `expected` flights for complete past months and the forecast range.

    Log flights before `start_index` are fitted with one level per calendar month and a common
    trend, then extrapolated through `end_index`. `network_variance` is the forecast error variance
    in log flights, estimated from the residuals.
    """
    rolling_window = Window.orderBy("index").rangeBetween(
        -NEIGHBOUR_MONTHS, NEIGHBOUR_MONTHS
    )
    history = (
        monthly.filter(col("index") < start_index)
        .groupBy("index")
        .agg(F.sum("flights").alias("flights"))
        .withColumn("usual", percentile("flights", 0.5).over(rolling_window))
        .filter(col("flights") >= col("usual") * COMPLETE_MONTH_SHARE)
        .select("index", log("flights").alias("level"), col("index").alias("time"))
    )
    future = monthly.sparkSession.range(
        start_index, end_index + 1, numPartitions=1
    ).toDF("index")

    season_window = Window.partitionBy(month_of(col("index")))
    global_window = Window.partitionBy()
    centred_time = col("time") - avg("time").over(season_window)
    growth_rate = try_divide(
        F.sum(col("elapsed") * col("level")).over(global_window),
        F.sum(col("elapsed") ** 2).over(global_window),
    )
    detrended = col("level") - col("growth") * col("index")
    intercept = coalesce(
        avg(detrended).over(season_window), avg(detrended).over(global_window)
    )
    fitted = intercept + col("growth") * col("index")
    num_seasons = size(collect_set(col("time") % 12).over(global_window))
    residual_dof = greatest(
        count("level").over(global_window) - num_seasons - 1, lit(0)
    )
    rss = F.sum((col("level") - log("expected")) ** 2).over(global_window)
    # Doubled to cover noise in both the new month and its seasonal level, which is estimated from
    # only one or two observations.
    variance = 2 * (rss + PRIOR_VARIANCE) / (residual_dof + 1)
    return (
        history.unionByName(future, allowMissingColumns=True)
        .withColumn("elapsed", centred_time)
        .withColumn("growth", coalesce(growth_rate, lit(0.0)))
        .withColumn("expected", exp(fitted))
        .select("index", "expected", variance.alias("network_variance"))
    )


def forecast_departures(
    clean_flights: DataFrame, start: str, horizon: int
) -> DataFrame:
    """Forecast `horizon` months beginning at `start` (YYYY-MM), using only earlier months.

    For forecast months that already have data, the result includes `actual_flights` and the airline
    and month totals alongside their lower bounds. `shortfall` is true if either total is below its
    bound, which suggests a partial file.
    """
    start_index = parse_month(start)
    end_index = start_index + horizon - 1
    monthly = materialize(
        clean_flights.filter(col("year").isNotNull())
        .groupBy(*SERIES_KEY, month_index().alias("index"))
        .agg(count("*").alias("flights"))
    )
    actuals = monthly.groupBy("index").agg(F.sum("flights").alias("month_flights"))
    baseline = materialize(
        _fit_network_baseline(monthly, start_index, end_index).join(
            actuals, "index", "left"
        )
    )

    def forecast_by(keys: list[str]) -> DataFrame:
        totals = monthly.groupBy(*keys, "index").agg(F.sum("flights").alias("flights"))
        # Zero-fill each series from its first flight on, but only in months that have data.
        calendar = (
            totals.filter(col("index") < start_index)
            .groupBy(*keys)
            .agg(explode(sequence(F.min("index"), lit(end_index))).alias("index"))
        )
        series = calendar.join(baseline, "index").join(totals, [*keys, "index"], "left")
        series = series.withColumn(
            "flights", coalesce("flights", 0 * col("month_flights"))
        )
        return _with_forecast(series, keys, start_index).filter(
            col("index") >= start_index
        )

    def lower_bound(forecast_col: str, variance: Column) -> Column:
        # Add Poisson noise: a count varies by about its square root even if its mean is known.
        stddev = sqrt(variance + 1 / greatest(forecast_col, lit(1.0)))
        return floor(col(forecast_col) * exp(-PREDICTION_INTERVAL_WIDTH * stddev))

    network_variance = col("network_variance")
    airlines = forecast_by(["reporting_airline"]).select(
        "reporting_airline",
        "index",
        col("flights").alias("airline_flights"),
        lower_bound("forecast", network_variance + col("variance")).alias(
            "airline_lower_bound"
        ),
    )
    return (
        forecast_by(SERIES_KEY)
        .filter(col("forecast").isNotNull())
        .join(airlines, ["reporting_airline", "index"])
        .select(
            year_of(col("index")).alias("year"),
            month_of(col("index")).alias("month"),
            *SERIES_KEY,
            col("forecast").alias("forecast_flights"),
            col("flights").alias("actual_flights"),
            "airline_flights",
            "airline_lower_bound",
            "month_flights",
            lower_bound("expected", network_variance).alias("month_lower_bound"),
        )
        .withColumn(
            "shortfall",
            expr(
                "airline_flights < airline_lower_bound OR month_flights < month_lower_bound"
            ),
        )
    )


def _with_forecast(series: DataFrame, keys: list[str], start_index: int) -> DataFrame:
    """Add `forecast` by extrapolating each series' network share from months before `start_index`.

    `variance` is the variance of the log share over the past months in which the series had flights.
    """

    def per_series(aggregate: Column) -> Column:
        return aggregate.over(Window.partitionBy(*keys))

    months_ahead = col("index") - start_index
    share = when(months_ahead < 0, col("flights") / col("expected"))
    weight = when(months_ahead < 0, F.pow(lit(WEIGHT_DECAY), -months_ahead))
    mean_share = per_series(avg(share))
    recent_share = try_divide(
        per_series(F.sum(share * weight)), per_series(F.sum(weight))
    )
    gap = coalesce(recent_share - mean_share, lit(0.0)) * F.pow(
        lit(DAMPING), months_ahead
    )
    return series.withColumns(
        {
            "forecast": (mean_share + gap) * col("expected"),
            "variance": coalesce(per_series(var_pop(log(share))), lit(0.0)),
        }
    )
