"""Models that predict a flight's outcome from features known at scheduling time.

Both take one current record per flight, train on those dated before `cutoff` and score the rest.
They write the fitted `model`, its `predictions` and its holdout metrics (`quality`, including the
solver's iteration count) to `folder`. Categorical features are hashed into a fixed-size vector, so
the model does not grow with the data, and missing or unseen values have no effect.
"""

from datetime import date

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log,
    month,
    regr_intercept,
    regr_slope,
    try_divide,
    weekday,
    when,
)

from skyledger.functions.flights import DELAY_THRESHOLD_MINUTES, operated
from skyledger.schemas import FLIGHT_KEY
from skyledger.sources import sinks
from skyledger.sources.scratch import materialize

HASH_BUCKETS = 1 << 13

# Ridge penalties, divided by the number of training flights: they shrink the coefficients of rare
# airports and weaken as the training set grows.
LATENESS_PENALTY = 20.0
BLOCK_TIME_PENALTY = 100.0

# Convergence tolerance on the relative change in loss per iteration. Spark also requires an
# iteration limit; reaching it is treated as a failure to converge and raises an error.
SOLVER_TOLERANCE = 1e-6
_STEPS_THAT_MEAN_FAILURE = 100_000

_MIN_PROBABILITY = 1e-6
_MIN_BLOCK_MINUTES = 1.0
_AUC_DECIMALS = 4


def _split(
    examples: DataFrame, cutoff: date, **statistics: Column
) -> tuple[DataFrame, DataFrame, dict]:
    """Split into training and test sets at `cutoff`, computing `statistics` in the same pass."""
    observation = Observation()
    metrics = [statistic.alias(name) for name, statistic in statistics.items()]
    flagged = examples.withColumn("is_training", col("flightdate") < cutoff)
    df = materialize(
        flagged.observe(observation, count_if("is_training").alias("flights"), *metrics)
    )
    return df.filter("is_training"), df.filter("NOT is_training"), observation.get


def _training_only(column: str) -> Column:
    return when(col("is_training"), col(column))


def _fit(
    estimator: Estimator, weighted_df: DataFrame, feature_cols: list[str], folder: str
) -> tuple[PipelineModel, Column]:
    """Fit weighted rows to convergence, save the model, and return it with its `solver_steps`."""
    hasher = FeatureHasher(
        numFeatures=HASH_BUCKETS, inputCols=feature_cols, outputCol="features"
    )
    estimator.setParams(
        weightCol="flights",
        standardization=False,
        tol=SOLVER_TOLERANCE,
        maxIter=_STEPS_THAT_MEAN_FAILURE,
    )
    model = estimator.fit(hasher.transform(materialize(weighted_df)))
    iterations = model.summary.totalIterations
    if iterations >= _STEPS_THAT_MEAN_FAILURE:
        raise RuntimeError(f"the fit has not converged after {iterations} steps")
    PipelineModel([hasher, model]).save(f"{folder}/model")
    return PipelineModel.load(f"{folder}/model"), lit(iterations).alias("solver_steps")


def predict_late_arrivals(flights: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Predict the late-arrival probability of flights from `cutoff` on, using logistic regression.

    Flights with identical features and label are aggregated into one weighted row, so the cost of
    each solver iteration scales with the timetable rather than the number of flights.
    """
    feature_cols = ["reporting_airline", "origin", "dest", "hour", "season", "weekday"]
    examples = flights.filter(operated() & col("arrdelay").isNotNull()).select(
        *FLIGHT_KEY,
        "dest",
        floor(col("crsdeptime") / 100).cast("string").alias("hour"),
        month("flightdate").cast("string").alias("season"),
        weekday("flightdate").cast("string").alias("weekday"),
        (col("arrdelay") > DELAY_THRESHOLD_MINUTES).cast("double").alias("label"),
    )
    train_df, test_df, stats = _split(
        examples, cutoff, late_share=avg(_training_only("label"))
    )

    def select_predictions(df: DataFrame, probability: Column) -> DataFrame:
        is_late = (col("label") == 1).alias("late")
        return df.select(
            *FLIGHT_KEY, is_late, _clip_probability(probability).alias("probability")
        )

    if not stats["flights"]:
        return select_predictions(test_df.limit(0), lit(None))

    weighted_df = train_df.groupBy(*feature_cols, "label").agg(
        count("*").alias("flights")
    )
    estimator = LogisticRegression(regParam=LATENESS_PENALTY / stats["flights"])
    model, iterations = _fit(estimator, weighted_df, feature_cols, folder)
    scored = select_predictions(
        model.transform(test_df), vector_to_array(col("probability"))[1]
    )
    scored = sinks.create_table(scored, f"{folder}/predictions")
    metrics = _evaluate_delay_classifier(scored, stats["late_share"])
    metrics.select("*", iterations).write.parquet(f"{folder}/quality")
    return scored


def _clip_probability(probability: Column) -> Column:
    return least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )


def _evaluate_delay_classifier(scored: DataFrame, late_share: float) -> DataFrame:
    """Compute ROC AUC, log loss, and the baseline log loss of always predicting `late_share`."""

    def sum_log_loss(probability: Column) -> Column:
        return F.sum(-log(when(col("late"), probability).otherwise(1 - probability)))

    bins = scored.groupBy(F.round("probability", _AUC_DECIMALS).alias("band")).agg(
        count_if("late").alias("late"),
        count_if(~col("late")).cast("double").alias("punctual"),
        sum_log_loss(col("probability")).alias("loss"),
        sum_log_loss(_clip_probability(lit(late_share))).alias("baseline_loss"),
    )
    negatives_below = (
        F.sum("punctual").over(Window.orderBy("band")) - col("punctual") / 2
    )
    flight_count = F.sum(col("late") + col("punctual"))
    return bins.withColumn("wins", col("late") * negatives_below).agg(
        flight_count.cast("bigint").alias("flights"),
        try_divide(F.sum("wins"), F.sum("late") * F.sum("punctual")).alias(
            "area_under_roc"
        ),
        (F.sum("loss") / flight_count).alias("log_loss"),
        (F.sum("baseline_loss") / flight_count).alias("baseline_log_loss"),
    )


def predict_block_times(flights: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Predict gate-to-gate minutes and schedule padding for each flight from `cutoff` on.

    Uses ridge regression on distance, airline and both airports. Flights with identical features
    are aggregated into one weighted row, so training scales with the number of routes.
    """
    feature_cols = ["reporting_airline", "origin", "dest", "distance"]
    examples = flights.filter(operated() & (col("actualelapsedtime") > 0)).select(
        *FLIGHT_KEY, "dest", "distance", "crselapsedtime", "actualelapsedtime"
    )
    train_minutes = _training_only("actualelapsedtime")
    train_df, test_df, stats = _split(
        examples,
        cutoff,
        slope=coalesce(regr_slope(train_minutes, "distance"), lit(0.0)),
        intercept=coalesce(
            regr_intercept(train_minutes, "distance"), avg(train_minutes)
        ),
    )

    def select_predictions(df: DataFrame, estimate: Column) -> DataFrame:
        predicted = greatest(estimate, lit(_MIN_BLOCK_MINUTES))
        return df.select(
            *FLIGHT_KEY,
            "actualelapsedtime",
            predicted.alias("predicted_minutes"),
            (col("crselapsedtime") - predicted).alias("padding_minutes"),
        )

    if not stats["flights"]:
        return select_predictions(test_df.limit(0), lit(None))

    weighted_df = train_df.groupBy(*feature_cols).agg(
        avg("actualelapsedtime").alias("label"), count("*").alias("flights")
    )
    estimator = LinearRegression(regParam=BLOCK_TIME_PENALTY / stats["flights"])
    model, iterations = _fit(estimator, weighted_df, feature_cols, folder)
    scored = select_predictions(model.transform(test_df), col("prediction"))
    scored = sinks.create_table(scored, f"{folder}/predictions")

    actual = col("actualelapsedtime")
    baseline_prediction = col("distance") * stats["slope"] + stats["intercept"]
    baseline_mae = test_df.agg(avg(F.abs(baseline_prediction - actual))).scalar()
    metrics = scored.agg(
        count("*").alias("flights"),
        avg(F.abs(col("predicted_minutes") - actual)).alias("mean_absolute_error"),
    ).withColumn("baseline_mean_absolute_error", baseline_mae)
    metrics.select("*", iterations).write.parquet(f"{folder}/quality")
    return scored
