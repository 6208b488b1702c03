"""Cluster airports into peer groups so that each is compared with similar airports."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, log, rank, stddev_pop

from skyledger.functions.flights import DELAY_THRESHOLD_MINUTES
from skyledger.sources.scratch import materialize

_MAX_ITERATIONS = 1_000
_SEEDS = range(20)


def _with_profiles(flights: DataFrame) -> DataFrame:
    """Compute per-airport metrics and a `profile` of features standardised over all airports."""
    departures = flights.filter(F.col("cancelled") == 0).dropna(
        subset=["depdelay", "taxiout"]
    )
    airports = departures.groupBy(F.col("origin").alias("airport")).agg(
        count("*").alias("departures"),
        avg((F.col("depdelay") > DELAY_THRESHOLD_MINUTES).cast("int")).alias(
            "delayed_share"
        ),
        avg("taxiout").alias("avg_taxi_out"),
    )
    features = {
        "size": log("departures"),
        "delay": F.col("delayed_share"),
        "taxi": F.col("avg_taxi_out"),
    }
    observation = Observation()
    moments = [
        array(avg(col), stddev_pop(col)).alias(name) for name, col in features.items()
    ]
    airports = materialize(airports.observe(observation, *moments))

    def standardise(name: str) -> Column:
        mean, stddev = observation.get[name]
        return (features[name] - mean) / stddev if stddev else lit(0.0)

    return airports.withColumn("profile", array(*map(standardise, features)))


def airport_peer_groups(flights: DataFrame, num_groups: int = 4) -> DataFrame:
    """Cluster airports by size, share of late departures and taxi time, using k-means.

    If there are at most `num_groups` distinct profiles, each profile forms its own group.
    """
    airports = _with_profiles(flights)
    profiles = airports.select("profile").distinct()
    if profiles.count() <= num_groups:
        group_ids = profiles.withColumn(
            "peer_group", rank().over(Window.orderBy("profile")) - 1
        )
        return airports.join(group_ids, "profile").drop("profile")

    features_df = airports.withColumn("profile", array_to_vector(F.col("profile")))
    # An initialisation can leave a cluster empty; if so, retry with the next seed.
    for seed in _SEEDS:
        kmeans = KMeans(k=num_groups, tol=0.0, maxIter=_MAX_ITERATIONS, seed=seed)
        model = (
            kmeans.setFeaturesCol("profile")
            .setPredictionCol("peer_group")
            .fit(features_df)
        )
        if all(model.summary.clusterSizes):
            return model.transform(features_df).drop("profile")
    raise RuntimeError(f"k-means found no {num_groups} non-empty groups of airports")
