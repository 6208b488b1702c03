"""Percentiles and distinct counts from mergeable histograms and HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from skyledger.functions.flights import has_flight_key, operated
from skyledger.functions.months import load_month
from skyledger.operators.coverage import ALL_MONTHS
from skyledger.schemas import FLIGHT_KEY

PERCENTILES = (50, 90, 99)


def delay_percentiles(clean: DataFrame) -> DataFrame:
    """Compute arrival delay percentiles per destination and year; null keys mark rollup rows.

    Percentiles come from a histogram of delays. Delays are reported in minutes and bounded by the
    quality rules, so each group has about 1,500 bins. This is smaller and faster to build than a
    comparable quantile sketch, and it is exact.
    """
    valid_flights = clean.filter(operated()).dropna(subset=["year", "arrdelay"])
    rollup_levels = [["dest", "year"], ["dest"], ["year"], []]
    histograms = (
        valid_flights.groupBy("dest", "year", "arrdelay")
        .count()
        .groupingSets(
            [[*level, "arrdelay"] for level in rollup_levels],
            "dest",
            "year",
            "arrdelay",
        )
        .agg(F.sum("count").alias("count"))
    )
    group_window = Window.partitionBy("dest", "year")
    cumulative_counts = histograms.withColumns(
        {
            "no_later": F.sum("count").over(group_window.orderBy("arrdelay")),
            "flights": F.sum("count").over(group_window),
        }
    )

    def percentile(p: int) -> Column:
        reaches_percentile = col("no_later") * 100 >= col("flights") * p
        return F.min(when(reaches_percentile, col("arrdelay"))).alias(f"p{p}")

    return cumulative_counts.groupBy("dest", "year", "flights").agg(
        *map(percentile, PERCENTILES)
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # The estimate of an unmerged sketch depends on insertion order. Union the sketch with itself
    # so that the estimate depends only on the set of values.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _approx_count_distinct(column: str, precision: int) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return _estimate_cardinality(hll_sketch_agg(hashed, precision))


def airport_reach(clean: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate distinct carriers, connected airports and aircraft per airport and year.

    Uses HyperLogLog sketches with 2 ** `precision` buckets; the default gives about 1% error.
    """
    endpoints = array(
        struct(col("origin").alias("airport"), col("dest").alias("peer")),
        struct(col("dest").alias("airport"), col("origin").alias("peer")),
    )
    # Aircraft repeat the same routes all year, so pre-aggregate to avoid redundant sketch updates.
    movements = (
        clean.filter(col("year").isNotNull())
        .groupBy("year", "reporting_airline", "tail_number", "origin", "dest")
        .count()
        .select("year", "reporting_airline", "tail_number", "count", inline(endpoints))
    )
    return movements.groupBy("airport", "year").agg(
        F.sum("count").alias("movements"),
        _approx_count_distinct("reporting_airline", precision).alias("carriers"),
        _approx_count_distinct("peer", precision).alias("connected_airports"),
        _approx_count_distinct("tail_number", precision).alias("aircraft"),
    )


def reload_overlap(bronze: DataFrame, precision: int = 16) -> DataFrame:
    """Compare row counts with estimated distinct flights, per load month and overall ("all").

    A month loaded into bronze twice shows about two copies per flight. Only one sketch per month
    and task is shuffled; the default `precision` gives about 0.4% error.
    """
    sketch = hll_sketch_agg(xxhash64(*FLIGHT_KEY), precision)
    return (
        bronze.filter(has_flight_key())
        .groupBy("ingest_year", "ingest_month")
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .withColumn("load_month", explode(array(load_month(), lit(ALL_MONTHS))))
        .groupBy("load_month")
        .agg(
            F.sum("rows").alias("row_count"),
            _estimate_cardinality(hll_union_agg("sketch")).alias("distinct_flights"),
        )
        .withColumn("copies_per_flight", try_divide("row_count", "distinct_flights"))
    )
