"""Analyses of same-day flight sequences: aircraft rotations and passenger connections.

Both expect one current record per flight, as returned by `versions.current_flights`.
"""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from skyledger.functions.flights import operated
from skyledger.operators.ordering import with_row_index
from skyledger.schemas import FLIGHT_KEY
from skyledger.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_counted,
)

MIN_CONNECTION_MINUTES = 45

# Skew threshold. No aircraft flies this many legs in a day, but a placeholder tail number can.
MAX_LEGS_PER_TASK = 250_000

_ROTATION_KEY = ["tail_number", "flightdate"]
_DEPARTURE_ORDER = ["crsdeptime", "reporting_airline", "flight_number", "origin"]


def trace_delay_chains(
    flights: DataFrame, max_legs_per_task: int = MAX_LEGS_PER_TASK
) -> DataFrame:
    """Trace late-aircraft delay back to the flight that started it.

    A flight inherits delay if its aircraft arrived late at its origin and the airline reported
    late-aircraft delay. A chain is one root flight and the consecutive inheriting flights after it.

    Work is partitioned by aircraft and day. If a rotation is still too large for one task, chains
    are first traced within blocks of flights, and only those at block boundaries are then merged.
    """
    legs = flights.filter(operated()).dropna(subset=["tail_number", "crsdeptime"])
    runs = materialize(
        legs.select(
            *_ROTATION_KEY,
            *_DEPARTURE_ORDER,
            col("arrdelay").alias("root_arrdelay"),
            col("lateaircraftdelay").alias("blamed"),
            lit(0).alias("knock_on_flights"),
            lit(0.0).alias("knock_on_minutes"),
            col("dest").alias("last_dest"),
            col("arrdelay").alias("last_arrdelay"),
        )
    )
    rotation_sizes = runs.groupBy(*_ROTATION_KEY).count()
    skewed_keys, skewed_count = materialize_counted(
        rotation_sizes.filter(col("count") > max_legs_per_task)
    )
    skewed_keys = broadcast_if_small(skewed_keys, skewed_count)
    chains = _merge_runs(
        runs.join(skewed_keys, _ROTATION_KEY, "left_anti"), _ROTATION_KEY
    )
    if skewed_count:
        skewed_chains = _merge_runs_in_blocks(
            runs.join(skewed_keys, _ROTATION_KEY, "left_semi"), max_legs_per_task
        )
        chains = chains.unionByName(skewed_chains, allowMissingColumns=True)
    return chains.select(
        *FLIGHT_KEY,
        "tail_number",
        "root_arrdelay",
        "knock_on_flights",
        "knock_on_minutes",
        "last_dest",
    )


def _merge_runs(
    runs: DataFrame, partition_cols: list[str], keep_lone: bool = False
) -> DataFrame:
    """Merge each run of flights into the previous run if its root inherits delay from that run.

    Most flights neither inherit nor propagate delay. They are dropped unless `keep_lone` is set.
    """
    departure_window = Window.partitionBy(*partition_cols).orderBy(*_DEPARTURE_ORDER)
    cumulative_window = departure_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inherits_delay = (
        (lag("last_dest").over(departure_window) == col("origin"))
        & (lag("last_arrdelay").over(departure_window) > 0)
        & (col("blamed") > 0)
    )
    is_chain_end = lead("is_root", default=True).over(departure_window)
    is_singleton = col("is_root") & is_chain_end & (col("knock_on_flights") == 0)
    numbered = runs.withColumn("is_root", ~inherits_delay.eqNullSafe(True)).withColumns(
        {
            "place": row_number().over(departure_window),
            "chain": count_if("is_root").over(cumulative_window),
            "lone": is_singleton,
        }
    )
    if not keep_lone:
        numbered = numbered.filter(~col("lone"))

    root_cols = [
        c
        for c in (*_DEPARTURE_ORDER, "root_arrdelay", "blamed")
        if c not in partition_cols
    ]
    inherited_minutes = when(col("is_root"), 0.0).otherwise(col("blamed"))
    chains = numbered.groupBy(*partition_cols, "chain").agg(
        *(min_by(column, "place").alias(column) for column in root_cols),
        (F.sum("knock_on_flights") + count("*") - 1).alias("knock_on_flights"),
        F.sum(col("knock_on_minutes") + inherited_minutes).alias("knock_on_minutes"),
        *(
            max_by(column, "place").alias(column)
            for column in ("last_dest", "last_arrdelay")
        ),
    )
    return chains.drop("chain")


def _merge_runs_in_blocks(runs: DataFrame, block_size: int) -> DataFrame:
    """Apply `_merge_runs` per block, then per rotation to at most two boundary runs per block."""
    indexed = with_row_index(runs, [*_ROTATION_KEY, *_DEPARTURE_ORDER], "position")
    block_runs = indexed.withColumn("block", floor(col("position") / block_size))
    block_key = [*_ROTATION_KEY, "block"]
    departure_window = Window.partitionBy(*block_key).orderBy(*_DEPARTURE_ORDER)
    partial_chains = _merge_runs(block_runs, block_key, keep_lone=True).withColumns(
        {
            "opens": lag("block").over(departure_window).isNull(),
            "closes": lead("block").over(departure_window).isNull(),
        }
    )
    # Only a block's first run can still inherit delay; interior runs stay partitioned by block.
    merge_cols = {
        "blamed": when(col("opens"), col("blamed")),
        "inside": when(~col("opens") & ~col("closes"), col("block")),
    }
    return _merge_runs(
        partial_chains.withColumns(merge_cols), [*_ROTATION_KEY, "inside"]
    )


def _build_timetable(flights: DataFrame) -> DataFrame:
    """Return the earliest actual arrival per day, route and departure, in minutes from midnight."""
    scheduled_minute = floor(col("crsdeptime") / 100) * 60 + col("crsdeptime") % 100
    valid_flights = flights.filter(
        operated()
        & col("depdelay").isNotNull()
        & col("crsdeptime").between(0, 2400)
        & (col("actualelapsedtime") > 0)
    )
    return (
        valid_flights.withColumn("leaves", scheduled_minute + col("depdelay"))
        .groupBy("flightdate", "origin", "dest", "leaves")
        .agg(
            F.min(col("leaves") + col("actualelapsedtime")).alias("arrives"),
            count("*").alias("flights"),
        )
    )


def earliest_arrivals(
    flights: DataFrame, min_connection_minutes: int = MIN_CONNECTION_MINUTES
) -> DataFrame:
    """Compute the earliest minute at which each airport can be reached from the hub, per day.

    The hub is the airport with the most departures. All days are solved together: each iteration
    expands the frontier of airports whose arrival improved in the previous one, until it is empty.
    Only one row per day and airport is checkpointed between iterations.
    """
    timetable = materialize(_build_timetable(flights))
    departures = timetable.groupBy("origin").agg(F.sum("flights").alias("flights"))
    hub = departures.agg(min_by("origin", struct(-col("flights"), "origin"))).first()[0]
    outbound = timetable.filter(col("dest") != hub)

    best_arrivals = (
        outbound.filter(col("origin") == hub)
        .groupBy("flightdate", "dest")
        .agg(F.min("arrives").alias("arrival"), F.min("arrives").alias("nonstop"))
        .withColumn("improved", lit(True))
    )
    while True:
        observation = Observation()
        best_arrivals = materialize(
            best_arrivals.observe(observation, count_if("improved").alias("improved"))
        )
        if not observation.get["improved"]:
            break
        frontier = best_arrivals.filter("improved").select(
            "flightdate",
            col("dest").alias("origin"),
            (col("arrival") + min_connection_minutes).alias("ready"),
        )
        candidates = (
            outbound.join(
                broadcast_if_small(frontier, observation.get["improved"]),
                ["flightdate", "origin"],
            )
            .filter(col("leaves") >= col("ready"))
            .select("flightdate", "dest", col("arrives").alias("offer"))
        )
        earliest = least(F.min("arrival"), F.min("offer"))
        best_arrivals = (
            best_arrivals.unionByName(candidates, allowMissingColumns=True)
            .groupBy("flightdate", "dest")
            .agg(
                earliest.alias("arrival"),
                F.min("nonstop").alias("nonstop"),
                (~earliest.eqNullSafe(F.min("arrival"))).alias("improved"),
            )
        )
    return best_arrivals.select(
        "flightdate",
        col("dest").alias("airport"),
        lit(hub).cast("string").alias("hub"),
        col("arrival").alias("arrival_minute"),
        col("nonstop").alias("nonstop_minute"),
    )
