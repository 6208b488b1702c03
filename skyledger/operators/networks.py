"""Graph algorithms on route networks: airport PageRank and shortest paths by leg count.

Flights are aggregated to one row per route, and each network's airports are hash-partitioned into
blocks with a bounded number of routes. The algorithms then run in supersteps: each block iterates
over its own routes to convergence, and only cross-block messages are passed to the next superstep.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from skyledger.functions.flights import operated
from skyledger.sources.scratch import materialize, materialize_counted

DAMPING = 0.85

# PageRank has converged when no airport's residual (rank still to be propagated) exceeds this.
# Each airport starts with a residual of 1.
RANK_TOLERANCE = 1e-12

ROUTES_PER_BLOCK = 100_000
ORIGINS_PER_TASK = 64

# Compact the results into one table after this many supersteps to keep query plans small.
_STEPS_PER_COMPACTION = 16

_MONTH_KEY = ["year", "month"]
_AIRLINE_YEAR_KEY = ["reporting_airline", "year"]


def hub_rank(clean: DataFrame, routes_per_block: int = ROUTES_PER_BLOCK) -> DataFrame:
    """Compute each airport's PageRank in each month's network, weighting routes by flight count.

    Each airport starts with one unit of rank, which propagates along routes and is damped at every
    hop. The rank accumulated at convergence is normalized to sum to 1.
    """
    routes = _partition_routes(clean, _MONTH_KEY, routes_per_block)
    node_key = [*_MONTH_KEY, "airport"]
    endpoints = expr("stack(2, origin, block, flights, dest, dest_block, 0L)")
    airports = (
        routes.select(*_MONTH_KEY, endpoints.alias("airport", "block", "flights"))
        .groupBy(*node_key, "block")
        .agg(F.sum("flights").alias("departures"))
    )

    def sum_by_node(df: DataFrame) -> DataFrame:
        return df.groupBy(*node_key, "block").agg(F.sum("amount").alias("amount"))

    residuals = airports.select(*node_key, "block", lit(1.0).alias("amount"))
    rank_parts, max_residual = [], 1.0
    while max_residual > RANK_TOLERANCE:
        observation = Observation()
        outgoing_rank = when(col("crosses"), col("amount"))
        contributions = _run_superstep(
            routes, residuals, [*_MONTH_KEY, "block"], _propagate_rank, "amount double"
        )
        contributions = materialize(
            contributions.observe(observation, F.max(outgoing_rank).alias("most"))
        )
        rank_parts = _compact_parts(
            [*rank_parts, contributions.where("NOT crosses").drop("crosses")],
            sum_by_node,
        )
        residuals = sum_by_node(contributions.where("crosses"))
        max_residual = observation.get["most"] or 0.0

    ranks = sum_by_node(_union(rank_parts))
    totals = ranks.groupBy(*_MONTH_KEY).agg(F.sum("amount").alias("total"))
    score = (col("amount") / col("total")).alias("score")
    return (
        ranks.join(totals, _MONTH_KEY)
        .join(airports, node_key)
        .select(*node_key, score, "departures")
    )


def min_legs(clean: DataFrame, routes_per_block: int = ROUTES_PER_BLOCK) -> DataFrame:
    """Compute the minimum number of legs between connected airports, per airline and year.

    Runs a breadth-first search from all airports at once, stopping when no shorter cross-block
    path is found.
    """
    routes = _partition_routes(clean, _AIRLINE_YEAR_KEY, routes_per_block)
    sources = routes.select(
        *_AIRLINE_YEAR_KEY, "block", col("origin").alias("start")
    ).distinct()
    shard_counts = sources.groupBy(*_AIRLINE_YEAR_KEY).agg(
        ceil(count("*") / ORIGINS_PER_TASK).alias("n")
    )
    # Replicate the blocks so that each shard of source airports searches its own copy.
    shard_ids = explode(sequence(lit(0), col("n") - 1))
    replicated_routes = routes.join(shard_counts, _AIRLINE_YEAR_KEY).withColumn(
        "share", shard_ids
    )
    task_key = [*_AIRLINE_YEAR_KEY, "share", "block"]
    pair_key = [*_AIRLINE_YEAR_KEY, "start", "airport"]

    def keep_shortest(df: DataFrame) -> DataFrame:
        return df.groupBy(*task_key, "start", "airport").agg(
            F.min("legs").alias("legs")
        )

    frontier = sources.join(shard_counts, _AIRLINE_YEAR_KEY).selectExpr(
        *sources.columns,
        "pmod(xxhash64(start), n) AS share",
        "start AS airport",
        "0 AS legs",
    )
    path_parts = []
    frontier_history = [frontier]
    frontier_size = 1
    while frontier_size:
        paths = materialize(
            _run_superstep(
                replicated_routes, frontier, task_key, _search, "start string, legs int"
            )
        )
        path_parts = _compact_parts([*path_parts, paths.drop("crosses")], keep_shortest)
        previous_best = keep_shortest(_union(frontier_history)).selectExpr(
            *pair_key, "legs AS before"
        )
        cross_block_paths = keep_shortest(paths.where("crosses")).join(
            previous_best, pair_key, "left"
        )
        improved_paths = cross_block_paths.where(
            "before IS NULL OR legs < before"
        ).drop("before")
        frontier, frontier_size = materialize_counted(improved_paths)
        frontier_history = _compact_parts([*frontier_history, frontier], keep_shortest)

    shortest_paths = keep_shortest(_union(path_parts)).where("start != airport")
    return shortest_paths.selectExpr(
        *_AIRLINE_YEAR_KEY, "start AS origin", "airport AS dest", "legs"
    )


def _partition_routes(
    clean: DataFrame, network_key: list[str], routes_per_block: int
) -> DataFrame:
    """Return each network's flown routes, hashing origin to `block` and dest to `dest_block`."""
    operated_flights = clean.where(operated() & col("year").isNotNull())
    routes = operated_flights.groupBy(*network_key, "origin", "dest").agg(
        count("*").alias("flights")
    )
    routes = materialize(routes)
    block_counts = routes.groupBy(*network_key).agg(
        ceil(count("*") / routes_per_block).alias("blocks")
    )
    endpoints = {"block": "origin", "dest_block": "dest"}
    block_cols = {
        name: pmod(xxhash64(airport), "blocks") for name, airport in endpoints.items()
    }
    return materialize(
        routes.join(block_counts, network_key).withColumns(block_cols).drop("blocks")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _compact_parts(
    parts: list[DataFrame], aggregate_fn: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    if len(parts) < _STEPS_PER_COMPACTION:
        return parts
    return [materialize(aggregate_fn(_union(parts)))]


class _RouteBlock:
    """Subgraph of the routes departing a block's airports, with all airports indexed from 0."""

    def __init__(self, routes: pd.DataFrame, arrivals: pd.DataFrame):
        routes = routes.sort_values(["origin", "dest"])
        airport_codes = np.concatenate(
            [routes["origin"], routes["dest"], arrivals["airport"]]
        )
        indices, self.airports = pd.factorize(airport_codes, sort=True)
        self.origin, self.dest, self.entry = np.split(
            indices, [len(routes), 2 * len(routes)]
        )
        self.blocks = np.empty(len(self.airports), np.int64)
        self.blocks[indices] = np.r_[
            routes["block"], routes["dest_block"], arrivals["block"]
        ]
        self.foreign = self.blocks != arrivals["block"].iloc[0]
        self.flights = routes["flights"].to_numpy(float)

    def rows(self, indices: np.ndarray, **values: np.ndarray) -> pd.DataFrame:
        node_cols = {
            "airport": self.airports,
            "block": self.blocks,
            "crosses": self.foreign,
        }
        return pd.DataFrame(
            {name: column[indices] for name, column in node_cols.items()} | values
        )


def _run_superstep(
    routes: DataFrame,
    arrivals: DataFrame,
    task_key: list[str],
    compute_fn: Callable[[_RouteBlock, pd.DataFrame], pd.DataFrame],
    value_schema: str,
) -> DataFrame:
    """Apply `compute_fn` to the routes and `arrivals` of each block, the last `task_key` column."""

    def process_block(
        key: tuple, block_routes: pd.DataFrame, block_arrivals: pd.DataFrame
    ) -> pd.DataFrame:
        if block_arrivals.empty:
            return pd.DataFrame()
        result = compute_fn(_RouteBlock(block_routes, block_arrivals), block_arrivals)
        return result.assign(**dict(zip(task_key[:-1], key, strict=False)))

    # Re-alias the columns to avoid ambiguous references, as both sides derive from the routes.
    arrivals = arrivals.toDF(*arrivals.columns)
    schema = f"{routes.select(*task_key).schema.toDDL()}, airport string, crosses boolean, {value_schema}"
    return (
        routes.groupBy(*task_key)
        .cogroup(arrivals.groupBy(*task_key))
        .applyInPandas(process_block, schema)
    )


def _propagate_rank(block: _RouteBlock, arrivals: pd.DataFrame) -> pd.DataFrame:
    """Propagate incoming rank until it decays or leaves the block; return the total per airport."""
    num_airports = len(block.airports)
    edge_weights = (
        DAMPING
        * block.flights
        / np.bincount(block.origin, block.flights, num_airports)[block.origin]
    )
    total = residual = np.bincount(block.entry, arrivals["amount"], num_airports)
    while residual.max() > RANK_TOLERANCE * (1 - DAMPING):
        residual = np.bincount(
            block.dest, residual[block.origin] * edge_weights, num_airports
        )
        total = total + residual
    return block.rows(np.arange(num_airports), amount=total)


def _search(block: _RouteBlock, arrivals: pd.DataFrame) -> pd.DataFrame:
    """Compute the minimum legs from each source to every airport reachable through the block."""
    source_indices, sources = pd.factorize(arrivals["start"])
    distances = np.full((len(sources), len(block.airports)), np.inf, np.float32)
    distances[source_indices, block.entry] = arrivals["legs"]
    for legs in distances:
        while (is_shorter := legs[block.origin] + 1 < legs[block.dest]).any():
            np.minimum.at(
                legs, block.dest[is_shorter], legs[block.origin[is_shorter]] + 1
            )
    source_indices, airport_indices = np.nonzero(np.isfinite(distances))
    return block.rows(
        airport_indices,
        start=sources[source_indices],
        legs=distances[source_indices, airport_indices].astype(np.int32),
    )
