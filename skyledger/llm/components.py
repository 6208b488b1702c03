"""Join-based connected components that scale to large graphs and high-degree nodes.

Large-star and small-star steps alternate until every component is a star around its smallest node
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from skyledger.llm import frames


def connected_components(edges: DataFrame, store: frames.Store) -> DataFrame:
    """Map each non-root `node` of the edges (a, b) to `root`, its component's smallest node."""
    oriented = edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = store(oriented.filter("high != low").distinct())
    while True:
        parents = _min_neighbours(edges, store)
        if _is_star_forest(edges):
            return parents
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        joined = edges.join(parents, col("low") == col("node"), "left")
        edges = store(joined.select("high", coalesce("root", "low").alias("low")))
        # Small-star: connect each node and its smaller neighbours to their minimum.
        joined = edges.join(_min_neighbours(edges, store), col("high") == col("node"))
        leaf = when(col("low") == col("root"), col("high")).otherwise(col("low"))
        edges = store(
            joined.select(leaf.alias("high"), col("root").alias("low")).distinct()
        )


def _min_neighbours(edges: DataFrame, store: frames.Store) -> DataFrame:
    return store(
        edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("root"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = nodes.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_high").alias("leaf")
    )
    return not degrees.filter("leaf = 1 AND edges > 1").count()
