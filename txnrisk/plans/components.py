"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
with the logarithm of a component's size rather than with its diameter, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.plans.joins import salted_join
from txnrisk.plans.scratch import LoopState


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each non-root `node` with its component's minimum node as `root`."""
    state = LoopState()
    current_edges = state.replace(_canonicalize_edges(edges))
    while not _is_star_forest(current_edges):
        current_edges = state.replace(
            _small_star(_large_star(current_edges), shaped_like=current_edges)
        )
    return current_edges.toDF("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    src, dst = edges.columns
    return (
        edges.select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .filter("high != low")
        .distinct()
    )


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(
        edges, _min_neighbours(edges, "low"), ["low"], "left", spread_by="high"
    )
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, shaped_like: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(
        edges,
        _min_neighbours(edges, "high"),
        ["high"],
        spread_by="low",
        shaped_like=shaped_like,
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.stack(F.lit(2), "high", F.lit(True), "low", F.lit(False)).alias(
            "node", "has_lesser"
        )
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("has_lesser").alias("has_lesser"), F.count("*").alias("degree")
    )
    return nodes.filter("has_lesser AND degree > 1").isEmpty()
