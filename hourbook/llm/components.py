"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation with a map-side combine and a join that adaptive query execution can split, so a node with
millions of neighbours does not end up in a single task. The number of steps is logarithmic in the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from hourbook.scale.checkpoints import materialize
from hourbook.scale.joins import join_null_safe


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component, given edges with `low` < `high`.

    Roots have no row of their own in the result.
    """
    edges_df = materialize(pairs_df.select("high", "low").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.select(col("high").alias("node"), col("low").alias("root"))


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    return join_null_safe(edges_df, min_neighbours_df, ["low"], "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined_df = join_null_safe(edges_df, _min_neighbours(edges_df), ["high"])
    return joined_df.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes_df.filter("is_high = 1 AND degree > 1").count() == 0
