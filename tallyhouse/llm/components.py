"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.checkpoints import checkpoint_table
from tallyhouse.operators.joins import join_lookup


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its minimum reachable node as ``component``.

    The minimum node of each component has no output row. The iteration count is logarithmic in component size, the
    edge count never grows, and no step collects a node's full adjacency list.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("other")
    )
    edges = checkpoint_table(edges.filter(F.col("node") != F.col("other")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_table(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_lookup(
        edges, _min_neighbours(edges).withColumnRenamed("node", "other"), ["other"]
    )
    return joined_df.select("node", F.coalesce("least", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    joined_df = join_lookup(edges, _min_neighbours(edges), ["node"], "inner")
    return joined_df.select(
        source_node.alias("node"), F.col("least").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select("node", F.lit(True).alias("is_leaf")).union(
        edges.select("other", F.lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return degrees.filter(F.col("is_leaf") & (F.col("degree") > 1)).count() == 0
