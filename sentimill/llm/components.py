"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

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

from sentimill.llm.scratch import Store


def connected_components(pairs_df: DataFrame, store: Store) -> DataFrame:
    """Given edges (``a``, ``b``), map each ``node`` to its component's smallest node, ``root``.

    Roots have no row of their own. No step increases the edge count or collects adjacency lists,
    and both sides of each join are materialized, so adaptive query execution can split partitions
    skewed by high-degree nodes.
    """
    endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("lower")
    edges_df = store(pairs_df.where(col("a") != col("b")).select(*endpoints).distinct())
    while not _is_star_forest(edges_df):
        edges_df = store(_large_star(edges_df, store(_min_neighbours(edges_df))))
        edges_df = store(_small_star(edges_df, store(_min_neighbours(edges_df))))
    return edges_df.withColumnRenamed("lower", "root")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges_df: DataFrame, min_neighbours_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges_df.join(
        min_neighbours_df.withColumnRenamed("node", "lower"), "lower", "left"
    )
    return joined_df.select(
        "node", coalesce("lowest", "lower").alias("lower")
    ).distinct()


def _small_star(edges_df: DataFrame, min_neighbours_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    node = when(col("lower") == col("lowest"), col("node")).otherwise(col("lower"))
    joined_df = edges_df.join(min_neighbours_df, "node")
    return joined_df.select(node.alias("node"), col("lowest").alias("lower")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("lower", "node")).alias("is_higher", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_higher").alias("is_higher"), count("*").alias("n")
    )
    return degrees_df.where("is_higher = 1 AND n > 1").count() == 0
