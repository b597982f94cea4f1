"""Connected components of a graph represented as an edge list."""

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

from spokehouse.operators.skew import lookup
from spokehouse.sources.parquet import StagingArea, materialize


def connected_components(raw_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to ``root``, the minimum node id in its component.

    Root nodes get no row of their own. This is the alternating large-star, small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): edges are rewired
    towards lower node ids until every component is a star. The edge count never grows, and a
    chain of n nodes needs about log2(n) iterations.
    """
    with StagingArea() as staging:
        edges = staging.store(_normalize_edges(raw_edges, src_col, dst_col), "edges")
        while not _has_converged(edges):
            edges = staging.replace(edges, _large_star(edges), "edges")
            edges = staging.replace(edges, _small_star(edges), "edges")
        return materialize(edges.toDF("node", "root"), "components")


def _normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return (
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup(edges, min_neighbours, "low", "left", spread_by="high")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    node_to_rewire = when(col("low") == col("lowest"), col("high")).otherwise(
        col("low")
    )
    joined = lookup(edges, _min_neighbours(edges), "high", spread_by="low")
    return _normalize_edges(
        joined.withColumn("moved", node_to_rewire), "moved", "lowest"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()
