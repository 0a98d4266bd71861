"""Connected components, based on Kiveris et al., "Connected Components in MapReduce and Beyond"."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from memtide.session import checkpointed, clear_partitioning


def component_roots(edges: DataFrame) -> DataFrame:
    """Map nodes to the minimum node of their component, given undirected edges between ``a`` and ``b``.

    Edges are rewired toward smaller nodes until every component is a star. The number of iterations
    is logarithmic in the length of a chain, and the number of edges never grows.

    Returns:
        ``node`` and ``root`` for every node with an edge, except the roots themselves.
    """
    directed = edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = directed.filter(col("high") != col("low"))
    while True:
        edges = checkpointed(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return clear_partitioning(edges.groupBy("high").agg(F.min("low").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        edges.join(_min_neighbours(edges), "high")
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other edge."""
    not_converged = bool_or(col("end") == "high") & (count("*") > 1)
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
