"""Compute connected components by alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected components in MapReduce and
beyond", SoCC 2014. Each edge is stored once, from its ``high`` node to its ``low`` node. Each step
aggregates every node's minimum neighbour and joins it back, so adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, greatest, least, when

from shoptally.operators.joins import fits_broadcast, salted_join
from shoptally.workspace import materialize


def star_components(edges: DataFrame) -> DataFrame:
    """Return each node's ``id`` and ``component``, given materialized edges ``(left, right)``.

    A component is labelled with its minimum node id. That node is omitted from the output.
    """
    edges = edges.filter(col("left") != col("right")).select(
        greatest("left", "right").alias("high"), least("left", "right").alias("low")
    )
    # Check the size once: no step adds edges, and there is at most one minimum neighbour per edge.
    use_broadcast = fits_broadcast(edges)
    converged = edges.isEmpty()
    while not converged:
        updated_edges = materialize(
            _small_star(_large_star(edges, use_broadcast), use_broadcast)
        )
        converged = updated_edges.filter("moved").isEmpty()
        edges = updated_edges.drop("moved")
    return edges.toDF("id", "component")


def _large_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    return _with_least_neighbour(edges, "low", use_broadcast).select(
        "high",
        coalesce("least", "low").alias("low"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Reconnect each node's smaller neighbours to the minimum one, which alone stays its neighbour."""
    is_rewired = col("low") != col("least")
    return (
        _with_least_neighbour(edges, "high", use_broadcast)
        .select(
            when(is_rewired, col("low")).otherwise(col("high")).alias("high"),
            col("least").alias("low"),
            (col("moved") | is_rewired).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )


def _with_least_neighbour(
    edges: DataFrame, join_key: str, use_broadcast: bool
) -> DataFrame:
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(join_key, "least")
    if use_broadcast:
        return edges.join(broadcast(min_neighbours), join_key, "left")
    return salted_join(edges, min_neighbours, [join_key], "left")
