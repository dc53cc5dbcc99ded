"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from shoptally.operators.joins import lookup
from shoptally.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` in the undirected edge list ``(node, neighbour)``.

    Each component is labelled with one of its node IDs. Nodes with only self-loops are excluded.

    In each iteration, every node selects its minimum-hash neighbour as a candidate and merges into
    that neighbour or the neighbour's own candidate, whichever has the lower hash. The second hop
    contracts a whole star at once. Rehashing shrinks the graph by a constant factor per iteration,
    so even a long chain needs only a logarithmic number of progressively smaller iterations.
    Adjacency lists are never collected, and joins on high-degree nodes are broadcast or salted to
    handle skew.
    """
    mappings = []
    edges = _symmetrize_edges(edges)
    while not edges.isEmpty():
        mapping = materialize(_select_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = _symmetrize_edges(
            _relabel_nodes(_relabel_nodes(edges, "node", mapping), "neighbour", mapping)
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = materialize(_relabel_nodes(mapping, "component", components))
    return components


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("node", "neighbour")
    backward = struct(col("neighbour").alias("node"), col("node").alias("neighbour"))
    non_loop_edges = edges.filter(col("node") != col("neighbour"))
    return materialize(
        non_loop_edges.select(inline(array(forward, backward))).distinct()
    )


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("hash"), col(column).alias("name")
        )

    candidates = edges.groupBy("node").agg(
        F.min(build_sort_key("neighbour"))["name"].alias("pick")
    )
    candidates = materialize(candidates)
    two_hop_candidates = lookup(
        candidates, candidates.toDF("pick", "next_pick"), ["pick"]
    )
    target = least(build_sort_key("pick"), build_sort_key("next_pick"))["name"]
    return two_hop_candidates.select("node", target.alias("component"))


def _relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmapped nodes unchanged."""
    labels = components.toDF(column, "_new_name")
    joined = lookup(df, labels, [column], "left")
    return joined.withColumn(column, coalesce("_new_name", column)).select(df.columns)
