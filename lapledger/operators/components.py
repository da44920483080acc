"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration maps every node to the lowest-hash node among itself and its neighbours, then drops
self-loops. This removes a constant fraction of the nodes regardless of topology, so even a long chain
converges in O(log n) iterations. Neighbours are only aggregated, never collected into adjacency lists.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from lapledger.operators.joins import lookup_join
from lapledger.scratch import materialize


def _apply_merges(df: DataFrame, node_col: str, merges_df: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its merge target, if it has one."""
    targets_df = merges_df.select(
        col("node").alias(node_col), col("component").alias("_target")
    )
    return (
        lookup_join(df, targets_df, [node_col], "left")
        .withColumn(node_col, coalesce("_target", node_col))
        .drop("_target")
    )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    ordered_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return ordered_df.where(col("a") != col("b")).distinct()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given undirected edges (``a``, ``b``), map each ``node`` to the representative node of its ``component``.

    Nodes that have only self-loops are excluded.
    """
    edges_df = materialize(_normalize_edges(edges_df))
    merge_history = []
    for iteration in count():
        if edges_df.isEmpty():
            break
        a_has_min_hash = xxhash64(lit(iteration), "a") <= xxhash64(lit(iteration), "b")
        min_hash_node = when(a_has_min_hash, col("a")).otherwise(col("b"))
        merges_df = materialize(
            edges_df.select(
                explode(array("a", "b")).alias("node"), min_hash_node.alias("winner")
            )
            .groupBy("node")
            .agg(
                min_by("winner", xxhash64(lit(iteration), "winner")).alias("component")
            )
        )
        # Pointer jumping: following the target's own merge contracts more nodes at once and saves iterations.
        merges_df = _apply_merges(merges_df, "component", merges_df)
        edges_df = materialize(
            _normalize_edges(
                _apply_merges(_apply_merges(edges_df, "a", merges_df), "b", merges_df)
            )
        )
        merge_history.append(merges_df)

    components_df = (
        merge_history.pop() if merge_history else edges_df.toDF("node", "component")
    )
    for merges_df in reversed(merge_history):
        components_df = _apply_merges(merges_df, "component", components_df)
    return components_df.select("node", "component")
