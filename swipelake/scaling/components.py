"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from swipelake.scaling.lookup import lookup_join
from swipelake.scaling.staging import Staged, stage


def connected_components(edges_df: DataFrame) -> Staged:
    """Find the connected components of an undirected edge list with bigint columns ``a`` and ``b``.

    Returns ``node`` and ``component``, where ``component`` is an arbitrary representative node.
    Nodes that have only self-loops are omitted.

    In each iteration every node finds its minimum neighbour under a new pseudo-random ordering, and
    merges into that neighbour or that neighbour's minimum neighbour, whichever is lower. A star
    contracts in one iteration, and any graph shrinks by a constant fraction, so even a long path
    needs only O(log n) iterations of decreasing size (based on Bögeholz, Brand and Todor, 2020).
    """
    merges: list[Staged] = []
    edges = stage(_distinct_edges(edges_df, "a", "b"))
    while edges.rows or not merges:
        with edges:
            merges.append(_choose_merges(edges.frame, seed=len(merges)))
            contracted = stage(_contract_edges(edges.frame, merges[-1]))
        edges = contracted
    edges.discard()

    labels = reduce(_propagate_labels, reversed(merges))
    components = stage(labels.frame)
    for merge in merges:
        merge.discard()
    return components


def _distinct_edges(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias(
        "b"
    )
    return edges_df.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()


def _choose_merges(edges_df: DataFrame, seed: int) -> Staged:
    def priority(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    bidirectional_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (node, near)")
    min_neighbour_df = bidirectional_df.groupBy("node").agg(
        min_by("near", priority("near")).alias("near")
    )
    with stage(min_neighbour_df) as hops:
        two_hop_df = lookup_join(
            hops.frame, hops.renamed(near="far", node="near"), ["near"], row_id="node"
        )
        target = when(priority("near") < priority("far"), col("near")).otherwise(
            col("far")
        )
        return stage(two_hop_df.select("node", target.alias("component")))


def _contract_edges(edges_df: DataFrame, merges: Staged) -> DataFrame:
    relabelled_df = edges_df
    for endpoint, opposite in (("a", "b"), ("b", "a")):
        targets = merges.renamed(node=endpoint, component=f"new_{endpoint}")
        relabelled_df = lookup_join(
            relabelled_df, targets, [endpoint], row_id=opposite, sample_from=edges_df
        )
    return _distinct_edges(relabelled_df, "new_a", "new_b")


def _propagate_labels(later_labels: Staged, merges: Staged) -> Staged:
    """Assign each node in ``merges`` its merge target's final label, preserving the row count."""
    merged_df = merges.frame.withColumnRenamed("component", "target")
    labelled_df = lookup_join(
        merged_df, later_labels.renamed(node="target"), ["target"], "left", "node"
    )
    final_label = coalesce("component", "target").alias("component")
    return replace(merges, frame=labelled_df.select("node", final_label))
