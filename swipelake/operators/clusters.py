"""Cluster frauds by shared merchant or geographic proximity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, floor, min_by

from swipelake.functions.geo import is_on_globe, purchase_position
from swipelake.functions.measures import (
    compare_fraud_rate,
    is_fraud,
    transaction_count_aggs,
)
from swipelake.operators.features import filter_timestamped
from swipelake.scaling.components import connected_components
from swipelake.scaling.lookup import lookup_join
from swipelake.scaling.staging import stage
from swipelake.schema import TIME


def _with_component_totals(
    nodes: DataFrame, edges: DataFrame, *aggs: Column
) -> DataFrame:
    """Add connected-component aggregates to each ``node``. An isolated node is its own component."""
    members = nodes.join(
        connected_components(edges).join_side(), "node", "left"
    ).withColumn("component", coalesce("component", "node"))
    component_totals = stage(members.groupBy("component").agg(*aggs))
    return lookup_join(members, component_totals, ["component"], row_id="node").drop(
        "component"
    )


def fraud_rings(silver: DataFrame) -> DataFrame:
    """Group defrauded cards into rings, linked by frauds at the same merchant on the same day.

    A ring's ID is its smallest card number. For each merchant and day, every card gets an edge to
    the smallest card number in the group, which connects them without generating all pairs.
    """
    join_keys = ["merchant", "day"]
    incidents = stage(
        filter_timestamped(silver.filter(is_fraud()), "cc_num", "merchant")
        .groupBy(
            col("cc_num").alias("node"), "merchant", col(TIME).cast("date").alias("day")
        )
        .agg(count("*").alias("frauds"))
    ).frame
    hub_nodes = stage(incidents.groupBy(*join_keys).agg(F.min("node").alias("b")))
    edges = lookup_join(incidents, hub_nodes, join_keys, row_id="node").select(
        col("node").alias("a"), "b"
    )
    cards = incidents.groupBy("node").agg(
        F.sum("frauds").alias("frauds"),
        F.min("day").alias("first"),
        F.max("day").alias("last"),
    )
    rings = _with_component_totals(
        cards,
        edges,
        F.min("node").alias("ring_id"),
        count("*").alias("ring_cards"),
        F.sum("frauds").alias("ring_frauds"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )
    return rings.drop("frauds", "first", "last").withColumnRenamed("node", "cc_num")


def fraud_hotspots(
    transactions: DataFrame,
    cells_per_degree: int = 4,
    min_frauds: int = 2,
    min_lift: float = 2,
) -> DataFrame:
    """Find grid cells with elevated fraud and group adjacent ones into hotspots.

    A cell qualifies with at least ``min_frauds`` frauds and ``min_lift`` times the overall fraud
    rate. Diagonal cells count as adjacent, and the grid does not wrap around. A hotspot is
    identified by its first cell, ordered south to north and then west to east.
    """
    fraud_count = col("frauds")
    transaction_count = col("transactions")
    cell_y, cell_x = (
        floor(coord * cells_per_degree).cast("int") for coord in purchase_position()
    )
    cells = stage(
        transactions.filter(is_on_globe(purchase_position()))
        .groupBy(cell_y.alias("cell_y"), cell_x.alias("cell_x"))
        .agg(*transaction_count_aggs()),
        transactions=F.sum(transaction_count),
        frauds=F.sum(fraud_count),
    )
    total_transactions = cells.totals["transactions"] or 0
    total_frauds = cells.totals["frauds"] or 0
    meets_min_lift = compare_fraud_rate(min_lift, total_frauds, total_transactions) >= 0

    # Number cells in row-major order. A padding column prevents edges across row boundaries.
    row_length = 360 * cells_per_degree + 2
    hot_cells = cells.frame.filter(
        (fraud_count >= min_frauds) & meets_min_lift
    ).withColumn("node", col("cell_y").cast("bigint") * row_length + col("cell_x"))
    forward_neighbours = [
        col("node") + offset
        for offset in (1, row_length - 1, row_length, row_length + 1)
    ]
    edges = hot_cells.select(
        col("node").alias("a"), explode(array(*forward_neighbours)).alias("b")
    ).join(hot_cells.select(col("node").alias("b")), "b", "left_semi")
    return _with_component_totals(
        hot_cells,
        edges,
        F.min("cell_y").alias("hotspot_y"),
        min_by("cell_x", "node").alias("hotspot_x"),
        count("*").alias("hotspot_cells"),
        F.sum(fraud_count).alias("hotspot_frauds"),
    ).drop("node")
