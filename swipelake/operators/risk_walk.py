"""Personalized PageRank over the bipartite graph of cards and merchants.

A random walk follows edges and occasionally restarts at a defrauded card. Let *u* be a node's
stationary probability divided by its degree, and *d* the damping factor. Then

    u(merchant) = d * mean of u over its cards
    u(card)     = d * mean of u over its merchants + (1 - d) * restart probability / degree

Substituting the first equation into the second gives a linear system over the cards that is
symmetric positive definite when cards are weighted by degree. The conjugate gradient method solves
it in about a quarter of the iterations that power iteration would need. The variant of
Chronopoulos and Gear (1989) needs only one Spark action per iteration.
"""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, greatest, lit

from swipelake.functions.measures import flag, is_fraud
from swipelake.scaling.hints import never_broadcast
from swipelake.scaling.lookup import SALT, KeySalter
from swipelake.scaling.staging import Staged, stage


class _NeighbourAggregator:
    """Averages a value over neighbours, from one side of the bipartite graph to the other.

    Each iteration rebroadcasts through the driver, so the ``source`` nodes are broadcast only if
    the total over ``max_passes`` fits the limit. Otherwise the edges are salted, partitioned and
    cached once, so that each iteration shuffles only values and partial sums.
    """

    def __init__(
        self,
        edges: DataFrame,
        source_nodes: Staged,
        source: str,
        target: str,
        max_passes: int,
    ) -> None:
        self._source, self._target = source, target
        self._links = edges.select(source, target)
        self._salting = None
        if not source_nodes.fits_broadcasts(max_passes):
            self._salting = KeySalter(self._links, [source], target)
            salted_edges = self._salting.spread(self._links).repartition(source, SALT)
            self._links = salted_edges.sortWithinPartitions(source, SALT).persist()

    def average(self, nodes: DataFrame, value: str) -> DataFrame:
        """Return one row per target node, with the ``mean`` of ``value`` over its source nodes."""
        values = nodes.select(self._source, value)
        if self._salting is None:
            joined = self._links.join(broadcast(values), self._source)
        else:
            replicated = self._salting.replicate(values)
            joined = self._links.join(never_broadcast(replicated), [self._source, SALT])
        return joined.groupBy(self._target).agg(avg(value).alias("mean"))

    def close(self) -> None:
        """Unpersist the cached edges."""
        self._links.unpersist()


def propagate_risk(
    transactions: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_passes: int = 200,
) -> DataFrame:
    """Compute each card's and merchant's PageRank as ``risk``. Nodes near fraud rank highest.

    Scores sum to 1, within an error of the order of ``tolerance``. Nodes unreachable from any
    defrauded card score 0. Each card-merchant pair is one edge, regardless of its purchase count.
    """
    edges = stage(
        transactions.filter(col("cc_num").isNotNull() & col("merchant").isNotNull())
        .groupBy("cc_num", "merchant")
        .agg(F.max(flag(is_fraud())).alias("is_source"))
    )
    degree = count("*").alias("links")
    merchants = stage(edges.frame.groupBy("merchant").agg(degree))
    cards = stage(
        edges.frame.groupBy("cc_num").agg(
            degree, F.max("is_source").alias("is_source")
        ),
        sources=F.sum("is_source"),
    )
    with (
        edges,
        merchants,
        cards,
        closing(
            _NeighbourAggregator(edges.frame, cards, "cc_num", "merchant", max_passes)
        ) as to_merchants,
        closing(
            _NeighbourAggregator(
                edges.frame, merchants, "merchant", "cc_num", max_passes
            )
        ) as to_cards,
        _solve(
            cards, to_merchants, to_cards, damping, tolerance, max_passes
        ) as solution,
    ):
        merchant_means = merchants.frame.join(
            never_broadcast(to_merchants.average(solution.frame, "u")), "merchant"
        )
        nodes_by_type = {
            "card": solution.frame.withColumn("node", col("cc_num").cast("string")),
            "merchant": merchant_means.withColumns(
                {"node": col("merchant"), "u": damping * col("mean")}
            ),
        }
        risk = greatest(col("u") * col("links"), lit(0.0)).alias("risk")
        card_risks, merchant_risks = (
            nodes.select(lit(node_type).alias("node_type"), "node", "links", risk)
            for node_type, nodes in nodes_by_type.items()
        )
        return stage(card_risks.union(merchant_risks)).frame


def _solve(
    cards: Staged,
    out: _NeighbourAggregator,
    back: _NeighbourAggregator,
    damping: float,
    tolerance: float,
    max_passes: int,
) -> Staged:
    """Solve for each card's ``u`` with the conjugate gradient method.

    ``out`` aggregates from cards to merchants, and ``back`` from merchants to cards. A column
    ``x_image`` holds the product of the system matrix and the column ``x``.
    """
    degree = col("links")
    residual = col("residual")
    restart = (1 - damping) / (cards.totals["sources"] or 1)
    state = cards.frame.select(
        "cc_num",
        degree,
        (restart * col("is_source") / degree).alias("residual"),
        *(lit(0.0).alias(name) for name in ("u", "direction", "direction_image")),
    )
    previous, step_size = None, 1.0
    for _ in range(max_passes):
        two_hop_means = back.average(out.average(state, "residual"), "mean")
        current = stage(
            state.join(never_broadcast(two_hop_means), "cc_num")
            .withColumn("residual_image", residual - damping**2 * col("mean"))
            .drop("mean"),
            error=F.sum(degree * F.abs(residual)),
            norm=F.sum(degree * residual * residual),
            curvature=F.sum(degree * residual * col("residual_image")),
        )
        if previous:
            previous.discard()
        if (current.totals["error"] or 0.0) <= tolerance:
            return current

        squared_norm = current.totals["norm"]
        beta = squared_norm / previous.totals["norm"] if previous else 0.0
        step_size = squared_norm / (
            current.totals["curvature"] - beta * squared_norm / step_size
        )
        direction = residual + beta * col("direction")
        direction_image = col("residual_image") + beta * col("direction_image")
        state = current.frame.withColumns(
            {
                "u": col("u") + step_size * direction,
                "residual": residual - step_size * direction_image,
                "direction": direction,
                "direction_image": direction_image,
            }
        )
        previous = current
    raise RuntimeError(f"the risks did not settle within {max_passes} passes")
