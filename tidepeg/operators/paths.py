"""Shortest-path and earliest-arrival searches of unbounded depth over a DataFrame of ``src``/``dst`` edges.

As in ``graph``, each iteration is one Spark job whose result is staged on shared storage.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, when

from tidepeg.operators.graph import send
from tidepeg.operators.joins import lookup_join
from tidepeg.scratch import Staged, union_materialized

# Prune edges every PRUNE_EVERY iterations; after SHORTEN_AFTER iterations, also apply path compression.
PRUNE_EVERY = 4
SHORTEN_AFTER = 16


@dataclass(frozen=True)
class _PathRules:
    """Edge relaxation rules that derive the destination cost from the source ``cost`` and the edge's ``step``."""

    # Candidate cost at the destination, or null if the edge cannot be traversed.
    offer: Column
    # Whether the edge can still improve on ``to_beat``, the best known destination cost, after this ``iteration``.
    could_lower: Column
    # Combined step for ``first_step`` followed by ``step``, or null if they cannot be traversed in that order.
    chained: Column


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` (smallest on ties) and the distance in ``hops``."""
    rules = _PathRules(
        offer=col("cost").withField("hops", col("cost.hops") + col("step")),
        could_lower=col("to_beat.hops") > col("iteration"),
        chained=col("first_step") + col("step"),
    )
    initial_costs = sources.select(
        "node", struct(lit(0).alias("hops"), col("node").alias("source")).alias("cost")
    )
    weighted_edges = edges.select("src", "dst", lit(1).alias("step")).distinct()
    return _compute_shortest_paths(weighted_edges, initial_costs, rules).select(
        "node", "cost.*"
    )


def earliest_arrivals(edges: DataFrame, origin: str) -> DataFrame:
    """Return the earliest ``reached_at`` from the origin to each other ``node`` over non-decreasing ``time`` paths."""
    departure = col("step.departs")
    arrival = col("step.arrives")
    rules = _PathRules(
        offer=when(col("cost") <= departure, arrival),
        could_lower=arrival < col("to_beat"),
        chained=when(
            col("first_step.arrives") <= departure,
            col("first_step").withField("arrives", arrival),
        ),
    )
    edges = edges.filter(col("dst") != origin)
    initial_costs = (
        edges.filter(col("src") == origin)
        .groupBy(col("dst").alias("node"))
        .agg(F.min("time").alias("cost"))
    )
    step = struct(col("time").alias("departs"), col("time").alias("arrives")).alias(
        "step"
    )
    return _compute_shortest_paths(
        edges.select("src", "dst", step), initial_costs, rules
    ).withColumnRenamed("cost", "reached_at")


def _compute_shortest_paths(
    edges: DataFrame, start: DataFrame, rules: _PathRules
) -> DataFrame:
    """Compute the minimum ``cost`` of every ``node`` reachable from ``start``.

    Each iteration expands and writes only the frontier: the nodes whose cost just decreased. Pruning stores the best
    known costs on the edges, so candidates only need to be compared with more recent costs, and the long tail of
    iterations runs on a small remaining subgraph.
    """
    active_edges = Staged(
        edges.withColumn("to_beat", lit(None).cast(start.schema["cost"].dataType))
    )
    older_costs, recent_costs = [], [Staged(start)]
    while recent_costs[-1].rows:
        frontier = recent_costs[-1].frame
        if len(recent_costs) > PRUNE_EVERY:
            older_costs += recent_costs[:-1]
            active_edges = active_edges.replaced_by(
                _prune_edges(
                    active_edges.frame,
                    _min_cost_per_node(recent_costs),
                    len(older_costs),
                    rules,
                )
            )
            if len(older_costs) >= SHORTEN_AFTER:
                active_edges = active_edges.replaced_by(
                    _compress_paths(active_edges.frame, frontier, rules)
                )
            recent_costs = recent_costs[-1:]
        improved_costs = (
            send(active_edges.frame, frontier)
            .filter(coalesce(rules.offer < col("to_beat"), rules.offer.isNotNull()))
            .select("node", rules.offer.alias("offer"))
            .unionByName(union_materialized(recent_costs), allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.min("cost").alias("before"),
                least(F.min("cost"), F.min("offer")).alias("cost"),
            )
            .filter(~col("cost").eqNullSafe(col("before")))
        )
        recent_costs.append(Staged(improved_costs.drop("before")))
    active_edges.discard()
    return _min_cost_per_node(older_costs + recent_costs)


def _min_cost_per_node(costs: list[Staged]) -> DataFrame:
    return union_materialized(costs).groupBy("node").agg(F.min("cost").alias("cost"))


def _prune_edges(
    edges: DataFrame, costs: DataFrame, iteration: int, rules: _PathRules
) -> DataFrame:
    """Keep edges that can still improve their destination's best known cost, storing that cost as ``to_beat``."""
    return (
        lookup_join(edges, costs.withColumnRenamed("node", "dst"), ["dst"])
        .withColumns({"to_beat": least("to_beat", "cost"), "iteration": lit(iteration)})
        .filter(col("to_beat").isNull() | rules.could_lower)
        .drop("cost", "iteration")
    )


def _compress_paths(
    edges: DataFrame, frontier: DataFrame, rules: _PathRules
) -> DataFrame:
    """Bypass nodes with in-degree 1 (pointer jumping), so a chain takes a logarithmic number of iterations.

    Frontier nodes are not bypassed because they still have a cost to propagate. Any other node with in-degree 0
    can never be updated, so its outgoing edges are dropped.
    """
    incoming_edges = edges.select(
        col("dst").alias("node"),
        col("src").alias("before"),
        col("step").alias("first_step"),
    )
    predecessors = (
        incoming_edges.unionByName(frontier.select("node"), allowMissingColumns=True)
        .groupBy(col("node").alias("src"))
        .agg(
            when(count("*") == 1, F.min("before")).alias("before"),
            F.min("first_step").alias("first_step"),
        )
    )
    step = when(col("before").isNull(), col("step")).otherwise(rules.chained)
    return (
        lookup_join(edges, predecessors, ["src"], "inner")
        .select(
            coalesce("before", "src").alias("src"), "dst", step.alias("step"), "to_beat"
        )
        .filter(col("step").isNotNull() & (col("src") != col("dst")))
    )
