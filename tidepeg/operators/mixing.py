"""Source-of-funds attribution on a graph, assuming each node mixes its inflows proportionally.

This is a linear system, solved iteratively in sweeps. Each sweep first shortcuts paths by replacing senders with their
own upstream senders, which doubles the path length an edge represents, and then propagates shares along the edges
for a few steps. Funds that cycle among a few addresses are therefore traced in a number of sweeps logarithmic in the
number of round trips. Converged nodes are removed from the graph after each sweep.

The settings below affect the rate of convergence, not the values that shares converge to.
"""

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from tidepeg.functions.numbers import total
from tidepeg.operators.graph import send
from tidepeg.operators.joins import lookup_join
from tidepeg.operators.ordering import number_rows
from tidepeg.scratch import Staged, union_materialized

_BYPASSES_PER_SWEEP = 4
_STEPS_PER_SWEEP = 8

# The first sweep bypasses senders that provide at least this share of a node's inflow and have a low fan-in. Later
# sweeps bypass all slowly converging senders up to a higher fan-in limit, which bounds the edges a node can gain.
_MAIN_SHARE = 0.25
_MAIN_FAN_IN = 8
_SLOW_FAN_IN = 128

# Sentinel origin for funds that have not yet been traced to their source.
_UNTRACED = "\0untraced"

# The first sweep pivots a node's shares into columns, with up to this many origins per row.
_ORIGINS_PER_ROW = 16

_lookup = partial(lookup_join, narrow=True)


def compute_origin_shares(inflows: DataFrame, tolerance: float) -> DataFrame:
    """Compute the ``share`` of each ``node``'s funds that comes from each ``origin``.

    Each row of ``inflows`` is an amount, ``weight``, that ``dst`` receives from node ``src`` or, if ``src`` is null,
    from an ``origin`` (null if untracked). Every cycle must have an external inflow. All funds start as untraced and
    are traced back until no node's untraced share exceeds ``tolerance``, which therefore bounds the total shortfall in
    a node's shares. Nodes are shuffled many times, so map long node names to integer ids first.
    """
    graph = Staged(inflows)
    state = None
    converged = []
    for sweep in count(1):
        # A converged node permanently passes its untraced residual downstream, so later sweeps need a looser threshold.
        threshold = tolerance * (1 - 0.1 / sweep)
        slow_nodes = (
            _get_unconverged_nodes(state.frame, 0.1 ** (sweep - 1)) if state else None
        )
        for _ in range(_BYPASSES_PER_SWEEP):
            graph = graph.replaced_by(
                _bypass_senders(_normalise_weights(graph.frame), slow_nodes)
            )
        graph = graph.replaced_by(_normalise_weights(graph.frame).drop("fan_in"))
        state = (
            _run_sweep(graph.frame, state, threshold)
            if state
            else _run_first_sweep(graph.frame, threshold)
        )
        if not state.metrics["unsettled"]:
            break
        unconverged = _get_unconverged_nodes(state.frame, threshold)
        converged.append(
            Staged(_lookup(state.frame, unconverged, ["node"], "left_anti"))
        )
        graph = graph.replaced_by(
            _lookup(graph.frame, unconverged.toDF("dst"), ["dst"], "left_semi")
        )
        graph = graph.replaced_by(
            _restrict_to_unconverged(unconverged, graph.frame, converged[-1].frame)
        )
    graph.discard()
    return union_materialized([*converged, state]).filter(col("origin") != _UNTRACED)


def _untraced_above(threshold: float) -> Column:
    return (col("origin") == _UNTRACED) & (col("share") > threshold)


def _get_unconverged_nodes(state: DataFrame, threshold: float) -> DataFrame:
    return state.filter(_untraced_above(threshold)).select("node")


def _shares_to_state(shares: DataFrame) -> DataFrame:
    origin = coalesce("origin", lit(_UNTRACED))
    return shares.select(
        col("dst").alias("node"), origin.alias("origin"), col("weight").alias("share")
    )


def _run_first_sweep(shares: DataFrame, threshold: float) -> Staged:
    """Propagate shares along the edges for the first sweep, which covers the full graph.

    All steps form one query plan, so the edges are shuffled once. Sink nodes are included only in the last step.
    """
    origins = Staged(
        number_rows(
            _shares_to_state(shares).select("origin").distinct(), ["origin"], "number"
        )
    )
    width = min(max(origins.rows, 1), _ORIGINS_PER_ROW)
    share_cols = [f"share_{i}" for i in range(width)]
    index = col("number") - 1
    positions = origins.frame.select(
        "origin", floor(index / width).alias("row"), (index % width).alias("lane")
    )

    def pivot_weights(inflows: DataFrame) -> DataFrame:
        weights = [
            when(col("lane") == i, col("weight")).alias(name)
            for i, name in enumerate(share_cols)
        ]
        return inflows.select(col("dst").alias("node"), "row", *weights)

    def sum_shares(contributions: DataFrame) -> DataFrame:
        return contributions.groupBy("node", "row").agg(
            *[F.sum(name).alias(name) for name in share_cols]
        )

    def propagate_shares(inflows: DataFrame, state: DataFrame) -> DataFrame:
        messages = send(inflows.select("src", "dst", "weight"), state, narrow=True)
        weighted = messages.select(
            "node",
            "row",
            *[(col(name) * col("weight")).alias(name) for name in share_cols],
        )
        return sum_shares(weighted.union(pivot_weights(inflows.filter("src is null"))))

    tracked = shares.dropna(how="all", subset=["src", "origin"]).fillna(
        _UNTRACED, ["origin"]
    )
    indexed = _lookup(tracked, positions, ["origin"]).drop("origin")
    senders = shares.select(col("src").alias("dst")).distinct()
    with origins, Staged(
        _lookup(indexed, senders, ["dst"], "left_semi")
    ) as sender_inflows:
        state = sum_shares(pivot_weights(sender_inflows.frame))
        for _ in range(_STEPS_PER_SWEEP - 1):
            state = propagate_shares(sender_inflows.frame, state)
        unpivoted = propagate_shares(indexed, state).select(
            "node", "row", posexplode(array(*share_cols)).alias("lane", "share")
        )
        non_null_shares = unpivoted.dropna(subset="share").withColumn(
            "lane", col("lane").cast("long")
        )
        origin_shares = _lookup(non_null_shares, positions, ["row", "lane"]).select(
            "node", "origin", "share"
        )
        return Staged(origin_shares, unsettled=count_if(_untraced_above(threshold)))


def _run_sweep(shares: DataFrame, state: Staged, threshold: float) -> Staged:
    """Propagate shares along the edges for one more sweep, stopping early on convergence."""
    direct_shares = _shares_to_state(shares.dropna(subset="origin"))
    for _ in range(_STEPS_PER_SWEEP):
        if state.metrics["unsettled"]:
            messages = send(shares.drop("origin"), state.frame, narrow=True)
            weighted = messages.select(
                "node", "origin", (col("share") * col("weight")).alias("share")
            )
            updated = (
                weighted.union(direct_shares)
                .groupBy("node", "origin")
                .agg(F.sum("share").alias("share"))
            )
            state = state.replaced_by(
                updated, unsettled=count_if(_untraced_above(threshold))
            )
    return state


def _restrict_to_unconverged(
    unsettled: DataFrame, inflows: DataFrame, converged: DataFrame
) -> DataFrame:
    """Rewrite the inflows of unconverged nodes, replacing each converged sender with its origin shares."""
    converged_senders = _lookup(
        inflows.select("src").dropna().distinct(),
        unsettled.toDF("src"),
        ["src"],
        "left_anti",
    )
    sender_shares = _lookup(
        converged_senders, converged.withColumnRenamed("node", "src"), ["src"]
    )
    untracked_shares = sender_shares.groupBy("src").agg(
        greatest(1 - total("share"), lit(0.0)).alias("share")
    )
    origins = sender_shares.dropna(subset="share").unionByName(
        untracked_shares, allowMissingColumns=True
    )
    null_src = lit(None).cast(inflows.schema["src"].dataType)
    inflow = struct(null_src.alias("src"), "origin", col("share").alias("weight"))
    return _substitute_senders(
        inflows,
        col("src"),
        origins.select(col("src").alias("bypassed"), inflow.alias("supply")),
    )


def _normalise_weights(inflows: DataFrame) -> DataFrame:
    totals = inflows.groupBy("dst").agg(
        F.sum("weight").alias("total"), F.count("*").alias("fan_in")
    )
    shares = _lookup(inflows, totals, ["dst"], "inner")
    return shares.withColumn("weight", col("weight") / col("total")).drop("total")


def _bypass_senders(shares: DataFrame, slow_nodes: DataFrame | None) -> DataFrame:
    """Replace major senders (or ``slow_nodes``, if given) with their inflows, halving chains and unrolling cycles."""
    if slow_nodes is None:
        sender = when(col("weight") >= _MAIN_SHARE, col("src"))
        upstream = shares.filter(col("fan_in") <= _MAIN_FAN_IN)
    else:
        sender = col("src")
        upstream = _lookup(
            shares.filter(col("fan_in") <= _SLOW_FAN_IN),
            slow_nodes.toDF("dst"),
            ["dst"],
            "left_semi",
        )
    inflow = struct("src", "origin", "weight")
    return _substitute_senders(
        shares,
        sender,
        upstream.select(col("dst").alias("bypassed"), inflow.alias("supply")),
    )


def _substitute_senders(
    shares: DataFrame, sender: Column, upstream: DataFrame
) -> DataFrame:
    """Replace each ``bypassed`` sender with its upstream inflows (``supply``).

    Any resulting self-loop has the same origin mix as the node's other funds, so it can be dropped.
    """
    unchanged = struct("src", "origin", lit(1.0).alias("weight"))
    return (
        _lookup(shares.withColumn("bypassed", sender), upstream, ["bypassed"])
        .withColumn("supply", coalesce("supply", unchanged))
        .groupBy("dst", "supply.src", "supply.origin")
        .agg(F.sum(col("weight") * col("supply.weight")).alias("weight"))
        .filter(~col("src").eqNullSafe(col("dst")) & (col("weight") > 0))
    )
