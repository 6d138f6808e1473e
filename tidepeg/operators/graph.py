"""Iterative graph algorithms over an edge DataFrame with ``src`` and ``dst`` columns.

Each iteration is one Spark job whose result is staged on shared storage. This truncates lineage, limits the cost of
a lost executor to one iteration, and lets convergence be checked from metrics observed during the write. High-degree
nodes are handled throughout: incoming values are aggregated before the shuffle, and skewed joins can be split.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    stack,
    struct,
    xxhash64,
)

from tidepeg.functions.numbers import total
from tidepeg.operators.joins import lookup_join
from tidepeg.scratch import Staged, cached, materialize
from tidepeg.session import get_fixed_partition_count
from tidepeg.workers import coalesce_batches, distribute_library

# Approximate shard size for spreading a high-degree node's outgoing edges across tasks.
_EDGES_PER_SHARD = 10_000
# Approximate number of edges a task contracts at a time, to bound memory use.
_EDGES_PER_TASK = 1 << 19


def send(
    edges: DataFrame, node_values: DataFrame, *, narrow: bool = False
) -> DataFrame:
    """Propagate each node's values along its outgoing edges. In the result, ``node`` is the destination."""
    messages = lookup_join(
        edges,
        node_values.withColumnRenamed("node", "src"),
        ["src"],
        "inner",
        narrow=narrow,
    )
    return messages.drop("src").withColumnRenamed("dst", "node")


def relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge using ``mapping``, whose two columns are the old and new node ids."""
    for end in ("src", "dst"):
        edges = (
            lookup_join(edges, mapping.toDF(end, "renamed"), [end])
            .drop(end)
            .withColumnRenamed("renamed", end)
        )
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``component`` id, which is one of its members. Nodes with only self-loops are omitted.

    This extends randomised contraction (Bögeholz, Brand and Todor, 2020) beyond direct neighbours. Each node merges
    into the lowest-hash node reachable through the edges in any one task, and the contracted graph replaces the
    previous one. The graph shrinks by at least a constant factor per iteration regardless of partitioning, so even
    a long chain takes a logarithmic number of iterations.
    """

    def to_undirected(directed_edges: DataFrame) -> DataFrame:
        canonical = directed_edges.select(
            least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
        )
        return canonical.filter(col("src") != col("dst")).distinct()

    distribute_library(edges.sparkSession)
    graph = Staged(to_undirected(edges))
    node_type = graph.frame.schema["src"].dataType.simpleString()
    levels: list[DataFrame] = []
    while graph.rows or not levels:
        hashes = {
            f"{end}_hash": xxhash64(lit(len(levels)), end) for end in ("src", "dst")
        }
        hashed = graph.frame.withColumns(hashes).coalesce(
            graph.rows // _EDGES_PER_TASK + 1
        )
        candidates = hashed.mapInArrow(
            _find_local_representatives,
            f"node {node_type}, hash long, leader {node_type}",
        )
        mapping = materialize(
            candidates.groupBy("node").agg(
                F.min(struct("hash", "leader"))["leader"].alias("component")
            )
        )
        levels.append(mapping)
        graph = graph.replaced_by(to_undirected(relabel_edges(graph.frame, mapping)))

    def compose_mappings(coarser: DataFrame, finer: DataFrame) -> DataFrame:
        joined = lookup_join(
            finer, coarser.toDF("component", "merged_into"), ["component"]
        )
        return joined.select(
            "node", coalesce("merged_into", "component").alias("component")
        )

    return reduce(compose_mappings, reversed(levels))


def union_components(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Run union-find on task-local edges, updating ``labels`` in place to each row's smallest connected row index."""
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each node with the minimum hash in its task-local component and the node that has that hash."""
    for edges in coalesce_batches(batches, _EDGES_PER_TASK):
        encoded = pa.concat_arrays([edges["src"], edges["dst"]]).dictionary_encode()
        endpoints = encoded.indices.to_numpy().reshape(2, -1)
        hashes = np.empty(len(encoded.dictionary), np.int64)
        hashes[endpoints] = edges["src_hash"].to_numpy(), edges["dst_hash"].to_numpy()
        order = np.argsort(hashes)
        labels = np.arange(len(hashes))
        union_components(labels, *np.argsort(order)[endpoints])
        nodes = encoded.dictionary.take(order)
        yield pa.record_batch(
            {"node": nodes, "hash": hashes[order[labels]], "leader": nodes.take(labels)}
        )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node``. Edges must be distinct and have a positive ``weight``.

    Dangling nodes distribute their score uniformly. That contribution and the teleport term are the same for all
    nodes, so the state stores only the score ``received`` along edges, and ``base_score`` holds the uniform remainder.
    The edges are partitioned and sorted once; each iteration shuffles only scores, keyed by integer id.
    """
    with Staged(edges) as graph:
        nodes = _index_nodes(graph.frame)
        indexed_edges = Staged(_index_edges(graph.frame, nodes.frame))
    shard_key = ["id", "shard"]
    partitioned_edges = indexed_edges.frame.repartition(
        get_fixed_partition_count(edges.sparkSession), *shard_key
    )
    num_nodes = max(nodes.rows, 1)
    state = Staged(nodes.frame.select("id", "shards", lit(0.0).alias("received")))
    base_score = 1 / num_nodes
    received = coalesce("received", lit(0.0))
    with indexed_edges, cached(
        partitioned_edges.sortWithinPartitions(shard_key)
    ) as cached_edges:
        # The planner only reuses a cache's partitioning and sort order once it is materialized.
        cached_edges.count()
        for _ in range(iterations):
            senders = state.frame.withColumn(
                "shard", explode(sequence(lit(1), "shards"))
            )
            updated = (
                cached_edges.join(senders.filter(col("shards") > 0), shard_key, "left")
                .groupBy(col("dst_id").alias("id"), col("dst_shards").alias("shards"))
                .agg(
                    (damping * F.sum((received + base_score) * col("fraction"))).alias(
                        "received"
                    )
                )
            )
            state = state.replaced_by(updated, received=total("received"))
            base_score = (1 - state.metrics["received"]) / num_nodes
    return nodes.frame.join(state.frame, "id", "left").select(
        "node", (received + base_score).alias("score")
    )


def _index_nodes(edges: DataFrame) -> Staged:
    """Stage each node with an ``id``, its total outgoing weight (``sent``) and its number of edge ``shards``."""
    return Staged(
        edges.select(
            stack(lit(2), "src", "weight", "dst", lit(None)).alias("node", "weight")
        )
        .groupBy("node")
        .agg(
            F.sum("weight").alias("sent"),
            ceil(count("weight") / _EDGES_PER_SHARD).alias("shards"),
        )
        .withColumn("id", monotonically_increasing_id())
    )


def _index_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map each edge to its source ``id``, ``shard``, ``dst_id`` and ``fraction`` of the source's outgoing weight."""
    receivers = nodes.select("node", "id", "shards").toDF("dst", "dst_id", "dst_shards")
    return lookup_join(
        lookup_join(edges, receivers, ["dst"]),
        nodes.withColumnRenamed("node", "src"),
        ["src"],
    ).select(
        "id",
        (pmod(F.hash("dst_id"), "shards") + 1).alias("shard"),
        "dst_id",
        "dst_shards",
        (col("weight") / col("sent")).alias("fraction"),
    )
