"""Shared near-duplicate helpers: split large groups into bounded comparison tiles and find connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from tidepeg.llm.documents import stage_and_release_shuffle
from tidepeg.operators.graph import connected_components
from tidepeg.operators.joins import lookup_join

# Within a tile, LEFT rows are compared with RIGHT rows, and BOTH rows are compared with each other.
LEFT, BOTH, RIGHT = -1, 0, 1


def assign_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Split each ``group`` into tiles so that any two members of different ``kind`` share exactly one tile.

    Members are hash-partitioned by ``node`` into parts with a total ``weight`` of about ``capacity``. Each ``tile``
    pairs two parts, and a row is replicated to every tile containing its part, tagged with its ``side``. The kind
    with the largest weight gets dedicated parts that are never paired with each other, so the cost of a large group
    skewed towards one kind is linear in its size.
    """
    kind_weights_df = members.groupBy("group", "kind").agg(
        F.sum("weight").alias("weight")
    )
    groups_df = kind_weights_df.groupBy("group").agg(
        F.max(struct("weight", "kind")).alias("main"), F.sum("weight").alias("all")
    )
    part_counts_df = groups_df.select(
        "group",
        col("main.kind").alias("main_kind"),
        ceil(col("main.weight") / capacity).alias("main_parts"),
        ceil((col("all") - col("main.weight")) / capacity).alias("mixed_parts"),
    ).filter("mixed_parts > 0")

    is_main_kind = col("kind") == col("main_kind")
    mixed_parts = col("mixed_parts")
    node_hash = xxhash64("node")
    part = when(is_main_kind, mixed_parts + pmod(node_hash, "main_parts")).otherwise(
        pmod(node_hash, mixed_parts)
    )
    partner_count = mixed_parts + when(is_main_kind, 0).otherwise(col("main_parts"))
    replicated_df = lookup_join(members, part_counts_df, ["group"], "inner").select(
        *members.columns,
        part.alias("part"),
        explode(sequence(lit(0), partner_count - 1)).alias("partner")
    )
    tile = xxhash64("group", least("part", "partner"), greatest("part", "partner"))
    side = signum(col("part") - col("partner")).cast("int")
    return replicated_df.select(
        *members.columns, tile.alias("tile"), side.alias("side")
    ).drop("group", "weight")


def find_link_components(edges: DataFrame) -> DataFrame:
    """Compute and stage the connected ``component`` of every ``node`` that is the ``src`` or ``dst`` of an edge."""
    with stage_and_release_shuffle(edges) as staged_edges:
        return stage_and_release_shuffle(connected_components(staged_edges.frame)).frame


def with_component(
    df: DataFrame, components: DataFrame, node_col: str = "node"
) -> DataFrame:
    """Set ``component`` by joining on ``node_col``. A node with no edges is its own component."""
    joined_df = lookup_join(df, components.toDF(node_col, "united"), [node_col])
    return joined_df.withColumn("component", coalesce("united", node_col)).drop(
        "united"
    )


def build_star_edges(
    nodes: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest in its ``labels`` component. ``nodes`` must be sorted."""
    non_root_indices = np.flatnonzero(labels != np.arange(len(nodes)))
    return nodes[non_root_indices], nodes[labels[non_root_indices]]
