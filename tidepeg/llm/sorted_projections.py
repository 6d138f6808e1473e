"""Near-duplicate detection for embeddings using sorted random projections (Charikar, 2002).

Each pass keys every vector by the sign bits of 64 random projections. Sorting by that key tends to place similar
vectors close together, so each vector is compared only with a bounded window of its successors. Verified pairs from
all passes are merged into connected components. The sorted rows are split into equal-sized blocks, so a very large
label or a dense cluster does not cause skew.

The number of passes assumes that all vectors with the same key prefix are compared. When a prefix bucket is larger
than the window, its vectors that are still in different components are also compared, in tiles, so oversized
buckets do not reduce recall.

A window finds only some of the links in a dense cluster, so exact link counts are then computed per component.
Members within half the threshold angle of the component's first vector (its core) are all linked to each other and
need no pairwise comparison. The remaining members are compared with the whole component, in tiles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from tidepeg.llm.arrays import find_run_offsets
from tidepeg.llm.documents import (
    DOCUMENT_KEY,
    DocumentColumns,
    from_internal_id,
    quoted_col,
    stage_and_release_shuffle,
)
from tidepeg.llm.links import (
    BOTH,
    LEFT,
    find_link_components,
    build_star_edges,
    assign_tiles,
    with_component,
)
from tidepeg.llm.tasks import map_blocks, columns_to_numpy, sliced_udf
from tidepeg.operators.graph import union_components
from tidepeg.operators.joins import lookup_join
from tidepeg.operators.ordering import number_rows

# Number of vectors per sorted block, and per side of a tile.
BLOCK_VECTORS = 1024

# Number of passes batched into one job. Each pass shuffles the vectors once, so this bounds disk usage.
_PASSES_PER_JOB = 16
# Prevents rounding error from counting two vectors on opposite edges of a component's core as linked.
_CORE_MARGIN = 1e-9


@dataclass(frozen=True)
class SortedProjections:
    """Search settings. Vectors are linked if their double-precision cosine similarity is at least ``threshold``."""

    threshold: float = 0.93
    window: int = 128
    miss_probability: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_probability < 1
            and 1 <= self.window <= BLOCK_VECTORS
        ):
            raise ValueError(
                f"Need a threshold and a miss probability in (0, 1) and a window up to {BLOCK_VECTORS}."
            )

    def prefix_bits(self, vectors: int) -> int:
        """Return the key prefix length that splits this many evenly distributed vectors into window-sized buckets."""
        return max(1, (vectors // self.window).bit_length())

    def passes(self, vectors: int) -> int:
        """Return the number of passes needed to meet ``miss_probability`` for a pair exactly at the threshold.

        ``vectors`` is the vector count. A pair is compared if its keys share ``prefix_bits``, whatever the bucket size.
        """
        bit_match_prob = 1 - math.acos(self.threshold) / math.pi
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-(bit_match_prob ** self.prefix_bits(vectors)))
        )


@dataclass(frozen=True)
class VectorColumns(DocumentColumns):
    """Names of the id, vector and label columns. Vectors are compared only within a label."""

    id: str = "vec_id"
    vector: str = "embedding"
    label: str = "label"

    def content(self) -> Column:
        """Return the expression that distinguishes rows with the same id."""
        return struct(
            quoted_col(self.label),
            size(quoted_col(self.vector)),
            quoted_col(self.vector),
        )


def mark_near_vectors(
    vectors: DataFrame,
    search: SortedProjections = SortedProjections(),
    columns: VectorColumns = VectorColumns(),
) -> DataFrame:
    """Flag near-duplicates by adding ``n_links``, ``component_id`` (the component's smallest id) and ``kept``.

    Only vectors with the same non-null label and dimension are compared. Vectors that are null, empty or all zero,
    or that contain a null or non-finite value, have no links. Null ids sort last. If distinct rows share the
    smallest id, only one is kept. Exact duplicate rows are linked to each other and get the same result. Empty input
    gives empty output, and existing columns with the output names are overwritten.
    """
    vector = quoted_col(columns.vector)
    label = quoted_col(columns.label)
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid_vectors = vectors.filter(
        label.isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    ).select(
        *columns.key(),
        xxhash64(label, size(vector)).alias("space"),
        vector.alias("vector"),
    )
    deduped = valid_vectors.groupBy("space", "digest", "vector").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    with stage_and_release_shuffle(
        deduped.withColumn("node", monotonically_increasing_id())
    ) as nodes:
        linked_nodes = _with_link_counts(
            _with_components(nodes.frame, search), search
        ).drop("id")
        matched = lookup_join(
            valid_vectors.select(*DOCUMENT_KEY, "vector").distinct(),
            linked_nodes,
            ["digest", "vector"],
            "inner",
        )
        is_canonical = col("first") == struct(*DOCUMENT_KEY)
        results = stage_and_release_shuffle(
            matched.select(
                *DOCUMENT_KEY,
                "n_links",
                col("first.id").alias("component_id"),
                is_canonical.alias("kept"),
            )
        )
    is_singleton = col("n_links").isNull()
    return columns.annotated(vectors, results.frame).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": when(
                is_singleton, quoted_col(columns.id).cast("long")
            ).otherwise(from_internal_id("component_id")),
            "kept": is_singleton | col("kept"),
        }
    )


def _with_components(nodes: DataFrame, search: SortedProjections) -> DataFrame:
    """Add each node's ``component``, using links from the sliding windows and oversized buckets of all passes."""
    max_space_size = nodes.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    passes = range(search.passes(max_space_size))
    prefix_bits = search.prefix_bits(max_space_size)
    pass_batches = [
        passes[start : start + _PASSES_PER_JOB] for start in passes[::_PASSES_PER_JOB]
    ]
    window_links = (
        stage_and_release_shuffle(_run_sorted_passes(nodes, search, batch)).frame
        for batch in pass_batches
    )
    members = with_component(
        nodes, find_link_components(reduce(DataFrame.union, window_links))
    )
    bucket_links = (
        _link_oversized_ranges(members, search, batch, prefix_bits)
        for batch in pass_batches
    )
    return with_component(
        members,
        find_link_components(reduce(DataFrame.union, bucket_links)),
        "component",
    )


def _keys(search: SortedProjections, passes: range) -> Column:
    """Explode each vector into one row per ``pass``, with its sort ``key`` for that pass."""
    keys = sliced_udf(partial(_compute_sign_keys, search.seed, passes), "array<long>")(
        "vector"
    )
    return posexplode(keys).alias("pass", "key")


def _run_sorted_passes(
    nodes: DataFrame, search: SortedProjections, passes: range
) -> DataFrame:
    keyed = nodes.select("node", "space", "digest", _keys(search, passes))
    ranked = number_rows(keyed, ["pass", "space", "key", "digest"], "rank")

    # Blocks overlap: each one also includes the first window of the next.
    block_id = expr(f"rank div {BLOCK_VECTORS}")
    min_block_id = block_id - (col("rank") % BLOCK_VECTORS < search.window).cast("int")
    ranked_vectors = lookup_join(
        ranked.select("node", "pass", "rank"),
        nodes.select("node", "space", "vector"),
        ["node"],
        "inner",
    )
    blocks = ranked_vectors.withColumn(
        "block", explode(sequence(min_block_id, block_id))
    )
    return map_blocks(
        blocks,
        ["block", "rank"],
        partial(_link_neighbours, search),
        "src long, dst long",
    )


def _link_oversized_ranges(
    members: DataFrame, search: SortedProjections, passes: range, prefix_bits: int
) -> DataFrame:
    """Find and stage cross-component links in every key prefix bucket that is larger than the window."""
    bucket_id = xxhash64("pass", "space", shiftright("key", 64 - prefix_bits))
    keyed = members.select(
        "node", "space", col("component").alias("kind"), _keys(search, passes)
    )
    with stage_and_release_shuffle(
        keyed.select(bucket_id.alias("group"), "kind", "node", lit(1).alias("weight"))
    ) as buckets:
        oversized = (
            buckets.frame.groupBy("group")
            .count()
            .filter(col("count") > search.window)
            .select("group")
        )
        tiles = assign_tiles(
            lookup_join(buckets.frame, oversized, ["group"], "inner"), BLOCK_VECTORS
        )
        tiled_vectors = lookup_join(
            tiles, members.select("node", "vector"), ["node"], "inner"
        )
        links = map_blocks(
            tiled_vectors,
            ["tile", "side"],
            partial(_link_kinds, search.threshold),
            "src long, dst long",
        )
        return stage_and_release_shuffle(links).frame


def _with_link_counts(members: DataFrame, search: SortedProjections) -> DataFrame:
    """Return the linked nodes with ``n_links`` and their component's smallest document key as ``first``."""
    representatives = members.groupBy("component").agg(
        F.min(struct(*DOCUMENT_KEY, "vector")).alias("head"),
        F.sum("copies").alias("size"),
    )
    similarity = sliced_udf(_compute_cosine_similarities, "double")(
        "vector", "head.vector"
    )
    is_core = similarity >= math.cos(math.acos(search.threshold) / 2) + _CORE_MARGIN
    classified = lookup_join(
        members, representatives.filter("size > 1"), ["component"], "inner"
    ).withColumns(
        {
            "first": struct("head.id", "head.digest"),
            "kind": when(is_core, -1 - col("component")).otherwise(col("node")),
        }
    )
    classified = stage_and_release_shuffle(classified.drop("head", "size")).frame

    group = col("component").alias("group")
    tiles = assign_tiles(
        classified.select(
            group, "kind", "node", "copies", "vector", lit(1).alias("weight")
        ),
        BLOCK_VECTORS,
    )
    tile_counts = map_blocks(
        tiles,
        ["tile", "side"],
        partial(_count_links, search.threshold),
        "node long, links long",
    )
    verified_counts = tile_counts.groupBy("node").agg(F.sum("links").alias("compared"))
    implied_counts = classified.groupBy("kind").agg(
        (F.sum("copies") - 1).alias("certain")
    )
    joined = lookup_join(
        lookup_join(classified, implied_counts, ["kind"]), verified_counts, ["node"]
    )
    return joined.withColumn("n_links", col("certain") + coalesce("compared", lit(0)))


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalise vectors of equal dimension. Prescaling by a power of two avoids overflow and underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_rows_by_dimension(vectors: pa.ListArray) -> dict[int, np.ndarray]:
    dims = pc.list_value_length(vectors).to_numpy()
    return {dim: np.flatnonzero(dims == dim) for dim in np.unique(dims)}


def _compute_sign_keys(seed: int, passes: range, vectors: pa.ListArray) -> pa.ListArray:
    keys = np.empty((len(vectors), len(passes)), np.int64)
    for dim, rows in _group_rows_by_dimension(vectors).items():
        unit_vectors = _normalize_vectors(vectors.take(rows))
        for column, pass_id in enumerate(passes):
            hyperplanes = np.random.default_rng([seed, pass_id]).standard_normal(
                (dim, 64)
            )
            keys[rows, column] = np.packbits(unit_vectors @ hyperplanes > 0).view(">i8")
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1) * len(passes), keys.ravel()
    )


def _compute_cosine_similarities(
    vectors: pa.ListArray, others: pa.ListArray
) -> pa.Array:
    similarities = np.empty(len(vectors))
    for rows in _group_rows_by_dimension(vectors).values():
        similarities[rows] = np.vecdot(
            _normalize_vectors(vectors.take(rows)),
            _normalize_vectors(others.take(rows)),
        )
    return pa.array(similarities)


def _link_neighbours(search: SortedProjections, block: pa.RecordBatch) -> tuple:
    nodes, node_indices = np.unique(block["node"].to_numpy(), return_inverse=True)
    labels = np.arange(len(nodes))
    window = search.window
    for start, stop in pairwise(
        find_run_offsets(*columns_to_numpy(block, "block", "pass", "space"))
    ):
        unit_vectors = _normalize_vectors(block["vector"][start:stop])
        for offset in range(0, len(unit_vectors), window):
            i, j = np.nonzero(
                unit_vectors[offset : offset + window]
                @ unit_vectors[offset : offset + 2 * window].T
                >= search.threshold
            )
            in_window = (i < j) & (j <= i + window)
            union_components(
                labels,
                node_indices[start + offset + i[in_window]],
                node_indices[start + offset + j[in_window]],
            )
    return build_star_edges(nodes, labels)


def _iter_tile_links(
    threshold: float, block: pa.RecordBatch
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield each tile's left and right row slices and a mask marking each linked pair of different ``kind`` once."""
    tiles, sides, kinds = columns_to_numpy(block, "tile", "side", "kind")
    for start, stop in pairwise(find_run_offsets(tiles)):
        split = start + np.count_nonzero(sides[start:stop] == LEFT)
        left, right = (
            (slice(start, stop),) * 2
            if sides[start] == BOTH
            else (slice(start, split), slice(split, stop))
        )
        if left.start < left.stop and right.start < right.stop:
            similarities = (
                _normalize_vectors(block["vector"][left])
                @ _normalize_vectors(block["vector"][right]).T
            )
            link_mask = (similarities >= threshold) & (
                kinds[left, None] != kinds[right]
            )
            yield left, right, np.triu(link_mask) if left == right else link_mask


def _link_kinds(threshold: float, block: pa.RecordBatch) -> tuple:
    kinds, kind_indices = np.unique(block["kind"].to_numpy(), return_inverse=True)
    labels = np.arange(len(kinds))
    for left, right, link_mask in _iter_tile_links(threshold, block):
        i, j = np.nonzero(link_mask)
        union_components(labels, kind_indices[left][i], kind_indices[right][j])
    return build_star_edges(kinds, labels)


def _count_links(threshold: float, block: pa.RecordBatch) -> tuple:
    nodes, copies = columns_to_numpy(block, "node", "copies")
    link_counts = np.zeros(len(block), np.int64)
    for left, right, link_mask in _iter_tile_links(threshold, block):
        link_counts[left] += link_mask @ copies[right]
        link_counts[right] += copies[left] @ link_mask
    return nodes[link_counts > 0], link_counts[link_counts > 0]
