"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification (Satuluri and Parthasarathy, 2012).

Documents whose signatures match in any band are candidates. A candidate pair's signatures are compared batch by
batch, and the pair is pruned as soon as the posterior probability that it reaches the threshold is too low. The
remaining pairs are verified on their full shingle sets, so there are no false positives.

Bucket sizes are not capped, and candidate pairs are never written out. Identical shingle sets are deduplicated. Each
document is first compared with one likely match (its pivot), which connects most duplicate groups. It is then
compared, in tiles, with all members of its buckets that it is not yet connected to.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    mode,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tidepeg.llm.arrays import (
    to_byte_buffer,
    chunks,
    mix64,
    counts_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from tidepeg.llm.documents import (
    DEFAULT_COLUMNS,
    DOCUMENT_KEY,
    DocumentColumns,
    join_to_texts,
    from_internal_id,
    stage_and_release_shuffle,
)
from tidepeg.llm.links import (
    BOTH,
    LEFT,
    RIGHT,
    find_link_components,
    build_star_edges,
    assign_tiles,
    with_component,
)
from tidepeg.llm.tasks import map_blocks, map_slices, columns_to_numpy
from tidepeg.llm.words import WordSpans
from tidepeg.operators.graph import union_components
from tidepeg.operators.joins import lookup_join

# Target weight per tile side. A document's weight is its shingle count plus a constant, which also bounds pair counts.
TILE_WEIGHT = 1 << 19
_DOCUMENT_WEIGHT = 128

_BATCH_HASHES = 32
_PAIRS_AT_ONCE = 1 << 15
_SHINGLES_AT_ONCE = 512
_ANY_BAND = -1


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose ASCII-lowercased word shingles have a Jaccard similarity of at least ``threshold``.

    A text with fewer than ``shingle_words`` words is a single shingle. ``miss_probability`` is the allowed false
    negative rate for a pair exactly at the threshold, and applies separately to banding and pruning. A signature
    stores one byte per hash; more ``hashes`` allow wider bands and therefore fewer spurious candidates.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    hashes: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.hashes % _BATCH_HASHES
            or not self.band_width
        ):
            raise ValueError(
                f"Need a threshold in (0, 1] and enough hashes for it, in multiples of {_BATCH_HASHES}."
            )

    @cached_property
    def band_width(self) -> int:
        """The maximum number of hashes per band that satisfies ``miss_probability`` for a pair at the threshold."""
        widths = range(1, self.hashes + 1)
        valid_widths = [
            n
            for n in widths
            if (1 - self.threshold**n) ** (self.hashes // n) <= self.miss_probability
        ]
        return max(valid_widths, default=0)

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative match count that a pair needs after each batch to avoid being pruned.

        Under a uniform prior, the posterior probability that the match rate is at least p after m matches out of n
        equals the probability of at most m successes in n + 1 trials with success probability p.
        """
        match_rate = self.threshold + (1 - self.threshold) / 256
        batch_miss_probability = self.miss_probability * _BATCH_HASHES / self.hashes
        binomial_pmf, min_matches = np.array([1 - match_rate, match_rate]), []
        for n_compared in range(1, self.hashes + 1):
            binomial_pmf = np.convolve(binomial_pmf, [1 - match_rate, match_rate])
            if n_compared % _BATCH_HASHES == 0:
                min_matches.append(
                    sum(
                        posterior < batch_miss_probability
                        for posterior in accumulate(binomial_pmf)
                    )
                )
        return min_matches

    def shingle_sets(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words = WordSpans(pc.ascii_lower(texts))
        ngram_hashes = words.gram_hashes(self.shingle_words)
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        sorted_hashes = (
            np.sort(ngram_hashes[start : start + count])
            for start, count in zip(words.firsts, counts, strict=False)
        )
        return [
            np.append(values[:1], values[1:][values[1:] != values[:-1]])
            for values in sorted_hashes
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per shingle set, with one byte of its minimum under each random permutation."""
        multipliers = (
            np.random.default_rng(self.seed).integers(0, 2**32, self.hashes, np.uint32)
            | 1
        )
        minima = np.full((len(shingle_sets), self.hashes), 2**32 - 1, np.uint32)
        for row, shingles in zip(minima, shingle_sets, strict=True):
            odd_hashes = shingles.astype(np.uint32)[:, None] | 1
            for start in range(0, len(odd_hashes), _SHINGLES_AT_ONCE):
                np.minimum(
                    row,
                    (odd_hashes[start : start + _SHINGLES_AT_ONCE] * multipliers).min(
                        axis=0
                    ),
                    out=row,
                )
        return mix64(minima.astype(np.uint64)).astype(np.uint8)

    def plausible(
        self, signatures: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs whose signatures pass the sequential test."""
        matches = np.zeros(len(a), np.int64)
        for batch, min_matches in enumerate(self.least_matches):
            batch_hashes = signatures[
                :, batch * _BATCH_HASHES : (batch + 1) * _BATCH_HASHES
            ]
            is_equal = batch_hashes.take(a, axis=0) == batch_hashes.take(b, axis=0)
            matches += sum(np.bitwise_count(is_equal.view(np.uint64)).T)
            passing_indices = np.flatnonzero(matches >= min_matches)
            a = a[passing_indices]
            b = b[passing_indices]
            matches = matches[passing_indices]
        return a, b

    def first_shared_band(
        self, signatures: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Return each candidate pair's first matching band, the only band in which the pair is verified."""
        n_bands = self.hashes // self.band_width
        banded = (
            signatures[:, : n_bands * self.band_width]
            .reshape(-1, n_bands, self.band_width)
            .transpose(2, 0, 1)
        )
        return (
            (banded.take(a, axis=1) == banded.take(b, axis=1))
            .all(axis=0)
            .argmax(axis=1)
        )


def mark_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    columns: DocumentColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the connected component), ``group_size`` and ``kept``.

    Texts are read in full. Null texts and texts with no words never match. Null ids sort last, only one of the rows
    sharing the smallest id is kept, and repeated rows get the same result. Empty input gives empty output, and
    existing columns with the same names as the output columns are overwritten.
    """
    return columns.annotated(docs, _cluster_documents(columns.keyed(docs), minhash))


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    columns: DocumentColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Return one row per group found by ``mark_near_duplicates``, plus all rows without duplicates, unchanged."""
    return columns.thinned(
        docs, _cluster_documents(columns.keyed(docs), minhash).filter("group_size > 1")
    )


def _cluster_documents(texts: DataFrame, minhash: MinHash) -> DataFrame:
    sketch_schema = (
        "id long, digest long, n_shingles long, set_digest binary, signature binary"
    )
    with stage_and_release_shuffle(
        map_slices(texts, partial(_compute_sketches, minhash), sketch_schema)
    ) as sketches:
        distinct_df = (
            sketches.frame.filter("n_shingles > 0")
            .groupBy("set_digest", "n_shingles", "signature")
            .agg(
                F.min(struct(*DOCUMENT_KEY)).alias("first"), F.count("*").alias("rows")
            )
        )
        with stage_and_release_shuffle(
            distinct_df.withColumn("node", monotonically_increasing_id())
        ) as nodes:
            clustered_df = _with_components(nodes.frame, texts, minhash)
            groups_df = clustered_df.groupBy("component").agg(
                F.min("first").alias("first"), F.sum("rows").alias("rows")
            )
            group_lookup_df = lookup_join(
                clustered_df.select("set_digest", "component"),
                groups_df,
                ["component"],
                "inner",
            )
            canonical_key = coalesce("first", struct(*DOCUMENT_KEY))
            assignments_df = lookup_join(
                sketches.frame.drop("signature"), group_lookup_df, ["set_digest"]
            ).select(
                *DOCUMENT_KEY,
                "n_shingles",
                from_internal_id(canonical_key["id"]).alias("component_id"),
                coalesce("rows", lit(1)).alias("group_size"),
                (canonical_key == struct(*DOCUMENT_KEY)).alias("kept"),
            )
            return stage_and_release_shuffle(assignments_df.distinct()).frame


def _with_components(nodes: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    with stage_and_release_shuffle(_find_candidate_buckets(nodes, minhash)) as members:
        candidate_keys_df = lookup_join(
            nodes, members.frame.select("node"), ["node"], "semi"
        ).select("first.*", "node", "signature")
        with stage_and_release_shuffle(
            join_to_texts(texts, candidate_keys_df)
            .drop(*DOCUMENT_KEY)
            .dropDuplicates(["node"])
        ) as candidates:
            pivot_components_df = find_link_components(
                _verify_candidates(
                    _build_pivot_tiles(members.frame), candidates.frame, minhash
                )
            )
            kind = col("component").alias("kind")
            weight = (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
            buckets_df = with_component(members.frame, pivot_components_df).select(
                "group", "node", "band", kind, weight
            )
            merged_components_df = find_link_components(
                _verify_candidates(
                    assign_tiles(buckets_df, TILE_WEIGHT), candidates.frame, minhash
                )
            )
    return with_component(
        with_component(nodes, pivot_components_df), merged_components_df, "component"
    )


def _find_candidate_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of each LSH bucket (``group``) with multiple nodes, with its smallest node as ``pivot``."""
    width = minhash.band_width
    bands_df = nodes.withColumn(
        "band", explode(sequence(lit(0), lit(minhash.hashes // width - 1)))
    )
    bucket = xxhash64("band", substring("signature", col("band") * width + 1, width))
    members_df = bands_df.select(bucket.alias("group"), "node", "band", "n_shingles")
    buckets_df = (
        members_df.groupBy("group")
        .agg(F.count("*").alias("count"), F.min("node").alias("pivot"))
        .filter("count > 1")
    )
    return lookup_join(members_df, buckets_df.drop("count"), ["group"], "inner")


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per document, pairing it with the pivot that it shares the most buckets with."""
    pairs_df = (
        members.filter("node != pivot")
        .groupBy("node")
        .agg(mode("pivot", deterministic=True).alias("pivot"))
    )
    tiles_df = pairs_df.select(
        xxhash64("pivot", "node").alias("tile"),
        explode(array("pivot", "node")).alias("node"),
    )
    return tiles_df.withColumns(
        {"side": lit(BOTH), "kind": col("node"), "band": lit(_ANY_BAND)}
    )


def _verify_candidates(
    tiles: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified edges between ``kind`` values in each tile. Only rows passing the signature test load text."""
    signatures_df = lookup_join(tiles, candidates.drop("text"), ["node"], "inner")
    tile_schema = "tile long, side int, node long, kind long, band int"
    filtered_df = map_blocks(
        signatures_df,
        ["tile", "side"],
        partial(_filter_candidate_rows, minhash),
        tile_schema,
    )
    with_text_df = lookup_join(filtered_df, candidates, ["node"], "inner")
    return map_blocks(
        with_text_df,
        ["tile", "side"],
        partial(_link_by_exact_jaccard, minhash),
        "src long, dst long",
    )


def _compute_sketches(minhash: MinHash, batch: pa.RecordBatch) -> tuple:
    shingle_sets = minhash.shingle_sets(batch["text"])
    digests = [xxh3_128_digest(values) for values in shingle_sets]
    signatures = [*map(bytes, minhash.signatures(shingle_sets))]
    return (
        batch["id"],
        batch["digest"],
        [len(values) for values in shingle_sets],
        digests,
        signatures,
    )


def _iter_candidate_pairs(
    minhash: MinHash, block: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of the row pairs in a block of tiles that pass the sequential test, sorted by first row."""
    tiles, sides, kinds, bands = columns_to_numpy(block, "tile", "side", "kind", "band")
    signatures = to_byte_buffer(block["signature"])[0].reshape(len(block), -1)
    tile_ends, side_ends = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (find_run_offsets(tiles), find_run_offsets(tiles, sides))
    )
    rows = np.arange(len(block))
    candidate_starts = np.select(
        [sides == LEFT, sides == RIGHT], [side_ends, tile_ends], rows + 1
    )
    pair_counts = tile_ends - candidate_starts
    for chunk in chunks(pair_counts, _PAIRS_AT_ONCE):
        a = np.repeat(rows[chunk], pair_counts[chunk])
        b = concat_ranges(candidate_starts[chunk], pair_counts[chunk])
        kinds_differ = kinds[a] != kinds[b]
        a, b = minhash.plausible(signatures, a[kinds_differ], b[kinds_differ])
        is_assigned_band = (bands[a] == _ANY_BAND) | (
            bands[a] == minhash.first_shared_band(signatures, a, b)
        )
        yield a[is_assigned_band], b[is_assigned_band]


def _filter_candidate_rows(minhash: MinHash, block: pa.RecordBatch) -> list:
    has_candidate = np.zeros(len(block), bool)
    for a, b in _iter_candidate_pairs(minhash, block):
        has_candidate[a] = has_candidate[b] = True
    return (
        block.select(["tile", "side", "node", "kind", "band"])
        .filter(has_candidate)
        .columns
    )


def _link_by_exact_jaccard(minhash: MinHash, block: pa.RecordBatch) -> tuple:
    shingle_sets = minhash.shingle_sets(block["text"])
    sizes = np.array([len(values) for values in shingle_sets])
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    offsets = counts_to_offsets(sizes)
    in_current_row = np.zeros(len(vocabulary), bool)
    kinds, kind_indices = np.unique(block["kind"].to_numpy(), return_inverse=True)
    labels = np.arange(len(kinds))
    threshold = Fraction(minhash.threshold).limit_denominator()

    for a, b in _iter_candidate_pairs(minhash, block):
        for start, stop in pairwise(find_run_offsets(a)):
            row, candidates = a[start], b[start:stop]
            candidates = candidates[
                labels[kind_indices[candidates]] != labels[kind_indices[row]]
            ]
            if not candidates.size:
                continue
            row_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
            in_current_row[row_shingles] = True
            hits = in_current_row[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            in_current_row[row_shingles] = False
            intersection = np.add.reduceat(
                hits, counts_to_offsets(sizes[candidates])[:-1]
            )
            union = sizes[row] + sizes[candidates] - intersection
            matches = candidates[
                intersection * threshold.denominator >= union * threshold.numerator
            ]
            union_components(
                labels, np.full(len(matches), kind_indices[row]), kind_indices[matches]
            )
    return build_star_edges(kinds, labels)
