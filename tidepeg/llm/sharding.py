"""Uniform random shuffle into equal-sized shards, using only DataFrame functions.

Implements the parallel random permutation of Gustedt (2008). The input is divided into fixed blocks. The
communication matrix, which holds the number of rows each block sends to each shard, is sampled from the
multivariate hypergeometric distribution that a uniform permutation would produce. Each block is then permuted and
split according to its row of the matrix, the splits are sent to their shards, and each shard is permuted again.

All randomness comes from seeded hashes, so a retried task assigns its rows the same way.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zip_with,
)

from tidepeg.llm.documents import quoted_col
from tidepeg.scratch import materialize

# Maximum number of cells in the communication matrix, which is broadcast. Each cell holds three numbers.
MAX_CELLS = 1 << 21

# Sample only outcomes within this many standard deviations. The tail probability is below double precision.
_DEVIATIONS = 9
# Number of block ranges at which matrix sampling is parallelised across tasks.
_PARALLEL_RANGES = 256


def shard_rows(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Assign each row a random ``shard`` and a consecutive ``slot`` within it, both zero-based.

    Shard sizes differ by at most one. The result depends on the rows and the seed, not on the input partitioning.
    Every row gets a unique slot, including rows with null, empty or duplicate values; rows that match on all
    ``key_columns`` start in the same block. Empty input produces empty output. Existing ``shard`` and ``slot``
    columns are overwritten.
    """
    if not 1 <= num_shards <= MAX_CELLS:
        raise ValueError(f"shards must be from 1 to {MAX_CELLS}.")
    num_rows = df.count()
    levels = min(num_rows.bit_length() // 2, (MAX_CELLS // num_shards).bit_length() - 1)
    num_parts = math.ceil(2**levels / num_shards)

    df = df.drop("shard", "slot")
    key_hash = xxhash64(*map(quoted_col, key_columns))
    non_key_hash = xxhash64(
        lit(0),
        *[
            quoted_col(name).cast("string")
            for name in df.columns
            if name not in key_columns
        ],
    )
    blocks_df = df.select(
        struct("*").alias("row"),
        pmod(key_hash, lit(2**levels)).alias("block"),
        xxhash64(lit(seed), key_hash, non_key_hash).alias("lot"),
    )
    matrix_df = materialize(
        sample_communication_matrix(
            blocks_df.groupBy("block").count(), levels, num_shards, seed
        )
    )

    permuted_df = blocks_df.withColumn(
        "rank", row_number().over(Window.partitionBy("block").orderBy("lot")) - 1
    )
    matching_cell = element_at(
        F.filter("cuts", lambda cell: cell["start"] <= col("rank")), -1
    )
    joined_df = permuted_df.join(broadcast(matrix_df), "block").select(
        "row", "rank", matching_cell.alias("cut")
    )
    shard_offset = col("cut.arrival") + col("rank") - col("cut.start")
    assigned_df = joined_df.select(
        "row", *_assign_shard_parts(col("cut.shard"), shard_offset, num_parts, seed)
    )

    rank = (
        row_number().over(Window.partitionBy("shard", "part").orderBy("lot", "arrival"))
        - 1
    )
    part_offsets_df = _compute_part_offsets(
        df.sparkSession, num_rows, num_shards, num_parts, seed
    )
    ranked_df = assigned_df.withColumn("rank", rank).join(
        broadcast(part_offsets_df), ["shard", "part"]
    )
    return ranked_df.select(
        "row.*", "shard", (col("first_slot") + col("rank")).alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``shard_rows`` output as Parquet to a new directory, partitioned by shard with files sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_communication_matrix(
    block_sizes_df: DataFrame, levels: int, num_shards: int, seed: int
) -> DataFrame:
    """Sample how the ``count`` rows of each ``block`` (numbered below ``2**levels``) are split across shards.

    Each block's ``cuts`` array has one entry per ``shard``, with the rank of the first row sent to that shard
    (``start``) and its offset within the shard (``arrival``). The block range is bisected recursively, and at each
    level its per-shard row quotas are split between the two halves.
    """
    size_map_df = block_sizes_df.agg(
        map_from_entries(collect_list(struct("block", "count"))).alias("of")
    )
    counts = transform(
        _index_array(2**levels),
        lambda block: coalesce(try_element_at("of", block), lit(0)),
    )
    ranges_df = size_map_df.select(counts.alias("sizes")).withColumn(
        "total", _array_sum(col("sizes"))
    )
    ranges_df = ranges_df.select(
        lit(0).cast("long").alias("block"),
        "sizes",
        transform(
            _index_array(num_shards),
            lambda shard: ceil((col("total") - shard) / num_shards),
        ).alias("owed"),
        array_repeat(lit(0).cast("long"), num_shards).alias("arrivals"),
    )

    midpoint = shiftright(size("sizes"), 1)
    lower_sizes = F.slice("sizes", 1, midpoint)
    upper_sizes = F.slice("sizes", midpoint + 1, midpoint)
    lower_quotas = _sample_multivariate_hypergeometric(
        col("owed"), _array_sum(lower_sizes), xxhash64(lit(seed), "block", midpoint)
    )
    upper_quotas = zip_with("owed", "drawn", _subtract)
    upper_offsets = zip_with("arrivals", "drawn", _add)
    range_schema = "struct<block: long, sizes: array<long>, owed: array<long>, arrivals: array<long>>"
    halves = array(
        struct("block", lower_sizes, "drawn", "arrivals").cast(range_schema),
        struct(col("block") + midpoint, upper_sizes, upper_quotas, upper_offsets).cast(
            range_schema
        ),
    )
    for level in range(levels):
        ranges_df = (
            ranges_df.repartition("block")
            if 2**level == _PARALLEL_RANGES
            else ranges_df
        )
        ranges_df = ranges_df.withColumn("drawn", lower_quotas).select(inline(halves))

    def build_cell(shard_offset: Column, shard: Column) -> Column:
        return struct(
            shard.alias("shard"),
            _array_sum(F.slice("owed", 1, shard)).alias("start"),
            shard_offset.alias("arrival"),
        )

    return ranges_df.select("block", transform("arrivals", build_cell).alias("cuts"))


def _sample_multivariate_hypergeometric(
    category_sizes: Column, num_draws: Column, seed: Column
) -> Column:
    """Sample the count per category for ``num_draws`` draws without replacement."""
    state_schema = "struct<drawn: array<long>, draws: long, balls: long>"

    def sample_category(acc: Column, category_size: Column) -> Column:
        remaining_size = acc["balls"] - category_size
        count = _sample_hypergeometric(
            category_size,
            remaining_size,
            acc["draws"],
            xxhash64(seed, size(acc["drawn"])),
        )
        next_state = transform(
            array(count),
            lambda k: struct(
                array_append(acc["drawn"], k), acc["draws"] - k, remaining_size
            ),
        )
        return next_state[0].cast(state_schema)

    return aggregate(
        category_sizes,
        struct(array(), num_draws, _array_sum(category_sizes)).cast(state_schema),
        sample_category,
    )["drawn"]


def _sample_hypergeometric(
    num_good: Column, num_bad: Column, num_draws: Column, seed: Column
) -> Column:
    """Sample the number of successes from a hypergeometric distribution using the Gumbel-max trick."""
    mean = num_draws * (num_good / greatest(num_good + num_bad, lit(1)))
    margin = _DEVIATIONS * (sqrt(mean) + 2)
    lower_bound = greatest(lit(0), num_draws - num_bad, floor(mean - margin))
    upper_bound = least(num_good, num_draws, ceil(mean + margin))
    state_schema = "struct<log_weight: double, best: struct<score: double, hits: long>>"

    def update_best_outcome(acc: Column, k: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, k), 12) + 0.5) / 2**52
        score = acc["log_weight"] - log(-log(uniform))
        best = greatest(acc["best"], struct(score.alias("score"), k.alias("hits")))
        pmf_ratio = (
            (num_good - k) / (k + 1) * (num_draws - k) / (num_bad - num_draws + k + 1)
        )
        return struct(acc["log_weight"] + log(pmf_ratio), best).cast(state_schema)

    initial_state = struct(lit(0.0), lit(None)).cast(state_schema)
    return aggregate(
        sequence(lower_bound, upper_bound), initial_state, update_best_outcome
    )["best"]["hits"]


def _assign_shard_parts(
    shard: Column, shard_offset: Column, num_parts: int, seed: int
) -> list[Column]:
    """Hash-partition a shard's rows into parts so that multiple tasks can permute the shard in parallel."""
    shard = shard.cast("int")
    sort_key = xxhash64(lit(seed), shard, shard_offset)
    return [
        shard.alias("shard"),
        shard_offset.alias("arrival"),
        sort_key.alias("lot"),
        pmod(sort_key, lit(num_parts)).alias("part"),
    ]


def _compute_part_offsets(
    spark: SparkSession, num_rows: int, num_shards: int, num_parts: int, seed: int
) -> DataFrame:
    """Compute each part's ``first_slot`` from the shard sizes alone. There are fewer parts than matrix cells."""
    assignments_df = spark.range(num_rows).select(
        *_assign_shard_parts(
            col("id") % num_shards, expr(f"id div {num_shards}"), num_parts, seed
        )
    )
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("part"))
    part_sizes_df = assignments_df.groupBy("shard", "part").count()
    return part_sizes_df.select(
        "shard", "part", (running_total - col("count")).alias("first_slot")
    )


def _index_array(length: int) -> Column:
    return sequence(lit(0).cast("long"), lit(length - 1))


def _add(a: Column, b: Column) -> Column:
    return a + b


def _subtract(a: Column, b: Column) -> Column:
    return a - b


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), _add)
