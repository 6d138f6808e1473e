"""Spreads between rate series, computed as panel columns or at scale from a table of pairs."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    create_map,
    explode,
    first,
    greatest,
    lit,
    map_from_entries,
    map_zip_with,
    regexp_count,
    size,
    stack,
    struct,
    transform_values,
    when,
    year,
)

from tidepeg.operators.asof import forward_fill_by_key
from tidepeg.operators.joins import lookup_join
from tidepeg.operators.series import create_series_ids_df
from tidepeg.scratch import Staged, materialize

log = logging.getLogger(__name__)

# The default spreads as (long, short): the curve slope, and the ten-year yield over the policy rate.
CORE_SPREADS = (("DGS10", "DGS2"), ("DGS10", "FEDFUNDS"))
SPREAD_SUFFIX = "_spread"

_PAIRS_PER_BLOCK = 100_000


def spread_column_name(long: str, short: str) -> str:
    """Return the panel column name for a spread."""
    return f"{long}_{short}{SPREAD_SUFFIX}".lower()


def add_spreads(panel: DataFrame, spreads: Sequence[tuple[str, str]]) -> DataFrame:
    """Add a long-minus-short column per spread, skipping any with a missing operand. Spreads may use earlier ones."""
    columns = {name: col(f"`{name}`") for name in panel.columns}
    for long, short in spreads:
        if {long.lower(), short.lower()} <= columns.keys():
            columns[spread_column_name(long, short)] = (
                columns[long.lower()] - columns[short.lower()]
            )
        else:
            log.warning(
                "No spread of %s over %s: the panel lacks one of them", long, short
            )
    return panel.select(*[column.alias(name) for name, column in columns.items()])


def _spread_name() -> Column:
    return concat("long_id", lit("_"), "short_id", lit(SPREAD_SUFFIX)).alias(
        "spread_name"
    )


def _explode_operands(pairs: DataFrame) -> DataFrame:
    """Unpivot each pair with both IDs set into two ``series_id`` rows, with ``sign`` 1 (long) or -1 (short)."""
    operands = stack(lit(2), lit(1), "long_id", lit(-1), "short_id").alias(
        "sign", "series_id"
    )
    return pairs.dropna(subset=["long_id", "short_id"]).select(
        "pair_id", _spread_name(), operands
    )


def get_referenced_series(
    pairs: DataFrame, required_ids: Sequence[str] = ()
) -> DataFrame:
    """Return every ``series_id`` referenced by a pair, including spread names, plus ``required_ids``."""
    referenced_ids = pairs.select(
        explode(array("long_id", "short_id")).alias("series_id")
    ).dropna()
    return (
        referenced_ids.union(create_series_ids_df(pairs.sparkSession, required_ids))
        if required_ids
        else referenced_ids
    )


def get_requested_series(pairs: DataFrame, required_ids: Sequence[str]) -> DataFrame:
    """Return the series IDs referenced by the pairs plus ``required_ids``, excluding spread names."""
    return get_referenced_series(pairs, required_ids).filter(
        ~col("series_id").endswith(SPREAD_SUFFIX)
    )


def filter_referenced_series(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Filter to series referenced by a pair, to avoid cleaning unused series."""
    return lookup_join(
        df, get_referenced_series(pairs).distinct(), ["series_id"], "left_semi"
    )


def check_pairs(pairs: DataFrame, series: DataFrame) -> DataFrame:
    """Flag a pair as ``skipped`` if either operand is missing from ``series``."""
    series_ids = series.select("series_id").distinct()
    for side in ("long", "short"):
        side_lookup = series_ids.select(
            col("series_id").alias(f"{side}_id"), lit(True).alias(f"has_{side}")
        )
        pairs = lookup_join(pairs, side_lookup, [f"{side}_id"])
    is_skipped = col("has_long").isNull() | col("has_short").isNull()
    return pairs.select("pair_id", "long_id", "short_id", is_skipped.alias("skipped"))


def _with_yearly_values(operands: DataFrame, series: DataFrame) -> DataFrame:
    """Join each operand to its series, producing one row per ``year`` with ``values`` as a date-to-value map.

    A series referenced by many pairs is a hot key. Packing values by year replicates a few large rows instead of
    thousands of small ones, and adding the year to the join key distributes that fan-out across tasks. The maps are
    exploded only after repartitioning by pair, and the caller's aggregations and windows reuse that partitioning.
    """
    yearly_values = series.groupBy("series_id", year("date").alias("year")).agg(
        map_from_entries(collect_list(struct("date", "value"))).alias("values")
    )
    operand_years = lookup_join(
        operands, yearly_values.select("series_id", "year"), ["series_id"], "inner"
    )
    return lookup_join(
        operand_years, yearly_values, ["series_id", "year"], "inner"
    ).repartition("pair_id")


def _operand_value(sign: int, value: Column) -> Column:
    """Build an aggregate that selects ``value`` from a pair's long (1) or short (-1) operand."""
    return first(when(col("sign") == sign, value), ignorenulls=True)


def compute_pair_spreads(pairs: DataFrame, series: DataFrame) -> DataFrame:
    """Compute each pair's long value, short value and spread for every date present in either series."""
    long_values, short_values = (
        coalesce(_operand_value(sign, col("values")), create_map()) for sign in (1, -1)
    )
    zipped_values = map_zip_with(
        long_values,
        short_values,
        lambda _, a, b: struct(a.alias("long_value"), b.alias("short_value")),
    )
    return (
        _with_yearly_values(_explode_operands(pairs), series)
        .groupBy("pair_id", "spread_name", "year")
        .agg(zipped_values.alias("dates"))
        .select("pair_id", "spread_name", explode("dates").alias("date", "both"))
        .select("pair_id", "spread_name", "date", "both.*")
        .withColumn("spread", col("long_value") - col("short_value"))
    )


def expand_pairs(pairs: DataFrame, series: DataFrame) -> DataFrame:
    """Expand each resolvable pair into a ``formula``: its nesting ``depth`` and the ``weights`` of its base series.

    An operand resolves to the latest preceding resolvable pair with that name, falling back to a series. The loop
    runs once per nesting level and processes only the pairs table, never the observations.
    """
    identity_formula = struct(
        lit(0).alias("depth"), create_map("series_id", lit(1.0)).alias("weights")
    )
    base_formulas = (
        series.select("series_id").distinct().withColumn("as_series", identity_formula)
    )
    # A pair's name contains more suffixes than any of its dependencies, so the count gives a topological order.
    level = regexp_count("spread_name", lit(SPREAD_SUFFIX))
    with Staged(
        lookup_join(_explode_operands(pairs), base_formulas, ["series_id"]),
        levels=collect_set(level),
    ) as operands:
        formulas = materialize(
            _subtract_formulas(operands.frame.filter(level == 1), col("as_series"))
        )
        for current_level in sorted(set(operands.metrics["levels"]) - {1}):
            operands_and_formulas = operands.frame.filter(
                level == current_level
            ).unionByName(
                formulas.withColumnRenamed("spread_name", "series_id"),
                allowMissingColumns=True,
            )
            resolved = forward_fill_by_key(
                operands_and_formulas,
                ["series_id"],
                "pair_id",
                "formula",
                _PAIRS_PER_BLOCK,
            ).dropna(subset="sign")
            formulas = formulas.unionByName(
                materialize(
                    _subtract_formulas(resolved, coalesce("formula", "as_series"))
                )
            )
    return formulas


def _subtract_formulas(operands: DataFrame, formula: Column) -> DataFrame:
    """Compute the long-minus-short formula for each pair whose operands both have a formula."""
    zero = lit(0.0)
    weights = map_zip_with(
        "long.weights",
        "short.weights",
        lambda _, a, b: coalesce(a, zero) - coalesce(b, zero),
    )
    depth = greatest("long.depth", "short.depth") + 1
    return (
        operands.groupBy("pair_id", "spread_name")
        .agg(
            _operand_value(1, formula).alias("long"),
            _operand_value(-1, formula).alias("short"),
        )
        .dropna(subset=["long", "short"])
        .select(
            "pair_id",
            "spread_name",
            struct(depth.alias("depth"), weights.alias("weights")).alias("formula"),
        )
    )


def evaluate_formulas(formulas: DataFrame, series: DataFrame) -> DataFrame:
    """Compute each expanded pair's spread on dates where all its series, including zero-weight ones, have a value."""
    terms = formulas.select(
        "pair_id",
        "spread_name",
        "formula.depth",
        size("formula.weights").alias("needed"),
        explode("formula.weights").alias("series_id", "weight"),
    )
    weighted_values = transform_values("values", lambda _, value: value * col("weight"))
    weighted_sums = aggregate(
        F.slice("terms", 2, "needed"),
        col("terms")[0],
        lambda acc, term: map_zip_with(acc, term, lambda _, a, b: a + b),
    )
    return (
        _with_yearly_values(terms, series)
        .groupBy("pair_id", "spread_name", "depth", "needed", "year")
        .agg(collect_list(weighted_values).alias("terms"))
        .filter(size("terms") == col("needed"))
        .select(
            "pair_id",
            "spread_name",
            "depth",
            explode(weighted_sums).alias("date", "spread"),
        )
        .dropna(subset="spread")
    )
