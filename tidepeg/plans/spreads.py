"""Computation of the configured spreads, with a stored report of skipped pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidepeg.operators.series import clean_observations, forward_fill
from tidepeg.operators.spreads import (
    check_pairs,
    evaluate_formulas,
    expand_pairs,
    filter_referenced_series,
    compute_pair_spreads,
)
from tidepeg.scratch import materialize
from tidepeg.sinks.warehouse import Warehouse


def compute_direct_spreads(
    observations: DataFrame, pairs: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Compute the spreads between two series. Pairs that reference anything else are reported as skipped."""
    filled = _stage_filled_series(observations, pairs)
    validated_pairs = materialize(check_pairs(pairs, filled))
    warehouse.report("skipped_pairs", validated_pairs.filter("skipped").drop("skipped"))
    return compute_pair_spreads(validated_pairs.filter(~col("skipped")), filled)


def compute_nested_spreads(
    observations: DataFrame, pairs: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Compute all spreads, including those built on earlier spreads. Unresolvable pairs are reported as skipped."""
    filled = _stage_filled_series(observations, pairs)
    expanded_pairs = expand_pairs(pairs, filled)
    warehouse.report(
        "skipped_pairs", pairs.join(expanded_pairs, "pair_id", "left_anti")
    )
    return evaluate_formulas(expanded_pairs, filled)


def _stage_filled_series(observations: DataFrame, pairs: DataFrame) -> DataFrame:
    return materialize(
        forward_fill(clean_observations(filter_referenced_series(observations, pairs)))
    )
