"""Trading pair search and symbol resolution over exchange market catalogues."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_format,
    explode,
    lit,
    size,
    upper,
    when,
)

from tidepeg.functions.assets import (
    FIAT_CURRENCIES,
    STABLECOINS,
    base_asset,
    is_fiat_stable,
    quote_asset,
)
from tidepeg.functions.text import default_if_empty, normalize_tag, trim_whitespace
from tidepeg.operators.joins import lookup_join

# Start time format used in the default label of an untagged request.
_LABEL_TIME_FORMAT = "yyyy-MM-dd_HH:mm"


def filter_fiat_stable_markets(
    df: DataFrame,
    fiats: Sequence[str] = FIAT_CURRENCIES,
    stablecoins: Sequence[str] = STABLECOINS,
) -> DataFrame:
    """Filter to fiat/stablecoin pairs and add ``fiat``, ``stablecoin`` and ``coin_first`` (stablecoin is the base)."""
    symbol = col("symbol")
    base = base_asset(symbol)
    quote = quote_asset(symbol)
    is_stablecoin_base = base.isin(*stablecoins) & quote.isin(*fiats)
    return df.filter(is_fiat_stable(symbol, fiats, stablecoins)).withColumns(
        {
            "fiat": when(is_stablecoin_base, quote).otherwise(base),
            "stablecoin": when(is_stablecoin_base, base).otherwise(quote),
            "coin_first": is_stablecoin_base,
        }
    )


def matches_hints(*hints: str | None) -> Column:
    """Check that every non-empty hint, uppercased, matches the symbol's base or quote asset."""
    symbol_assets = array(base_asset(col("symbol")), quote_asset(col("symbol")))
    required_assets = lit([hint.upper() for hint in hints if hint]).cast(
        "array<string>"
    )
    return size(array_except(required_assets, symbol_assets)) == 0


def search_pairs(
    markets: DataFrame, searches: Sequence[Sequence[str | None]]
) -> DataFrame:
    """Run multiple searches, each a set of hints, over the fiat/stablecoin pairs in a single pass."""
    search_matches = [
        when(matches_hints(*hints), search_no)
        for search_no, hints in enumerate(searches, start=1)
    ]
    return filter_fiat_stable_markets(markets.distinct()).select(
        explode(array_compact(array(*search_matches))).alias("search_no"),
        "exchange",
        "symbol",
    )


def get_search_outcomes(
    requested_exchanges: DataFrame,
    markets: DataFrame,
    hints: Sequence[str | None] = (),
    fiats: Sequence[str] = FIAT_CURRENCIES,
    stablecoins: Sequence[str] = STABLECOINS,
) -> DataFrame:
    """Return pair search counts and a ``status`` for each requested or catalogued ``exchange``."""
    is_pair = is_fiat_stable(col("symbol"), fiats, stablecoins)
    requests = requested_exchanges.select(
        trim_whitespace(col("exchange")).alias("exchange"), lit(True).alias("asked")
    )
    status = when(col("markets") == 0, "unknown_exchange").when(
        col("matches") == 0, "no_pairs"
    )
    return (
        requests.unionByName(markets.distinct(), allowMissingColumns=True)
        .groupBy("exchange")
        .agg(
            count("asked").alias("requests"),
            count("symbol").alias("markets"),
            count_if(is_pair).alias("pairs"),
            count_if(is_pair & matches_hints(*hints)).alias("matches"),
        )
        .withColumn("status", status.otherwise("found"))
    )


def resolve_requests(requests: DataFrame, markets: DataFrame) -> DataFrame:
    """Resolve each request to the ``symbol`` listed on its exchange and derive its output ``label``.

    The requested base/quote order takes precedence over the reversed order. Unlisted pairs are retained with a null
    symbol so they can be reported without failing the other requests.

    The catalogue is never broadcast: it is highly compressible, so even a small file can exhaust a task's memory.
    """
    resolved = requests.withColumns(
        {name: trim_whitespace(col(name)) for name in ("exchange", "base", "quote")}
    )
    for direction, asset_columns in {
        "direct": ("base", "quote"),
        "reversed": ("quote", "base"),
    }.items():
        listings = markets.distinct().select(
            "exchange", "symbol", col("symbol").alias(direction)
        )
        candidates = resolved.withColumn(
            "symbol", upper(concat_ws("/", *asset_columns))
        )
        resolved = lookup_join(
            candidates, listings.hint("merge"), ["exchange", "symbol"]
        )
    default_label = concat_ws(
        "_", "exchange", "base", "quote", date_format("start_ts", _LABEL_TIME_FORMAT)
    )
    resolution = when(col("direct").isNotNull(), "direct").when(
        col("reversed").isNotNull(), "reversed"
    )
    return resolved.select(
        "request_id",
        "exchange",
        coalesce("direct", "reversed").alias("symbol"),
        coalesce("direct", "reversed").alias("adjusted_pair"),
        resolution.otherwise("unlisted").alias("resolution"),
        default_if_empty(normalize_tag(col("tag")), default_label).alias("label"),
        "start_ts",
        "end_ts",
    )
