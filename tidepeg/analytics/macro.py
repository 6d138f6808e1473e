"""Analyses that combine on-chain flows, exchange prices and interest rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    date_trunc,
    explode,
    first,
    last,
    lead,
    lit,
    sequence,
    stddev_samp,
    struct,
    to_date,
    to_timestamp,
    when,
)

from tidepeg.analytics.entities import build_inflow_calendar
from tidepeg.analytics.markets import detect_depegs
from tidepeg.functions.assets import STABLECOINS, USDT, base_asset
from tidepeg.functions.numbers import correlation, total
from tidepeg.functions.times import HOUR
from tidepeg.operators.asof import asof_join
from tidepeg.operators.bars import MARKET_KEY, get_latest_candles, get_traded_candles
from tidepeg.operators.joins import lookup_join, period_join
from tidepeg.operators.labels import (
    addresses,
    enrich_side,
    entities,
    filter_exchange_labels,
    with_membership,
)
from tidepeg.operators.series import (
    CORE_SERIES,
    TEN_YEAR_YIELD,
    move,
    series_pivot_aggs,
)
from tidepeg.operators.transfers import (
    ADDRESS_COLUMNS,
    TRANSFER_KEY,
    deduplicate_transfers,
    filter_by_token,
    get_payments,
    transfer_day,
)
from tidepeg.scratch import materialize


def build_daily_panel(
    transfers: DataFrame, registry: DataFrame, candles: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return on-chain volume, exchange inflow, traded volume and the latest rates for each day with USDT payments."""
    payments = deduplicate_transfers(
        get_payments(transfers), transfer_day(), *ADDRESS_COLUMNS, "amount"
    )
    on_chain = (
        with_membership(payments, addresses(registry))
        .groupBy("day")
        .agg(
            F.sum("amount").alias("chain_volume"),
            total("amount", col("to_member") & ~col("from_member")).alias(
                "registry_inflow"
            ),
        )
    )
    traded_volume = (
        get_latest_candles(candles)
        .filter(col("symbol").startswith(f"{USDT}/") & (col("volume") > 0))
        .groupBy(to_date("date").alias("day"))
        .agg(F.sum("volume").alias("traded_volume"))
    )
    panel = _with_latest_rates(on_chain.join(traded_volume, "day", "left"), rates)
    return panel.withColumn("curve_spread", col("dgs10") - col("dgs2"))


def _with_latest_rates(panel: DataFrame, rates: DataFrame) -> DataFrame:
    """Add an as-of column per core series via a union and forward fill. ``panel`` must have one row per ``day``."""
    lookup_rows = panel.select(
        "day",
        struct("*").alias("row"),
        explode(lit(list(CORE_SERIES))).alias("series_id"),
    )
    core_rates = rates.filter(col("series_id").isin(*CORE_SERIES)).withColumnRenamed(
        "date", "day"
    )
    fill_window = (
        Window.partitionBy("series_id")
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookup_rows.unionByName(core_rates, allowMissingColumns=True)
        .withColumn("value", last("value", ignorenulls=True).over(fill_window))
        .filter(col("row").isNotNull())
        .groupBy("day")
        .agg(first("row").alias("row"), *series_pivot_aggs(CORE_SERIES))
        .select("row.*", *[name.lower() for name in CORE_SERIES])
    )


def compute_lag_correlation(
    transfers: DataFrame,
    labels: DataFrame,
    rates: DataFrame,
    series_id: str = TEN_YEAR_YIELD,
    max_lag: int = 5,
) -> DataFrame:
    """Correlate each entity's daily USDT inflow with the rate change 0 to ``max_lag`` days earlier."""
    by_receiver = (
        deduplicate_transfers(
            get_payments(transfers), transfer_day(), "to_address", "amount"
        )
        .groupBy("to_address", "day")
        .agg(F.sum("amount").alias("amount"))
    )
    lagged = (
        build_inflow_calendar(
            enrich_side(by_receiver, entities(labels), "to", "inner"), transfers
        )
        .withColumn("lag_days", explode(sequence(lit(0), lit(max_lag))))
        .withColumn("date", date_sub("day", "lag_days"))
    )
    rate_changes = rates.withColumn("move", move()).filter(
        col("series_id") == series_id
    )
    pair_count = count("move")
    paired_inflow = when(col("move").isNotNull(), col("inflow"))
    return (
        lookup_join(lagged, rate_changes, ["date"])
        .groupBy("entity", "lag_days")
        .agg(
            pair_count.alias("pairs"),
            when(pair_count >= 3, correlation("move", paired_inflow)).alias(
                "correlation"
            ),
        )
    )


def value_transfers_in_usd(
    transfers: DataFrame, candles: DataFrame, symbol: str = USDT
) -> DataFrame:
    """Value each transfer at the token's volume-weighted USD close in the last completed hour that has a price.

    All transfers in a clock hour share a price, so the as-of join only runs on the distinct hours.
    """
    prices = (
        get_traded_candles(candles)
        .filter(col("symbol") == f"{symbol}/USD")
        .groupBy(
            base_asset(col("symbol")).alias("symbol"), col("date").alias("price_hour")
        )
        .agg((F.sum(col("close") * col("volume")) / F.sum("volume")).alias("price"))
    )
    last_full_hour = date_trunc("hour", "block_timestamp") - lit(HOUR)
    token_transfers = filter_by_token(transfers, symbol).withColumn(
        "last_full_hour", last_full_hour
    )
    hours = token_transfers.select("symbol", "last_full_hour").distinct()
    priced_hours = asof_join(
        hours, prices, ["symbol"], "last_full_hour", "price_hour", "at_or_before"
    )
    return lookup_join(
        deduplicate_transfers(token_transfers, "amount", "last_full_hour"),
        priced_hours,
        ["last_full_hour"],
    ).select(
        *TRANSFER_KEY,
        "amount",
        "price_hour",
        "price",
        (col("amount") * col("price")).alias("usd_value"),
    )


def compute_hourly_exchange_flows(
    transfers: DataFrame, labels: DataFrame, symbols: Sequence[str] = (USDT,)
) -> DataFrame:
    """Compute the combined ``inflow`` and ``outflow`` of all exchanges for each coin and hour with any payments."""
    payments = deduplicate_transfers(
        get_payments(transfers, symbols),
        "symbol",
        "block_timestamp",
        *ADDRESS_COLUMNS,
        "amount",
    )
    from_exchange = col("from_member")
    to_exchange = col("to_member")
    return (
        with_membership(payments, addresses(filter_exchange_labels(labels)))
        .groupBy("symbol", date_trunc("hour", "block_timestamp").alias("hour"))
        .agg(
            total("amount", to_exchange & ~from_exchange).alias("inflow"),
            total("amount", from_exchange & ~to_exchange).alias("outflow"),
        )
    )


def aggregate_flows_by_depeg(
    transfers: DataFrame, labels: DataFrame, candles: DataFrame
) -> DataFrame:
    """Sum the affected coin's exchange inflow and outflow during each depeg episode."""
    episodes = materialize(
        detect_depegs(candles).withColumn("stablecoin", base_asset(col("symbol")))
    )
    flows = compute_hourly_exchange_flows(
        transfers, labels, STABLECOINS
    ).withColumnRenamed("symbol", "stablecoin")
    episode_key = [*MARKET_KEY, "first_hour"]
    episode_flows = (
        period_join(
            flows,
            episodes,
            col("hour"),
            col("first_hour"),
            col("last_hour"),
            ["stablecoin"],
        )
        .groupBy(*episode_key)
        .agg(F.sum("inflow").alias("inflow"), F.sum("outflow").alias("outflow"))
    )
    episode_stats = episodes.select(*episode_key, "hours", "min_close", "max_close")
    return episode_stats.join(episode_flows, episode_key, "left").fillna(
        0, ["inflow", "outflow"]
    )


def aggregate_flows_by_regime(
    transfers: DataFrame, labels: DataFrame, regimes: DataFrame
) -> DataFrame:
    """Compute the mean and standard deviation of daily net USDT inflow to exchanges per series and regime.

    Each regime is extended to the start of the series' next one, so days between observations are included.
    """
    daily_flows = (
        compute_hourly_exchange_flows(transfers, labels)
        .groupBy(date_trunc("day", "hour").alias("day"))
        .agg(F.sum(col("inflow") - col("outflow")).alias("net_inflow"))
    )
    next_start = lead("start_date").over(
        Window.partitionBy("series_id").orderBy("start_date")
    )
    periods = materialize(
        regimes.withColumn("end_date", coalesce(date_sub(next_start, 1), "end_date"))
    )
    return (
        period_join(
            daily_flows,
            periods,
            col("day"),
            to_timestamp("start_date"),
            to_timestamp("end_date"),
        )
        .groupBy("series_id", "regime")
        .agg(
            count("*").alias("days"),
            avg("net_inflow").alias("mean_net_inflow"),
            stddev_samp("net_inflow").alias("net_inflow_deviation"),
        )
    )
