"""Hourly OHLCV bars from trades and candles, and per-request summaries."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    date_trunc,
    explode,
    get,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    nullif,
    posexplode,
    raise_error,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_millis,
    try_divide,
    try_element_at,
    when,
)

from tidepeg.functions.numbers import round_half_even
from tidepeg.functions.times import HOUR
from tidepeg.operators.joins import lookup_join, period_join, period_span_agg
from tidepeg.session import get_fixed_partition_count

MARKET_KEY = ("exchange", "symbol")
PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV = (*PRICE_COLUMNS, "volume")

# Approximate maximum number of raw rows aggregated per task, to bound memory use.
_ROWS_PER_TASK = 150_000
# Maximum number of requests that may be broadcast.
_MAX_BROADCAST_REQUESTS = 10_000


def with_candle_date(candles: DataFrame) -> DataFrame:
    """Convert each candle's start from epoch milliseconds to the timestamp column ``date``."""
    return candles.select(
        *MARKET_KEY, timestamp_millis("timestamp").alias("date"), *OHLCV, "fetched_at"
    )


def latest_fetch_aggs() -> list[Column]:
    """Return aggregates that select the values from a candle's latest fetch, including nulls."""
    return [
        *[max_by(name, "fetched_at").alias(name) for name in OHLCV],
        F.max("fetched_at").alias("fetched_at"),
    ]


def get_latest_candles(candles: DataFrame) -> DataFrame:
    """Return the latest candle per market and hour. A candle fetched mid-hour is superseded by a later fetch."""
    return (
        with_candle_date(candles).groupBy(*MARKET_KEY, "date").agg(*latest_fetch_aggs())
    )


def get_traded_candles(candles: DataFrame) -> DataFrame:
    """Return the latest candles that have a positive close and volume."""
    return get_latest_candles(candles).filter((col("close") > 0) & (col("volume") > 0))


def candle_validation_error() -> Column:
    """Return a candle's first validation error, or null if it is valid."""
    low, high = col("low"), col("high")
    return (
        when(sum(col(name) for name in OHLCV).isNull(), "missing_value")
        .when(least(*PRICE_COLUMNS) <= 0, "bad_price")
        .when(col("volume") < 0, "negative_volume")
        .when(high < low, "high_below_low")
        .when(
            (least("open", "close") < low) | (greatest("open", "close") > high),
            "outside_range",
        )
    )


def clean_trades(trades: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop trades with a null price or amount, deduplicate overlapping pages and derive the ``traded_at`` timestamp."""
    return (
        trades.filter(col("price").isNotNull() & col("amount").isNotNull())
        .select(
            *MARKET_KEY,
            "id",
            timestamp_millis("timestamp").alias("traded_at"),
            "price",
            "amount",
            *extra_cols,
        )
        .distinct()
    )


def _trade_bar_aggs() -> list[Column]:
    """Return aggregates that build an OHLCV bar from trades. Timestamp ties are broken by trade id."""
    sort_key = struct("traded_at", "id")
    return [
        min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", sort_key).alias("close"),
        F.sum("amount").alias("volume"),
    ]


def build_trade_bars(trades: DataFrame) -> DataFrame:
    """Aggregate trades into one bar per market and clock hour."""
    by_hour = clean_trades(trades).groupBy(
        *MARKET_KEY, date_trunc("hour", "traded_at").alias("date")
    )
    return by_hour.agg(*_trade_bar_aggs(), count("*").alias("trade_count"))


def build_gap_filled_bars(candles: DataFrame, trades: DataFrame) -> DataFrame:
    """Build a bar for every hour from each market's first bar to its last.

    In order of preference, ``source`` is ``candle`` (a valid candle), ``trades`` (aggregated trades) or ``carried``
    (the last close, forward-filled with zero volume).
    """
    valid = (
        get_latest_candles(candles)
        .filter(candle_validation_error().isNull())
        .withColumn("source", lit("candle"))
    )
    trade_bars = build_trade_bars(trades.filter("price > 0 and amount > 0")).withColumn(
        "source", lit("trades")
    )
    bars = valid.unionByName(trade_bars, allowMissingColumns=True)
    preferred_bars = bars.groupBy(*MARKET_KEY, "date").agg(
        F.min(struct("source", *OHLCV)).alias("bar")
    )
    last_hour = coalesce(
        lead("date").over(Window.partitionBy(*MARKET_KEY).orderBy("date")) - lit(HOUR),
        "date",
    )
    hours = preferred_bars.withColumn("last_hour", last_hour).select(
        *MARKET_KEY,
        "bar",
        posexplode(sequence("date", "last_hour", lit(HOUR))).alias("age", "date"),
    )
    fills = {
        **dict.fromkeys(PRICE_COLUMNS, col("bar.close")),
        "volume": lit(0.0),
        "source": lit("carried"),
    }
    values = [
        when(col("age") > 0, fill).otherwise(col("bar")[name]).alias(name)
        for name, fill in fills.items()
    ]
    return hours.select(*MARKET_KEY, "date", *values)


def _merge_minute_bars(minute_bars: Column) -> Column:
    """Merge a time-ordered array of minute bars into one bar, or return null if the array is empty."""
    bar = struct(
        get(minute_bars["open"], 0).alias("open"),
        array_max(minute_bars["high"]).alias("high"),
        array_min(minute_bars["low"]).alias("low"),
        try_element_at(minute_bars["close"], lit(-1)).alias("close"),
        aggregate(
            minute_bars["volume"], lit(0.0), lambda acc, volume: acc + volume
        ).alias("volume"),
    )
    return when(size(minute_bars) > 0, bar)


def request_span_agg() -> Column:
    """Return an aggregate for the time span of resolved requests. Pass the result as ``span`` to avoid recomputing."""
    return period_span_agg(
        when(col("symbol").isNotNull(), date_trunc("hour", "start_ts")), col("end_ts")
    )


def _disable_broadcast_if_large(requests: DataFrame) -> DataFrame:
    """Hint a sort-merge join for large request sets, as Spark's on-disk size estimate understates their memory use."""
    return (
        requests.hint("merge")
        if requests.count() > _MAX_BROADCAST_REQUESTS
        else requests
    )


def _filter_to_requests(
    df: DataFrame, requests: DataFrame, span: Row, date: Column
) -> DataFrame:
    """Filter raw trades or candles to the requested markets and overall span, pushing the time filter down to the scan.

    The result is repartitioned by market and ``date``, with the partition count scaled to the row count. Adaptive
    execution would use the compressed size, which is a small fraction of the memory needed to aggregate the rows.
    """
    start_ms, end_ms = (
        (micros or 0) // 1000 for micros in (span.earliest, span.latest)
    )
    in_span = df.filter(col("timestamp").between(start_ms, end_ms))
    requested = lookup_join(
        in_span, requests.select(*MARKET_KEY).distinct(), MARKET_KEY, "left_semi"
    )
    num_partitions = max(
        in_span.count() // _ROWS_PER_TASK + 1,
        get_fixed_partition_count(df.sparkSession),
    )
    return requested.withColumn("date", date).repartition(
        num_partitions, *MARKET_KEY, "date"
    )


def _get_hourly_candles(
    candles: DataFrame, requests: DataFrame, span: Row
) -> DataFrame:
    """Return the latest candle for each requested market and hour."""
    fetches = _filter_to_requests(
        candles, requests, span, timestamp_millis("timestamp")
    )
    return fetches.groupBy(*MARKET_KEY, "date").agg(*latest_fetch_aggs())


def _aggregate_trades_by_hour(
    trades: DataFrame, requests: DataFrame, span: Row
) -> DataFrame:
    """Collect up to 60 minute bars into ``minutes`` per requested market and hour. All groupings share one shuffle."""
    hour = date_trunc("hour", timestamp_millis("timestamp"))
    return (
        clean_trades(_filter_to_requests(trades, requests, span, hour), "date")
        .groupBy(*MARKET_KEY, "date", date_trunc("minute", "traded_at").alias("minute"))
        .agg(*_trade_bar_aggs())
        .groupBy(*MARKET_KEY, "date")
        .agg(sort_array(collect_list(struct("minute", *OHLCV))).alias("minutes"))
    )


def _build_candidate_bars(
    requests: DataFrame, trades: DataFrame, candles: DataFrame, span: Row | None
) -> DataFrame:
    """Build each request's bars from trades in [start, end) and from candles starting in [start, end].

    Requests are never joined to individual trades. Trades are pre-aggregated once, however many requests overlap.
    Fully covered hours use hourly bars; minute bars are joined only for a partially covered first or last hour.
    """
    date = col("date")
    start = col("start_ts")
    end = col("end_ts")
    is_aligned = (date_trunc("minute", start) == start) & (
        date_trunc("minute", end) == end
    )
    bounds_check = when(is_aligned, True).otherwise(
        raise_error("A request must start and end on whole minutes.")
    )
    resolved = requests.dropna(subset="symbol").filter(bounds_check)
    span = span or resolved.agg(request_span_agg()).first()[0]
    trade_bars = _aggregate_trades_by_hour(trades, resolved, span).withColumn(
        "source", lit("trades")
    )

    hourly_bars = trade_bars.select(
        *MARKET_KEY, date, "source", _merge_minute_bars(col("minutes")).alias("bar")
    ).union(
        _get_hourly_candles(candles, resolved, span).select(
            *MARKET_KEY, date, lit("candles"), struct(*OHLCV)
        )
    )
    is_full_hour = (col("source") == "candles") | (date + lit(HOUR) <= end)
    periods = _disable_broadcast_if_large(resolved)
    full_hours = period_join(
        hourly_bars, periods, date, start, end, MARKET_KEY, span
    ).filter(is_full_hour)

    boundary_hours = array(
        *[nullif(date_trunc("hour", bound), bound) for bound in (start, end)]
    )
    boundaries = periods.withColumn("date", explode(array_distinct(boundary_hours)))
    minutes = F.filter(
        "minutes", lambda bar: (bar["minute"] >= start) & (bar["minute"] < end)
    )
    partial_hours = (
        lookup_join(boundaries, trade_bars, [*MARKET_KEY, "date"], "inner")
        .withColumn("minutes", minutes)
        .filter("size(minutes) > 0")
    )
    bars = full_hours.unionByName(
        partial_hours.withColumn("bar", _merge_minute_bars(col("minutes"))).drop(
            "minutes"
        )
    )
    return bars.select(*requests.columns, "source", "date", "bar.*")


def _prefer_trades(df: DataFrame) -> DataFrame:
    from_trades = col("source") == "trades"
    has_trades = bool_or(from_trades).over(Window.partitionBy("request_id"))
    return (
        df.withColumn("_preferred", from_trades == has_trades)
        .filter("_preferred")
        .drop("_preferred")
    )


def _summary_columns(base_volume: Column, quote_volume: Column) -> list[Column]:
    """Return period totals and VWAP. For any pair, ``usdt_volume`` is base volume and ``fiat_volume`` quote volume."""
    base_volume = coalesce(base_volume, lit(0.0))
    quote_volume = coalesce(quote_volume, lit(0.0))
    return [
        round_half_even(base_volume, 2).alias("usdt_volume"),
        round_half_even(quote_volume, 2).alias("fiat_volume"),
        round_half_even(try_divide(quote_volume, base_volume), 4).alias("vwap"),
    ]


def get_request_candles(
    requests: DataFrame, candles: DataFrame, span: Row | None = None
) -> DataFrame:
    """Return the latest candles that start within each resolved request's period, inclusive of both bounds."""
    resolved = requests.dropna(subset="symbol")
    span = span or resolved.agg(request_span_agg()).first()[0]
    hourly_candles = _get_hourly_candles(candles, resolved, span)
    periods = _disable_broadcast_if_large(resolved)
    return period_join(
        hourly_candles,
        periods,
        col("date"),
        col("start_ts"),
        col("end_ts"),
        MARKET_KEY,
        span,
    )


def build_request_bars(
    requests: DataFrame, trades: DataFrame, candles: DataFrame, span: Row | None = None
) -> DataFrame:
    """Build each resolved request's hourly bars from trades, falling back to candles if its period has no trades.

    Request totals and VWAP are repeated on every bar and must not be summed again. Periods must be minute-aligned.
    """
    window = Window.partitionBy("request_id")
    return _prefer_trades(
        _build_candidate_bars(requests, trades, candles, span)
    ).select(
        "*",
        *_summary_columns(
            F.sum("volume").over(window),
            F.sum(col("volume") * col("close")).over(window),
        ),
    )


def summarise_requests(
    requests: DataFrame, trades: DataFrame, candles: DataFrame, span: Row | None = None
) -> DataFrame:
    """Return one row of ``build_request_bars`` totals per request, pre-aggregated map-side. ``trades`` counts bars."""
    return _prefer_trades(
        _build_candidate_bars(requests, trades, candles, span)
        .groupBy("request_id", *MARKET_KEY, "source", "start_ts", "end_ts")
        .agg(
            *_summary_columns(F.sum("volume"), F.sum(col("volume") * col("close"))),
            count("*").alias("trades"),
        )
    ).select(
        "request_id",
        *MARKET_KEY,
        "source",
        "usdt_volume",
        "fiat_volume",
        "vwap",
        "trades",
        "start_ts",
        "end_ts",
    )
