"""Stablecoin holder concentration and holding ages. Amounts are exact decimals with a scale of 6 throughout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    date_add,
    date_trunc,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    try_divide,
    when,
)

from tidepeg.functions.assets import STABLECOINS, USDT, ZERO_ADDRESS
from tidepeg.functions.numbers import total
from tidepeg.functions.text import pack_hex, unpack_hex
from tidepeg.functions.times import seconds_between
from tidepeg.operators.joins import lookup_join
from tidepeg.operators.labels import (
    addresses,
    normalise_addresses,
    filter_exchange_labels,
)
from tidepeg.operators.ordering import top_n_per_group
from tidepeg.operators.transfers import (
    ADDRESS_COLUMNS,
    TRANSFER_KEY,
    deduplicate_transfers,
    to_decimal_amounts,
    explode_legs,
    get_payments,
    transfer_day,
)
from tidepeg.scratch import Staged, materialize

_RESULT_AMOUNT_TYPE = "decimal(38,6)"
# Leaves headroom for a few additions, since Spark reduces the scale once a result exceeds the maximum precision.
_RUNNING_AMOUNT_TYPE = "decimal(32,6)"


def get_opening_holdings(balances: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Return the opening ``amount`` per token and address, taken as its largest valid balance record."""
    token_balances = (
        normalise_addresses(balances)
        .filter(col("symbol").isin(*symbols))
        .withColumnRenamed("balance", "amount")
    )
    return (
        to_decimal_amounts(token_balances.filter("amount > 0"))
        .groupBy("symbol", "address")
        .agg(F.max("amount").alias("amount"))
    )


def compute_holder_concentration(
    transfers: DataFrame,
    balances: DataFrame,
    labels: DataFrame,
    symbols: Sequence[str] = STABLECOINS,
) -> DataFrame:
    """Compute the holder count, total balance, exchange balance and top-ten holder share per coin and day.

    Each balance is stored as one row for as long as it is unchanged, so inactive holders are never exploded by day.
    """
    with Staged(
        deduplicate_transfers(
            to_decimal_amounts(get_payments(transfers, symbols)),
            *ADDRESS_COLUMNS,
            "symbol",
            "amount",
            transfer_day(),
        ),
        first_day=F.min("day"),
        days=coalesce(datediff(F.max("day"), F.min("day")) + 1, lit(0)),
    ) as staged:
        first_day = lit(staged.metrics["first_day"]).cast("date")
        num_days = staged.metrics["days"]
        payments = staged.frame.withColumn("since", datediff("day", first_day))
        holdings = _build_balance_intervals(
            payments, get_opening_holdings(balances, symbols), num_days
        )
        exchanges = addresses(filter_exchange_labels(labels)).withColumn(
            "on_exchange", lit(True)
        )
        holdings = materialize(lookup_join(holdings, exchanges, ["address"]))

    def explode_days(intervals: DataFrame) -> DataFrame:
        return intervals.withColumn("day", explode(sequence("since", col("until") - 1)))

    blocks = _split_into_dyadic_blocks(holdings, num_days)
    block_key = ["symbol", "since", "until"]
    metrics = {
        "holders": count("*"),
        "held": F.sum("amount"),
        "exchange_held": total("amount", col("on_exchange")),
    }
    block_totals = blocks.groupBy(*block_key).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    daily_totals = (
        explode_days(block_totals)
        .groupBy("symbol", "day")
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )
    candidates = explode_days(
        top_n_per_group(
            blocks.select(*block_key, "amount"), block_key, [desc("amount")], 10
        )
    )
    top_ten = top_n_per_group(candidates, ["symbol", "day"], [desc("amount")], 10)
    return daily_totals.join(
        top_ten.groupBy("symbol", "day").agg(F.sum("amount").alias("top")),
        ["symbol", "day"],
    ).select(
        "symbol",
        date_add(first_day, "day").alias("day"),
        *metrics,
        (col("top").cast("double") / col("held")).alias("top_ten_share"),
    )


def _build_balance_intervals(
    payments: DataFrame, opening_holdings: DataFrame, num_days: int
) -> DataFrame:
    """Return each address's positive end-of-day balances with their validity intervals ``[since, until)``."""
    signed_amount = (
        when(col("outgoing"), -col("amount")).otherwise(col("amount")).alias("amount")
    )
    changes = explode_legs(payments).select(
        "symbol", col("party").alias("address"), signed_amount, "since"
    )
    address_window = Window.partitionBy("symbol", "address").orderBy("since")
    return (
        changes.unionByName(opening_holdings.withColumn("since", lit(0)))
        .filter(col("address") != ZERO_ADDRESS)
        .groupBy("symbol", "address", "since")
        .agg(F.sum("amount").alias("amount"))
        .withColumns(
            {
                "amount": F.sum("amount").over(address_window),
                "until": lead("since", default=num_days).over(address_window),
            }
        )
        .filter("amount > 0 and since < until")
    )


def _split_into_dyadic_blocks(holdings: DataFrame, num_days: int) -> DataFrame:
    """Split each interval into aligned power-of-two blocks. There are fewer than ``2 * num_days`` distinct blocks."""
    blocks = []
    for width in (2**level for level in range(max(num_days, 1).bit_length())):
        first = ceil(col("since") / width).cast("int")
        last = floor(col("until") / width).cast("int") - 1
        for index, parity in ((first, 1), (last, 0)):
            block = struct(
                (index * width).alias("since"), ((index + 1) * width).alias("until")
            )
            blocks.append(when((first <= last) & (index % 2 == parity), block))
    return holdings.select(
        "symbol", "amount", "on_exchange", inline(array_compact(array(*blocks)))
    )


def compute_holding_ages(
    transfers: DataFrame, balances: DataFrame, symbol: str = USDT
) -> DataFrame:
    """Compute each transfer's FIFO funding breakdown and the weighted average age of the receipts it spent.

    A sender spends its opening holding, then its receipts in order. Any excess is reported as ``uncovered`` and is
    not carried forward as debt. An address's payments and receipts are modelled as intervals of cumulative amount,
    and a payment spends the receipts that it overlaps. Intervals are matched first by hour and then within hours,
    so the full history of a hot wallet is never sorted in one task.

    Receipts are shuffled to the hours that spend them, which avoids joining payment rows with their long identifiers.
    """
    payments = to_decimal_amounts(get_payments(transfers, [symbol])).filter(
        ~col("from_address").eqNullSafe(col("to_address"))
    )
    legs = materialize(_compute_hourly_running_totals(payments))
    opening_holdings = get_opening_holdings(balances, [symbol]).withColumn(
        "address", pack_hex("address")
    )
    lots = _compute_spent_lots(
        legs.filter("not outgoing and amount > 0"),
        _allocate_receipts_fifo(_add_cumulative_offsets(legs, opening_holdings)),
    )

    from_receipts = col("amount") - col("from_opening") - col("uncovered")
    amount_columns = ("amount", "from_opening", "from_receipts", "uncovered")
    matched_payments = _match_payments_to_lots(
        legs.filter("outgoing"), lots
    ).withColumn("from_receipts", from_receipts)
    return matched_payments.select(
        unpack_hex("tx_hash").alias("tx_hash"),
        "event_index",
        unpack_hex("address").alias("sender"),
        *[col(name).cast(_RESULT_AMOUNT_TYPE) for name in amount_columns],
        try_divide("rested", "from_receipts").alias("age_seconds"),
    )


def _running_sum(amount: Column | str, window: WindowSpec) -> Column:
    return coalesce(F.sum(amount).over(window), lit(0)).cast(_RUNNING_AMOUNT_TYPE)


def _compute_hourly_running_totals(payments: DataFrame) -> DataFrame:
    """Return one row per payment leg, with running sent and received totals per address and hour.

    Deduplication and ordering share one shuffle. ``first_move`` is a surrogate key for the address and hour. It is
    non-deterministic, so the result must be materialized before the key is used.
    """
    amount = col("amount")
    outgoing = col("outgoing")
    net_outflow = col("sent") - col("received")
    id_columns = [
        pack_hex("party").alias("address"),
        pack_hex("tx_hash").alias("tx_hash"),
        "event_index",
    ]
    hour_window = Window.partitionBy("address", "hour").orderBy(
        "block_timestamp", "tx_text", "event_index"
    )
    directions = {"sent": outgoing, "received": ~outgoing}
    return (
        explode_legs(payments)
        .filter(col("party") != ZERO_ADDRESS)
        .select(
            *id_columns,
            date_trunc("hour", "block_timestamp").alias("hour"),
            "block_timestamp",
            outgoing,
            amount,
        )
        .repartition("address", "hour")
        .distinct()
        .withColumns(
            {"tx_text": unpack_hex("tx_hash"), "move": monotonically_increasing_id()}
        )
        .withColumns(
            {
                name: _running_sum(when(condition, amount), hour_window)
                for name, condition in directions.items()
            }
        )
        .withColumns(
            {
                "worst_excess": F.max(net_outflow).over(
                    hour_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "first_move": F.first("move").over(hour_window),
                "closes_hour": lead("move").over(hour_window).isNull(),
            }
        )
        .withColumn("tx_hash", when(outgoing, col("tx_hash")))
        .drop("tx_text", "move")
    )


def _add_cumulative_offsets(legs: DataFrame, opening_holdings: DataFrame) -> DataFrame:
    """Compute each hour's offsets into its address's cumulative funds, which start with the opening holding.

    Cumulative spend is the total sent minus the largest shortfall so far. ``held`` is the balance at the start of
    the hour, and ``opening`` is the remaining opening holding, which goes negative once spending exceeds it.
    """
    peak_net_outflow = greatest("worst_excess", col("sent") - col("received")).alias(
        "excess"
    )
    hourly_totals = legs.filter("closes_hour").select(
        "address", "hour", "first_move", "sent", "received", peak_net_outflow
    )
    # Opening holdings have a null hour and first_move, so they sort before all hourly rows.
    preceding_window = (
        Window.partitionBy("address")
        .orderBy("hour", "first_move")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sent_before = col("sent_before")
    funds_before = col("had_before")
    peak_shortfall = sent_before - funds_before + col("excess")
    return (
        hourly_totals.unionByName(
            opening_holdings.select("address", col("amount").alias("opening")),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                f"{name}_before": _running_sum(name, preceding_window)
                for name in ("opening", "sent", "received")
            }
        )
        .filter("first_move is not null")
        .withColumn("had_before", col("opening_before") + col("received_before"))
        .withColumn(
            "shortfall", greatest(F.max(peak_shortfall).over(preceding_window), lit(0))
        )
        .withColumn(
            "spent_before", (sent_before - col("shortfall")).cast(_RUNNING_AMOUNT_TYPE)
        )
        .withColumn(
            "spent",
            (sent_before + col("sent") - greatest("shortfall", peak_shortfall)).cast(
                _RUNNING_AMOUNT_TYPE
            ),
        )
        .withColumn("held", funds_before - col("spent_before"))
        .withColumn("opening", col("opening_before") - col("spent_before"))
    )


def _allocate_receipts_fifo(hourly_totals: DataFrame) -> DataFrame:
    """Allocate intervals of each hour's receipts to the hours that spend them (``payer``), in FIFO order.

    Intervals are relative to the receiving hour's first receipt, which is offset by ``shift`` from the payer's start.
    Every payer gets an allocation, even just an empty one to itself, so that ``held`` propagates to its payments.
    """
    spend_interval = struct(
        col("spent").alias("end"), "first_move", "spent_before", "held", "opening"
    )
    receipt_interval = struct(
        (col("had_before") + col("received")).alias("end"), "first_move", "had_before"
    )
    is_outgoing = col("pays")
    by_direction = hourly_totals.withColumn(
        "pays", explode(array(lit(True), lit(False)))
    )
    intervals = by_direction.filter("if(pays, sent, received) > 0").select(
        "address",
        when(is_outgoing, col("spent_before"))
        .otherwise(col("had_before"))
        .alias("start"),
        when(is_outgoing, spend_interval).alias("need"),
        when(~is_outgoing, receipt_interval).alias("funds"),
    )
    base_offset = coalesce("funds.had_before", "start")
    allocation = struct(
        (col("end") - base_offset).alias("end"),
        col("need.first_move").alias("payer"),
        (base_offset - col("need.spent_before")).alias("shift"),
        "need.held",
        "need.opening",
    )
    return _intersect_intervals(intervals, "address").select(
        coalesce("funds.first_move", "need.first_move").alias("first_move"),
        (col("start") - base_offset).alias("start"),
        allocation.alias("need"),
    )


def _compute_spent_lots(receipts: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return the lots each hour spends as intervals of its sent total. Empty allocations have null ``funds``."""
    receipt = struct(
        col("received").alias("end"), "block_timestamp", "worst_excess"
    ).alias("funds")
    intervals = receipts.select(
        "first_move", (col("received") - col("amount")).alias("start"), receipt
    )
    # A receipt cannot fund payments made earlier in the same hour.
    offset = greatest(
        "need.shift",
        when(col("need.payer") == col("first_move"), col("funds.worst_excess")),
    )
    lot = struct((col("end") + offset).alias("end"), "funds.block_timestamp")
    return _intersect_intervals(
        allocations.unionByName(intervals, allowMissingColumns=True), "first_move"
    ).select(
        col("need.payer").alias("first_move"),
        (col("start") + offset).alias("start"),
        when(col("funds").isNotNull(), lot).alias("funds"),
        "need.held",
        "need.opening",
    )


def _match_payments_to_lots(payments: DataFrame, lots: DataFrame) -> DataFrame:
    """Compute each payment's ``from_opening``, ``uncovered`` and ``rested`` (sum of lot amount * age in seconds)."""
    payment_columns = [*TRANSFER_KEY, "address", "block_timestamp", "amount"]
    payment = when(
        col("outgoing"),
        struct(col("sent").alias("end"), *payment_columns, "received", "worst_excess"),
    )
    start = coalesce("start", col("sent") - col("amount"))
    intervals = (
        payments.unionByName(lots, allowMissingColumns=True)
        .repartition("first_move")
        .withColumn("start", start)
    )
    overlaps = _intersect_intervals(
        intervals.select(*lots.columns, payment.alias("need")), "first_move"
    )

    sent = col("need.end")
    amount = col("need.amount")
    start_balance, opening_remaining = (
        coalesce(name, lit(0)) for name in ("held", "opening")
    )
    shortfall_before = greatest(col("need.worst_excess") - start_balance, lit(0))
    shortfall = greatest(sent - col("need.received") - start_balance, shortfall_before)
    from_opening = least(sent - shortfall, opening_remaining) - least(
        sent - amount - shortfall_before, opening_remaining
    )
    age_seconds = seconds_between("funds.block_timestamp", "need.block_timestamp")
    return overlaps.groupBy(
        "first_move",
        *[col("need")[name].alias(name) for name in payment_columns],
        from_opening.cast(_RUNNING_AMOUNT_TYPE).alias("from_opening"),
        (shortfall - shortfall_before).cast(_RUNNING_AMOUNT_TYPE).alias("uncovered"),
    ).agg(
        F.sum((col("end") - col("start")).cast("double") * age_seconds).alias("rested")
    )


def _intersect_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Return the ``[start, end)`` overlaps between ``need`` and ``funds`` intervals with the same key.

    Each row has a ``start`` and one of those two structs, which holds its ``end``. Intervals of one kind are disjoint.
    A need that starts outside all funds also gets an empty overlap with null funds. Other columns are forward-filled.
    """
    start = col("start")
    end = least("need.end", "funds.end")
    is_nonempty_need = col("goes_on")
    sweep_window = Window.partitionBy(key).orderBy("start", "brings_funds", "goes_on")
    fill_window = sweep_window.rowsBetween(Window.unboundedPreceding, 0)
    filled_columns = {
        name: F.last(name, ignorenulls=True).over(fill_window)
        for name in intervals.drop(key, "start").columns
    }
    has_overlap = (start < col("need.end")) & (start < col("funds.end"))
    is_funded_by_next_row = is_nonempty_need & start.eqNullSafe(col("next_start"))
    return (
        intervals.withColumns(
            {
                "brings_funds": col("funds").isNotNull(),
                "goes_on": start < col("need.end"),
            }
        )
        .withColumns({**filled_columns, "next_start": lead("start").over(sweep_window)})
        .filter(has_overlap | (is_nonempty_need.isNotNull() & ~is_funded_by_next_row))
        .withColumns(
            {
                "funds": when(has_overlap, col("funds")),
                "end": when(has_overlap, end).otherwise(start),
            }
        )
    )
