"""Streaming jobs for token transfers. All jobs deduplicate redelivered transfers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_trunc,
    explode,
    floor,
    lit,
    struct,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tidepeg.functions.text import pack_hex, unpack_hex
from tidepeg.functions.times import HOUR, MICROSECOND, seconds_between
from tidepeg.operators.joins import lookup_join, pair_join
from tidepeg.operators.labels import (
    enrich_side,
    entities,
    filter_involved_addresses,
    count_labels,
    label_with_counts,
)
from tidepeg.operators.sessions import payments_to_sessions, merge_sessions
from tidepeg.operators.transfers import (
    ADDRESS_COLUMNS,
    TRANSFER_KEY,
    explode_legs,
    filter_by_token,
    get_payments,
)
from tidepeg.scratch import Staged, materialize
from tidepeg.session import override_config
from tidepeg.sinks.table import Table
from tidepeg.sinks.warehouse import Warehouse
from tidepeg.streaming.runtime import (
    AVAILABLE_NOW,
    StreamOptions,
    start_foreach_batch,
    apply_watermark,
)

SESSION_GAP = timedelta(minutes=30)

# Use small Parquet pages so time filters can skip pages in sorted files; a batch's files may fit in one default page.
_SMALL_PAGES = {"parquet.page.row.count.limit": "2000"}


def _deduplicate_transfers(
    transfers: DataFrame, options: StreamOptions, *columns: str
) -> DataFrame:
    """Deduplicate transfers. State holds only the transfer key and the event time, which allows watermark eviction."""
    stream = apply_watermark(transfers, "block_timestamp", options).select(
        *TRANSFER_KEY, "block_timestamp", *columns
    )
    return stream.dropDuplicates([*TRANSFER_KEY, "block_timestamp"])


def get_live_flows_table(warehouse: Warehouse) -> Table:
    """Return the table of labelled transfers, partitioned by batch ID."""
    return warehouse.table(
        "live_flows",
        "date timestamp, tx_hash string, event_index bigint, from_address string, from_entity string,"
        " to_address string, to_entity string, usdt_amount double, batch_id bigint",
        ("batch_id",),
    )


def label_transfer_stream(
    transfers: DataFrame,
    labels: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append USDT transfers enriched with the labels read at startup. A replayed batch overwrites its partition."""
    table = get_live_flows_table(warehouse)
    label_counts = materialize(count_labels(labels))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        flows = label_with_counts(
            batch, filter_involved_addresses(label_counts, batch, *ADDRESS_COLUMNS)
        ).withColumn("batch_id", lit(batch_id))
        table.write(flows, "replace_partitions", clustered=True)

    usdt_transfers = _deduplicate_transfers(
        filter_by_token(transfers), options, "from_address", "to_address", "amount"
    )
    return start_foreach_batch(usdt_transfers, warehouse, table, options, write_batch)


def get_hourly_inflow_table(warehouse: Warehouse) -> Table:
    """Return the table of inflow per entity and hour. Each row records the last batch that updated it."""
    return warehouse.table(
        "hourly_entity_inflow",
        "entity string, hour_start timestamp, transfers bigint, inflow double, largest double, batch_id bigint,"
        " day date",
        ("day",),
    )


def track_hourly_inflow(
    transfers: DataFrame,
    labels: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain hourly USDT inflow per entity. Late transfers update the hour of their event time."""
    table = get_hourly_inflow_table(warehouse)
    entity_lookup = materialize(entities(labels))

    def merge_totals(df: DataFrame) -> DataFrame:
        # A stored row with this batch's ID already includes the batch, so take the max to avoid double counting.
        is_replay = F.min("batch_id") == F.max("batch_id")
        return df.groupBy("day", "entity", "hour_start").agg(
            *[
                when(is_replay, F.max(name)).otherwise(F.sum(name)).alias(name)
                for name in ("transfers", "inflow")
            ],
            *[F.max(name).alias(name) for name in ("largest", "batch_id")],
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        inflows = (
            enrich_side(batch, entity_lookup, "to", "inner")
            .groupBy(
                col("to_entity").alias("entity"),
                date_trunc("hour", "block_timestamp").alias("hour_start"),
            )
            .agg(
                count("*").alias("transfers"),
                F.sum("amount").alias("inflow"),
                F.max("amount").alias("largest"),
            )
        )
        with Staged(
            inflows.withColumns(
                {"batch_id": lit(batch_id), "day": to_date("hour_start")}
            )
        ) as increments:
            table.merge(increments.frame, merge_totals)

    payments = _deduplicate_transfers(
        get_payments(transfers), options, "to_address", "amount"
    )
    return start_foreach_batch(payments, warehouse, table, options, write_batch)


def get_sessions_table(warehouse: Warehouse) -> Table:
    """Return the sessions table, partitioned by end date so that a batch rewrites only the affected days."""
    schema = "address string, first_at timestamp, last_at timestamp, transfers bigint, volume double, end_day date"
    return warehouse.table("sender_sessions", schema, ("end_day",))


def track_sessions(
    transfers: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = AVAILABLE_NOW,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain each sender's USDT sessions, including open ones. A late transfer may merge two sessions.

    Spark's session windows are emitted only after the watermark closes them, so batches are merged into the stored
    sessions instead. The merge moves rows between day partitions and is unsafe to retry on a partially updated table.
    The new partition contents are therefore saved to a write-ahead journal, which a replayed batch reapplies.
    """
    table = get_sessions_table(warehouse)
    # Use a single journal partition: a partition is swapped as a unit, whereas a table is truncated and reloaded.
    journal = warehouse.table(
        f"{table.name}_journal", f"{table.schema}, batch_id bigint, part int", ("part",)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if journal.read().filter(col("batch_id") == batch_id).isEmpty():
            with Staged(_compute_session_changes(table.read(), batch, gap)) as changes:
                journal_columns = {"batch_id": lit(batch_id), "part": lit(0)}
                entries = _rebuild_changed_partitions(table, changes.frame).withColumns(
                    journal_columns
                )
                journal.write(entries, "replace_partitions", clustered=True)
        table.write(journal.read().dropna(subset="address"), "replace_partitions")
        daily_counts = (
            journal.read().groupBy("end_day").agg(count("address").alias("sessions"))
        )
        for stale_partition in daily_counts.filter("sessions = 0").collect():
            table.empty_partition(stale_partition.asDict())

    payments = _deduplicate_transfers(
        get_payments(transfers).dropna(subset="from_address"),
        options,
        "from_address",
        "amount",
    )
    return start_foreach_batch(payments, warehouse, table, options, write_batch)


def _compute_session_changes(
    sessions: DataFrame, batch: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the stored sessions that a batch may affect, flagged ``superseded``, and their replacements."""
    event_time = col("block_timestamp")
    bounds = batch.groupBy(col("from_address").alias("address")).agg(
        (F.min(event_time) - lit(gap)).alias("since"),
        (F.max(event_time) + lit(gap)).alias("until"),
    )
    recent = sessions.filter(
        col("end_day") >= batch.agg(to_date(F.min(event_time) - lit(gap))).first()[0]
    )
    affected = lookup_join(recent, bounds, ["address"], "inner").filter(
        "last_at >= since and first_at <= until"
    )
    affected = affected.drop("since", "until", "end_day")
    merged = merge_sessions(affected.unionByName(payments_to_sessions(batch)), gap)
    changes = merged.withColumn("superseded", lit(False)).unionByName(
        affected.withColumn("superseded", lit(True))
    )
    return changes.withColumn("end_day", to_date("last_at"))


def _rebuild_changed_partitions(table: Table, changes: DataFrame) -> DataFrame:
    """Return each changed partition's new contents, plus a null-address placeholder row in case it is now empty."""
    unchanged = lookup_join(
        table.partitions_of(changes),
        changes.filter("superseded"),
        ["address", "first_at"],
        "left_anti",
    )
    sessions = unchanged.unionByName(
        changes.filter("not superseded").drop("superseded")
    )
    return sessions.unionByName(
        changes.select("end_day").distinct(), allowMissingColumns=True
    )


def get_pass_through_table(warehouse: Warehouse) -> Table:
    """Return the alerts table: one row per incoming/outgoing pair, partitioned by the batch that completed it."""
    return warehouse.table(
        "pass_through_alerts",
        "address string, in_tx_hash string, in_event_index bigint, out_tx_hash string, out_event_index bigint,"
        " amount double, delay_seconds bigint, batch_id bigint",
        ("batch_id",),
    )


def alert_pass_through(
    transfers: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = AVAILABLE_NOW,
    within: timedelta = HOUR,
) -> StreamingQuery:
    """Append an alert whenever an address sends the exact amount of USDT that it recently received.

    Either transfer may arrive first. Payment history is stored in a table rather than in stream-stream join state, so
    each batch reads only the relevant time range, and skew from a hot wallet repeating the same round amount is spread
    across tasks. Each batch is written directly to that table and read back for matching.
    """
    table = get_pass_through_table(warehouse)
    history_table = warehouse.table(
        "pass_through_payments",
        "tx_hash string, event_index bigint, block_timestamp timestamp, from_address string, to_address string,"
        " amount double, batch_id bigint",
        ("batch_id",),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        time_filter = _store_payment_batch(
            batch.withColumn("batch_id", lit(batch_id)), history_table, within
        )
        batch_id_col = col("batch_id")
        if time_filter is None:
            return
        payments_in_range = (
            history_table.read()
            .filter((batch_id_col <= batch_id) & time_filter)
            .withColumn("new", batch_id_col == batch_id)
        )
        with Staged(
            _find_candidate_legs(payments_in_range.drop("batch_id"), within)
        ) as candidates:
            alerts = _match_pass_through_pairs(candidates.frame, within)
            table.write(
                alerts.withColumn("batch_id", lit(batch_id)),
                "replace_partitions",
                clustered=True,
            )

    payments = _deduplicate_transfers(
        get_payments(transfers), options, *ADDRESS_COLUMNS, "amount"
    )
    return start_foreach_batch(
        payments, warehouse, table, options, write_batch, stage_first=False
    )


def _store_payment_batch(
    batch: DataFrame, history_table: Table, within: timedelta
) -> Column | None:
    """Write a batch sorted by time. Return a filter for its time range padded by ``within``, or None if it is empty."""
    event_time = col("block_timestamp")
    observation = Observation()
    bounds = {
        "since": F.min(event_time) - lit(within),
        "until": F.max(event_time) + lit(within),
    }
    observed = batch.observe(
        observation, *[unix_micros(bound).alias(name) for name, bound in bounds.items()]
    )
    with override_config(batch.sparkSession, _SMALL_PAGES):
        if not history_table.write(
            observed.sortWithinPartitions(event_time),
            "replace_partitions",
            clustered=True,
        ):
            return None
    return event_time.between(
        *[timestamp_micros(lit(observation.get[name])) for name in bounds]
    )


def _time_bucket(within: timedelta) -> Column:
    return floor(unix_micros("block_timestamp") / (within // MICROSECOND))


def _explode_candidate_buckets(within: timedelta) -> Column:
    """Generate one row per time bucket (``slot``) that could contain the matching leg."""
    bucket = _time_bucket(within)
    return explode(
        array(bucket, bucket + when(col("outgoing"), -1).otherwise(1))
    ).alias("slot")


def _find_candidate_legs(payments: DataFrame, within: timedelta) -> DataFrame:
    """Return new and existing legs whose party moved the same amount in the opposite direction at a similar time.

    Most legs have no match, so this prefilter joins on a hash alone. Hash collisions only pass extra candidates to
    the exact matching step. ``party`` and ``tx_hash`` are returned packed with ``pack_hex``.
    """
    legs = explode_legs(payments)
    match_keys = legs.select(
        "party",
        "amount",
        (~col("outgoing")).alias("outgoing"),
        _explode_candidate_buckets(within),
    )
    match_hashes = match_keys.select(xxhash64(*match_keys.columns).alias("place"))
    return (
        legs.withColumn(
            "place", xxhash64("party", "amount", "outgoing", _time_bucket(within))
        )
        .withColumns({name: pack_hex(name) for name in ("party", "tx_hash")})
        .join(match_hashes.hint("merge"), "place", "left_semi")
        .drop("place", "counterparty")
    )


def _match_pass_through_pairs(legs: DataFrame, within: timedelta) -> DataFrame:
    """Return pairs with at least one new leg. If both are new, the pair is matched once, from the incoming leg."""
    leg = struct(*TRANSFER_KEY, "block_timestamp")
    outgoing = col("outgoing")
    bucket = _time_bucket(within)
    new_legs = legs.filter("new").select(
        "party",
        "amount",
        outgoing,
        _explode_candidate_buckets(within),
        leg.alias("own"),
    )
    eligible_legs = legs.filter(outgoing | ~col("new"))
    candidates = eligible_legs.select(
        "party",
        "amount",
        (~outgoing).alias("outgoing"),
        bucket.alias("slot"),
        leg.alias("other"),
    )

    in_leg, out_leg = (
        when(side, col("other")).otherwise(col("own")) for side in (outgoing, ~outgoing)
    )
    received_at = in_leg["block_timestamp"]
    sent_at = out_leg["block_timestamp"]
    pairs = pair_join(new_legs, candidates, ["party", "amount", "outgoing", "slot"])
    alerts = pairs.filter(
        (sent_at > received_at) & (sent_at <= received_at + lit(within))
    ).select(
        col("party").alias("address"),
        *[in_leg[name].alias(f"in_{name}") for name in TRANSFER_KEY],
        *[out_leg[name].alias(f"out_{name}") for name in TRANSFER_KEY],
        "amount",
        seconds_between(received_at, sent_at).alias("delay_seconds"),
    )
    return alerts.withColumns(
        {name: unpack_hex(name) for name in ("address", "in_tx_hash", "out_tx_hash")}
    )
