"""Wallet registry loads and analytics queries over exchange wallets and their labels."""

from pyspark.sql import DataFrame, SparkSession

from tidepeg import Inputs, Warehouse
from tidepeg.analytics import wallets
from tidepeg.operators.wallets import (
    find_active_wallets,
    find_active_wallets_by_exchange,
)
from tidepeg.plans.wallets import (
    load_wallet_pages,
    load_wallets,
    rebuild_registry,
    seed_registry,
    wallet_pages,
)
from tidepeg.queries.fragments import REGISTERED_ADDRESSES_CTE, USDT_PAYMENTS_CTE

RECEIPTS_CTE = """receipts AS (
    SELECT lower(to_address) AS address, min(block_timestamp) AS first_seen FROM chain_transactions
    WHERE block_timestamp BETWEEN '2022-01-01' AND '2024-12-31' GROUP BY 1)"""


def active_exchange_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the default exchange's wallets, registered or not, that received a transaction in the activity window."""
    inputs = Inputs(spark, data_dir)
    return find_active_wallets(inputs["address_labels"], inputs["chain_transactions"])


ACTIVE_EXCHANGE_WALLETS_SQL = f"""
WITH {RECEIPTS_CTE}
SELECT address, min(name) AS entity, 'CEX' AS label
FROM (SELECT lower(address) AS address, lower(address_name) AS name FROM address_labels) JOIN receipts USING (address)
WHERE regexp_matches(name, '^binance[ -]') GROUP BY address"""


def wallet_registry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the exchange's unregistered active wallets and return the updated registry."""
    inputs = Inputs(spark, data_dir)
    registry = seed_registry(inputs["wallet_registry"], Warehouse.fresh(spark))
    load_wallets(inputs["address_labels"], inputs["chain_transactions"], registry)
    return registry.read()


WALLET_REGISTRY_LOAD_SQL = f"""
WITH {REGISTERED_ADDRESSES_CTE}
SELECT * FROM wallet_registry
UNION ALL SELECT * FROM ({ACTIVE_EXCHANGE_WALLETS_SQL}) ANTI JOIN registered USING (address)"""


def wallet_paged_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load active wallets into the registry and return them with row and page numbers."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    registry = seed_registry(inputs["wallet_registry"], warehouse)
    load_wallet_pages(
        inputs["address_labels"],
        inputs["chain_transactions"],
        warehouse,
        registry,
        "initial",
    )
    return wallet_pages(warehouse, "initial")


WALLET_PAGED_LOAD_SQL = f"""
WITH {REGISTERED_ADDRESSES_CTE}
SELECT row_number() OVER (ORDER BY address) AS rownum, (rownum - 1) // 100000 AS page, *,
       address NOT IN (FROM registered) AS inserted
FROM ({ACTIVE_EXCHANGE_WALLETS_SQL})"""


def wallet_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert active wallets into the registry with current entity names and return the action taken per address."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    registry = seed_registry(inputs["wallet_registry"], warehouse)
    return rebuild_registry(
        inputs["address_labels"],
        inputs["chain_transactions"],
        warehouse,
        registry,
        "initial",
    )


WALLET_REGISTRY_UPSERT_SQL = f"""
SELECT address, coalesce(a.entity, r.entity) AS entity, r.entity AS old_entity,
       CASE WHEN r.address IS NULL THEN 'inserted' WHEN a.address IS NULL THEN 'kept'
            WHEN a.entity = r.entity THEN 'unchanged' ELSE 'updated' END AS action
FROM ({ACTIVE_EXCHANGE_WALLETS_SQL}) a
FULL JOIN (SELECT lower(address) AS address, min(entity) AS entity FROM wallet_registry GROUP BY 1) r USING (address)
WHERE address IS NOT NULL"""


def all_exchange_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the active wallets of every labelled exchange."""
    inputs = Inputs(spark, data_dir)
    return find_active_wallets_by_exchange(
        inputs["address_labels"], inputs["chain_transactions"]
    )


ALL_EXCHANGE_WALLETS_SQL = f"""
WITH {RECEIPTS_CTE}
SELECT exchange, address, min(name) AS entity, 'CEX' AS label
FROM (SELECT lower(address) AS address, lower(address_name) AS name FROM address_labels)
JOIN receipts USING (address)
JOIN (SELECT DISTINCT lower(label) AS exchange FROM address_labels WHERE label_type = 'cex')
ON starts_with(name, exchange || ' ') OR starts_with(name, exchange || '-')
GROUP BY exchange, address"""


def registry_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily USDT inflow, outflow and internal transfer volume across registered wallets."""
    inputs = Inputs(spark, data_dir)
    return wallets.compute_registry_flows(
        inputs["token_transfers"], inputs["wallet_registry"]
    )


REGISTRY_DAILY_FLOWS_SQL = f"""
WITH {USDT_PAYMENTS_CTE}, {REGISTERED_ADDRESSES_CTE}
SELECT day, sum(if(s.address IS NULL, amount, 0)) AS inflow, sum(if(r.address IS NULL, amount, 0)) AS outflow,
       sum(if(s.address IS NOT NULL AND r.address IS NOT NULL, amount, 0)) AS internal,
       count(DISTINCT from_address) FILTER (s.address IS NULL) AS depositors,
       count(DISTINCT to_address) FILTER (r.address IS NULL) AS withdrawers
FROM paid LEFT JOIN registered s ON s.address = from_address LEFT JOIN registered r ON r.address = to_address
WHERE s.address IS NOT NULL OR r.address IS NOT NULL GROUP BY day"""


def wallet_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each registered wallet's incoming transactions and classify it as active, dormant or unused."""
    inputs = Inputs(spark, data_dir)
    return wallets.build_activity_profile(
        inputs["wallet_registry"], inputs["chain_transactions"]
    )


WALLET_ACTIVITY_PROFILE_SQL = f"""
WITH {REGISTERED_ADDRESSES_CTE}
SELECT address, count(tx_hash) AS tx_count, count(DISTINCT lower(from_address)) AS senders,
       coalesce(sum(value), 0) AS value_received, min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen,
       CASE WHEN tx_count = 0 THEN 'unused'
            WHEN last_seen + INTERVAL 365 DAY < (SELECT max(block_timestamp) FROM chain_transactions) THEN 'dormant'
            ELSE 'active' END AS state
FROM registered LEFT JOIN chain_transactions ON lower(to_address) = address GROUP BY address"""


def unlabelled_deposit_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely deposit wallets that have no label, along with the exchange each one sweeps to."""
    inputs = Inputs(spark, data_dir)
    return wallets.discover_deposit_wallets(
        inputs["token_transfers"], inputs["address_labels"]
    )


UNLABELLED_DEPOSIT_WALLETS_SQL = f"""
WITH {USDT_PAYMENTS_CTE},
hot AS (
    SELECT lower(address) AS to_address, min(label) AS owner FROM address_labels
    WHERE contains(lower(address_name), 'hot_wallet') GROUP BY 1),
sweepers AS (
    SELECT from_address AS address, min(owner) AS exchange, count(*) AS sweeps, sum(amount) AS swept_amount
    FROM paid LEFT JOIN hot USING (to_address) WHERE to_address IS NOT NULL
    GROUP BY 1 HAVING count(owner) = count(*) AND count(DISTINCT owner) = 1)
SELECT s.*, count(DISTINCT from_address) AS depositors
FROM sweepers s JOIN paid ON to_address = s.address AND from_address IS NOT NULL
WHERE NOT EXISTS (FROM address_labels l WHERE lower(l.address) = s.address) GROUP BY ALL"""


def deposit_sweep_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay between each USDT deposit and the deposit wallet's next outgoing transfer."""
    inputs = Inputs(spark, data_dir)
    return wallets.compute_sweep_delays(
        inputs["token_transfers"], inputs["address_labels"]
    )


DEPOSIT_SWEEP_DELAY_SQL = f"""
WITH {USDT_PAYMENTS_CTE}
SELECT d.tx_hash, d.event_index, d.to_address AS wallet, d.amount, d.block_timestamp AS deposited_at,
       min(s.block_timestamp) AS swept_at, date_sub('second', deposited_at, swept_at) AS delay_seconds
FROM paid d LEFT JOIN paid s ON s.from_address = d.to_address AND s.block_timestamp > d.block_timestamp
WHERE d.to_address IN (SELECT lower(address) FROM address_labels WHERE contains(lower(address_name), 'deposit_wallet'))
GROUP BY 1, 2, 3, 4, 5"""


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses with multiple label rows and flag conflicting labels."""
    return wallets.find_duplicate_labels(Inputs(spark, data_dir)["address_labels"])


LABEL_CONFLICTS_SQL = """
SELECT lower(l.address) AS address, count(*) AS label_rows, count(DISTINCT l.address) AS spellings,
       count(DISTINCT lower(label)) AS distinct_labels,
       coalesce(string_agg(DISTINCT lower(label), '|' ORDER BY lower(label)), '') AS label_list,
       distinct_labels > 1 AS conflicting
FROM address_labels l WHERE l.address IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""


def label_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily label coverage of USDT transfers and the flow table's join fan-out from duplicate labels."""
    inputs = Inputs(spark, data_dir)
    return wallets.compute_label_coverage(
        inputs["token_transfers"], inputs["address_labels"]
    )


LABEL_COVERAGE_DAILY_SQL = """
WITH weighted AS (
    SELECT block_timestamp::DATE AS day, coalesce(t.amount, 0) AS amount, count(*) AS weight,
           count(s.address) > 0 AS sender, count(r.address) > 0 AS receiver
    FROM (SELECT DISTINCT * FROM token_transfers WHERE symbol = 'USDT') t
    LEFT JOIN address_labels s ON lower(s.address) = lower(from_address)
    LEFT JOIN address_labels r ON lower(r.address) = lower(to_address)
    GROUP BY 1, 2, tx_hash, event_index)
SELECT day, count(*) AS transfers, sum(amount) AS volume, count(*) FILTER (sender) AS sender_labelled,
       count(*) FILTER (receiver) AS receiver_labelled, count(*) FILTER (NOT sender AND NOT receiver) AS unlabelled,
       sum(weight)::BIGINT AS labelled_rows, sum(weight * amount) AS labelled_volume
FROM weighted GROUP BY day"""
