"""Shared DuckDB common table expressions (CTEs) and snippets for the SQL query definitions."""

from tidepeg.functions.assets import FIAT_CURRENCIES, STABLECOINS


def trimmed_sql(expr: str) -> str:
    """Build SQL that strips leading and trailing whitespace."""
    return rf"regexp_replace({expr}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def tag_label_sql(tag: str) -> str:
    """Build SQL that trims a tag and replaces its spaces with underscores."""
    return f"replace({trimmed_sql(tag)}, ' ', '_')"


def number_sql(expr: str) -> str:
    """Build SQL that parses a decimal string as a double, yielding null if it is invalid or not finite."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
        f" AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"
    )


def date_sql(expr: str) -> str:
    """Build SQL that parses a strict ``YYYY-MM-DD`` date, yielding null for any other input."""
    parsed = f"try_cast({expr} AS DATE)"
    return f"CASE WHEN length({expr}) = 10 AND {parsed}::VARCHAR = {expr} THEN {parsed} END"


def _payments_cte(condition: str, amount_expr: str = "amount") -> str:
    return f"""paid AS (
    SELECT DISTINCT tx_hash, event_index, block_timestamp, block_timestamp::DATE AS day, symbol,
           lower(from_address) AS from_address, lower(to_address) AS to_address, {amount_expr} AS amount
    FROM token_transfers t WHERE t.amount > 0 AND {condition})"""


_DECIMAL_AMOUNT_SQL = "amount::VARCHAR::DECIMAL(38, 6)"

USDT_PAYMENTS_CTE = _payments_cte("symbol = 'USDT'")
COIN_PAYMENTS_CTE = _payments_cte(f"symbol IN {STABLECOINS}")
DECIMAL_USDT_PAYMENTS_CTE = _payments_cte(
    "symbol = 'USDT' AND t.amount < 1e15", _DECIMAL_AMOUNT_SQL
)
DECIMAL_COIN_PAYMENTS_CTE = _payments_cte(
    f"symbol IN {STABLECOINS} AND t.amount < 1e15", _DECIMAL_AMOUNT_SQL
)

OPENING_HOLDINGS_CTE = """opening AS (
    SELECT symbol, lower(address) AS address, max(balance::VARCHAR::DECIMAL(38, 6)) AS amount
    FROM opening_balances WHERE balance > 0 AND balance < 1e15 GROUP BY ALL)"""

ENTITIES_CTE = "entities AS (SELECT lower(address) AS address, min(label) AS entity FROM address_labels GROUP BY 1)"

# Requires one of the ``paid`` CTEs above to be defined first.
LABELLED_PAYMENTS_CTE = f"""{ENTITIES_CTE},
named AS (
    SELECT p.*, s.entity AS from_entity, r.entity AS to_entity
    FROM paid p LEFT JOIN entities s ON s.address = p.from_address LEFT JOIN entities r ON r.address = p.to_address)"""

REGISTERED_ADDRESSES_CTE = "registered AS (SELECT DISTINCT lower(address) AS address FROM wallet_registry WHERE address IS NOT NULL)"

DATED_OBSERVATIONS_CTE = f"""dated AS (
    SELECT * FROM (
        SELECT series_id, {date_sql("o.date")} AS date, {number_sql("o.value")} AS value, o.value AS raw, fetched_at
        FROM rate_observations o)
    WHERE date IS NOT NULL)"""

RATE_VALUES_CTE = f"""{DATED_OBSERVATIONS_CTE},
rates AS (SELECT series_id, date, max(value) AS value FROM dated WHERE value IS NOT NULL GROUP BY ALL)"""

LATEST_CANDLES_CTE = """candles AS (
    SELECT *, epoch_ms(timestamp) AS date FROM market_candles
    QUALIFY row_number() OVER (PARTITION BY exchange, symbol, timestamp ORDER BY fetched_at DESC) = 1)"""

TRADED_CANDLES_CTE = f"{LATEST_CANDLES_CTE},\ntraded AS (SELECT * FROM candles WHERE close > 0 AND volume > 0)"

CLEAN_TRADES_CTE = """trades AS (
    SELECT DISTINCT *, epoch_ms(timestamp) AS traded_at FROM market_trades
    WHERE price IS NOT NULL AND amount IS NOT NULL)"""

FIAT_STABLE_SYMBOLS_CTE = f"""spellings AS (
    SELECT fiat, stablecoin, unnest([stablecoin || '/' || fiat, fiat || '/' || stablecoin]) AS symbol,
           unnest([true, false]) AS coin_first
    FROM unnest({list(FIAT_CURRENCIES)}) f(fiat), unnest({list(STABLECOINS)}) s(stablecoin))"""


def _parse_minute_sql(expr: str) -> str:
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M') = {expr} THEN {parsed} END"


FLOW_REQUESTS_CTE = f"""requests AS (
    SELECT *, {_parse_minute_sql("start_text")} AS start_ts, {_parse_minute_sql("end_text")} AS end_ts,
           {tag_label_sql("tag")} AS label
    FROM flow_requests)"""
