"""Data quality monitoring for incoming data."""

from pyspark.sql import DataFrame, SparkSession

from tidepeg import Inputs
from tidepeg.analytics import quality
from tidepeg.functions.assets import STABLECOINS
from tidepeg.queries.fragments import DATED_OBSERVATIONS_CTE


def landing_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed files by day, kind and validation outcome to surface upstream failures."""
    return quality.summarize_landing_outcomes(Inputs(spark, data_dir)["landed_files"])


LANDING_HEALTH_SQL = """
WITH files AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS doc, string_split(split_part(body, chr(10), 1), ',') AS header,
           CASE kind WHEN 'observations' THEN ['series_id', kind] WHEN 'markets' THEN ['exchange', kind]
                     WHEN 'flows' THEN ['records'] ELSE ['exchange', 'symbol', kind] END AS required
    FROM landed_files)
SELECT kind, landed_at::DATE AS day,
       CASE WHEN kind NOT IN ('observations', 'markets', 'trades', 'ohlcv', 'flows', 'candle_csv') THEN 'unknown_kind'
            WHEN coalesce(body, '') = '' THEN 'empty_body'
            WHEN kind = 'candle_csv' THEN if(header && ['date', 'timestamp', 'datetime'], 'usable', 'no_time_column')
            WHEN doc IS NULL OR json_type(doc) NOT IN ('OBJECT', 'NULL') THEN 'malformed_json'
            WHEN missing IS NOT NULL THEN 'missing_' || missing
            WHEN kind = 'observations' AND list_count(doc ->> '$.observations[*].value') = 0 THEN 'no_values'
            ELSE 'usable' END AS outcome,
       count(*) AS files
FROM (SELECT *, [name FOR name IN required IF (doc ->> name) IS NULL][1] AS missing FROM files) GROUP BY 1, 2, 3"""


def transfer_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion lag and duplicate counts for transfers."""
    return quality.compute_arrival_lag(Inputs(spark, data_dir)["token_transfers"])


TRANSFER_ARRIVAL_LAG_SQL = """
SELECT block_timestamp::DATE AS day, count(DISTINCT (tx_hash, event_index)) AS transfers,
       count(*) - transfers AS repeats, count(DISTINCT (tx_hash, event_index)) FILTER (lag > 3600) AS late,
       max(lag) AS longest_lag_seconds, max(inserted_at) AS complete_at
FROM (SELECT *, date_sub('second', block_timestamp, inserted_at) AS lag FROM token_transfers) GROUP BY 1"""


def rate_revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revisions per rate series to show whether a date-based incremental load is sufficient."""
    return quality.summarize_revisions(Inputs(spark, data_dir)["rate_observations"])


RATE_REVISION_SUMMARY_SQL = f"""
WITH {DATED_OBSERVATIONS_CTE},
revisions AS (
    SELECT series_id, first(value ORDER BY fetched_at, value DESC) AS earliest,
           nullif(first(value ORDER BY fetched_at DESC, value DESC) - earliest, 0) AS revision
    FROM dated WHERE value IS NOT NULL GROUP BY series_id, date)
SELECT series_id, count(*) AS dates, count(revision) AS revised_dates, avg(revision) AS mean_revision,
       max(abs(revision)) AS largest_revision
FROM revisions GROUP BY series_id"""


def lookalike_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find token symbols that spoof a stablecoin and are therefore excluded from the flow loads."""
    return quality.find_lookalike_tokens(Inputs(spark, data_dir)["token_transfers"])


LOOKALIKE_TOKENS_SQL = rf"""
WITH others AS (
    SELECT DISTINCT *, regexp_replace(upper(symbol), '[\p{{Cf}}\p{{Mn}}]', '', 'g') AS visible,
           trim(translate(visible, '{"".join(quality.CONFUSABLES)}',
                          '{"".join(quality.CONFUSABLES.values())}')) AS seen
    FROM token_transfers WHERE symbol NOT IN {STABLECOINS}),
matches AS (
    SELECT *, CASE WHEN seen = coin THEN 'looks_equal'
                   WHEN list_contains(regexp_extract_all(seen, '[A-Z]+'), coin) THEN 'names_coin'
                   WHEN len(coin) > 3 AND levenshtein(regexp_replace(seen, '[^[:ascii:]]', '?', 'g'), coin) = 1
                   THEN 'one_edit' END AS likeness
    FROM others, unnest({list(STABLECOINS)}) WITH ORDINALITY c(coin, place) WHERE likeness IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY symbol ORDER BY likeness, place) = 1)
SELECT symbol, coin AS imitates, likeness, count(*) AS transfers, count(DISTINCT lower(to_address)) AS receivers,
       min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen
FROM matches GROUP BY ALL"""
