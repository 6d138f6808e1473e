"""Queries for cleaned rate series, spreads and statistics."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tidepeg import Inputs, Warehouse
from tidepeg.analytics import rates
from tidepeg.operators import series, spreads
from tidepeg.plans.spreads import compute_direct_spreads, compute_nested_spreads
from tidepeg.queries.fragments import DATED_OBSERVATIONS_CTE, RATE_VALUES_CTE
from tidepeg.queries.rate_loads import AS_OF

# Series ID and query start date for the overnight reverse-repo series.
REVERSE_REPO = "RRPONTSYD"
REVERSE_REPO_START = date(2013, 10, 14)

# 06:00 on the first of every month from June 2023 to May 2025.
VINTAGES = [
    datetime(2023 + month // 12, month % 12 + 1, 1, 6) for month in range(5, 29)
]

_FORWARD_FILLED_CTE = f"""{DATED_OBSERVATIONS_CTE},
filled AS (
    SELECT series_id, date, max(d.value) AS own,
           last_value(max(d.value) IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date) AS value
    FROM dated d WHERE series_id IN (SELECT series_id FROM dated WHERE raw IS NOT NULL) GROUP BY series_id, date)"""


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.get_rate_values(Inputs(spark, data_dir)["rate_observations"])


def reverse_repo_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw reverse-repo observations."""
    return series.get_raw_series(
        Inputs(spark, data_dir)["rate_observations"],
        REVERSE_REPO,
        REVERSE_REPO_START,
        AS_OF,
    )


REVERSE_REPO_SERIES_SQL = f"""
SELECT series_id, date, value FROM rate_observations
WHERE series_id = '{REVERSE_REPO}' AND date BETWEEN '{REVERSE_REPO_START}' AND '{AS_OF}'"""


def clean_fill_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed value per series and date, forward-filling missing values."""
    return series.forward_fill(
        series.clean_observations(Inputs(spark, data_dir)["rate_observations"])
    )


CLEAN_FILL_ALL_SERIES_SQL = f"""
WITH {_FORWARD_FILLED_CTE} SELECT series_id, date, value, own IS NULL AND value IS NOT NULL AS filled FROM filled"""


def configured_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each configured spread between two series. Pairs referencing anything else are reported as skipped."""
    inputs = Inputs(spark, data_dir)
    return compute_direct_spreads(
        inputs["rate_observations"], inputs["spread_pairs"], Warehouse.fresh(spark)
    )


CONFIGURED_SPREADS_SQL = f"""
WITH {_FORWARD_FILLED_CTE},
pairs AS (
    SELECT * FROM spread_pairs
    WHERE long_id IN (SELECT series_id FROM filled) AND short_id IN (SELECT series_id FROM filled))
SELECT pair_id, long_id || '_' || short_id || '_spread' AS spread_name, date, long_value, short_value,
       long_value - short_value AS spread
FROM (SELECT pair_id, date, value AS long_value FROM pairs JOIN filled ON series_id = long_id)
FULL JOIN (SELECT pair_id, date, value AS short_value FROM pairs JOIN filled ON series_id = short_id)
USING (pair_id, date)
JOIN pairs USING (pair_id)"""


def chained_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all configured spreads, including those derived from earlier spreads, and report unresolved pairs."""
    inputs = Inputs(spark, data_dir)
    return compute_nested_spreads(
        inputs["rate_observations"], inputs["spread_pairs"], Warehouse.fresh(spark)
    )


def rate_vintage_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 24 point-in-time snapshots of the core rates and spreads, as of 06:00 on the first of each month."""
    return rates.vintages(Inputs(spark, data_dir)["rate_observations"], VINTAGES)


RATE_VINTAGE_ASOF_SQL = f"""
WITH {DATED_OBSERVATIONS_CTE},
known AS (
    SELECT as_of, series_id, date, first(value ORDER BY fetched_at DESC, value DESC NULLS LAST) AS value
    FROM dated JOIN generate_series(TIMESTAMP '{VINTAGES[0]}', TIMESTAMP '{VINTAGES[-1]}', INTERVAL 1 MONTH) v(as_of)
        ON fetched_at <= as_of AND date BETWEEN '{series.FIRST_DAY}' AND as_of::DATE
    WHERE series_id IN {series.CORE_SERIES} GROUP BY ALL),
filled AS (
    SELECT * REPLACE (last_value(value IGNORE NULLS) OVER (PARTITION BY as_of, series_id ORDER BY date) AS value)
    FROM known)
SELECT *, dgs10 - dgs2 AS dgs10_dgs2_spread, dgs10 - fedfunds AS dgs10_fedfunds_spread
FROM (SELECT as_of, date, value AS dgs10 FROM filled WHERE series_id = 'DGS10')
FULL JOIN (SELECT as_of, date, value AS dgs2 FROM filled WHERE series_id = 'DGS2') USING (as_of, date)
FULL JOIN (SELECT as_of, date, value AS fedfunds FROM filled WHERE series_id = 'FEDFUNDS') USING (as_of, date)"""


def missing_series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date coverage for each configured series and flag those with no data."""
    inputs = Inputs(spark, data_dir)
    requested_series = spreads.get_requested_series(
        inputs["spread_pairs"], series.CORE_SERIES
    )
    return series.compute_series_coverage(
        inputs["rate_observations"], requested_series, series.FIRST_DAY, AS_OF
    )


MISSING_SERIES_REPORT_SQL = f"""
WITH {DATED_OBSERVATIONS_CTE},
requested AS (
    SELECT unnest([long_id, short_id]) AS series_id FROM spread_pairs UNION SELECT unnest({list(series.CORE_SERIES)}))
SELECT r.series_id, count(date) AS row_count, count(DISTINCT date) AS dates, max(date) AS last_date,
       count(raw) = 0 AS missing
FROM requested r LEFT JOIN dated d ON d.series_id = r.series_id AND date BETWEEN '{series.FIRST_DAY}' AND '{AS_OF}'
WHERE NOT ends_with(r.series_id, '_spread') GROUP BY ALL"""


def yield_curve_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when the long rate was below the short rate for each configured pair."""
    inputs = Inputs(spark, data_dir)
    pair_observations = spreads.filter_referenced_series(
        inputs["rate_observations"], inputs["spread_pairs"]
    )
    return rates.find_yield_curve_inversions(
        series.get_rate_values(pair_observations), inputs["spread_pairs"]
    )


YIELD_CURVE_INVERSIONS_SQL = f"""
WITH {RATE_VALUES_CTE},
common AS (
    SELECT pair_id, l.date, l.value - s.value AS spread, max(l.date) OVER (PARTITION BY pair_id) AS last_date,
           count_if(l.value >= s.value) OVER (PARTITION BY pair_id ORDER BY l.date) AS run
    FROM spread_pairs JOIN rates l ON l.series_id = long_id JOIN rates s ON s.series_id = short_id AND s.date = l.date)
SELECT pair_id, min(date) AS start_date, max(date) AS end_date, count(*) AS observations,
       min(spread) AS deepest_spread, max(date) = max(last_date) AS ongoing
FROM common WHERE spread < 0 GROUP BY pair_id, run"""


def daily_rates_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to daily frequency, returning the as-of value and its age in days."""
    return series.resample_daily(_values(spark, data_dir))


DAILY_RATES_ASOF_SQL = f"""
WITH {RATE_VALUES_CTE},
calendar AS (
    SELECT series_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day FROM rates GROUP BY 1)
SELECT c.series_id, day, value, date AS observed_on, (day - date)::INT AS age_days
FROM calendar c ASOF JOIN rates r ON r.series_id = c.series_id AND r.date <= c.day"""


def rate_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly aggregates and the month-over-month change for each series."""
    return rates.compute_monthly_rollup(_values(spark, data_dir))


RATE_MONTHLY_ROLLUP_SQL = f"""
WITH {RATE_VALUES_CTE},
monthly AS (
    SELECT series_id, date_trunc('month', date)::DATE AS month, count(*) AS observations, avg(value) AS mean_value,
           min(value) AS min_value, max(value) AS max_value, arg_max(value, date) AS last_value
    FROM rates GROUP BY ALL)
SELECT m.*, m.last_value - p.last_value AS change
FROM monthly m LEFT JOIN monthly p ON p.series_id = m.series_id AND p.month + INTERVAL 1 MONTH = m.month"""


def rate_rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of the last 20 changes in each series."""
    return rates.compute_rolling_volatility(_values(spark, data_dir))


RATE_ROLLING_VOLATILITY_SQL = f"""
WITH {RATE_VALUES_CTE},
changes AS (SELECT *, value - lag(value) OVER (PARTITION BY series_id ORDER BY date) AS change FROM rates)
SELECT *, CASE WHEN count(change) OVER recent = 20 THEN stddev_samp(change) OVER recent END AS volatility
FROM changes WINDOW recent AS (PARTITION BY series_id ORDER BY date ROWS 19 PRECEDING)"""


def series_benchmark_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the beta and correlation of changes in each series against changes in the 10-year yield."""
    return rates.compute_benchmark_beta(_values(spark, data_dir))


SERIES_BENCHMARK_BETA_SQL = f"""
WITH {RATE_VALUES_CTE},
steps AS (
    SELECT s.series_id, round(b.value - lag(b.value) OVER w, 6) AS x, round(s.value - lag(s.value) OVER w, 6) AS y
    FROM rates s JOIN rates b ON b.date = s.date AND b.series_id = 'DGS10' AND s.series_id <> 'DGS10'
    WINDOW w AS (PARTITION BY s.series_id ORDER BY s.date))
SELECT series_id, count(x) AS changes, CASE WHEN min(x) < max(x) THEN covar_pop(x, y) / var_pop(x) END AS beta,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM steps GROUP BY series_id HAVING count(x) >= 3"""
