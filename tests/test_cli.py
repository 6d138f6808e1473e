"""Tests for the CLI, run in-process against the sample tables."""

import shlex

import pytest

from tests.support import rows
from tidepeg import Inputs
from tidepeg.cli import main
from tidepeg.plans.wallets import registry_table
from tidepeg.queries.wallets import active_exchange_wallets

PERIOD_ARGS = "--start '2024-01-02 00:00' --end '2024-01-05 00:00'"


@pytest.mark.parametrize(
    ("command", "printed", "written"),
    [
        (
            "yields --today 2024-02-01 --series DGS10 DGS2 --spread DGS2 DGS10",
            "success",
            "load_audit_log",
        ),
        (
            f"flows {PERIOD_ARGS} --tag 'new year' --table review --daily",
            "flows exported",
            "usdt_flows/table=review",
        ),
        (
            f"flows {PERIOD_ARGS} --tag 'new year' --no-upload",
            "flows exported",
            "exports/usdt_flows/tag=new_year",
        ),
        ("flow-requests", "uploaded_rows", "reports/flow_requests"),
        (
            f"market nowhere try usdt {PERIOD_ARGS}",
            "1 not served: unlisted_pair",
            "reports/unserved_market_requests",
        ),
        ("market-requests --no-export", "not served", "market_history"),
        ("pairs --hint eur", "EUR", "reports/fiat_stable_pairs"),
        ("wallets --seed", "inserted", "wallet_registry"),
        (
            "wallets --paged-as may --page-size 2 --pages 1",
            "2 wallets found, 2 inserted",
            "reports/wallet_pages",
        ),
        ("rebuild-registry may --seed", "kept", "wallet_registry_rebuilds"),
        ("validate-candles", "quarantined", "sound_candles"),
        ("repair-markets --table mine", "carried", "mine"),
        (
            "refresh-rates --series DGS10 --first-day 2024-01-01",
            "action",
            "reports/series_without_records",
        ),
        (
            "vintages '2024-02-01 06:00' --spread DGS2 DGS10",
            "dgs2_dgs10_spread",
            "reports/rate_vintages",
        ),
        ("ingest observations", "rows stored", "landed_observations"),
        ("ingest ohlcv", "rows stored", "landed_candles"),
        ("arrivals --until '2024-01-05 00:00'", "transfers added", "daily_transfers"),
        (f"upsert rates {PERIOD_ARGS}", "merged", "revised_rates"),
        (f"upsert candles {PERIOD_ARGS}", "merged", "candles"),
        ("query label_conflicts --show 1", "label_list", "reports/label_conflicts"),
    ],
)
def test_command_prints_summary_and_writes_output(
    spark, sample_tables, tmp_path, capsys, command, printed, written
):
    main(
        ["--inputs", sample_tables, "--warehouse", str(tmp_path), *shlex.split(command)]
    )
    assert printed in capsys.readouterr().out
    assert (tmp_path / written).is_dir()


def test_stream_command(spark, sample_tables, warehouse, tmp_path):
    feed_dir = str(tmp_path / "feed")
    Inputs(spark, sample_tables)["chain_transactions"].write.parquet(feed_dir)
    main(
        [
            "--inputs",
            sample_tables,
            "--warehouse",
            warehouse.root,
            "stream",
            "wallets",
            "--feed",
            feed_dir,
        ]
    )
    assert rows(registry_table(warehouse).read()) == rows(
        active_exchange_wallets(spark, sample_tables)
    )


def test_rejects_malformed_timestamp(capsys):
    with pytest.raises(SystemExit):
        main(
            shlex.split(
                "--inputs in --warehouse out flows --start soon --end later --tag x"
            )
        )
    assert "--start" in capsys.readouterr().err
