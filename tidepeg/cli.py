"""Command-line interface with one subcommand per job, plus ``query`` for predefined queries."""

import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tidepeg import Inputs, Warehouse, build_session
from tidepeg.analytics.rates import vintages
from tidepeg.functions.times import as_utc
from tidepeg.operators.bars import summarise_requests
from tidepeg.operators.flow_requests import DEFAULT_FLOW_TABLE
from tidepeg.operators.pairs import resolve_requests
from tidepeg.operators.series import CORE_SERIES, FIRST_DAY, create_series_ids_df
from tidepeg.operators.spreads import CORE_SPREADS, get_referenced_series
from tidepeg.operators.wallets import DEFAULT_SEARCH, WalletSearch
from tidepeg.plans import (
    flows,
    landing,
    markets,
    rate_refresh,
    revisions,
    wallets,
    yields,
)
from tidepeg.queries import catalogue
from tidepeg.sinks.table import Table
from tidepeg.sources.inputs import SCHEMAS
from tidepeg.sources.landed import read_landing_folder
from tidepeg.streaming.feeds import ParquetStreamSource
from tidepeg.streaming.rates import track_latest_rates
from tidepeg.streaming.runtime import StreamOptions
from tidepeg.streaming.trades import track_sliding_vwap
from tidepeg.streaming.transfers import (
    alert_pass_through,
    label_transfer_stream,
    track_hourly_inflow,
    track_sessions,
)
from tidepeg.streaming.wallets import discover_wallets

INGEST_JOBS = {
    "observations": landing.ingest_observations,
    "flows": landing.ingest_flows,
    "candle_csv": landing.ingest_candle_csv,
    "markets": landing.ingest_markets,
    "trades": landing.ingest_trades,
    "ohlcv": landing.ingest_candles,
}

# Job name -> (job function, source table, additional required arguments).
STREAMING_JOBS = {
    "flows": (label_transfer_stream, "token_transfers", ["labels"]),
    "inflow": (track_hourly_inflow, "token_transfers", ["labels"]),
    "sessions": (track_sessions, "token_transfers", []),
    "pass-through": (alert_pass_through, "token_transfers", []),
    "vwap": (track_sliding_vwap, "market_trades", []),
    "wallets": (discover_wallets, "chain_transactions", ["labels", "registry"]),
    "rates": (track_latest_rates, "rate_observations", []),
}


def parse_utc_minute(text: str) -> datetime:
    """Parse a ``yyyy-MM-dd HH:mm`` string as a UTC datetime."""
    return as_utc(datetime.strptime(text.strip(), "%Y-%m-%d %H:%M"))


def run_yields(args: Namespace, inputs: Inputs, warehouse: Warehouse) -> None:
    """Append the new dates to the daily rates table."""
    layout = yields.PanelLayout(
        tuple(args.series), tuple(map(tuple, args.spread or CORE_SPREADS))
    )
    target = yields.yields_table(warehouse, layout, args.table)
    audit = yields.load_yields(
        inputs["rate_observations"], warehouse, args.today, layout, target
    ).audit
    print(
        f"{audit.table_name}: {audit.status}, {audit.row_count} rows from {audit.start_date} to {audit.end_date}"
    )


def run_flows(args: Namespace, inputs: Inputs, warehouse: Warehouse) -> None:
    """Export and store the labelled USDT transfers of one period."""
    request = flows.FlowRequest(args.start, args.end, args.tag, args.table, args.upload)
    job_args = (inputs["token_transfers"], inputs["address_labels"], warehouse, request)
    count = (
        sum(flows.load_flow_days(*job_args).values())
        if args.daily
        else flows.load_flow_period(*job_args)
    )
    print(f"{count} flows exported to {warehouse.export_folder(flows.FLOW_EXPORT)}")


def run_flow_requests(_: Namespace, inputs: Inputs, warehouse: Warehouse) -> None:
    """Process every request in the flow_requests table."""
    requests = inputs["flow_requests"]
    transfers = inputs["token_transfers"]
    labels = inputs["address_labels"]
    flows.run_flow_requests(requests, transfers, labels, warehouse).orderBy(
        "request_id"
    ).show()


def run_market(args: Namespace, inputs: Inputs, warehouse: Warehouse) -> None:
    """Summarise, export and store one market's hourly bars for a period."""
    row = (
        args.request_id,
        args.exchange,
        args.base,
        args.quote,
        args.start,
        args.end,
        args.tag,
    )
    request = inputs.spark.createDataFrame([row], SCHEMAS["pair_requests"])
    resolved = resolve_requests(request, inputs["exchange_markets"])
    summarise_requests(
        resolved, inputs["market_trades"], inputs["market_candles"]
    ).show(vertical=True)
    _load_markets(request, args, inputs, warehouse)


def run_market_requests(args: Namespace, inputs: Inputs, warehouse: Warehouse) -> None:
    """Export and store the hourly bars of every request in the pair_requests table."""
    _load_markets(inputs["pair_requests"], args, inputs, warehouse)


def _load_markets(
    requests: DataFrame, args: Namespace, inputs: Inputs, warehouse: Warehouse
) -> None:
    tables = (
        inputs["exchange_markets"],
        inputs["market_trades"],
        inputs["market_candles"],
    )
    output_options = {
        name: getattr(args, name)
        for name in ("export", "export_name", "upload", "table")
    }
    unfulfilled_requests = markets.load_market_history(
        requests, *tables, warehouse, **output_options
    )
    for reason, count in unfulfilled_requests.groupBy("reason").count().collect():
        print(f"{count} not served: {reason}")


def run_pairs(args: Namespace, inputs: Inputs, warehouse: Warehouse) -> None:
    """List the markets that trade a fiat currency against a stablecoin."""
    pairs = markets.list_fiat_stable_markets(
        inputs["exchange_markets"], warehouse, args.exchange, args.hint
    )
    warehouse.report("fiat_stable_pairs", pairs).orderBy("exchange", "symbol").show(
        args.show
    )
    warehouse.read_report("exchanges_without_pairs").orderBy("exchange").show(args.show)


def _open_registry(
    args: Namespace, inputs: Inputs, warehouse: Warehouse
) -> tuple[Table, WalletSearch]:
    if args.seed:
        wallets.seed_registry(inputs["wallet_registry"], warehouse, args.table)
    return wallets.registry_table(warehouse, args.table), WalletSearch(
        args.prefix, args.active_from, args.active_until
    )


def run_wallets(args: Namespace, inputs: Inputs, warehouse: Warehouse) -> None:
    """Add an exchange's active wallets to the registry."""
    chain_tables = (inputs["address_labels"], inputs["chain_transactions"])
    registry, search = _open_registry(args, inputs, warehouse)
    if args.paged_as:
        pagination = {
            "page_size": args.page_size,
            "offset": args.offset,
            "pages": args.pages,
        }
        result = wallets.load_wallet_pages(
            *chain_tables, warehouse, registry, args.paged_as, search, **pagination
        )
    else:
        result = wallets.load_wallets(*chain_tables, registry, search)
    print(f"{registry.name}: {result.found} wallets found, {result.inserted} inserted")


def run_rebuild(args: Namespace, inputs: Inputs, warehouse: Warehouse) -> None:
    """Rewrite the registry with one row per address and current names."""
    chain_tables = (inputs["address_labels"], inputs["chain_transactions"])
    registry, search = _open_registry(args, inputs, warehouse)
    wallets.rebuild_registry(
        *chain_tables, warehouse, registry, args.load_name, search
    ).groupBy("action").count().show()


def run_validation(_: Namespace, inputs: Inputs, warehouse: Warehouse) -> None:
    """Store valid candles and quarantine invalid ones."""
    valid_count, invalid_count = markets.validate_candles(
        inputs["market_candles"], warehouse
    )
    print(f"{valid_count} candles sound, {invalid_count} quarantined")


def run_repair(args: Namespace, inputs: Inputs, warehouse: Warehouse) -> None:
    """Store gap-filled hourly bars for every market, rebuilding missing or invalid candles from trades."""
    repaired_bars = markets.repair_market_history(
        inputs["market_candles"], inputs["market_trades"], warehouse, args.table
    )
    repaired_bars.groupBy("source").count().show()


def _read_landed_files(args: Namespace, inputs: Inputs) -> DataFrame:
    return (
        read_landing_folder(inputs.spark, args.folder)
        if args.folder
        else inputs["landed_files"]
    )


def run_ingest(args: Namespace, inputs: Inputs, warehouse: Warehouse) -> None:
    """Ingest the landed files of one kind into a table, quarantining invalid data."""
    filter_args = (
        (args.series, args.first_day, args.last_day)
        if args.kind == "observations"
        else ()
    )
    print(
        f"{args.kind}: {INGEST_JOBS[args.kind](_read_landed_files(args, inputs), warehouse, *filter_args).count()} rows stored"
    )


def run_refresh(args: Namespace, inputs: Inputs, warehouse: Warehouse) -> None:
    """Merge landed responses for the selected series (default: all configured) into the rate history."""
    if args.seed:
        rate_refresh.seed_rate_history(
            inputs["rate_observations"], warehouse, args.table
        )
    if args.series:
        series = create_series_ids_df(inputs.spark, args.series)
    else:
        series = get_referenced_series(inputs["spread_pairs"], CORE_SERIES)
    refresh_args = (series, args.first_day, args.last_day, args.table)
    rate_refresh.refresh_rates(
        _read_landed_files(args, inputs), warehouse, *refresh_args
    ).groupBy("action").count().show()


def run_vintages(args: Namespace, inputs: Inputs, warehouse: Warehouse) -> None:
    """Build point-in-time snapshots of the rates and spreads as of the given timestamps."""
    panels = vintages(
        inputs["rate_observations"],
        args.moment,
        args.series,
        args.spread or CORE_SPREADS,
    )
    warehouse.report("rate_vintages", panels).orderBy(desc("as_of"), desc("date")).show(
        args.show
    )


def run_arrivals(args: Namespace, inputs: Inputs, warehouse: Warehouse) -> None:
    """Incrementally load the USDT transfers that arrived since the last run, storing them by event date."""
    print(
        f"{revisions.load_arrivals(inputs['token_transfers'], warehouse, args.until)} transfers added"
    )


def run_upsert(args: Namespace, inputs: Inputs, warehouse: Warehouse) -> None:
    """Upsert the rates or candles fetched in a period into their target table."""
    fetched_in_period = col("fetched_at").between(args.start, args.end)
    if args.what == "rates":
        revisions.upsert_rates(
            inputs["rate_observations"].filter(fetched_in_period), warehouse
        )
    else:
        revisions.upsert_candles(
            inputs["market_candles"].filter(fetched_in_period), warehouse
        )
    print(f"{args.what} merged")


def run_stream(args: Namespace, inputs: Inputs, warehouse: Warehouse) -> None:
    """Run a streaming job that watches a folder for new Parquet files."""
    job, source_table, required_args = STREAMING_JOBS[args.job]
    job_kwargs = {
        "warehouse": warehouse,
        "options": StreamOptions(args.every, args.max_lateness, args.state_partitions),
    }
    if "labels" in required_args:
        job_kwargs["labels"] = inputs["address_labels"]
    if "registry" in required_args:
        job_kwargs["registry"] = wallets.registry_table(warehouse)
    job(
        ParquetStreamSource(inputs.spark, args.feed, SCHEMAS[source_table]).stream(),
        **job_kwargs,
    ).awaitTermination()
    print(f"{args.job}: caught up")


def run_query(args: Namespace, inputs: Inputs, warehouse: Warehouse) -> None:
    """Run a predefined query over Parquet inputs and store its result as a report."""
    result = catalogue()[args.name].run(inputs.spark, inputs.location)
    warehouse.report(args.name, result).show(args.show, truncate=False)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = ArgumentParser(
        prog="tidepeg",
        description="Interest-rate and stablecoin data jobs. All times are UTC.",
    )
    parser.add_argument(
        "--inputs", required=True, help="folder or catalog database of the input tables"
    )
    parser.add_argument(
        "--input-format", default="parquet", help="a Spark file format, or 'catalog'"
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder for tables, exports and reports"
    )
    parser.add_argument(
        "--project", default=Warehouse.project_id, help="project id for the load audit"
    )
    parser.add_argument(
        "--dataset", default=Warehouse.dataset_id, help="dataset id for the load audit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    period, upload, history, show, registry, panel, landed = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    period.add_argument(
        "--start", required=True, type=parse_utc_minute, help="yyyy-MM-dd HH:mm"
    )
    period.add_argument(
        "--end", required=True, type=parse_utc_minute, help="yyyy-MM-dd HH:mm"
    )
    upload.add_argument(
        "--upload",
        action=BooleanOptionalAction,
        default=True,
        help="store the rows in their table",
    )
    history.add_argument(
        "--export",
        action=BooleanOptionalAction,
        default=True,
        help="write the rows as CSV",
    )
    history.add_argument("--export-name", default=markets.MARKET_EXPORT)
    history.add_argument("--table", default=markets.MARKET_TABLE)
    panel.add_argument("--series", nargs="+", default=CORE_SERIES)
    panel.add_argument("--spread", nargs=2, action="append", metavar=("LONG", "SHORT"))
    landed.add_argument(
        "--folder",
        help="read raw files from FOLDER/KIND instead of the landed_files table",
    )
    landed.add_argument(
        "--series",
        nargs="+",
        default=(),
        help="take only the observations of these series",
    )
    landed.add_argument(
        "--first-day",
        type=date.fromisoformat,
        default=FIRST_DAY,
        help="of the observations to take",
    )
    landed.add_argument(
        "--last-day",
        type=date.fromisoformat,
        default=date.max,
        help="of the observations to take",
    )
    show.add_argument(
        "--show", type=int, default=50, help="how many of the stored rows to print"
    )
    registry.add_argument(
        "--prefix",
        default=DEFAULT_SEARCH.name_prefix,
        help="the exchange's name in wallet names",
    )
    registry.add_argument(
        "--active-from", type=parse_utc_minute, default=DEFAULT_SEARCH.active_from
    )
    registry.add_argument(
        "--active-until", type=parse_utc_minute, default=DEFAULT_SEARCH.active_until
    )
    registry.add_argument("--table", default=wallets.REGISTRY_TABLE)
    registry.add_argument(
        "--seed",
        action="store_true",
        help="start an empty registry from the wallet_registry input",
    )

    command = add_command("yields", run_yields, panel)
    command.add_argument("--today", type=date.fromisoformat)
    command.add_argument("--table", default=yields.YIELDS_TABLE)

    add_command("vintages", run_vintages, panel, show).add_argument(
        "moment", nargs="+", type=parse_utc_minute
    )

    command = add_command("flows", run_flows, period, upload)
    command.add_argument("--tag", required=True)
    command.add_argument("--table", default=DEFAULT_FLOW_TABLE)
    command.add_argument(
        "--daily", action="store_true", help="work in resumable 24-hour chunks"
    )

    add_command("flow-requests", run_flow_requests)

    command = add_command("market", run_market, period, history, upload)
    for name in ("exchange", "base", "quote"):
        command.add_argument(name)
    command.add_argument("--tag")
    command.add_argument("--request-id", type=int, default=0)

    add_command("market-requests", run_market_requests, history, upload)

    command = add_command("pairs", run_pairs, show)
    command.add_argument("--exchange", nargs="+", default=())
    command.add_argument(
        "--hint",
        nargs="+",
        default=(),
        help="currencies that must be one side of the pair",
    )

    command = add_command("wallets", run_wallets, registry)
    command.add_argument(
        "--paged-as",
        metavar="LOAD_NAME",
        help="number the wallets and load them in pages",
    )
    command.add_argument("--page-size", type=int, default=wallets.PAGE_SIZE)
    command.add_argument("--offset", type=int, default=0)
    command.add_argument("--pages", type=int)

    add_command("rebuild-registry", run_rebuild, registry).add_argument(
        "load_name", help="repeat it to finish a run"
    )
    add_command("validate-candles", run_validation)
    add_command("repair-markets", run_repair).add_argument(
        "--table", default=markets.REPAIRED_TABLE
    )
    add_command("ingest", run_ingest, landed).add_argument("kind", choices=INGEST_JOBS)

    command = add_command("refresh-rates", run_refresh, landed)
    command.add_argument("--table", default=rate_refresh.RATE_HISTORY)
    command.add_argument(
        "--seed",
        action="store_true",
        help="start an empty history from the rate_observations input",
    )

    add_command("arrivals", run_arrivals).add_argument("--until", type=parse_utc_minute)
    add_command("upsert", run_upsert, period).add_argument(
        "what", choices=["rates", "candles"]
    )

    command = add_command("stream", run_stream)
    command.add_argument("job", choices=STREAMING_JOBS)
    command.add_argument("--feed", required=True, help="the folder to watch")
    command.add_argument(
        "--every",
        help="keep running at this interval instead of stopping when caught up",
    )
    command.add_argument(
        "--max-lateness",
        help="release state older than this interval, and ignore later rows",
    )
    command.add_argument("--state-partitions", type=int)

    command = add_command("query", run_query, show)
    command.add_argument(
        "name", choices=sorted(catalogue()), metavar="NAME", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tidepeg").setLevel(logging.INFO)
    spark = build_session()
    inputs = Inputs(spark, args.inputs, args.input_format)
    args.run(args, inputs, Warehouse(spark, args.warehouse, args.project, args.dataset))
