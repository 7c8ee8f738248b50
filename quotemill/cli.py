"""Load foreign-exchange ticks and interest rates into a warehouse folder, and query them."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.operators import charts
from quotemill.operators.dashboard import all_panels
from quotemill.operators.deliveries import FIRST_MONTH, LAST_MONTH
from quotemill.operators.strength import strength_map
from quotemill.plans import backfill, curation, ingest, resumable, serving, updates
from quotemill.queries import get_all_queries
from quotemill.session import build_session
from quotemill.sources.archives import read_archive_folder
from quotemill.sources.csv_files import (
    read_currencies,
    read_pair_catalog,
    read_tick_files,
)
from quotemill.sources.database import Database
from quotemill.sources.tables import Warehouse
from quotemill.streaming import intake, monitors
from quotemill.streaming.runtime import run_available_now, read_inbox

Arguments = argparse.Namespace

_STREAM_JOBS = {
    "daily": monitors.daily_stats_job,
    "alerts": monitors.move_alerts_job,
    "sessions": monitors.sessions_job,
    "unique-ticks": intake.unique_ticks_job,
    "archives": intake.archive_intake_job,
}

_OPTIONS = {
    "--warehouse": dict(required=True, help="folder that holds the tables"),
    "--archives": dict(required=True, help="folder of downloaded zip archives"),
    "--ticks": dict(
        help="folder of monthly tick files (default: the warehouse's landing folder)"
    ),
    "--catalog": dict(required=True, help="CSV file of the pairs to load"),
    "--rates": dict(required=True, help="CSV file of interest rates"),
    "--currencies": dict(
        required=True, help="CSV file of currency, country and map code"
    ),
    "--first-month": dict(
        metavar="yyyyMM", help=f"default: {FIRST_MONTH} to load, any to publish"
    ),
    "--last-month": dict(
        metavar="yyyyMM", help=f"default: {LAST_MONTH} to load, any to publish"
    ),
    "--month": dict(required=True, metavar="yyyyMM"),
    "--feed": dict(
        required=True, help="Parquet ticks of a second delivery of the same market"
    ),
    "--latest-only": dict(
        action="store_true", help="let a newer download replace older ones"
    ),
    "--url": dict(required=True, help="JDBC address of the database"),
    "--properties": dict(
        type=Path, help="JSON file of connection properties, such as credentials"
    ),
    "--anchor": dict(help="the country to compare with (default: every country)"),
    "--between": dict(nargs=2, type=date.fromisoformat, metavar="yyyy-MM-dd"),
    "--rate-key": dict(choices=["code", "country"], default="code"),
    "--pairs": dict(required=True, nargs="+"),
    "--preset": dict(choices=list(charts.PRESET_MONTHS), default="All"),
    "--until": dict(
        type=date.fromisoformat, help="day to count back from (default: last drawn)"
    ),
    "job": dict(choices=list(_STREAM_JOBS)),
    "--inbox": dict(
        required=True, help="folder in which tick files, or zip archives, arrive"
    ),
    "--parquet": dict(
        action="store_true", help="ticks arrive as Parquet, not as monthly CSV"
    ),
    "--every": dict(
        help="keep running at this interval, as in '1 minute' (default: catch up)"
    ),
    "name": dict(
        choices=sorted(get_all_queries()), metavar="name", help="one of: %(choices)s"
    ),
    "--data": dict(required=True, help="folder of Parquet datasets"),
    "--output": dict(
        help="new folder for the result as Parquet (default: print the first rows)"
    ),
}


def _run_ingest(spark: SparkSession, args: Arguments) -> None:
    """Unpack zip archives into the warehouse's landing folder."""
    job = ingest.ingest_latest if args.latest_only else ingest.ingest_archives
    job(read_archive_folder(spark, args.archives), Warehouse(spark, args.warehouse))


def _run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Load tick files into the daily table and refresh the rate table."""
    warehouse = Warehouse(spark, args.warehouse)
    backfill.backfill(
        read_pair_catalog(spark, args.catalog),
        args.ticks or warehouse.landing,
        args.rates,
        warehouse,
        args.first_month or FIRST_MONTH,
        args.last_month or LAST_MONTH,
    )


def _run_resume(spark: SparkSession, args: Arguments) -> None:
    """Resume a backfill by loading every tick file that is not yet fully loaded."""
    warehouse = Warehouse(spark, args.warehouse)
    resumable.resume_backfill(args.ticks or warehouse.landing, warehouse)


def _run_reload(spark: SparkSession, args: Arguments) -> None:
    """Reload one month's tick files, preserving streamed and late-arriving data."""
    warehouse = Warehouse(spark, args.warehouse)
    load_no = (
        serving.loaded_files(warehouse).agg(F.max("load_no")).first()[0] or 0
    ) + 1
    updates.reload_month(
        args.ticks or warehouse.landing, warehouse, args.month, load_no
    )


def _run_reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reconcile the tick files against a second feed and report mismatched quotes."""
    warehouse = Warehouse(spark, args.warehouse)
    file_ticks = read_tick_files(spark, args.ticks or warehouse.landing)
    feed_ticks = spark.read.schema(schemas.TICKS).parquet(args.feed)
    return curation.reconcile(file_ticks, feed_ticks, warehouse)


def _get_database(spark: SparkSession, args: Arguments) -> Database:
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return Database(spark, args.url, properties)


def _read_daily_table(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.warehouse:
        return serving.served_daily(Warehouse(spark, args.warehouse))
    return serving.published_daily(_get_database(spark, args))


def _read_rate_table(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.warehouse:
        return Warehouse(spark, args.warehouse).rates.read()
    return serving.published_rates(_get_database(spark, args))


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Append daily rows, optionally filtered by month, to a database and overwrite its rates."""
    daily = _read_daily_table(spark, args)
    month = F.date_format("date", "yyyyMM")
    if args.first_month:
        daily = daily.filter(month >= args.first_month)
    if args.last_month:
        daily = daily.filter(month <= args.last_month)
    serving.publish(daily, _read_rate_table(spark, args), _get_database(spark, args))


def _run_map(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show each currency's change against an anchor country's currency."""
    maps = strength_map(
        _read_daily_table(spark, args),
        _read_rate_table(spark, args),
        read_currencies(spark, args.currencies),
        window=args.between,
        rate_key=args.rate_key,
    )
    return maps.filter(F.col("anchor") == args.anchor) if args.anchor else maps


def _run_prices(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show daily bid and ask series for the selected pairs. Only those pairs' rows are read."""
    lines = charts.price_lines(
        charts.price_series(_read_daily_table(spark, args), args.pairs)
    )
    if not args.until:
        return charts.trailing_ranges(lines, [args.preset])
    end_date = F.lit(args.until)
    return charts.trailing_ranges(
        lines.filter(F.col("date") <= end_date), [args.preset], end_date
    )


def _run_rates(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show interest rates for the base and quote countries of the selected pairs."""
    rates = _read_rate_table(spark, args)
    pairs = spark.createDataFrame(
        [(pair,) for pair in set(args.pairs)], schemas.PAIR_CATALOG
    )
    lines = charts.rate_lines(pairs, rates, read_currencies(spark, args.currencies))
    return charts.trailing_ranges(lines, [args.preset], end=charts.last_date(rates))


def _run_dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show every pair's price and rate charts and every anchor's map, as one table."""
    currencies = read_currencies(spark, args.currencies)
    return all_panels(
        _read_daily_table(spark, args), _read_rate_table(spark, args), currencies
    )


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that updates a table from incoming ticks or archives."""
    if args.job == "archives":
        stream_df = read_archive_folder(spark, args.inbox, as_stream=True)
    elif args.parquet:
        stream_df = read_inbox(spark, args.inbox, schemas.TICKS)
    else:
        stream_df = read_tick_files(spark, args.inbox, as_stream=True)
    job = _STREAM_JOBS[args.job](stream_df, Warehouse(spark, args.warehouse))
    if args.every:
        job.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(job)


def _run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query over a data folder."""
    return get_all_queries()[args.name](spark, args.data)


# Options separated by `|` are mutually exclusive, and exactly one is required.
_SOURCE_OPTIONS = "--warehouse|--url --properties"

_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], DataFrame | None], str]
] = {
    "ingest": (_run_ingest, "--warehouse --archives --latest-only"),
    "backfill": (
        _run_backfill,
        "--warehouse --catalog --rates --ticks --first-month --last-month",
    ),
    "resume": (_run_resume, "--warehouse --ticks"),
    "reload": (_run_reload, "--warehouse --month --ticks"),
    "reconcile": (_run_reconcile, "--warehouse --feed --ticks --output"),
    "publish": (_publish, "--warehouse --url --properties --first-month --last-month"),
    "map": (
        _run_map,
        f"{_SOURCE_OPTIONS} --currencies --anchor --between --rate-key --output",
    ),
    "prices": (_run_prices, f"{_SOURCE_OPTIONS} --pairs --preset --until --output"),
    "rates": (_run_rates, f"{_SOURCE_OPTIONS} --currencies --pairs --preset --output"),
    "dashboard": (_run_dashboard, f"{_SOURCE_OPTIONS} --currencies --output"),
    "stream": (_run_stream, "job --warehouse --inbox --parquet --every"),
    "query": (_run_query, "name --data --output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            if "|" in option:
                group = subparser.add_mutually_exclusive_group(required=True)
                for alternative in option.split("|"):
                    group.add_argument(alternative, help=_OPTIONS[alternative]["help"])
            else:
                subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(100, truncate=False)
