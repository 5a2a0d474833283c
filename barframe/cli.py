"""Command-line interface for running batch jobs, streaming jobs and queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barframe.jobs import ingest, learning, maintenance, reports, requests
from barframe.queries import get_all_queries
from barframe.settings import (
    DEFAULT_SETTINGS,
    MAX_WINDOW,
    MIN_WINDOW,
    PERIODS,
    TIMEFRAMES,
    AnalysisSettings,
)
from barframe.sinks.keyed_table import KeyedTable
from barframe.sources.extracts import read_extract_folder
from barframe.sources.tables import TABLE_SCHEMAS, read_tables, table_path
from barframe.streaming import daily, feed
from barframe.streaming import ingest as live_ingest
from barframe.streaming.job import LiveJob
from barframe.streaming.sources import read_folder_stream

# Batch job name -> (job function, *input tables).
JOBS = {
    "full-analysis": (reports.full_analysis, "download_rows", "symbol_catalog"),
    "overview-report": (reports.overview_report, "download_rows", "symbol_catalog"),
    "time-series-report": (reports.time_series_report, "download_rows"),
    "correlation-report": (
        requests.correlation_report,
        "analysis_requests",
        "watchlists",
        "daily_bars",
    ),
    "answer-requests": (
        requests.answer_requests,
        "analysis_requests",
        "watchlists",
        "daily_bars",
    ),
    "screen-requests": (requests.screen_requests, "analysis_requests", "watchlists"),
    "load-extracts": (ingest.load_extracts, "extract_files"),
    "load-downloads": (ingest.load_downloads, "download_rows"),
    "load-revisions": (ingest.load_revisions, "download_rows"),
    "roll-up-feed": (ingest.roll_up_feed, "intraday_bars"),
    "upsert-downloads": (maintenance.upsert_downloads, "daily_bars", "download_rows"),
    "refresh-monthly-candles": (
        maintenance.refresh_monthly_candles,
        "daily_bars",
        "download_rows",
    ),
    "find-stale": (
        maintenance.find_stale_requests,
        "daily_bars",
        "download_rows",
        "analysis_requests",
        "watchlists",
    ),
    "forecast-ranges": (learning.forecast_ranges, "daily_bars"),
    "predict-directions": (learning.predict_directions, "daily_bars"),
    "infer-sectors": (learning.infer_sectors, "daily_bars", "symbol_catalog"),
    "detect-regimes": (learning.detect_regimes, "daily_bars"),
    "score-anomalies": (learning.score_anomalies, "daily_bars", "corporate_actions"),
}

# Live table name -> (start function, streaming source table, *static tables).
LIVE_TABLES = {
    "extracts": (live_ingest.load_extracts, "extract_files"),
    "downloads": (live_ingest.upsert_downloads, "download_rows"),
    "bar-indicators": (daily.bar_indicators, "daily_bars"),
    "top-returns": (daily.top_returns, "daily_bars"),
    "best-symbols": (daily.best_symbols, "daily_bars", "watchlists"),
    "candles": (feed.candles, "intraday_bars"),
    "moving-average": (feed.moving_average, "intraday_bars"),
    "profile": (feed.running_profile, "intraday_bars"),
    "sessions": (feed.activity_sessions, "intraday_bars"),
    "price-alerts": (feed.price_alerts, "intraday_bars", "daily_bars"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("barframe").setLevel(logging.INFO)
    try:
        args.run(args)
    except ValueError as error:
        parser.error(str(error))


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in get_all_queries().items():
        print(f"{name:28}{_get_docstring_summary(query)}")


def _run_query(args: argparse.Namespace) -> None:
    _write_or_show(get_all_queries()[args.name](_get_spark_session(), args.data), args)


def _read_keyed_table(args: argparse.Namespace) -> None:
    _write_or_show(KeyedTable.open(_get_spark_session(), args.table).read(), args)


def _run_job(args: argparse.Namespace) -> None:
    job, *table_names = JOBS[args.name]
    options = {}
    if _accepts_settings(job):
        options["settings"] = AnalysisSettings(
            *(getattr(args, field.name) for field in fields(AnalysisSettings))
        )
    job(
        *read_tables(_get_spark_session(), args.data, *table_names),
        args.output,
        **options,
    )


def _load_csv(args: argparse.Namespace) -> None:
    ingest.load_extracts(
        read_extract_folder(_get_spark_session(), args.folder), args.output
    )


def _run_live(args: argparse.Namespace) -> None:
    start_stream, source_table, *static_tables = LIVE_TABLES[args.name]
    spark = _get_spark_session()
    stream = read_folder_stream(
        spark,
        table_path(args.data, source_table),
        TABLE_SCHEMAS[source_table],
        args.files_per_batch,
    )
    with LiveJob(spark, args.output, args.interval) as job:
        start_stream(job, stream, *read_tables(spark, args.data, *static_tables))


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=40)


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("barframe").getOrCreate()


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _accepts_settings(job: Callable) -> bool:
    return "settings" in inspect.signature(job).parameters


def _build_parser() -> argparse.ArgumentParser:
    data_parser, output_parser, result_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    data_parser.add_argument(
        "--data",
        required=True,
        help="the folder with the input tables, each as NAME.parquet",
    )
    output_parser.add_argument(
        "--output",
        required=True,
        help="a new folder, or that of a stopped run to resume it",
    )
    result_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    result_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    parser = argparse.ArgumentParser(
        prog="barframe", description="Price-series analytics on Apache Spark."
    )
    commands = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", _list_queries, "List the ready-made queries.")
    query_parser = add_command(
        "query", _run_query, "Run one query.", data_parser, result_parser
    )
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    add_command(
        "read",
        _read_keyed_table,
        "Read a table that upserts keep current.",
        result_parser,
    ).add_argument("table")
    add_command(
        "load-csv", _load_csv, "Load a folder of SYMBOL.csv extracts.", output_parser
    ).add_argument("folder")

    job_parsers = add_command(
        "job", _run_job, "Run a restartable batch job."
    ).add_subparsers(dest="name", required=True)
    for name, (job, *_) in JOBS.items():
        settings_parsers = [_build_settings_parser()] if _accepts_settings(job) else []
        job_parsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            parents=[data_parser, output_parser, *settings_parsers],
        )

    live_parsers = add_command(
        "live", _run_live, "Keep a table current."
    ).add_subparsers(dest="name", required=True)
    for name, (start_stream, *_) in LIVE_TABLES.items():
        table_parser = live_parsers.add_parser(
            name,
            help=_get_docstring_summary(start_stream),
            parents=[data_parser, output_parser],
        )
        table_parser.add_argument(
            "--interval", help='keep running, with a batch this often, like "1 minute"'
        )
        table_parser.add_argument(
            "--files-per-batch",
            type=int,
            help="the most new files that one batch takes",
        )
    return parser


def _build_settings_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--start", type=date.fromisoformat, help="the first date (%(default)s)"
    )
    parser.add_argument(
        "--end", type=date.fromisoformat, help="the date after the last (%(default)s)"
    )
    parser.add_argument(
        "--min-volume",
        type=int,
        help="the volume that a bar needs to be ranked (%(default)s)",
    )
    parser.add_argument(
        "--timeframe", choices=TIMEFRAMES, help="the size of the candles (%(default)s)"
    )
    parser.add_argument(
        "--return-period",
        choices=PERIODS,
        help="the period of the returns (%(default)s)",
    )
    parser.add_argument(
        "--window-size",
        type=int,
        help=f"of the average, {MIN_WINDOW} to {MAX_WINDOW} (%(default)s)",
    )
    parser.set_defaults(**vars(DEFAULT_SETTINGS))
    return parser
