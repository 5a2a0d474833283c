"""Tests for batch job outputs, failure recovery and the CLI."""

from datetime import date

import pandas as pd
import pytest

from barframe.cli import main
from barframe.jobs import ingest, maintenance, reports, requests
from barframe.operators import (
    correlation,
    indicators,
    periods,
    profiling,
    ranking,
    selection,
)
from barframe.queries import loading
from barframe.queries.reports import CORRELATION_REPORT_SQL, FULL_ANALYSIS_RUN_SQL
from barframe.settings import AnalysisSettings
from barframe.sinks.folder import Folder
from barframe.sinks.keyed_table import KeyedTable
from barframe.sources.tables import read_table, read_tables
from tests.comparison import assert_same_rows, run_sql
from tests.markets import write_market


def read_output_table(spark, output_dir, name):
    return spark.read.parquet(str(output_dir / name))


def list_tables(output_dir):
    return {path.name for path in output_dir.iterdir() if path.name[0] not in "._"}


def inject_failure_before_publish(patch, table_suffix):
    """Fail the job after a table whose name ends in ``table_suffix`` is written, but before it is published."""
    original_publish = Folder._publish

    def publish_or_fail(folder, staging_path, name):
        if name.endswith(table_suffix):
            raise OSError("the machine is gone")
        original_publish(folder, staging_path, name)

    patch.setattr(Folder, "_publish", publish_or_fail)


def test_full_analysis_applies_every_setting(spark, sample, tmp_path):
    downloads, catalog = read_tables(spark, sample, "download_rows", "symbol_catalog")
    settings = AnalysisSettings(
        date(2022, 3, 5), date(2024, 2, 1), 50_000, "monthly", "yearly", 7
    )
    reports.full_analysis(downloads, catalog, tmp_path, settings)
    bars = read_output_table(spark, tmp_path, "bars")
    expected_bars_sql = f"""
        SELECT * EXCLUDE (download_id, n_downloads) FROM ({loading.LOAD_DOWNLOADS_SQL})
        WHERE bar_date BETWEEN '2022-03-05' AND '2024-01-31' AND symbol IN (SELECT symbol FROM symbol_catalog)
    """
    expected = {
        "bars": run_sql(expected_bars_sql, sample),
        "previews": selection.first_last_rows(bars),
        "statistics": profiling.describe_bars(bars),
        "overview": profiling.overview(bars, catalog),
        "series": indicators.chart_series(bars, 7),
        "top_returns": ranking.top_daily_returns(bars),
        "weekly_candles": periods.resample(bars, "weekly"),
        "monthly_candles": periods.resample(bars, "monthly"),
        "period_averages": periods.period_averages(bars),
        "period_returns": periods.period_returns(bars, "yearly"),
        "ranking": ranking.mean_period_return(bars, ["monthly", "yearly"], [50_000]),
        "best_symbol": ranking.best_symbol(bars, catalog, "yearly", 50_000),
        "measure_correlations": correlation.column_corr(bars),
    }
    assert list_tables(tmp_path) == {*expected, "summary"}
    for name, rows in expected.items():
        assert_same_rows(read_output_table(spark, tmp_path, name), rows)


def test_full_analysis_resumes_without_rewriting_published_tables(
    spark, awkward, tmp_path, monkeypatch
):
    inputs = read_tables(spark, awkward, "download_rows", "symbol_catalog")
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="the machine is gone"
    ):
        inject_failure_before_publish(patch, "series")
        reports.full_analysis(*inputs, tmp_path)
    assert "bars" in list_tables(tmp_path) and list_tables(tmp_path).isdisjoint(
        ["series", "summary"]
    )
    published_files = {
        name: sorted((tmp_path / name).iterdir()) for name in list_tables(tmp_path)
    }
    assert_same_rows(
        reports.full_analysis(*inputs, tmp_path),
        run_sql(FULL_ANALYSIS_RUN_SQL, awkward),
    )
    assert {
        name: sorted((tmp_path / name).iterdir()) for name in published_files
    } == published_files


@pytest.mark.parametrize("closes", [["2"], ["1", "1"]], ids=["same length", "longer"])
def test_job_rejects_input_overwritten_at_same_path(spark, tmp_path, closes):
    def write_downloads(raw_closes):
        download_rows = [
            (1, day, "A", "2024-03-01", f"2024-01-0{day}", *"111", close, "1")
            for day, close in enumerate(raw_closes, 1)
        ]
        return write_market(tmp_path / "landed 100%", {"download_rows": download_rows})

    def load(market):
        return ingest.load_downloads(
            read_table(spark, market, "download_rows"), tmp_path / "output"
        )

    market = write_downloads(["1"])
    assert load(market).inputFiles() == load(market).inputFiles()
    with pytest.raises(ValueError, match="in use"):
        load(write_downloads(closes))


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (maintenance.upsert_downloads, "bars", loading.UPSERT_DOWNLOADS_SQL),
        (
            maintenance.refresh_monthly_candles,
            "monthly_candles",
            loading.REFRESH_MONTHLY_CANDLES_SQL,
        ),
    ],
    ids=["bars", "monthly_candles"],
)
def test_merge_is_atomic_and_idempotent(
    spark, awkward, tmp_path, monkeypatch, job, table, statement
):
    bars, downloads = read_tables(spark, awkward, "daily_bars", "download_rows")
    before_merge = job(bars, downloads.limit(0), tmp_path / "untouched")
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="the machine is gone"
    ):
        inject_failure_before_publish(patch, "changes")
        job(bars, downloads, tmp_path / "merged")
    assert_same_rows(
        KeyedTable.open(spark, tmp_path / "merged" / table).read(), before_merge
    )
    for _ in range(2):
        assert_same_rows(
            job(bars, downloads, tmp_path / "merged"), run_sql(statement, awkward)
        )


def test_invalid_rows_are_quarantined_unchanged(spark, awkward, tmp_path):
    bars, downloads = read_tables(spark, awkward, "daily_bars", "download_rows")
    feed, extracts = read_tables(spark, awkward, "intraday_bars", "extract_files")
    invalid_date_sql = f"""
        FROM download_rows SEMI JOIN (FROM ({loading.NORMALIZE_BARS_SQL}) WHERE bar_date IS NULL)
        USING (download_id, line_no)
    """
    ingest.load_downloads(downloads, tmp_path / "load")
    assert_same_rows(
        read_output_table(spark, tmp_path, "load/undated_rows"),
        run_sql(invalid_date_sql, awkward),
    )
    maintenance.upsert_downloads(bars, downloads, tmp_path / "merge")
    quarantined = KeyedTable.open(spark, tmp_path / "merge/undated_rows").read()
    assert_same_rows(
        quarantined, run_sql(f"SELECT DISTINCT * {invalid_date_sql}", awkward)
    )
    ingest.roll_up_feed(feed, tmp_path / "feed")
    missing_timestamp_rows = run_sql("FROM intraday_bars WHERE bar_ts IS NULL", awkward)
    assert_same_rows(
        read_output_table(spark, tmp_path, "feed/untimed_rows"), missing_timestamp_rows
    )
    ingest.load_extracts(extracts, tmp_path / "csv")
    assert_same_rows(
        read_output_table(spark, tmp_path, "csv/rejected_extracts").drop("reason"),
        extracts.where("extract_id > 5"),
    )


def test_accepted_and_rejected_requests_are_written_to_separate_tables(
    spark, awkward, tmp_path
):
    analysis_requests, watchlists = read_tables(
        spark, awkward, "analysis_requests", "watchlists"
    )
    requests.screen_requests(analysis_requests, watchlists, tmp_path)
    accepted, rejected = (
        read_output_table(spark, tmp_path, f"{name}_requests")
        for name in ("accepted", "refused")
    )
    assert not accepted.isEmpty() and accepted.where("problems <> ''").isEmpty()
    assert rejected.where("problems = ''").isEmpty()
    assert_same_rows(
        accepted.union(rejected).select(analysis_requests.columns), analysis_requests
    )


def test_correlation_report_matches_sql_with_auto_broadcast_disabled(
    spark, configure, awkward, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    tables = read_tables(
        spark, awkward, "analysis_requests", "watchlists", "daily_bars"
    )
    assert_same_rows(
        requests.correlation_report(*tables, tmp_path),
        run_sql(CORRELATION_REPORT_SQL, awkward),
    )


def test_cli_runs_job_with_settings(spark, awkward, tmp_path):
    main(
        f"job time-series-report --data {awkward} --output {tmp_path} --timeframe weekly --end 2023-02-01".split()
    )
    assert pd.read_parquet(tmp_path / "series").bar_date.max() == date(2023, 1, 31)
    assert "weekly_candles" in list_tables(tmp_path)


def test_cli_rejects_invalid_settings_before_reading_input(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            f"job full-analysis --data {tmp_path}/missing --output {tmp_path}/out --window-size 51".split()
        )
    assert "window_size must be from 5 to 50" in capsys.readouterr().err
    assert not list_tables(tmp_path)


def test_cli_streaming_output_matches_batch_query(spark, awkward, tmp_path, capsys):
    read_table(spark, awkward, "daily_bars").write.parquet(
        str(tmp_path / "daily_bars.parquet")
    )
    main(f"live top-returns --data {tmp_path} --output {tmp_path}/live".split())
    main(f"read {tmp_path}/live/top_returns --output {tmp_path}/streamed".split())
    main(f"query top_daily_returns --data {tmp_path} --output {tmp_path}/batch".split())
    streamed = read_output_table(spark, tmp_path, "streamed")
    assert_same_rows(
        streamed, read_output_table(spark, tmp_path, "batch").select(streamed.columns)
    )
    main(["list"])
    assert "top_daily_returns" in capsys.readouterr().out
