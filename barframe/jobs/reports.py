"""Jobs that build market-wide report tables from raw downloads.

Each job parses the downloads once into the ``bars`` table and derives its other tables from it.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from barframe.operators.correlation import column_corr
from barframe.operators.indicators import chart_series
from barframe.operators.periods import period_averages, period_returns, resample
from barframe.operators.profiling import describe_bars, overview
from barframe.operators.ranking import (
    select_top_scoring_symbol,
    mean_period_return,
    top_daily_returns,
)
from barframe.operators.selection import filter_by_date_range, first_last_rows
from barframe.schemas import BAR_COLUMNS
from barframe.settings import DEFAULT_SETTINGS, AnalysisSettings
from barframe.sinks.outputs import JobOutputs
from barframe.sources.downloads import deduplicate_bars


def overview_report(
    downloads: DataFrame,
    catalog: DataFrame,
    output: str,
    settings: AnalysisSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Profile the catalog's symbols over the date range and return the ``overview`` table.

    Writes each symbol's first and last bars to ``previews``, its descriptive statistics to
    ``statistics``, and its bar count, missing values and periodicity to ``overview``.
    """
    outputs = JobOutputs(
        output,
        "overview_report",
        [downloads, catalog],
        start=settings.start,
        end=settings.end,
    )
    bars = outputs.write(
        "bars", _filter_to_catalog(_get_bars_in_range(downloads, settings), catalog)
    )
    return outputs.write_all(**_build_overview_tables(bars, catalog))["overview"]


def time_series_report(
    downloads: DataFrame, output: str, settings: AnalysisSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write chart data and period aggregates for each symbol, and return the per-bar ``series`` table.

    Also writes ``top_returns``, ``period_averages``, ``period_returns`` for the configured period,
    and candles for the configured timeframe, such as ``daily_candles``.
    """
    outputs = JobOutputs(output, "time_series_report", [downloads], **asdict(settings))
    bars = outputs.write("bars", _get_bars_in_range(downloads, settings))
    return outputs.write_all(**_build_time_series_tables(bars, settings))["series"]


def full_analysis(
    downloads: DataFrame,
    catalog: DataFrame,
    output: str,
    settings: AnalysisSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the overview, time series and comparison tables for the catalog's symbols, and return a ``summary``.

    The comparison tables are ``ranking`` (mean period return per symbol), ``best_symbol`` and
    ``measure_correlations``. ``weekly_candles`` is written regardless of the timeframe. The
    summary is built from the persisted tables and has one row per symbol that has bars.
    """
    outputs = JobOutputs(
        output, "full_analysis", [downloads, catalog], **asdict(settings)
    )
    bars = outputs.write(
        "bars", _filter_to_catalog(_get_bars_in_range(downloads, settings), catalog)
    )
    tables = _build_time_series_tables(bars, settings) | _build_overview_tables(
        bars, catalog
    )
    tables["weekly_candles"] = resample(bars, "weekly")
    tables["ranking"] = mean_period_return(
        bars, [settings.return_period, "monthly"], [settings.min_volume]
    )
    tables["measure_correlations"] = column_corr(bars)
    written = outputs.write_all(**tables)
    scores = written["ranking"].filter(col("period_kind") == settings.return_period)
    return outputs.write_all(
        best_symbol=select_top_scoring_symbol(scores, catalog),
        summary=_build_summary(written),
    )["summary"]


def _get_bars_in_range(downloads: DataFrame, settings: AnalysisSettings) -> DataFrame:
    return filter_by_date_range(
        deduplicate_bars(downloads), settings.start, settings.end
    ).select(*BAR_COLUMNS)


def _filter_to_catalog(bars: DataFrame, catalog: DataFrame) -> DataFrame:
    # Spark would push a semi join down to the raw rows, shuffling more data and risking skew on hot symbols.
    return bars.join(catalog.select("symbol"), "symbol")


def _build_overview_tables(bars: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    return {
        "previews": first_last_rows(bars),
        "statistics": describe_bars(bars),
        "overview": overview(bars, catalog),
    }


def _build_time_series_tables(
    bars: DataFrame, settings: AnalysisSettings
) -> dict[str, DataFrame]:
    return {
        "series": chart_series(bars, settings.window_size),
        "top_returns": top_daily_returns(bars),
        "period_averages": period_averages(bars),
        "period_returns": period_returns(bars, settings.return_period),
        f"{settings.timeframe}_candles": resample(bars, settings.timeframe),
    }


def _build_summary(tables: dict[str, DataFrame]) -> DataFrame:
    def select_metric(table_name: str, condition: str, metric_expr: str) -> DataFrame:
        return tables[table_name].filter(condition).selectExpr("symbol", metric_expr)

    def aggregate_by_symbol(table_name: str, agg_expr: str) -> DataFrame:
        return tables[table_name].groupBy("symbol").agg(expr(agg_expr))

    close_volume_filter = "measure_a = 'close_price' AND measure_b = 'volume'"
    summary = select_metric("overview", "n_bars > 0", "n_bars")
    for metric_df in (
        select_metric(
            "statistics", "measure = 'close_price'", "mean_value AS mean_close"
        ),
        aggregate_by_symbol("weekly_candles", "count(*) AS n_weekly_candles"),
        select_metric("top_returns", "rank_no = 1", "return_pct AS top_return_pct"),
        aggregate_by_symbol(
            "series", "max_by(moving_avg, bar_date) AS last_moving_avg"
        ),
        select_metric(
            "ranking", "period_kind = 'monthly'", "mean_return_pct AS mean_month_return"
        ),
        select_metric(
            "measure_correlations",
            close_volume_filter,
            "correlation AS close_volume_corr",
        ),
    ):
        summary = summary.join(metric_df, "symbol", "left")
    return summary
