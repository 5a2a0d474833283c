"""Jobs that process a table of analysis requests. Invalid requests never block valid ones.

Each job quarantines invalid requests in ``refused_requests``, with their validation errors in ``problems``.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barframe.functions.prices import mean_price_aggregates, range_return
from barframe.operators import requests as answers
from barframe.operators.selection import filter_by_symbol_ranges
from barframe.sinks.outputs import JobOutputs


def screen_requests(
    requests: DataFrame, watchlists: DataFrame, output: str
) -> DataFrame:
    """Write ``accepted_requests`` and ``refused_requests``, and return each request's validation result."""
    written = _write_validated_requests(
        JobOutputs(output, "screen_requests", [requests, watchlists]),
        requests,
        watchlists,
    )
    return DataFrame.unionByName(*written.values()).select(
        "request_id", "accepted", "problems", "same_pair"
    )


def answer_requests(
    requests: DataFrame, watchlists: DataFrame, bars: DataFrame, output: str
) -> DataFrame:
    """Validate requests, write the full report for each valid one, and return a per-request ``summary``.

    The source bars are scanned once, and the required subset is written to ``bars``. These tables are keyed by request:

    - overview: ``overview``, ``previews`` and ``statistics``;
    - time series: ``chart_series``, ``moving_averages``, ``top_returns``, ``candles``, and ``periods`` with
      the return and mean prices for each week, month and year;
    - comparisons: ``best_symbols``, ``pair_correlations``, ``measure_correlations`` and ``close_correlations``.
    """
    outputs = JobOutputs(output, "answer_requests", [requests, watchlists, bars])
    valid_requests = _write_validated_requests(outputs, requests, watchlists)[
        "accepted_requests"
    ]
    requested_series = answers.get_requested_series(valid_requests, watchlists)
    requested_bars = outputs.write(
        "bars",
        lambda: filter_by_symbol_ranges(bars, requested_series).repartition("symbol"),
    )
    period_aggs = [range_return().alias("return_pct"), *mean_price_aggregates()]
    tables = outputs.write_all(
        overview=partial(answers.request_overview, valid_requests, requested_bars),
        previews=partial(answers.request_previews, valid_requests, requested_bars),
        statistics=partial(answers.request_statistics, valid_requests, requested_bars),
        chart_series=partial(
            answers.request_chart_series, valid_requests, requested_bars
        ),
        moving_averages=partial(
            answers.request_moving_average, valid_requests, requested_bars
        ),
        top_returns=partial(
            answers.request_top_returns, valid_requests, requested_bars
        ),
        candles=partial(answers.request_candles, valid_requests, requested_bars),
        periods=partial(
            answers.request_periods, valid_requests, requested_bars, period_aggs
        ),
        best_symbols=partial(
            answers.request_best_entries, valid_requests, watchlists, requested_bars
        ),
        pair_correlations=partial(
            answers.request_pair_correlations, valid_requests, requested_bars
        ),
        measure_correlations=partial(
            answers.request_measure_matrices, valid_requests, requested_bars
        ),
        close_correlations=partial(
            answers.request_close_matrices, valid_requests, watchlists, requested_bars
        ),
    )
    return outputs.write("summary", _build_summary(valid_requests, tables))


def correlation_report(
    requests: DataFrame, watchlists: DataFrame, bars: DataFrame, output: str
) -> DataFrame:
    """Compare symbols for each request with a valid date range, and return the ``report`` table.

    The report holds each request's top-ranked watchlist entry and its symbol pair's correlation.
    Correlation matrices are deduplicated across requests: ``measure_correlations`` is keyed by
    symbol and date range, and ``close_correlations`` by watchlist and date range.
    """
    valid_requests, invalid_requests = _split_by_validity(requests, "bad_range")
    return JobOutputs(
        output, "correlation_report", [requests, watchlists, bars]
    ).write_all(
        report=lambda: answers.compute_request_comparisons(
            valid_requests, watchlists, bars
        ),
        close_correlations=lambda: answers.compute_request_close_matrices(
            valid_requests, watchlists, bars
        ),
        measure_correlations=lambda: answers.compute_request_measure_matrices(
            valid_requests, bars
        ),
        refused_requests=invalid_requests,
    )[
        "report"
    ]


def set_aside(requests: DataFrame, output: str, *checks: str) -> DataFrame:
    """Write requests that fail any of ``checks`` to ``refused_requests``, and return the valid ones."""
    valid_requests, invalid_requests = _split_by_validity(requests, *checks)
    JobOutputs(output, "set_aside", [requests], checks=checks).write(
        "refused_requests", invalid_requests
    )
    return valid_requests


def _write_validated_requests(
    outputs: JobOutputs, requests: DataFrame, watchlists: DataFrame
) -> dict[str, DataFrame]:
    validated = answers.validate_requests(requests, watchlists)
    valid_requests = validated.filter("accepted")
    invalid_requests = validated.filter("NOT accepted")
    return outputs.write_all(
        accepted_requests=valid_requests, refused_requests=invalid_requests
    )


def _build_summary(
    valid_requests: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    def aggregate_by_request(df: DataFrame, agg_expr: str) -> DataFrame:
        return df.groupBy("request_id").agg(expr(agg_expr))

    requested_periods = valid_requests.selectExpr(
        "request_id", "return_period AS period_kind"
    )
    summary = tables["overview"].select("request_id", "n_bars")
    for metric_df in (
        aggregate_by_request(tables["candles"], "count(*) AS n_candles"),
        aggregate_by_request(
            tables["top_returns"], "max(return_pct) AS top_return_pct"
        ),
        aggregate_by_request(
            tables["chart_series"],
            "max_by(month_change, bar_date) AS last_month_change",
        ),
        aggregate_by_request(
            tables["moving_averages"], "max_by(moving_avg, bar_date) AS last_moving_avg"
        ),
        aggregate_by_request(
            tables["periods"].join(requested_periods, requested_periods.columns),
            "max(return_pct) AS top_period_return",
        ),
    ):
        summary = summary.join(metric_df, "request_id", "left")
    return summary.fillna(0, ["n_candles"])


def _split_by_validity(
    requests: DataFrame, *checks: str
) -> tuple[DataFrame, DataFrame]:
    validated = answers.with_validation_errors(requests, checks)
    return validated.filter("problems = ''").drop("problems"), validated.filter(
        "problems <> ''"
    )
