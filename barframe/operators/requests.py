"""Batch processing of analysis requests, each with its own symbol, date range and settings.

Bars are first filtered to the requested symbols and dates. Requests are skewed toward a few symbols, so the join is
salted. The joined rows far outnumber both inputs and are processed without another shuffle. Summaries are computed
once per distinct symbol and date range. Bar-level series are computed per request, since sharing them would require
a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    row_number,
    when,
)

from barframe.functions.dates import period_label
from barframe.functions.prices import (
    candle_aggregates,
    mean_price_aggregates,
    range_return,
)
from barframe.functions.windows import symbol_date_window
from barframe.operators.correlation import (
    PAIR_COLUMNS,
    align_pairs,
    column_corr,
    correlate_aligned,
)
from barframe.operators.indicators import (
    daily_change,
    daily_return,
    high_low_range,
    month_to_date_change,
)
from barframe.operators.periods import aggregate_periods
from barframe.operators.profiling import describe_bars, overview_by_group
from barframe.operators.ranking import top_daily_returns
from barframe.operators.selection import (
    first_last_rows,
    filter_by_symbols,
    filter_by_symbol_ranges,
)
from barframe.operators.watchlists import RANGE, compute_close_matrices_in_ranges
from barframe.plans.salting import SALT_COLUMN, lookup_join, salted_join
from barframe.plans.top import top_score_per_key
from barframe.schemas import MEASURES
from barframe.settings import MAX_WINDOW, MIN_WINDOW, PERIODS, TIMEFRAMES
from barframe.sinks.scratch import materialize

# Maps each validation error to the SQL condition that triggers it, in reporting order.
SETTING_CHECKS = {
    "bad_range": "start_date >= end_date",
    "bad_min_volume": "min_volume < 0",
    "bad_timeframe": f"timeframe NOT IN {TIMEFRAMES}",
    "bad_period": f"return_period NOT IN {PERIODS}",
    "bad_window": f"window_size NOT BETWEEN {MIN_WINDOW} AND {MAX_WINDOW}",
}

_IN_RANGE = "bar_date >= start_date AND bar_date < end_date"

# A series is one symbol's bars in one date range.
_SERIES_KEYS = ("symbol", *RANGE)

# Symbol and salt do not change the groups. Including them lets Spark reuse the existing partitioning.
_SALTED_REQUEST_KEYS = ("request_id", "symbol", SALT_COLUMN)
_SALTED_SERIES_KEYS = (*_SERIES_KEYS, SALT_COLUMN)

# Weekly returns are grouped by calendar month, as in the rest of the library.
_BY_YEAR = "return_period = 'yearly' AS by_year"
_PERIOD_START = "IF(by_year, year_start, month_start) AS period_start"


def with_validation_errors(
    requests: DataFrame, checks: Sequence[str] = tuple(SETTING_CHECKS)
) -> DataFrame:
    """Add ``problems``: the comma-separated names of the failed ``checks``, empty if all pass."""
    failures_sql = ", ".join(
        f"IF({SETTING_CHECKS[name]}, '{name}', NULL)" for name in checks
    )
    return requests.withColumn("problems", expr(f"concat_ws(',', {failures_sql})"))


def validate_requests(requests: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Add ``accepted``, ``problems`` and the informational flag ``same_pair`` to each request.

    In addition to the :data:`SETTING_CHECKS`, ``unknown_symbol`` is reported if any of the request's
    three symbols is not on its watchlist.
    """
    members = watchlists.selectExpr(
        "watchlist_id", "symbol", "true AS is_listed"
    ).distinct()
    request_symbols = _explode_request_symbols(requests).select(
        "request_id", "watchlist_id", "symbol"
    )
    unmatched_requests = (
        lookup_join(request_symbols, members, ["watchlist_id", "symbol"], "left")
        .filter("is_listed IS NULL")
        .selectExpr("request_id", "'unknown_symbol' AS stranger")
        .distinct()
    )
    validation_columns = (
        "problems = '' AS accepted",
        "problems",
        "pair_symbol_a = pair_symbol_b AS same_pair",
    )
    return (
        with_validation_errors(requests)
        .join(unmatched_requests, "request_id", "left")
        .withColumn("problems", expr("concat_ws(',', nullif(problems, ''), stranger)"))
        .selectExpr(*requests.columns, *validation_columns)
    )


def get_requested_pairs(requests: DataFrame, *setting_columns: str) -> DataFrame:
    """Return the distinct requested symbol pairs, excluding self-pairs. (A, B) and (B, A) are different pairs."""
    return (
        _with_symbol_pairs(requests).select(*PAIR_COLUMNS, *setting_columns).distinct()
    )


def get_requested_series(requests: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return the distinct symbols each request's page reads, with its date range and an ``is_selected`` flag."""
    with_selected = requests.withColumn("selected", col("symbol"))
    entries = salted_join(
        with_selected.select("request_id", "watchlist_id", "selected", *RANGE),
        watchlists,
        ["watchlist_id"],
    )
    columns = ("request_id", *_SERIES_KEYS, "symbol = selected AS is_selected")
    return (
        _explode_request_symbols(with_selected)
        .selectExpr(*columns)
        .union(entries.selectExpr(*columns))
        .distinct()
    )


def stale_requests(
    requests: DataFrame, watchlists: DataFrame, changed_bars: DataFrame
) -> DataFrame:
    """Return requests affected by ``changed_bars``, with bar and symbol counts and the first and last changed dates."""
    requested_series = filter_by_symbols(
        get_requested_series(requests, filter_by_symbols(watchlists, changed_bars)),
        changed_bars,
    )
    requested_series = materialize(requested_series, "series-read")
    changes = (
        _join_bars(requested_series.select(*_SERIES_KEYS).distinct(), changed_bars)
        .groupBy(*_SALTED_SERIES_KEYS)
        .agg(
            count("*").alias("n_bars"),
            F.min("bar_date").alias("first"),
            F.max("bar_date").alias("last"),
        )
    )
    return (
        salted_join(requested_series, changes.drop(SALT_COLUMN), _SERIES_KEYS)
        .groupBy("request_id")
        .agg(
            F.sum("n_bars").alias("n_changed"),
            count("*").alias("n_symbols"),
            expr("sum(IF(is_selected, n_bars, 0)) AS n_selected"),
            F.min("first").alias("first_changed"),
            F.max("last").alias("last_changed"),
        )
    )


def request_overview(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each request's bar count, missing values and periodicity, including ranges with no bars."""
    grouped_bars = _get_series_bars(requests, bars).groupBy(*_SALTED_SERIES_KEYS)
    return _join_series_to_requests(
        requests,
        overview_by_group(
            grouped_bars, requests.select(*_SERIES_KEYS).distinct(), _SERIES_KEYS
        ),
    )


def request_previews(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the first and last bars in each request's date range."""
    return _join_series_to_requests(
        requests,
        first_last_rows(_get_series_bars(requests, bars), keys=_SALTED_SERIES_KEYS),
    )


def request_statistics(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute descriptive statistics per request. With no bars, counts are 0 and other statistics are null."""
    stats = describe_bars(_get_series_bars(requests, bars), _SALTED_SERIES_KEYS)
    series_measures = (
        requests.select(*_SERIES_KEYS)
        .distinct()
        .withColumn("measure", explode(lit(list(MEASURES))))
    )
    return _join_series_to_requests(
        requests,
        series_measures.join(stats, series_measures.columns, "left").fillna(
            0, ["n_values", "n_nulls"]
        ),
    )


def request_top_returns(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each request's top five bars by daily return."""
    return _join_series_to_requests(
        requests,
        top_daily_returns(_get_series_bars(requests, bars), keys=_SALTED_SERIES_KEYS),
    )


def request_periods(
    requests: DataFrame, bars: DataFrame, aggregates: Sequence[Column]
) -> DataFrame:
    """Compute ``aggregates`` per request, ``period_kind`` and ``period_key``, using only bars in the date range."""
    periods = aggregate_periods(
        _get_series_bars(requests, bars), PERIODS, aggregates, keys=_SALTED_SERIES_KEYS
    )
    return _join_series_to_requests(requests, periods)


def request_measure_matrices(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the correlation matrix of the bar measures for each request."""
    return _join_series_to_requests(
        requests, compute_request_measure_matrices(requests, bars)
    )


def request_chart_series(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each request's changes, returns, high-low ranges and volumes. Changes ignore bars before the range."""
    series = _get_request_bars(requests, high_low_range(daily_return(bars)))
    changes = month_to_date_change(
        daily_change(series, ["request_id", SALT_COLUMN]), ["request_id", SALT_COLUMN]
    )
    return changes.select(
        "request_id",
        "bar_date",
        "close_price",
        "volume",
        "daily_change",
        "month_change",
        "return_pct",
        "price_range",
    )


def request_candles(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Resample the bars in each request's range to candles, matching :func:`barframe.operators.periods.resample`."""
    keyed_bars = bars.selectExpr(
        "*",
        "year(bar_date) * 100 + weekofyear(bar_date) AS week_key",
        "year(bar_date) * 100 + month(bar_date) AS month_key",
    )
    candle_key = "CASE timeframe WHEN 'weekly' THEN week_key WHEN 'monthly' THEN month_key ELSE unix_date(bar_date) END"
    return (
        _get_request_bars(
            _filter_valid_requests(requests, "bad_timeframe"), keyed_bars, "timeframe"
        )
        .groupBy(*_SALTED_REQUEST_KEYS, expr(candle_key))
        .agg(F.min("bar_date").alias("candle_date"), *candle_aggregates("bar_date"))
        .select("request_id", "candle_date", *MEASURES)
    )


def request_moving_average(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each request's closes and their average over the current and up to ``window_size`` prior bars in range.

    A row frame must have a fixed size, but the size varies by request. Bar numbers are scaled so that
    ``window_size`` bars always span the same distance, which lets a single range frame handle all sizes.
    """
    valid_requests = _filter_valid_requests(requests, "bad_window").select(
        "request_id", *_SERIES_KEYS, "window_size"
    )
    closes = filter_by_symbol_ranges(bars, valid_requests).withColumn(
        "bar_no", row_number().over(symbol_date_window())
    )
    window = (
        Window.partitionBy(*_SALTED_REQUEST_KEYS)
        .orderBy(expr(f"bar_no * {MAX_WINDOW}L DIV window_size"))
        .rangeBetween(-MAX_WINDOW, Window.currentRow)
    )
    moving_avg = avg("close_price").over(window).alias("moving_avg")
    return _join_in_range(valid_requests, closes).select(
        "request_id", "bar_date", "close_price", moving_avg
    )


def compute_request_period_returns(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the range return and mean prices per request and period, using only bars in the date range."""
    year_label, month_label = (
        period_label("period_start", unit) for unit in ("year", "month")
    )
    return (
        _get_request_bars(
            _filter_valid_requests(requests, "bad_period"),
            _with_period_starts(bars),
            _BY_YEAR,
        )
        .groupBy(*_SALTED_REQUEST_KEYS, "by_year", expr(_PERIOD_START))
        .agg(range_return().alias("return_pct"), *mean_price_aggregates())
        .withColumn(
            "period_key", when(col("by_year"), year_label).otherwise(month_label)
        )
        .select("request_id", "period_key", "return_pct", "avg_open", "avg_close")
    )


def request_best_entries(
    requests: DataFrame, watchlists: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return each request's watchlist entry with the highest mean period return, if any entry has one.

    Rankings are computed once per distinct (watchlist, settings), and scores once per distinct (symbol, settings).
    """
    setting_columns = [*RANGE, "min_volume", "by_year"]
    ranking_keys = ["watchlist_id", *setting_columns]
    score_keys = ["symbol", *setting_columns]
    valid_requests = _filter_valid_requests(requests, "bad_period").selectExpr(
        "request_id", "watchlist_id", *RANGE, "min_volume", _BY_YEAR
    )
    entries = materialize(
        salted_join(
            valid_requests.select(ranking_keys).distinct(), watchlists, ["watchlist_id"]
        ),
        "entries",
    )
    scores = (
        _join_bars(entries.select(score_keys).distinct(), bars)
        .filter("volume >= min_volume")
        .transform(_with_period_starts)
        .groupBy(*score_keys, SALT_COLUMN, expr(_PERIOD_START))
        .agg(range_return().alias("return_pct"))
        .groupBy(*score_keys, SALT_COLUMN)
        .agg(avg("return_pct").alias("best_return"))
    )
    top_scores = top_score_per_key(
        salted_join(entries, scores.drop(SALT_COLUMN), score_keys),
        ranking_keys,
        "best_return",
        ["ordinal"],
    )
    best_entries = top_scores.selectExpr(
        *ranking_keys,
        "display_name AS best_name",
        "symbol AS best_symbol",
        "best_return",
    )
    return salted_join(valid_requests, best_entries, ranking_keys).drop(*ranking_keys)


def request_pair_correlations(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the shared date count and close correlation of each request's pair in its range, skipping self-pairs."""
    pair_keys = [*PAIR_COLUMNS, *RANGE]
    pairs = materialize(get_requested_pairs(requests, *RANGE), "pairs")
    pair_bars = filter_by_symbol_ranges(
        bars, pairs.withColumn("symbol", explode(array(*PAIR_COLUMNS)))
    )
    correlations = correlate_aligned(
        align_pairs(pair_bars, pairs, RANGE), pair_keys, "shared_dates"
    )
    return salted_join(
        _with_symbol_pairs(requests).select("request_id", *pair_keys),
        correlations,
        pair_keys,
        "left",
    ).selectExpr(
        "request_id",
        "coalesce(shared_dates, 0) AS shared_dates",
        "correlation AS pair_corr",
    )


def compute_request_comparisons(
    requests: DataFrame, watchlists: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return each request's best watchlist entry and pair correlation, with nulls where undefined."""
    return (
        requests.select("request_id")
        .join(request_best_entries(requests, watchlists, bars), "request_id", "left")
        .join(request_pair_correlations(requests, bars), "request_id", "left")
    )


def compute_request_measure_matrices(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the measure correlation matrix once per distinct requested symbol and date range."""
    return column_corr(_get_series_bars(requests, bars), _SALTED_SERIES_KEYS).drop(
        SALT_COLUMN
    )


def compute_request_close_matrices(
    requests: DataFrame, watchlists: DataFrame, bars: DataFrame
) -> DataFrame:
    """Compute the labelled close correlation matrix once per distinct requested watchlist and date range."""
    return compute_close_matrices_in_ranges(
        requests.select("watchlist_id", *RANGE).distinct(), watchlists, bars
    )


def request_close_matrices(
    requests: DataFrame, watchlists: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return the labelled close correlation matrix for each request's watchlist and date range."""
    request_ranges = requests.select("request_id", "watchlist_id", *RANGE)
    return compute_close_matrices_in_ranges(request_ranges, watchlists, bars).drop(
        "watchlist_id", *RANGE
    )


def _filter_valid_requests(requests: DataFrame, check: str) -> DataFrame:
    return requests.filter(f"NOT ({SETTING_CHECKS[check]})")


def _explode_request_symbols(requests: DataFrame) -> DataFrame:
    return requests.withColumn(
        "symbol", explode(array("symbol", "pair_symbol_a", "pair_symbol_b"))
    )


def _with_symbol_pairs(requests: DataFrame) -> DataFrame:
    renamed = requests.withColumnsRenamed(
        {"pair_symbol_a": "symbol_a", "pair_symbol_b": "symbol_b"}
    )
    return renamed.filter("symbol_a <> symbol_b")


def _get_request_bars(
    requests: DataFrame, bars: DataFrame, *setting_exprs: str
) -> DataFrame:
    return _join_bars(
        requests.selectExpr("request_id", *_SERIES_KEYS, *setting_exprs), bars
    )


def _get_series_bars(requests: DataFrame, bars: DataFrame) -> DataFrame:
    return _join_in_range(
        requests.select(*_SERIES_KEYS).distinct(),
        filter_by_symbol_ranges(bars, requests, exact=False),
    )


def _join_series_to_requests(
    requests: DataFrame, series_results: DataFrame
) -> DataFrame:
    """Join per-series results back to the requests on symbol and date range."""
    return salted_join(
        requests.select("request_id", *_SERIES_KEYS),
        series_results.drop(SALT_COLUMN),
        _SERIES_KEYS,
    ).drop(*_SERIES_KEYS)


def _join_bars(symbol_ranges: DataFrame, bars: DataFrame) -> DataFrame:
    """Join each row of ``symbol_ranges`` to the bars for its symbol and date range."""
    return _join_in_range(
        symbol_ranges, filter_by_symbol_ranges(bars, symbol_ranges, exact=False)
    )


def _join_in_range(symbol_ranges: DataFrame, bars: DataFrame) -> DataFrame:
    return salted_join(symbol_ranges, bars, ["symbol"], keep_salt=True).filter(
        _IN_RANGE
    )


def _with_period_starts(bars: DataFrame) -> DataFrame:
    return bars.selectExpr(
        "*",
        "trunc(bar_date, 'month') AS month_start",
        "trunc(bar_date, 'year') AS year_start",
    )
