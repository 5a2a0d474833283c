"""DuckDB SQL fragments shared by the reference queries."""

from barframe.schemas import MEASURES, VENDOR_NAMES

MEASURE_LIST = ", ".join(MEASURES)

IN_DEFAULT_RANGE = "bar_date >= DATE '2020-01-01' AND bar_date < DATE '2023-12-31'"
SYMBOL_DATE_WINDOW = "PARTITION BY symbol ORDER BY bar_date"
BAR_RETURN = "(close_price - open_price) / nullif(open_price, 0) * 100"
RANGE_RETURN = "(max(close_price) - min(open_price)) / nullif(min(open_price), 0) * 100"

MONTH = "strftime(bar_date, '%Y-%m')"
YEAR = "strftime(bar_date, '%Y')"
ISO_WEEK = "strftime(bar_date, '%G-W%V')"
REQUESTED_PERIOD = f"CASE return_period WHEN 'yearly' THEN {YEAR} ELSE {MONTH} END"
IS_VALID_PERIOD = "return_period IN ('weekly', 'monthly', 'yearly')"

DAILY_CHANGE = f"close_price - lag(close_price) OVER ({SYMBOL_DATE_WINDOW})"
MONTH_FIRST_CLOSE = (
    f"first_value(close_price) OVER (PARTITION BY symbol, {MONTH} ORDER BY bar_date)"
)
MOVING_AVG = f"avg(close_price) OVER ({SYMBOL_DATE_WINDOW} ROWS 20 PRECEDING)"
RETURN_LABEL = "if(return_pct < 0, '-', '') || round(abs(return_pct)::VARCHAR::DECIMAL(38, 20), 2) || '%'"

MEASURE_NULL_COUNTS = ", ".join(
    f"count(bar_date) - count({name}) AS null_{vendor_name}"
    for name, vendor_name in VENDOR_NAMES.items()
)
MEAN_GAP = "(max(bar_date) - min(bar_date)) / nullif(count(bar_date) - 1, 0)"
PERIODICITY_LABEL = """CASE
    WHEN mean_gap_days IS NULL THEN 'N/A'
    WHEN mean_gap_days BETWEEN 0.9 AND 1.1 THEN 'daily'
    WHEN mean_gap_days BETWEEN 6 AND 8 THEN 'weekly'
    WHEN mean_gap_days BETWEEN 28 AND 31 THEN 'monthly'
    ELSE round(mean_gap_days::VARCHAR::DECIMAL(38, 20), 1) || ' days (non standard)'
END"""


def parse_date_sql(text: str) -> str:
    return (
        rf"try_cast(regexp_extract(trim({text}, ' '), '^\d\d\d\d-\d\d-\d\d') AS DATE)"
    )


def parse_number_sql(text: str) -> str:
    number_expr = (
        rf"regexp_extract(trim({text}, ' '), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')"
    )
    return f"CASE WHEN isfinite(try_cast({number_expr} AS DOUBLE)) THEN try_cast({number_expr} AS DOUBLE) END"


def pearson_corr_sql(a: str, b: str) -> str:
    non_null_filter = f"FILTER ({a} IS NOT NULL AND {b} IS NOT NULL)"
    return f"CASE WHEN min({a}) {non_null_filter} < max({a}) {non_null_filter} AND min({b}) {non_null_filter} < max({b}) {non_null_filter} THEN corr({a}, {b}) END"


def candle_agg_sql(
    order_by: str = "bar_date", volume: str = "last(volume ORDER BY bar_date)"
) -> str:
    return f"""
        first(open_price ORDER BY {order_by}) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
        last(close_price ORDER BY {order_by}) AS close_price, {volume} AS volume"""


def summary_stats_sql(table: str, group_key: str = "symbol") -> str:
    return f"""
        SELECT {group_key}, measure, count(value) AS n_values, count(*) - count(value) AS n_nulls, avg(value) AS mean_value,
            stddev_samp(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value
        FROM {table} UNPIVOT INCLUDE NULLS (value FOR measure IN ({MEASURE_LIST}))
        GROUP BY {group_key}, measure"""


PARSED_LINES = f"""(
    SELECT download_id, line_no, symbol, fetched_at, {parse_date_sql("date_text")} AS bar_date,
        {", ".join(parse_number_sql(vendor_name + "_text") + " AS " + measure for measure, vendor_name in VENDOR_NAMES.items())}
    FROM download_rows
)"""

DOWNLOADED_BARS = f"""(
    SELECT *, count(DISTINCT download_id) OVER (PARTITION BY symbol, bar_date) AS n_downloads
    FROM {PARSED_LINES}
    WHERE bar_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, bar_date ORDER BY fetched_at DESC, download_id DESC, line_no DESC
    ) = 1
)"""

EXTRACT_HEADERS = r"""(
    SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines,
        [lower(trim(name, ' ')) FOR name IN string_split(lines[1], ',')] AS header,
        coalesce(list_has_all(header, ['date', 'open', 'high', 'low', 'close', 'volume']), false) AS usable
    FROM extract_files
)"""

EXTRACT_LINES = f"""(
    SELECT extract_id, line_no::INTEGER AS line_no, symbol, header, string_split(line, ',') AS fields
    FROM (
        SELECT extract_id, symbol, header, header_lines, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM {EXTRACT_HEADERS} WHERE usable
    )
    WHERE line_no > greatest(header_lines, 1) AND line <> ''
)"""


def csv_field_sql(name: str) -> str:
    return f"trim(fields[list_position(header, '{name}')], ' ')"


RETURNS = f"(SELECT symbol, bar_date, {BAR_RETURN} AS return_pct FROM daily_bars WHERE return_pct IS NOT NULL)"

# Correlation of returns for each ordered pair of distinct symbols, excluding pairs where it is undefined.
RETURN_CORRELATIONS = f"""(
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_dates,
        {pearson_corr_sql("a.return_pct", "b.return_pct")} AS correlation
    FROM {RETURNS} a JOIN {RETURNS} b ON a.bar_date = b.bar_date AND a.symbol <> b.symbol
    GROUP BY a.symbol, b.symbol
    HAVING n_dates >= 60 AND correlation IS NOT NULL
)"""

WATCHLIST_MEMBERS = "(SELECT DISTINCT watchlist_id, symbol FROM watchlists)"

REQUESTED_PAIRS = """(
    SELECT DISTINCT pair_symbol_a AS symbol_a, pair_symbol_b AS symbol_b
    FROM analysis_requests WHERE pair_symbol_a <> pair_symbol_b
)"""

DEDUPLICATED_FEED = "(SELECT DISTINCT * FROM intraday_bars WHERE bar_ts IS NOT NULL)"
FEED_CANDLE = candle_agg_sql("bar_ts, feed_id", "sum(volume)")
