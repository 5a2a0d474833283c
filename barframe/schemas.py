"""Column names and schemas for the library's input tables."""

PRICES = ("open_price", "high_price", "low_price", "close_price")
MEASURES = (*PRICES, "volume")
BAR_KEY = ("symbol", "bar_date")

# Time partition expression for daily-grain tables that receive upserts.
BAR_PARTITION_EXPR = "year(bar_date)"

BAR_COLUMNS = (*BAR_KEY, *MEASURES)

# Maps each measure to its lowercase vendor column name.
VENDOR_NAMES = {
    "open_price": "open",
    "high_price": "high",
    "low_price": "low",
    "close_price": "close",
    "volume": "volume",
}

MEASURE_FIELDS = ", ".join(f"{name} double" for name in MEASURES)

# One row per symbol and date. The row count per symbol is bounded by the number of calendar days
# regardless of table size, so daily operators can safely use one window partition per symbol.
DAILY_BARS = f"symbol string, bar_date date, {MEASURE_FIELDS}"

# Rows with the same feed_id are duplicates of one message. The row count per symbol is unbounded.
INTRADAY_BARS = f"feed_id bigint, symbol string, bar_ts timestamp_ntz, received_at timestamp_ntz, {MEASURE_FIELDS}"

# Raw vendor responses as unparsed text. Rows with the same download_id and line_no are duplicates.
DOWNLOAD_ROWS = (
    "download_id bigint, line_no int, symbol string, fetched_at timestamp_ntz, date_text string, "
    "open_text string, high_text string, low_text string, close_text string, volume_text string"
)

# Each row holds one CSV file for a single symbol.
EXTRACT_FILES = "extract_id bigint, symbol string, fetched_at timestamp_ntz, header_lines int, csv_text string"

SYMBOL_CATALOG = "symbol string, display_name string, ordinal bigint, exchange_code string, sector string"

WATCHLISTS = "watchlist_id bigint, ordinal int, display_name string, symbol string"

ANALYSIS_REQUESTS = (
    "request_id bigint, requested_at timestamp_ntz, watchlist_id bigint, symbol string, "
    "start_date date, end_date date, min_volume bigint, timeframe string, return_period string, "
    "window_size int, pair_symbol_a string, pair_symbol_b string"
)

# amount is new shares per old share for a split, and cash per share for a dividend.
CORPORATE_ACTIONS = "symbol string, ex_date date, action_kind string, amount double"

TRADING_DAYS = "exchange_code string, session_date date"
