"""Builders for small market test datasets. All symbols, prices and malformed strings are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barframe.sources.tables import TABLE_SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Dates and timestamps may be ISO strings."""
    fields = [field.split() for field in TABLE_SCHEMAS[name].split(", ")]
    parsers = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table(
        {
            column: pa.array(
                [
                    (
                        parsers[dtype](value)
                        if dtype in parsers and isinstance(value, str)
                        else value
                    )
                    for value in values
                ],
                _ARROW_TYPES[dtype],
            )
            for (column, dtype), values in zip(fields, columns, strict=True)
        }
    )


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_market(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), table_path(data_dir, name)
        )
    return str(data_dir)


def read_pandas(data_dir: str, name: str = "daily_bars") -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, name))


def return_matrix(bars: pd.DataFrame) -> pd.DataFrame:
    """Compute open-to-close percentage returns, pivoted to one row per date and one column per symbol."""
    returns = (
        (bars.close_price - bars.open_price) / bars.open_price.replace(0, np.nan) * 100
    )
    return bars.assign(value=returns).pivot(
        index="bar_date", columns="symbol", values="value"
    )


def bars_with_returns(returns: pd.DataFrame) -> list[tuple]:
    """Build bars that open at 100 and have the given returns (the inverse of :func:`return_matrix`)."""
    return [
        (symbol, day, 100.0, 100 + abs(value), 100 - abs(value), 100 + value, 1000.0)
        for symbol, series in returns.items()
        for day, value in series.dropna().items()
    ]


def make_bars_from_closes(
    symbol: str,
    closes: Iterable[float | None],
    start: date = date(2024, 1, 1),
    step: int = 1,
) -> list[tuple]:
    """Build bars ``step`` days apart with the given close prices and constant open, high, low and volume."""
    return [
        (symbol, start + timedelta(step * index), 10, 12, 8, close, 100)
        for index, close in enumerate(closes)
    ]


def make_request(request_id: int, symbol: str = "AAA", **settings: object) -> tuple:
    """Build an analysis request row, overriding the defaults with ``settings``."""
    defaults = {
        "start_date": "2020-01-01",
        "end_date": "2023-12-31",
        "min_volume": 0,
        "timeframe": "daily",
        "return_period": "weekly",
        "window_size": 20,
        "pair_symbol_a": "AAA",
        "pair_symbol_b": "BBB",
    }
    base_fields = {
        "request_id": request_id,
        "requested_at": "2024-03-18",
        "watchlist_id": 1,
        "symbol": symbol,
    }
    return tuple((base_fields | defaults | settings).values())


def weekdays(count: int, start: str = "2023-01-02") -> list[date]:
    return list(pd.bdate_range(start, periods=count).date)


def make_edge_case_market(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate market tables with frequent ties, nulls, zeros, duplicates and boundary values."""
    rng = random.Random(seed)
    bars = _make_edge_case_bars(rng)
    symbols = sorted({bar[0] for bar in bars})
    known_symbols = [*symbols, "NO BARS"]
    watchlists = [
        (1, position, f"All {position}", symbol)
        for position, symbol in enumerate(known_symbols)
    ]
    watchlists += [
        (2, 0, "Twin", "TWIN"),
        (2, 5, "First", "AAA"),
        (2, 9, "Again", "AAA"),
        (3, 0, "Typo", "aaa "),
    ]
    watchlists += [
        (watchlist_id, position, "Same name", rng.choice(known_symbols))
        for watchlist_id in range(4, 9)
        for position in range(4)
    ]
    sessions = [("FIVE", day) for day in weekdays(1300, "2019-12-09")]
    sessions += [("SEVEN", date(2023, 8, 1) + timedelta(index)) for index in range(200)]
    return {
        "daily_bars": bars,
        "download_rows": _make_edge_case_downloads(rng),
        "extract_files": _make_edge_case_extracts(),
        "intraday_bars": _make_edge_case_feed(rng),
        "symbol_catalog": [
            (
                symbol,
                f"Name, {index % 3}",
                index // 2,
                rng.choice(["FIVE", "FIVE", "SEVEN", "OTHER", None]),
                sector,
            )
            for index, symbol in enumerate(
                name for name in known_symbols if name != "aaa"
            )
            for sector in [rng.choice(["energy", "health", "all", "unknown", None])]
        ],
        "watchlists": watchlists,
        "analysis_requests": [
            _make_edge_case_request(rng, request_id, known_symbols)
            for request_id in range(150)
        ],
        "corporate_actions": 2
        * [
            (
                bar[0],
                bar[1] + timedelta(rng.choice([0, 0, 1, 400])),
                action_type,
                rng.choice([0.5, 2, 10, 500, 0, -1, None]),
            )
            for bar in rng.sample(bars, 60)
            for action_type in rng.choices(["split", "dividend", "Split"], k=2)
        ],
        "trading_days": sessions + sessions[::7],
    }


def _make_edge_case_bars(rng: random.Random) -> list[tuple]:
    def random_price() -> float | None:
        return rng.choice(
            [None, 0.0, -2.0, 1000.0]
            if rng.random() < 0.06
            else [8.0, 9.5, 10.0, 10.1, 12.0]
        )

    def make_series(symbol: str, days: Iterable[date]) -> list[tuple]:
        volumes = [None, -1.0, 0.0, 1000.0, 1000.0, 5000.0, 100_000.0, 2_000_000.0]
        return [
            (
                symbol,
                day,
                random_price(),
                random_price(),
                random_price(),
                random_price(),
                rng.choice(volumes),
            )
            for day in days
        ]

    def date_range(step: int, count: int, start: date) -> list[date]:
        return [start + timedelta(step * index) for index in range(count)]

    base_bars = make_series(
        "AAA", date_range(1, 20, date(2019, 12, 22)) + weekdays(320)
    )
    bars = base_bars + [("TWIN", *bar[1:]) for bar in base_bars]
    # The last two symbols sort differently by code point than by UTF-16 code unit.
    for symbol in ("aaa", "AAA ", "^IDX", "Ａ", "\U0001d400"):
        bars += make_series(
            symbol,
            [
                day
                for day in date_range(1, 280, date(2023, 6, 20))
                if rng.random() < 0.8
            ],
        )
    bars += make_series("WEEKLY", date_range(7, 70, date(2022, 12, 5))) + make_series(
        "MONTHLY", date_range(30, 50, date(2019, 12, 31))
    )
    bars += make_series("ONE", [date(2023, 12, 30)])
    bars += make_series(
        "OLD", [date(1969, 12, 30), date(1969, 12, 31), date(1970, 1, 2)]
    )
    bars += [
        ("FLAT", day, 0.1, 0.3, 0.1, 0.3, 7.0) for day in weekdays(150, "2023-08-01")
    ]
    bars += [
        ("BLANK", day, None, None, None, None, None)
        for day in weekdays(30, "2023-12-01")
    ]
    # Where STEP overlaps with FLAT and the short series, it is constant and far from its overall mean.
    bars += [
        ("STEP", day, 5.0, 9e4, 1.0, 0.7 if day.month > 5 else 9e4, 1.0)
        for day in weekdays(240)
    ]
    rng.shuffle(bars)
    return bars


def _make_edge_case_downloads(rng: random.Random) -> list[tuple]:
    dates = [
        "2019-12-31",
        "2020-01-01",
        "2023-12-30",
        "2023-12-31",
        " 2023-01-03 23:59:59-08:00 ",
        "2023-01-03T00",
    ]
    dates += [str(day) for day in weekdays(30, "2023-01-20")]
    invalid_dates = [
        None,
        "",
        " ",
        "2023-02-30",
        "2023-1-3",
        "20230103",
        "03/01/2023",
        "\t2023-01-03",
        "2023",
        "NaT",
    ]
    numbers = ["10", "10.0", " 1e1 ", "+10.", ".5", "-0", "0", "9.5", "1.2E+01"]
    invalid_numbers = [
        None,
        "",
        "  ",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "1,204.50",
        "12.5*",
        "1d",
        "2f",
        "0x1p3",
    ]
    invalid_numbers += [
        "10\t",
        "10\n",
        "1 0",
        "1_0",
        ".",
        "-",
        "1e",
        "e1",
        "١٠",
        "null",
    ]
    rows = []
    for download_index in range(40):
        symbol = rng.choice(["AAA", "AAA", "aaa", "TWIN", "NEW"])
        fetched_at = datetime(2024, 4, 5, 23) + timedelta(hours=rng.randrange(4))
        for line_number in range(1, rng.randrange(2, 40)):
            raw_values = ["10"] * 5
            for index in rng.sample(range(5), rng.choice([0, 0, 1, 5])):
                raw_values[index] = rng.choice(numbers + invalid_numbers)
            day = rng.choice(invalid_dates if rng.random() < 0.1 else dates)
            rows += [
                (
                    2**40 + download_index,
                    line_number,
                    symbol,
                    fetched_at,
                    day,
                    *raw_values,
                )
            ] * rng.choice([1, 1, 1, 3])
    rows += [
        (1, 1, "ONE", fetched_at, "2023-12-30", *["1"] * 5),
        (2, 1, "BLANK", fetched_at, "2023-12-01", *["n/a"] * 5),
    ]
    rng.shuffle(rows)
    return rows


def _make_edge_case_extracts() -> list[tuple]:
    standard_header = "Date,Open,High,Low,Close,Volume"
    messy_header = (
        " volume , CLOSE,Currency,low,high,open,Adj Close,date,Close,Currency"
    )
    files = [
        (
            1,
            f"{standard_header}\n2024-01-02,1,2,0.5,1.5,100\n\n2024-01-02,1,2,0.5,1.5,100\n \n,,\n2024-02-30,x,NaN,1e2\n",
        ),
        (
            2,
            "Date,Close,High,Low,Open,Volume\r\n,S,S,S,S,S\r\n2024-01-03 00:00:00+09:00,4,5,3,4.5,7\r\n\r\n",
        ),
        (1, f"{messy_header}\n1, 2 ,EUR,3,4,5,6,2024-01-04,8,USD,9"),
        (0, f"{standard_header}\n2024-01-05,1,1,1,1,1\r"),
        (3, f"{standard_header}\nsecond\n"),
        (1, standard_header),
        (1, "Date,Open,High,Low,Close\n2024-01-02,1,2,3,4\n"),
        (1, f"\n{standard_header}\n2024-01-02,1,2,3,4,5\n"),
        (2, "Try again later\n"),
        (1, ""),
        (1, None),
    ]
    return [
        (file_id, "AAA", datetime(2024, 3, 1), header_levels, text)
        for file_id, (header_levels, text) in enumerate(files)
    ]


def _random_feed_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp from a range spanning midnight and the following DST gap in the test time zone."""
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 61_500_000]))
    return (
        datetime(2023, 9, 30, 18) + timedelta(minutes=5 * rng.randrange(150)) + jitter
    )


def _make_edge_case_feed(rng: random.Random) -> list[tuple]:
    rows = []
    for record_id in rng.sample(range(5000), 700):
        symbol = rng.choices(["AAA", "TWIN", "aaa", "FLAT", "NEW"], [30, 10, 3, 2, 1])[
            0
        ]
        timestamp = _random_feed_timestamp(rng)
        delay = timedelta(seconds=rng.choice([0, 1, 1, 1, 600, 600.000001, 90_000, -5]))
        prices = [
            rng.choice([None, 0.0, 9.5, 9.7, 10.0, 10.0, 10.3, 12.0]) for _ in range(4)
        ]
        event_time = None if rng.random() < 0.04 else timestamp
        row = (
            record_id,
            symbol,
            event_time,
            timestamp + delay,
            *prices,
            rng.choice([None, 0, 5, 70]),
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    rows.append((9000, "BLANK", None, datetime(2023, 10, 1), *[None] * 5))
    rng.shuffle(rows)
    return rows


def _make_edge_case_request(
    rng: random.Random, request_id: int, symbols: list[str]
) -> tuple:
    def random_symbol() -> str:
        return rng.choice(
            ["AAA", "AAA", "TWIN", rng.choice(symbols), rng.choice(symbols)]
        )

    start = rng.choice(
        ["0001-01-01", "2020-01-01", "2023-01-02", "2023-07-12", "2023-12-31"]
    )
    end = rng.choice(
        ["9999-12-31", "2023-12-31", "2023-12-31", "2023-07-14", "2023-01-02"]
    )
    return (
        request_id,
        _random_feed_timestamp(rng),
        rng.choice([1, 1, 1, 2, 3, 4, 5, 99]),
        random_symbol(),
        start,
        end,
        rng.choice([0, 0, 1000, 100_000, -1, 10**12]),
        rng.choice(["daily", "weekly", "monthly", "Weekly"]),
        rng.choice(["weekly", "monthly", "yearly", "yearly "]),
        rng.choice([0, 4, 5, 7, 20, 49, 50, 51]),
        random_symbol(),
        random_symbol(),
    )
