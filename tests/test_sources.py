"""Test source parsers and readers. All malformed values are synthetic."""

import math
import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barframe.functions.parsing import parse_date, parse_measure
from barframe.schemas import BAR_COLUMNS
from barframe.sources.bars import (
    FILE_FORMATS,
    normalize_bars,
    scan_bars,
    store_bars,
    tag_symbol,
)
from barframe.sources.extracts import (
    extract_bars,
    read_extract_folder,
    get_rejected_extracts,
)
from barframe.sources.tables import read_bars, read_table, table_path
from tests.comparison import assert_same_rows
from tests.markets import make_arrow_table

NUMBER_TOKENS = [
    "0",
    "1",
    "9",
    "25",
    ".",
    "e",
    "E",
    "+",
    "-",
    " ",
    "\t",
    "\n",
    "d",
    "f",
    "0x",
    "p",
    ",",
    "inf",
    "NaN",
]


def apply_parser(spark, parser, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [value for (value,) in df.select(parser("text")).collect()]


def parse_strict_number(text):
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(" ")
    )
    return float(text) if is_decimal and math.isfinite(float(text)) else None


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_parse_measure_accepts_only_finite_decimals(spark, rng):
    texts = [
        "".join(rng.choices(NUMBER_TOKENS, k=rng.randrange(7))) for _ in range(20_000)
    ]
    assert apply_parser(spark, parse_measure, texts) == [
        parse_strict_number(text) for text in texts
    ]


def test_parse_date_requires_valid_date_prefix(spark):
    valid = [
        "2024-02-29",
        " 2024-02-29 ",
        "2024-02-29 23:59:59-11:00",
        "2024-02-29T00",
        "2024-02-299",
    ]
    invalid = [
        None,
        "",
        "2023-02-29",
        "2024-2-29",
        "2024-02",
        "20240229",
        "\t2024-02-29",
        "0000-01-01",
        "+024-02-29",
    ]
    assert apply_parser(spark, parse_date, valid + invalid) == [
        date(2024, 2, 29)
    ] * len(valid) + [None] * len(invalid)


def test_normalizes_vendor_dataframes_to_bar_schema(spark):
    typed_df = spark.createDataFrame(
        [(datetime(2024, 1, 2, 23, 30), 1, 2.0, math.nan, math.inf, 700, "EUR")],
        "a timestamp_ntz, b int, c float, d double, e double, f bigint, g string",
    )
    header = [
        ("Date", ""),
        *((name, "AAA") for name in ("Open", "High", "Low", "Close", "Volume")),
        "Currency",
    ]
    columns = ["DATE", "Open", "High", "Low", "Close", "Volume"]
    string_df = spark.createDataFrame(
        [("2024-02-30", " 10.5", "n/a", "", "NaN", "1e3")], columns
    )
    bars = normalize_bars(tag_symbol(typed_df, "AAA", header)).unionByName(
        normalize_bars(tag_symbol(string_df, "BBB")), allowMissingColumns=True
    )
    assert [
        tuple(row)
        for row in bars.select(*BAR_COLUMNS, "Currency").orderBy("symbol").collect()
    ] == [
        ("AAA", date(2024, 1, 2), 1.0, 2.0, None, None, 700.0, "EUR"),
        ("BBB", None, 10.5, None, None, None, 1000.0, None),
    ]
    with pytest.raises(ValueError, match="volume"):
        normalize_bars(string_df.drop("Volume"))


def test_rejects_downloads_missing_required_column(spark, tmp_path):
    pq.write_table(
        make_arrow_table("download_rows", []).drop_columns("close_text"),
        table_path(tmp_path, "download_rows"),
    )
    with pytest.raises(ValueError, match="close_text"):
        read_table(spark, tmp_path, "download_rows")


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_stored_bars_round_trip_exactly(spark, awkward, tmp_path, file_format):
    bars = read_bars(spark, awkward)
    path = str(tmp_path / "bars")
    store_bars(bars, path, file_format)
    assert_same_rows(scan_bars(spark, path, file_format), bars, tolerance=0)
    filtered_df = scan_bars(
        spark, path, file_format, ["AAA ", "ONE"], date(2023, 12, 30), date(2024, 1, 3)
    )
    expected_df = bars.filter(
        "symbol IN ('AAA ', 'ONE') AND bar_date BETWEEN '2023-12-30' AND '2024-01-02'"
    )
    assert_same_rows(filtered_df, expected_df, tolerance=0)
    assert_same_rows(scan_bars(spark, path, file_format, []), bars.limit(0))


def test_extracts_preserve_extra_columns_and_report_rejection_reasons(spark, awkward):
    extracts = read_table(spark, awkward, "extract_files")
    bar = extract_bars(extracts).filter("extract_id = 2").first()
    assert (bar.close_price, bar.adj_close, bar.other_fields) == (
        2.0,
        6.0,
        {"currency": "EUR"},
    )
    reasons = dict(
        get_rejected_extracts(extracts).select("extract_id", "reason").collect()
    )
    assert sorted(reasons) == [6, 7, 8, 9, 10]
    assert (reasons[6], reasons[10]) == ("missing columns: volume", "no text")


def test_reads_extracts_from_csv_directory(spark, tmp_path):
    files = {
        "AAA.csv": "\N{BYTE ORDER MARK}Date,Open,High,Low,Close,Volume\n2024-01-02,1,2,3,4,5\n",
        "nested/^IDX.EL.csv": "Date,Close,High,Low,Open,Volume\r\n,^IDX.EL,^IDX.EL\r\n2024-01-03,1,2,3,4,5\r\n",
        "UP.CSV": "Date,Open,High,Low,Close,Volume\n2024-01-04,1,2,3,6,5\n",
        "ERROR.csv": "Try again later",
        "nested/NO BYTES.Csv": "",
        "empty.txt": "",
        "notes.txt": "Date,Open,High,Low,Close,Volume\n2024-01-02,1,2,3,4,5\n",
    }
    (tmp_path / "nested").mkdir()
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    extracts = read_extract_folder(spark, str(tmp_path))
    bars = (
        extract_bars(extracts)
        .select("symbol", "line_no", "bar_date", "close_price")
        .orderBy("symbol")
    )
    assert bars.collect() == [
        ("AAA", 2, date(2024, 1, 2), 4.0),
        ("UP", 2, date(2024, 1, 4), 6.0),
        ("^IDX.EL", 3, date(2024, 1, 3), 1.0),
    ]
    reasons = dict(get_rejected_extracts(extracts).select("symbol", "reason").collect())
    assert reasons == {
        "ERROR": "missing columns: date, open, high, low, close, volume",
        "NO BYTES": "no text",
    }
