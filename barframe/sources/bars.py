"""Read and write stored bars, and normalize vendor DataFrames to the bar schema."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date, year

from barframe.functions.parsing import finite_or_null, parse_date, parse_measure
from barframe.operators.selection import filter_by_date_range, filter_by_symbols
from barframe.schemas import BAR_COLUMNS, DAILY_BARS, MEASURES, VENDOR_NAMES
from barframe.settings import require_choice, require_date_range, require_positive
from barframe.sources.tables import require_columns

# Reader and writer options for a lossless round trip in each file format.
FILE_FORMATS = {
    "parquet": {},
    "orc": {},
    "json": {},
    "csv": {
        "header": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

_BAR_COLUMN_MAPPING = {"ticker": "symbol", "date": "bar_date"} | {
    vendor: name for name, vendor in VENDOR_NAMES.items()
}


def store_bars(bars: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write bars to a new directory in a layout optimized for :func:`scan_bars`.

    Partitioning by year enables partition pruning. Files are sorted by symbol, so that scans
    can also skip other symbols using Parquet and ORC statistics. No shuffle is required.
    """
    require_choice("file_format", file_format, FILE_FORMATS)
    bars_with_year = bars.select(*BAR_COLUMNS, year("bar_date").alias("bar_year"))
    writer = bars_with_year.sortWithinPartitions(
        "bar_year", "symbol", "bar_date"
    ).write.partitionBy("bar_year")
    writer.save(path, file_format, **FILE_FORMATS[file_format])


def store_bucketed(
    bars: DataFrame, table: str, buckets: int, path: str | None = None
) -> DataFrame:
    """Save bars as a new catalog table bucketed by symbol, and return it.

    The data is shuffled once on write, so per-symbol operators on the table avoid a shuffle.
    """
    require_positive("buckets", buckets)
    writer = (
        bars.repartition(buckets, "symbol")
        .write.bucketBy(buckets, "symbol")
        .sortBy("symbol", "bar_date")
    )
    writer.saveAsTable(table, "parquet", **({"path": path} if path else {}))
    return bars.sparkSession.table(table)


def scan_bars(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    symbols: DataFrame | Iterable[str] | None = None,
    start: date = date.min,
    end: date = date.max,
) -> DataFrame:
    """Read bars from ``start`` (inclusive) to ``end`` (exclusive), optionally filtered by symbol.

    All bars are read by default. The directory may be unpartitioned or written by :func:`store_bars`.
    """
    require_choice("file_format", file_format, FILE_FORMATS)
    require_date_range(start, end)
    bars = spark.read.load(path, file_format, DAILY_BARS, **FILE_FORMATS[file_format])
    if "bar_year" in bars.columns:
        bars = bars.filter(col("bar_year").between(start.year, end.year))
    bars = filter_by_date_range(bars.select(*BAR_COLUMNS), start, end)
    return bars if symbols is None else filter_by_symbols(bars, symbols)


def tag_symbol(
    extract: DataFrame, symbol: str, header: Sequence[str | Sequence[str]] | None = None
) -> DataFrame:
    """Add a ``symbol`` column to a single-symbol extract, so that it can be unioned with others.

    ``header`` renames the columns. For multi-level names such as ``("Close", "ABC")``, only the
    first level is kept.
    """
    if header is not None:
        extract = extract.toDF(
            *(name if isinstance(name, str) else name[0] for name in header)
        )
    return extract.withColumn("symbol", lit(symbol))


def normalize_bars(extract: DataFrame) -> DataFrame:
    """Rename and cast a vendor's ``Date``, ``Open``, ``High``, ``Low``, ``Close`` and ``Volume`` to the bar schema.

    Names are matched case-insensitively, and columns may be strings or already typed. Malformed values, NaN
    and infinities become null, so that profiles count them as missing. Other columns are preserved.
    """
    renamed_df = extract.toDF(
        *(
            _BAR_COLUMN_MAPPING.get(name.strip().lower(), name)
            for name in extract.columns
        )
    )
    require_columns(renamed_df, ("bar_date", *MEASURES), "the extract")
    is_string = {name: dtype == "string" for name, dtype in renamed_df.dtypes}

    def normalize_measure(name: str) -> Column:
        return (
            parse_measure(name)
            if is_string[name]
            else finite_or_null(col(name).cast("double"))
        )

    bar_date = parse_date("bar_date") if is_string["bar_date"] else to_date("bar_date")
    return renamed_df.withColumns(
        {"bar_date": bar_date} | {name: normalize_measure(name) for name in MEASURES}
    )
