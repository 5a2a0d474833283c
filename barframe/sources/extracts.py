"""Read and parse vendor CSV extracts: one file per symbol, with varying columns and column order.

Spark's CSV reader applies one header to all files, so this module splits the text and resolves each
field against its own file's header. The files use no quoting.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    concat,
    expr,
    get,
    greatest,
    isnull,
    lit,
    ltrim,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from barframe.functions.dates import timestamp_to_ntz
from barframe.functions.parsing import parse_date, parse_measure
from barframe.schemas import VENDOR_NAMES
from barframe.sinks.folder import Folder

REQUIRED_HEADERS = ("date", *VENDOR_NAMES.values())

_NUMERIC_HEADERS = VENDOR_NAMES | {"adj_close": "adj close"}
_KNOWN_HEADERS = {"bar_date": "date"} | _NUMERIC_HEADERS
_NEWLINE_PATTERN = r"\r?\n"


def read_extract_folder(
    spark: SparkSession,
    path: str,
    symbol_pattern: str = r"(?i)([^/]+)\.csv$",
    header_lines: int | None = None,
) -> DataFrame:
    """Recursively read ``.csv`` files (case-insensitive), including empty ones, as an ``extract_files`` table.

    The first capture group of ``symbol_pattern`` extracts the symbol from the file path, and the extract ID is a
    hash of that path. Unless ``header_lines`` is given, a two-line header is inferred if the second line repeats
    the symbol. Following Spark's convention, files starting with ``_`` or ``.`` are skipped as incomplete.
    """
    non_empty_files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.[cC][sS][vV]", recursiveFileLookup=True
    )
    listing = Folder(spark, path).files(recursive=True)
    empty_files = spark.createDataFrame(
        [
            file
            for file in listing
            if not file.length and file.path.lower().endswith(".csv")
        ],
        "path string, length long, modified long",
    ).selectExpr(
        "path",
        "timestamp_millis(modified) AS modificationTime",
        "length",
        "binary('') AS content",
    )
    files = non_empty_files.unionByName(empty_files).select(
        xxhash64("path").alias("extract_id"),
        regexp_extract("path", symbol_pattern, 1).alias("symbol"),
        timestamp_to_ntz("modificationTime").alias("fetched_at"),
        ltrim(
            make_valid_utf8(col("content").cast("string")), lit("\N{BYTE ORDER MARK}")
        ).alias("csv_text"),
    )
    second_line = transform(
        split(get(split("csv_text", _NEWLINE_PATTERN, 3), 1), ","),
        lambda text: trim(text),
    )
    has_symbol_header = array_except(second_line, array(lit(""))) == array("symbol")
    header_line_count = (
        when(has_symbol_header, 2).otherwise(1)
        if header_lines is None
        else lit(header_lines)
    )
    return files.select(
        "extract_id",
        "symbol",
        "fetched_at",
        header_line_count.alias("header_lines"),
        "csv_text",
    )


def get_rejected_extracts(extracts: DataFrame) -> DataFrame:
    """Return the extracts that fail validation, with their original columns and a rejection ``reason``."""
    return _with_header(extracts).filter("reason IS NOT NULL").drop("header")


def parse_extract_lines(extracts: DataFrame) -> DataFrame:
    """Split valid extracts into one row per non-empty data line, with the symbol and named fields.

    Fields remain strings. ``line_no`` is the 1-based line number in the original file, and
    ``other_fields`` maps any extra vendor columns to their string values.
    """
    extra_headers_sql = (
        "filter(array_distinct(header), name -> name NOT IN ({}))".format(
            ", ".join(f"'{name}'" for name in _KNOWN_HEADERS.values())
        )
    )
    # Resolve column positions once per file rather than once per line.
    files = _filter_valid_extracts(extracts).select(
        "extract_id",
        "symbol",
        "header_lines",
        "csv_text",
        struct(
            *(
                _header_index(header).alias(name)
                for name, header in _KNOWN_HEADERS.items()
            )
        ).alias("at"),
        expr(
            f"transform({extra_headers_sql}, name -> struct(name, int(array_position(header, name)) - 1 AS at)) AS others"
        ),
    )
    lines = (
        files.select(
            "*", posexplode(split("csv_text", _NEWLINE_PATTERN)).alias("index", "line")
        )
        .filter("index >= greatest(header_lines, 1) AND line <> ''")
        .withColumn("fields", split("line", ","))
    )
    return lines.selectExpr(
        "extract_id",
        "index + 1 AS line_no",
        "symbol",
        *(f"trim(get(fields, at.{name})) AS {name}" for name in _KNOWN_HEADERS),
        "map_from_arrays(others.name, transform(others.at, at -> trim(get(fields, at)))) AS other_fields",
    )


def extract_bars(extracts: DataFrame) -> DataFrame:
    """Parse dates and measures from :func:`parse_extract_lines`. Malformed values become null; no rows are dropped."""
    parsed_cols = {"bar_date": parse_date("bar_date")} | {
        name: parse_measure(name) for name in _NUMERIC_HEADERS
    }
    return parse_extract_lines(extracts).withColumns(parsed_cols)


def build_extract_ledger(extracts: DataFrame) -> DataFrame:
    """Summarize each extract's load status, row counts and date range. Needs no grouping, so streaming is stateless."""
    lines = split("csv_text", _NEWLINE_PATTERN)
    data_lines = F.filter(
        lines,
        lambda line, index: (index >= greatest("header_lines", lit(1))) & (line != ""),
    )
    dates = transform(
        data_lines, lambda line: parse_date(get(split(line, ","), "date_at"))
    )
    files = _with_header(extracts).withColumn("date_at", _header_index("date"))
    return files.withColumn(
        "dates", when(isnull("reason"), dates).otherwise(array())
    ).selectExpr(
        "extract_id",
        "symbol",
        "IF(reason IS NULL, 'loaded', 'rejected') AS status",
        "bigint(size(dates)) AS n_rows",
        "bigint(size(filter(dates, day -> day IS NULL))) AS n_undated",
        "array_min(dates) AS first_date",
        "array_max(dates) AS last_date",
        "reason",
    )


def _filter_valid_extracts(extracts: DataFrame) -> DataFrame:
    return _with_header(extracts).filter("reason IS NULL")


def _with_header(extracts: DataFrame) -> DataFrame:
    """Add the first line's lowercased column names as ``header``, and a rejection ``reason`` for invalid files."""
    first_line = get(split("csv_text", _NEWLINE_PATTERN, 2), 0)
    # Known headers are ASCII, so avoid lower(), which takes seconds per executor to initialize its Unicode tables.
    column_names = split(translate(first_line, ascii_uppercase, ascii_lowercase), ",")
    missing_headers = array_except(lit(list(REQUIRED_HEADERS)), "header")
    reason = when(expr("coalesce(csv_text, '') = ''"), "no text").when(
        size(missing_headers) > 0,
        concat(lit("missing columns: "), array_join(missing_headers, ", ")),
    )
    return extracts.withColumn(
        "header", transform(column_names, lambda name: trim(name))
    ).withColumn("reason", reason)


def _header_index(column_name: str) -> Column:
    """Return the column's 0-based index in the file's header, or -1 if it is missing."""
    return expr(f"int(array_position(header, '{column_name}')) - 1")
