"""Rule-based data quality checks for raw downloads and stored bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, isnotnull, when

from barframe.functions.parsing import parse_date, parse_measure
from barframe.schemas import BAR_KEY, MEASURES, PRICES
from barframe.sources.downloads import MEASURE_TEXT_COLUMNS

# Maps each rule name to its violation condition. A comparison with null is not a violation.
BAR_RULES = {
    "missing_value": " OR ".join(f"{name} IS NULL" for name in MEASURES),
    "non_positive_price": " OR ".join(f"{name} <= 0" for name in PRICES),
    "negative_volume": "volume < 0",
    "high_below_low": "high_price < low_price",
    "open_outside_range": "open_price > high_price OR open_price < low_price",
    "close_outside_range": "close_price > high_price OR close_price < low_price",
}


def audit_bar_quality(bars: DataFrame) -> DataFrame:
    """Check each bar against :data:`BAR_RULES` and return one row per violation."""
    has_violation = " OR ".join(BAR_RULES.values())
    violations_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in BAR_RULES.items()
    )
    rule_results = bars.filter(has_violation).selectExpr(
        *BAR_KEY, f"explode(array({violations_sql})) AS rule_name"
    )
    return rule_results.filter("rule_name IS NOT NULL")


def profile_downloads(downloads: DataFrame) -> DataFrame:
    """Count valid, missing and malformed values per symbol and raw field. Duplicate lines count once.

    Values are classified before deduplication so that boolean flags are shuffled instead of raw text.
    """
    parsers = {"date_text": parse_date} | dict.fromkeys(
        MEASURE_TEXT_COLUMNS.values(), parse_measure
    )

    def is_valid(field: str) -> Column:
        """Return whether the value parses, or null if it is missing."""
        return when(
            expr(f"trim({field}) <> ''"), isnotnull(parsers[field](field))
        ).alias(field)

    def build_field_counts(field: str) -> Column:
        return expr(
            f"struct('{field}' AS field_name, count(DISTINCT download_id) AS n_downloads, count(*) AS n_rows, "
            f"count_if({field}) AS n_valid, count(*) - count({field}) AS n_missing, "
            f"count({field}) - count_if({field}) AS n_malformed)"
        )

    validity_flags = downloads.select(
        "download_id", "line_no", "symbol", *map(is_valid, parsers)
    ).distinct()
    field_counts = validity_flags.groupBy("symbol").agg(
        array(*map(build_field_counts, parsers)).alias("tallies")
    )
    return field_counts.select("symbol", inline("tallies"))
