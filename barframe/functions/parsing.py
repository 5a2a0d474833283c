"""Strict parsing of vendor strings into dates and numbers. Malformed values become null.

Spark's casts alone are too lenient: they accept ``NaN``, ``inf``, ``1d`` and ``0x1p3`` as doubles,
and ``2024`` or ``2024-1-2`` as dates. A regex validates the format before the cast.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, ltrim, nanvl, rlike, substring, when

_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_DATE_PREFIX_PATTERN = r"\A *(?!0000)\d{4}-\d{2}-\d{2}"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite values and maps the rest to NaN. A conditional would evaluate the input twice.
    return nanvl(value % math.inf, lit(None))


def parse_measure(column: str) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces."""
    text = f"`{column}`"
    # Fast path: invalid formats the cast accepts all sort below "1" or end in a non-digit, so most values skip the regex.
    can_skip_regex = f"{text} >= '1' AND substr({text}, -1) BETWEEN '0' AND '9'"
    return finite_or_null(
        expr(
            f"IF({can_skip_regex} OR {text} RLIKE r'{_DECIMAL_PATTERN}', try_cast({text} AS DOUBLE), NULL)"
        )
    )


def parse_date(text: Column | str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, ignoring any trailing time or time zone."""
    return when(
        rlike(text, lit(_DATE_PREFIX_PATTERN)),
        substring(ltrim(text), 1, 10).try_cast("date"),
    )
