"""Column expressions for text processing."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def words(text: Column | str) -> Column:
    """Split text into words. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds, treating null as an empty string."""
    return split(coalesce(text, lit("")), "\n")


def has_word(text: Column) -> Column:
    return text.rlike(WORD_PATTERN)


def index_range(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def remove_lines(text: Column, line_indices: Column) -> Column:
    """Remove the lines at the zero-based ``line_indices``. A null ``line_indices`` leaves the text unchanged."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(index_range(size(lines)), line_indices)
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return when(line_indices.isNull(), text).otherwise(
        let(split_lines(text), join_remaining_lines)
    )
