"""The internal view of an input table used by the operators."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from barframe.llm.plans import running_total, settle
from barframe.sources.tables import require_columns


class Corpus:
    """A table wrapper that avoids name collisions with operator columns and provides a unique row key.

    ``roles`` maps aliases to the columns the operator reads, as in ``Corpus(docs, id="doc_id", text="text")``.
    In :attr:`rows`, these columns use their aliases and all others are named by position.
    """

    def __init__(self, table: DataFrame, **roles: str) -> None:
        require_columns(table, roles.values(), "the input")
        self._outer_names = table.columns
        lowercase_names = [name.lower() for name in table.columns]
        role_by_index = {
            lowercase_names.index(name.lower()): role for role, name in roles.items()
        }
        self._inner_names = [
            role_by_index.get(index, f"_{index}")
            for index in range(len(lowercase_names))
        ]
        self.rows = table.toDF(*self._inner_names)

    @cached_property
    def keyed(self) -> DataFrame:
        """The rows with a unique ``key`` in ``id`` order, nulls last. Reuses the ids if all are unique and non-null."""
        n_rows, n_ids = self.rows.agg(count("*"), count_distinct("id")).first()
        if n_rows == n_ids:
            return self.rows.withColumn("key", col("id").cast("long"))
        row_hash = xxhash64(struct(*self._inner_names).cast("string"))
        tagged = settle(
            self.rows.withColumns(
                {"content": row_hash, "mark": monotonically_increasing_id()}
            ),
            "rows",
        )
        order = [asc_nulls_last("id"), "content", "mark"]
        keys = running_total(
            tagged.select("id", "content", "mark"), [], order, lit(1), "key"
        )
        return tagged.join(keys.select("mark", "key"), "mark").drop("content", "mark")

    def restore(self, df: DataFrame, *added: str) -> DataFrame:
        """Select the input columns from ``df`` under their original names, followed by the ``added`` columns."""
        pairs = zip(self._inner_names, self._outer_names)
        return df.select(
            *(
                col(alias).alias(name)
                for alias, name in pairs
                if name.lower() not in added
            ),
            *added,
        )
