"""Connected components of linked records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from barframe.llm.plans import settle, with_group_totals
from barframe.plans.graphs import connected_components


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``key`` in the edges ``(a, b)`` to a ``group``, the key of one member of its component."""
    return connected_components(edges).selectExpr("node AS key", "component AS group")


def with_component_ids(records: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component_id``, the id of the earliest record in each component, and ``kept``, which flags that record."""
    members = settle(components.join(records.select("key", "id"), "key"), "members")
    labels = with_group_totals(
        members, ["group"], earliest=(F.min, struct("key", "id"))
    ).select("key", "earliest")
    earliest = coalesce("earliest", struct("key", "id"))
    return records.join(labels, "key", "left").withColumns(
        {"component_id": earliest["id"], "kept": earliest["key"] == col("key")}
    )
