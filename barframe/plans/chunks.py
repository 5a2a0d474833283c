"""Pack series into chunks of 64 consecutive slots (e.g. days) for joins with a high fan-out.

Each chunk is one row with a ``present`` bitmask of populated slots and their ``values`` in order.
Joining and shuffling chunks processes far fewer rows and bytes than individual points would, and
the points are unpacked only afterwards. Row size is bounded regardless of series length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

CHUNK_SLOTS = 64
CHUNK_OFFSETS_SQL = f"sequence(0, {CHUNK_SLOTS - 1})"


def to_chunks(series: DataFrame, slot: Column, value_col: str) -> DataFrame:
    """Pack rows into ``(symbol, chunk, present, values)``. Rows must be unique per symbol and integer ``slot``."""
    return (
        series.select("symbol", slot.alias("slot"), col(value_col).alias("value"))
        .selectExpr("*", f"int(pmod(slot, {CHUNK_SLOTS})) AS place")
        .groupBy("symbol", expr("slot - place AS chunk"))
        .agg(
            expr("bit_or(shiftleft(1L, place)) AS present"),
            expr("sort_array(collect_list(struct(place, value))).value AS values"),
        )
    )


def explode_slots(chunks: DataFrame, bitmask_sql: str) -> DataFrame:
    """Explode each chunk into one row per set bit of ``bitmask_sql``, adding its offset (``place``) and ``slot``."""
    exploded = chunks.withColumn("place", expr(f"explode({CHUNK_OFFSETS_SQL})"))
    return exploded.filter(f"getbit({bitmask_sql}, place) = 1").withColumn(
        "slot", expr("chunk + place")
    )


def pad_chunk_values(chunks: DataFrame) -> DataFrame:
    """Pad ``values`` with nulls to one element per slot, so that ``values[place]`` is that slot's value."""
    return chunks.withColumn(
        "values",
        expr(
            f"transform({CHUNK_OFFSETS_SQL}, place -> {value_at('present', 'values')})"
        ),
    )


def value_at(bitmask_sql: str, values_sql: str) -> str:
    """Build a SQL expression for a chunk's value at offset ``place``, or null if that slot is empty."""
    index_sql = f"bit_count({bitmask_sql} & ~shiftleft(-1L, place))"
    return f"IF(getbit({bitmask_sql}, place) = 1, {values_sql}[{index_sql}], NULL)"
