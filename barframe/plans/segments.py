"""Skew-tolerant window operations on series of any length.

A window partitioned by symbol puts a whole series in one task. That is fine for daily bars but
not for a live feed, where one symbol can hold a third of all rows. :class:`SegmentedSeries`
range-partitions such a series into segments that run in parallel, and gives each segment only the
state it needs from the others: a few overlap rows, a count or a running aggregate.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    expr,
    greatest,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from barframe.functions.windows import unbounded_frame, cumulative_frame
from barframe.plans.top import first_per_key, top_n_per_key
from barframe.session import get_shuffle_partitions
from barframe.sinks.scratch import materialize

# Session config: series shorter than this are never segmented, since one task sorts them quickly.
MIN_ROWS_CONFIG_KEY = "spark.barframe.segments.minRows"
DEFAULT_MIN_ROWS = 200_000

_SAMPLE_SIZE_AT_MIN_ROWS = 500
_SEGMENT_COLUMN = "_segment"


@dataclass(frozen=True)
class SegmentedSeries:
    """Ordered series, with short ones left unsplit in ``whole`` and long ones segmented in ``cut``.

    Each ``with_`` method adds columns as a window over the whole series would, and :meth:`rows`
    returns the result. With P shuffle partitions, at most 2P series are split into at most 3P
    segments, so any table with one row per segment can be broadcast.
    """

    keys: list[str]
    order: list[str]
    whole: DataFrame
    cut: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        """Build one deduplicated series per value of ``keys``, which must not be null.

        Rows of a series that tie on ``order_by`` must be exact duplicates. Skewed keys are detected
        by eagerly counting a sample. Only their rows are range-partitioned and materialized, so that
        every reader sees the same boundaries, even after a failure. These rows are deduplicated
        before the range shuffle.
        """
        keys, order_by = list(keys), list(order_by)
        skewed_keys = _find_skewed_keys(df, keys)
        segmented = None
        if skewed_keys is not None:
            skewed_rows = df.join(skewed_keys, keys, "left_semi").distinct()
            partitioned = skewed_rows.repartitionByRange(
                get_shuffle_partitions(df.sparkSession), *keys, *order_by
            )
            segmented = materialize(
                partitioned.withColumn(_SEGMENT_COLUMN, spark_partition_id()),
                "segments",
            )
            df = df.join(skewed_keys, keys, "left_anti")
        # Deduplicate the remaining series in the window sort they need anyway, which saves a shuffle.
        window = Window.partitionBy(*keys).orderBy(*order_by)
        is_duplicate = struct(*order_by).eqNullSafe(lag(struct(*order_by)).over(window))
        return cls(
            keys,
            order_by,
            df.withColumn("_is_copy", is_duplicate)
            .filter("NOT _is_copy")
            .drop("_is_copy"),
            segmented,
        )

    def rows(self) -> DataFrame:
        return (
            self.whole
            if self.cut is None
            else self.whole.unionByName(self.cut.drop(_SEGMENT_COLUMN))
        )

    def with_running_sum(self, value: Column, name: str, total: str) -> Self:
        """Add the running sum of ``value``, including the current row, as ``name`` and the series sum as ``total``."""
        window = self._window()
        sums = {
            name: F.sum(value).over(cumulative_frame(window)),
            total: F.sum(value).over(unbounded_frame(window)),
        }
        result = replace(self, whole=self.whole.withColumns(sums))
        if self.cut is None:
            return result
        carry_cols = {
            name: F.sum("_own").over(self._earlier()),
            total: F.sum("_own").over(unbounded_frame(self._earlier())),
        }
        running_sum = zeroifnull(name) + F.sum(value).over(
            cumulative_frame(self._window(_SEGMENT_COLUMN))
        )
        return replace(
            result,
            cut=self._with_carried(F.sum(value), carry_cols).withColumn(
                name, running_sum
            ),
        )

    def with_running_max(self, value: Column, name: str) -> Self:
        """Add the running maximum of ``value`` per series, including the current row and ignoring nulls."""
        result = replace(
            self,
            whole=self.whole.withColumn(
                name, F.max(value).over(cumulative_frame(self._window()))
            ),
        )
        if self.cut is None:
            return result
        carry_cols = {name: F.max("_own").over(self._earlier())}
        running_max = greatest(
            name, F.max(value).over(cumulative_frame(self._window(_SEGMENT_COLUMN)))
        )
        return replace(
            result,
            cut=self._with_carried(F.max(value), carry_cols).withColumn(
                name, running_max
            ),
        )

    def with_lookback(
        self,
        preceding: int,
        build_columns: Callable[[Callable[..., WindowSpec]], dict[str, Column]],
        period: str | None = None,
    ) -> Self:
        """Add the columns from ``build_columns(window)``, which look back at most ``preceding`` rows in ``window()``.

        Each segment is extended with the rows just before it, and this overlap is dropped afterwards.
        ``period`` names a column that divides a series into contiguous periods, such as days; the
        columns may then also use the first row of ``window(period)``.
        """
        result = replace(
            self, whole=self.whole.withColumns(build_columns(self._window))
        )
        if self.cut is None:
            return result
        overlap = self._rows_just_before(preceding)
        if period is not None:
            overlap = overlap.unionByName(self._period_openers(period)).distinct()
        extended = self.cut.unionByName(
            overlap.withColumn("_borrowed", lit(True)), allowMissingColumns=True
        )
        computed = _repartition_by_segment(extended).withColumns(
            build_columns(partial(self._window, _SEGMENT_COLUMN))
        )
        return replace(
            result, cut=computed.filter("_borrowed IS NULL").drop("_borrowed")
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(
            *(name for name in self.order if name not in extra_keys)
        )

    def _earlier(self) -> WindowSpec:
        """Return a window over the preceding segments of a series, for a table with one row per segment."""
        return (
            Window.partitionBy(*self.keys)
            .orderBy(_SEGMENT_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def _with_carried(
        self, aggregate: Column, carry_cols: dict[str, Column]
    ) -> DataFrame:
        """Aggregate each segment into ``_own``, derive ``carry_cols`` from it, and join them back to its rows."""
        segment_keys = [*self.keys, _SEGMENT_COLUMN]
        summaries = (
            self.cut.groupBy(*segment_keys)
            .agg(aggregate.alias("_own"))
            .withColumns(carry_cols)
            .drop("_own")
        )
        return _repartition_by_segment(self.cut).join(
            broadcast(summaries), segment_keys
        )

    def _rows_just_before(self, count: int) -> DataFrame:
        desc_order = [desc(name) for name in self.order]
        last_rows = top_n_per_key(
            self.cut, [*self.keys, _SEGMENT_COLUMN], desc_order, count, "_rank"
        ).drop("_rank")
        return _replicate_to_later_segments(
            last_rows, F.max(_SEGMENT_COLUMN).over(self._window().rowsBetween(1, count))
        )

    def _period_openers(self, period: str) -> DataFrame:
        first_rows = first_per_key(
            self.cut, [*self.keys, period, _SEGMENT_COLUMN], self.order
        )
        window = self._window(period)
        return _replicate_to_later_segments(
            first_rows,
            when(
                row_number().over(window) == 1,
                F.max(_SEGMENT_COLUMN).over(unbounded_frame(window)),
            ),
        )


def _repartition_by_segment(df: DataFrame) -> DataFrame:
    """Repartition by segment ID. Otherwise Spark would coalesce segments that compress well back into one task."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), _SEGMENT_COLUMN)


def _replicate_to_later_segments(df: DataFrame, last_segment: Column) -> DataFrame:
    """Replicate each row to the segments after its own, up to and including ``last_segment``."""
    return (
        df.withColumn("_reach", last_segment)
        .filter(f"_reach > {_SEGMENT_COLUMN}")
        .withColumn(
            _SEGMENT_COLUMN, expr(f"explode(sequence({_SEGMENT_COLUMN} + 1, _reach))")
        )
        .drop("_reach")
    )


def _find_skewed_keys(df: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the keys estimated to fill over half an average shuffle partition, or ``None`` if there are none."""
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_ROWS_CONFIG_KEY, str(DEFAULT_MIN_ROWS)))
    max_skewed_keys = 2 * get_shuffle_partitions(spark)
    sample_weight = max(1, min_rows // _SAMPLE_SIZE_AT_MIN_ROWS)
    counts = (
        df.select(keys)
        .sample(1 / sample_weight, seed=0)
        .groupingSets([keys, []], *keys)
        .agg(
            expr(f"count(*) * {sample_weight} AS _rows"),
            expr("grouping_id() > 0 AS _is_total"),
        )
        .filter(f"_rows >= {min_rows}")
        .orderBy(desc("_is_total"), desc("_rows"))
        .limit(max_skewed_keys + 1)
        .toArrow()
    )
    if counts.num_rows < 2:
        return None
    skewed_keys = counts.slice(1).filter(
        pc.field("_rows") > counts["_rows"][0].as_py() // max_skewed_keys
    )
    return (
        broadcast(spark.createDataFrame(skewed_keys.select(keys)))
        if skewed_keys.num_rows
        else None
    )
