"""Top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    first,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from barframe.functions.windows import unbounded_frame, cumulative_frame
from barframe.session import get_shuffle_partitions
from barframe.settings import require_positive

# Scores within this tolerance are treated as tied, so the result does not depend on summation order.
SCORE_TOLERANCE = 1e-9


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``count`` rows per key sorted by ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies this limit both before and after the shuffle, for counts up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``. A large group then costs no more than a
    small one: each map task shuffles only its local top rows.
    """
    require_positive("count", count)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"`{rank_col}` <= {count}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key sorted by ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def top_score_per_key(
    df: DataFrame, keys: Sequence[str], score_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the highest-scoring row per key, with the count of non-null scores in ``n_candidates``.

    Among scores within :data:`SCORE_TOLERANCE` of the maximum, the first by ``tiebreakers`` is selected.
    Each key's rows are first hashed into buckets and pruned locally, so few reach the final ranking.
    """
    tiebreak_key = struct(*tiebreakers)

    def prune_candidates(df: DataFrame, window: WindowSpec, count: Column) -> DataFrame:
        """Keep rows within tolerance of the top score, unless one scoring at least as high wins the tiebreak."""
        is_near_max = (
            col(score_col)
            >= first(score_col).over(cumulative_frame(window)) - SCORE_TOLERANCE
        )
        new_cols = {
            "_contends": is_near_max
            & (tiebreak_key == F.min(tiebreak_key).over(cumulative_frame(window))),
            "n_candidates": count,
        }
        return df.withColumns(new_cols).filter("_contends").drop("_contends")

    key_window = Window.partitionBy(*keys).orderBy(desc(score_col), *tiebreakers)
    bucket_window = key_window.partitionBy(
        *keys,
        pmod(xxhash64(tiebreak_key), lit(get_shuffle_partitions(df.sparkSession))),
    )
    bucket_size = when(
        F.row_number().over(bucket_window) == 1,
        F.count("*").over(unbounded_frame(bucket_window)),
    )
    candidates = prune_candidates(
        df.filter(isnotnull(score_col)), bucket_window, bucket_size
    )
    return first_per_key(
        prune_candidates(
            candidates,
            key_window,
            F.sum("n_candidates").over(unbounded_frame(key_window)),
        ),
        keys,
        tiebreakers,
    )
