"""K-means clustering of symbols by volatility, liquidity and price level."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    expr,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    when,
)

from barframe.functions.prices import percent_change
from barframe.functions.stats import has_multiple_values
from barframe.sinks.scratch import materialize

FEATURES = ("range_pct", "log_volume", "log_close")

_SYMBOLS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 4

# k-means can converge to a poor local optimum. Retry with a new seed, up to this limit, while a
# cluster is empty or the inertia exceeds this fraction of the total sum of squares.
_MAX_INITIALIZATIONS = 5
_TARGET_INERTIA_RATIO = 0.55


def build_symbol_features(bars: DataFrame, min_bars: int = 20) -> DataFrame:
    """Return the mean percent range, log volume and log close per symbol with at least ``min_bars`` valid bars."""
    return (
        bars.filter(
            "low_price > 0 AND low_price <= high_price AND close_price > 0 AND volume >= 0"
        )
        .groupBy("symbol")
        .agg(
            avg(percent_change("low_price", "high_price")).alias("range_pct"),
            avg(log1p("volume")).alias("log_volume"),
            avg(log("close_price")).alias("log_close"),
            count("*").alias("n_bars"),
        )
        .filter(f"n_bars >= {min_bars}")
        .drop("n_bars")
    )


def cluster_symbols(bars: DataFrame, clusters: int = 5) -> DataFrame:
    """Add a zero-based ``cluster_no`` to :func:`build_symbol_features`, standardizing features for equal weight."""
    if clusters < 2:
        raise ValueError(f"clusters must be at least 2; got {clusters}")
    features = materialize(build_symbol_features(bars), "traits")
    feature_stats = (
        struct(avg(name), when(has_multiple_values(name), stddev_pop(name)))
        for name in FEATURES
    )
    n_symbols, n_distinct, *feature_stats = features.agg(
        count("*"), count_distinct(*FEATURES), *feature_stats
    ).first()
    if n_distinct < 2:
        return features.withColumn("cluster_no", lit(0))
    vector = array_to_vector(
        array(
            *(
                _standardize(name, *stats)
                for name, stats in zip(FEATURES, feature_stats)
            )
        )
    )
    # MLlib's random initialization depends on partitioning and row order, so make both deterministic.
    n_partitions = max(_MIN_PARTITIONS, math.ceil(n_symbols / _SYMBOLS_PER_PARTITION))
    points = (
        features.repartition(n_partitions, "symbol")
        .sortWithinPartitions("symbol")
        .withColumn("features", vector)
    )
    total_sum_of_squares = n_symbols * sum(
        stddev is not None for _, stddev in feature_stats
    )
    model = _fit_kmeans(points, min(clusters, n_distinct), total_sum_of_squares)
    return model.transform(features.withColumn("features", vector)).drop("features")


def _standardize(name: str, mean: float, stddev: float | None) -> Column:
    return lit(0.0) if stddev is None else expr(f"({name} - {mean!r}D) / {stddev!r}D")


def _fit_kmeans(
    points: DataFrame, clusters: int, total_sum_of_squares: float
) -> KMeansModel:
    def evaluate_fit(model: KMeansModel) -> tuple[int, float]:
        return (
            clusters - sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    models = []
    for attempt in range(_MAX_INITIALIZATIONS):
        estimator = KMeans(
            k=clusters,
            seed=attempt,
            initSteps=2 + 2 * attempt,
            maxIter=500,
            predictionCol="cluster_no",
        )
        models.append(estimator.fit(points))
        if evaluate_fit(models[-1]) <= (
            0,
            _TARGET_INERTIA_RATIO * total_sum_of_squares,
        ):
            break
    return min(models, key=evaluate_fit)
