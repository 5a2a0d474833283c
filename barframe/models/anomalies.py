"""Anomaly scoring for daily bars.

Prices are first adjusted for recorded splits and dividends, so that only unexplained jumps
remain. Four features per bar are then scaled by the symbol's median and interquartile range,
which are robust to outliers. Their covariance is estimated across all symbols, and the anomaly
score is the Mahalanobis distance under that covariance.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, last, lead, percentile

from barframe.functions.windows import symbol_date_window, unbounded_frame, previous
from barframe.operators.adjustments import adjust_prices
from barframe.schemas import BAR_KEY, PRICES

# Minimum scale per feature, which keeps z-scores stable for near-constant series.
# The features are logs of: open / previous close, close / open, high / low, and volume.
_MIN_FEATURE_SCALES = {"gap": 0.004, "body": 0.008, "range": 0.008, "activity": 0.3}
FEATURES = tuple(_MIN_FEATURE_SCALES)

# Common split ratios, in new shares per old share; a reverse split uses the reciprocal.
SPLIT_RATIOS = (1.5, 2, 3, 4, 5, 6, 7, 8, 10, 15, 20)
_SPLIT_TOLERANCE = 0.05

# Log-price differences: the allowance for rounding error, and the threshold for a price jump.
_ROUNDING_TOLERANCE = 0.01
_JUMP_THRESHOLD = 0.3

# Sentinel for non-positive prices, whose log is undefined. It is extreme enough to score as an outlier.
_INVALID_LOG_PRICE = -20

# The covariance is estimated only from bars whose absolute z-scores are all within this limit.
_NORMAL_LIMIT = 5

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

DEFAULT_THRESHOLD = 20.0


def compute_robust_z_scores(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each bar's features as per-symbol robust z-scores, with missing values set to 0.

    ``jump`` is the unscaled gap. ``is_implausible`` flags inconsistent prices and spikes that
    revert on the next bar.
    """
    quartiles = {
        f"{name}_q": percentile(name, [0.25, 0.5, 0.75]).over(
            unbounded_frame(symbol_date_window())
        )
        for name in FEATURES
    }
    z_score_exprs = (
        f"coalesce(({name} - {name}_q[1]) / greatest(({name}_q[2] - {name}_q[0]) / {_IQR_PER_STDDEV}, {min_scale}), 0)"
        f" AS {name}"
        for name, min_scale in _MIN_FEATURE_SCALES.items()
    )
    features = _build_features(adjust_prices(bars, actions)).withColumns(quartiles)
    return features.selectExpr(
        *BAR_KEY, "gap AS jump", "is_implausible", *z_score_exprs
    )


def train(z_scores: DataFrame) -> np.ndarray:
    """Estimate the feature covariance matrix from the inliers of :func:`compute_robust_z_scores`."""
    index_pairs = list(combinations_with_replacement(range(len(FEATURES)), 2))
    inliers = z_scores.filter(
        " AND ".join(f"abs({name}) <= {_NORMAL_LIMIT}" for name in FEATURES)
    )
    moments = inliers.selectExpr(
        *(f"avg({FEATURES[row]} * {FEATURES[column]})" for row, column in index_pairs)
    ).first()
    covariance = np.eye(len(FEATURES))
    for (row, column), moment in zip(index_pairs, moments):
        if moment is not None:
            # Shrink toward the identity to keep the matrix invertible when a feature is constant.
            covariance[row, column] = covariance[column, row] = 0.9 * moment + 0.1 * (
                row == column
            )
    return covariance.round(6)


def score(
    covariance: np.ndarray, z_scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each bar's ``anomaly_score`` and assign a ``likely_cause`` to those above ``threshold``.

    The cause is ``bad_print`` for implausible prices and ``unrecorded_split`` for an opening gap that
    matches a split ratio and does not revert. Otherwise it is ``price_jump`` or ``unusual_volume``,
    whichever has the larger absolute z-score.
    """
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    whitened_exprs = (
        " + ".join(f"{weight!r}D * {name}" for weight, name in zip(row, FEATURES))
        for row in whitening
    )
    distance_sql = "sqrt({})".format(
        " + ".join(f"pow({expr}, 2)" for expr in whitened_exprs)
    )
    matches_split_ratio = " OR ".join(
        f"abs(abs(jump) - ln({ratio})) < {_SPLIT_TOLERANCE}" for ratio in SPLIT_RATIOS
    )
    cause_sql = f"""CASE
        WHEN anomaly_score <= {threshold} THEN NULL
        WHEN is_implausible THEN 'bad_print'
        WHEN {matches_split_ratio} THEN 'unrecorded_split'
        WHEN greatest(abs(gap), abs(body), abs(range)) > abs(activity) THEN 'price_jump'
        ELSE 'unusual_volume'
    END AS likely_cause"""
    scored = z_scores.withColumn("anomaly_score", F.expr(distance_sql))
    return scored.selectExpr(
        *BAR_KEY,
        "anomaly_score",
        f"anomaly_score > {threshold} AS is_anomaly",
        cause_sql,
    )


def _build_features(bars: DataFrame) -> DataFrame:
    def in_range(price: str) -> str:
        return f"{price} BETWEEN low_price - {_ROUNDING_TOLERANCE} AND high_price + {_ROUNDING_TOLERANCE}"

    # An out-of-range close or a reverted spike must not cause a false positive on the next bar.
    valid_close = F.expr(f"IF(NOT ({in_range('close_price')}), NULL, close_price)")
    gap = coalesce("open_price", "close_price") - last(
        valid_close, ignorenulls=True
    ).over(previous())
    is_consistent = f"{in_range('open_price')} AND {in_range('close_price')} AND least({', '.join(PRICES)}) > {_INVALID_LOG_PRICE}"
    return (
        bars.withColumns(
            {
                price: F.expr(f"IF({price} <= 0, {_INVALID_LOG_PRICE}, ln({price}))")
                for price in PRICES
            }
        )
        .withColumn("gap", gap)
        .withColumn("next_gap", lead("gap").over(symbol_date_window()))
        .withColumn(
            "undone",
            F.expr(
                f"IF(abs(gap) > {_JUMP_THRESHOLD} AND abs(gap + next_gap) < abs(gap) / 4, gap, 0)"
            ),
        )
        .withColumn(
            "gap", col("gap") + lag("undone", default=0.0).over(symbol_date_window())
        )
        .selectExpr(
            *BAR_KEY,
            "gap",
            "close_price - coalesce(open_price, high_price, low_price) AS body",
            "high_price - low_price AS range",
            "IF(volume < 0, 0, log1p(volume)) AS activity",
            f"undone <> 0 OR ({is_consistent}) IS FALSE AS is_implausible",
        )
    )
