"""Detection of calm and turbulent regimes with one hidden Markov model shared by all symbols.

The features are each bar's range, absolute return and volume, log-transformed and centered per
symbol so that low- and high-volatility symbols are comparable. The model learns each regime's
emission distribution and the transition probabilities. Because transitions are rare, a single
volatile bar does not start a turbulent regime, and a single quiet bar does not end one.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    log1p,
    sort_array,
    struct,
    when,
)

from barframe.functions.prices import bar_return, percent_change
from barframe.functions.stats import clamp
from barframe.kernels.markov import MarkovModel, expected_sums, state_chances
from barframe.plans.partitions import spread

REGIMES = ("calm", "turbulent")
FEATURES = ("range", "move", "volume")

_INITIAL_MODEL = MarkovModel(
    transitions=np.array([[0.97, 0.03], [0.05, 0.95]]),
    means=np.array([[-0.25] * len(FEATURES), [0.4] * len(FEATURES)]),
    variances=np.full((len(REGIMES), len(FEATURES)), 0.4),
    # A bar's features share the same daily noise, so they are weighted to count as one observation.
    # Treating them as independent would fit day-to-day variation instead of persistent regimes.
    weights=np.array([0.7, 0.15, 0.15]),
)

# Weight of the initial model as a prior, in bars. Keeps the estimates defined with little or no data.
_PRIOR_BARS = 1.0
_MIN_VARIANCE = 0.05
_MAX_DEVIATION = 3.0


def build_feature_series(bars: DataFrame) -> DataFrame:
    """Return one row per symbol with sorted ``dates`` and their ``features``; invalid values are null."""
    valid_range = when(
        expr("low_price > 0 AND low_price <= high_price"),
        percent_change("low_price", "high_price"),
    )
    # Each log feature is 0 for a bar with no price movement or volume.
    log_features = {
        "range": log1p(10 * valid_range),
        "move": log1p(10 * F.abs(bar_return())),
        "volume": expr("IF(volume >= 0, log1p(volume), NULL)"),
    }
    symbol_window = Window.partitionBy("symbol")
    # The lower bound on the mean makes a symbol that never moves score as calm rather than average.
    deviations = {
        name: col(name) - greatest(avg(name).over(symbol_window), lit(0.5))
        for name in FEATURES
    }
    features = struct(
        *(
            clamp(col(name), -_MAX_DEVIATION, _MAX_DEVIATION).alias(name)
            for name in FEATURES
        )
    )
    return (
        spread(bars.withColumns(log_features), "symbol")
        .withColumns(deviations)
        .groupBy("symbol")
        .agg(
            sort_array(
                collect_list(struct("bar_date", features.alias("features")))
            ).alias("bars")
        )
        .selectExpr("symbol", "bars.bar_date AS dates", "bars.features")
    )


def train(
    series: DataFrame, max_passes: int = 300, tolerance: float = 5e-4
) -> MarkovModel:
    """Fit by expectation-maximization until the log likelihood per bar improves by less than ``tolerance``.

    Each task runs forward-backward on its symbols, and Spark sums about two dozen sufficient statistics.
    Raises ``ArithmeticError`` if the fit does not converge within ``max_passes``.
    """
    model = _INITIAL_MODEL
    prev_log_likelihood = -np.inf
    for _ in range(max_passes):
        partial_sums = series.select("features").mapInArrow(
            partial(expected_sums, model=model), "place bigint, value double"
        )
        sums = np.array(
            [
                value
                for _, value in sorted(
                    partial_sums.groupBy("place").sum("value").collect()
                )
            ]
        )
        if not len(sums):
            break
        log_likelihood, transition_counts, moments = np.split(
            sums, [1, 1 + model.transitions.size]
        )
        model = _estimate_parameters(
            transition_counts.reshape(model.transitions.shape),
            *moments.reshape(3, *model.means.shape),
        )
        if log_likelihood[0] - prev_log_likelihood < tolerance * max(
            transition_counts.sum(), 1
        ):
            break
        prev_log_likelihood = log_likelihood[0]
    else:
        raise ArithmeticError(f"the regimes did not settle in {max_passes} passes")
    state_order = np.argsort(model.means[:, FEATURES.index("range")])
    transitions = model.transitions[np.ix_(state_order, state_order)]
    return MarkovModel(
        transitions,
        model.means[state_order],
        model.variances[state_order],
        model.weights,
    )


def predict_regimes(model: MarkovModel, series: DataFrame) -> DataFrame:
    """Return each bar's most likely ``regime`` and ``turbulent_probability``, given both past and future bars."""
    schema = "symbol string, dates array<date>, chances array<double>"
    regime_sql = (
        f"IF(turbulent_probability > 0.5, '{REGIMES[1]}', '{REGIMES[0]}') AS regime"
    )
    return (
        series.mapInArrow(partial(state_chances, model=model), schema)
        .selectExpr(
            "symbol",
            "inline(arrays_zip(dates, chances)) AS (bar_date, turbulent_probability)",
        )
        .selectExpr("symbol", "bar_date", regime_sql, "turbulent_probability")
    )


def describe_regimes(model: MarkovModel) -> dict[str, dict[str, float]]:
    """Return each regime's expected duration in bars, and its features as multiples of the symbol's baseline."""
    return {
        regime: {"mean_bars": float(1 / (1 - model.transitions[state, state]))}
        | {
            f"{name}_multiple": float(np.exp(mean))
            for name, mean in zip(FEATURES, model.means[state])
        }
        for state, regime in enumerate(REGIMES)
    }


def _estimate_parameters(
    transition_counts: np.ndarray,
    counts: np.ndarray,
    sums: np.ndarray,
    sums_of_squares: np.ndarray,
) -> MarkovModel:
    transition_counts = transition_counts + _PRIOR_BARS * _INITIAL_MODEL.transitions
    means = (sums + _PRIOR_BARS * _INITIAL_MODEL.means) / (counts + _PRIOR_BARS)
    mean_squares = (
        sums_of_squares
        + _PRIOR_BARS * (_INITIAL_MODEL.variances + _INITIAL_MODEL.means**2)
    ) / (counts + _PRIOR_BARS)
    variances = np.maximum(mean_squares - means**2, _MIN_VARIANCE)
    return MarkovModel(
        transition_counts / transition_counts.sum(axis=1, keepdims=True),
        means,
        variances,
        _INITIAL_MODEL.weights,
    )
