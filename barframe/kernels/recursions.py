"""Per-series recurrences that window functions cannot express, as each step depends on the previous result."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

CLIPPING_SCHEMA = "n_rounds int, n_kept bigint, n_removed bigint, mean_return_pct double, stddev_return_pct double"


class ExponentialMovingAverage:
    """Per-symbol EMA over consecutive batches of sorted rows, carrying state between batches."""

    def __init__(self, span: int) -> None:
        self._span = span
        self._symbol, self._average = None, 0.0

    def advance(self, symbols: np.ndarray, values: np.ndarray) -> np.ndarray:
        # Prepend the previous batch's final average to seed the recurrence.
        symbols = np.insert(symbols, 0, self._symbol)
        values = np.insert(values, 0, self._average)
        series_ids = np.cumsum(np.insert(symbols[1:] != symbols[:-1], 0, False))
        averages = (
            pd.Series(values)
            .groupby(series_ids)
            .ewm(span=self._span, adjust=False)
            .mean()
            .to_numpy()
        )
        self._symbol, self._average = symbols[-1], averages[-1]
        return averages[1:]


def smooth_closes(
    batches: Iterator[pd.DataFrame], spans: tuple[int, int, int, int]
) -> Iterator[pd.DataFrame]:
    """Replace ``close_price`` with ``ema``, ``macd`` and ``macd_signal``. Rows must be sorted by symbol and date."""
    price_ema, fast_ema, slow_ema, signal_ema = map(ExponentialMovingAverage, spans)
    for batch in batches:
        symbols = batch["symbol"].to_numpy()
        closes = batch.pop("close_price").to_numpy()
        macd = fast_ema.advance(symbols, closes) - slow_ema.advance(symbols, closes)
        yield batch.assign(
            ema=price_ema.advance(symbols, closes),
            macd=macd,
            macd_signal=signal_ema.advance(symbols, macd),
        )


def clip_outliers(values: np.ndarray, n_sigma: float) -> tuple:
    """Iteratively remove values more than ``n_sigma`` standard deviations from the mean (sigma clipping).

    The mean and standard deviation are recomputed each round. Returns a tuple matching :data:`CLIPPING_SCHEMA`.
    """
    inliers, n_rounds = np.sort(values), 0
    while inliers[0] < inliers[-1]:
        mean, stddev = inliers.mean(), inliers.std(ddof=1)
        is_inlier = np.abs(inliers - mean) <= n_sigma * stddev
        if is_inlier.all():
            return n_rounds, len(inliers), len(values) - len(inliers), mean, stddev
        inliers = inliers[is_inlier]
        n_rounds = n_rounds + 1
    return (
        n_rounds,
        len(inliers),
        len(values) - len(inliers),
        inliers[0],
        0.0 if len(inliers) > 1 else None,
    )
