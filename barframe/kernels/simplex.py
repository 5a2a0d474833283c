"""Long-only minimum-variance portfolio optimization over a bounded set of return series."""

import numpy as np
import pyarrow as pa

from barframe.kernels.packed import PackedSeries

_TOLERANCE = 1e-10


def solve_min_variance_portfolio(members: pa.Table, days: int) -> pa.Table:
    """Return one row with the ``symbols``, ``weights`` and variance of a watchlist's minimum-variance portfolio.

    ``deviations`` holds the demeaned portfolio return for each of the ``days`` slots, which can be
    used to compute the covariance of any other member with the portfolio.
    """
    members = members.sort_by("symbol")
    series = PackedSeries(members)
    n_dates = members["n_dates"][0].as_py()
    returns = np.zeros((series.count, days))
    returns[series.owners, series.slots] = series.values
    means = returns.sum(axis=1) / n_dates
    covariance = (returns @ returns.T - n_dates * np.outer(means, means)) / (
        n_dates - 1
    )
    active, weights = minimize_variance(covariance)
    return pa.table(
        {
            **{
                name: members[name][:1]
                for name in ("watchlist_id", "n_members", "n_dates")
            },
            "symbols": [members["symbol"].take(active).to_pylist()],
            "weights": [weights],
            "mix_variance": [
                max(weights @ covariance[np.ix_(active, active)] @ weights, 0.0)
            ],
            "deviations": [weights @ returns[active] - weights @ means[active]],
        }
    )


def minimize_variance(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the positive weights that sum to 1 and minimize variance.

    Uses the active-set method of Wolfe, "Finding the nearest point in a polytope", 1976, which
    handles singular matrices, such as those produced by identical series.
    """
    active = np.array([covariance.diagonal().argmin()])
    weights = np.ones(1)
    variance = covariance[active[0], active[0]]
    while True:
        portfolio_cov = covariance[:, active] @ weights
        candidate = portfolio_cov.argmin()
        if candidate in active or portfolio_cov[candidate] >= variance * (
            1 - _TOLERANCE
        ):
            return active, weights
        new_active, new_weights = _solve_active_set(
            covariance, np.append(active, candidate), np.append(weights, 0.0)
        )
        new_variance = (
            new_weights @ covariance[np.ix_(new_active, new_active)] @ new_weights
        )
        if new_variance >= variance:
            return active, weights
        active = new_active
        weights = new_weights
        variance = new_variance


def _solve_active_set(
    covariance: np.ndarray, active: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Step toward the optimum without sign constraints, dropping each member whose weight reaches 0."""
    while True:
        active_cov = covariance[np.ix_(active, active)]
        # Adding a constant to every entry makes the matrix invertible without changing the optimum.
        target = np.linalg.lstsq(
            active_cov + active_cov.diagonal().min(), np.ones(len(active))
        )[0]
        target /= target.sum()
        negative = np.flatnonzero(target < 0)
        if not len(negative):
            return active, target
        steps = weights[negative] / (weights[negative] - target[negative])
        weights = np.maximum(weights + steps.min() * (target - weights), 0.0)
        active, weights = (
            np.delete(array, negative[steps.argmin()]) for array in (active, weights)
        )
