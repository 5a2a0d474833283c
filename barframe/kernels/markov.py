"""Forward-backward algorithm for a two-state hidden Markov model, vectorized across series."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each pass uses about 250 bytes per bar, ten times a bar's size in Spark's Arrow batches.
_BARS_AT_ONCE = 2**17


class MarkovModel(NamedTuple):
    """HMM parameters: transition probabilities and per-state feature means and variances.

    ``weights`` scales each feature's log-likelihood, where 1 counts as a fully independent observation.
    """

    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    weights: np.ndarray


def expected_sums(
    batches: Iterator[pa.RecordBatch], model: MarkovModel
) -> Iterator[pa.RecordBatch]:
    """Yield the E-step's sufficient statistics as ``(place, value)`` rows to be summed by ``place``.

    In order: the log-likelihood, the expected transition counts, and the expected count, sum and
    sum of squares for each state and feature.
    """
    for batch in _rebatch_by_length(batches):
        powers, lengths = _unpack_feature_powers(batch["features"])
        posteriors, transition_counts, log_likelihood = _forward_backward(
            powers, lengths, model
        )
        stats = np.concatenate(
            [
                [log_likelihood],
                transition_counts.ravel(),
                *((power @ posteriors).T.ravel() for power in powers),
            ]
        )
        yield pa.record_batch({"place": np.arange(len(stats)), "value": stats})


def state_chances(
    batches: Iterator[pa.RecordBatch], model: MarkovModel
) -> Iterator[pa.RecordBatch]:
    """Replace ``features`` with ``chances``, the second state's posterior probabilities given the full series."""
    for batch in _rebatch_by_length(batches):
        powers, lengths = _unpack_feature_powers(batch["features"])
        posteriors = _forward_backward(powers, lengths, model)[0][:, 1]
        posterior_lists = pa.ListArray.from_arrays(
            np.insert(np.cumsum(lengths), 0, 0), posteriors
        )
        yield batch.drop_columns("features").append_column("chances", posterior_lists)


def _rebatch_by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with a bounded number of bars, keeping each series intact.

    A chunk takes one step per bar of its longest series, so series of similar length are grouped together.
    """
    for batch in batches:
        lengths = np.asarray(pc.list_value_length(batch["features"]))
        order = np.argsort(lengths, kind="stable")
        for row_indices in np.split(
            order,
            np.flatnonzero(np.diff(np.cumsum(lengths[order]) // _BARS_AT_ONCE)) + 1,
        ):
            yield batch.take(row_indices)


def _unpack_feature_powers(feature_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature values raised to the powers 0, 1 and 2 (all 0 if missing), and the series lengths."""
    values = np.stack(
        [
            field.to_numpy(zero_copy_only=False)
            for field in pc.list_flatten(feature_lists).flatten()
        ]
    )
    is_observed = ~np.isnan(values)
    values[~is_observed] = 0.0
    return np.stack([is_observed, values, values * values]), np.asarray(
        pc.list_value_length(feature_lists)
    )


def _forward_backward(
    powers: np.ndarray, lengths: np.ndarray, model: MarkovModel
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return per-bar state posteriors, expected transition counts and the log-likelihood, ignoring missing features."""
    transitions, means, variances, weights = model
    # The Gaussian log density is a linear combination of 1, x and x**2.
    coefficients = (
        -0.5 * (means * means / variances + np.log(variances)),
        means / variances,
        -0.5 / variances,
    )
    log_emissions = sum(
        (coefficient * weights) @ power
        for coefficient, power in zip(coefficients, powers)
    )
    max_log_emissions = log_emissions.max(axis=0)

    # Arrange the bars in time-major order, with the longest series first within each time step.
    offsets = (np.cumsum(lengths) - lengths)[np.argsort(-lengths)]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    time_major_indices = np.concatenate(
        [offsets[:n_active] + step for step, n_active in enumerate(active_counts)]
    )
    emissions = np.split(
        np.exp(log_emissions - max_log_emissions).T[time_major_indices],
        np.cumsum(active_counts)[:-1],
    )

    forward = []
    scales = []
    priors = np.full((len(lengths), 2), 0.5)
    for emission in emissions:
        joint = emission * priors[: len(emission)]
        scales.append(joint[:, :1] + joint[:, 1:])
        forward.append(joint / scales[-1])
        priors = forward[-1] @ transitions
    transition_sums = np.zeros((2, 2))
    backward = np.ones((len(lengths), 2))
    for step in range(len(active_counts) - 1, 0, -1):
        n_active = active_counts[step]
        weighted_backward = emissions[step] * backward[:n_active] / scales[step]
        transition_sums += forward[step - 1][:n_active].T @ weighted_backward
        backward[:n_active] = weighted_backward @ transitions.T
        forward[step - 1][:n_active] *= backward[:n_active]

    posteriors = np.empty((len(time_major_indices), 2))
    posteriors[time_major_indices] = np.minimum(np.concatenate(forward), 1.0)
    return (
        posteriors,
        transition_sums * transitions,
        np.log(np.concatenate(scales)).sum() + max_log_emissions.sum(),
    )
