"""Multiply a sparse matrix, stored as one packed row per symbol, by a few dense date-indexed vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from barframe.kernels.packed import PackedSeries


def gram_products(
    batches: Iterator[pa.RecordBatch], days: np.ndarray, vectors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's contribution to ``A @ A.T @ vectors``, where ``A`` is a day-by-symbol matrix."""
    partial_sums = np.zeros_like(vectors)
    for batch in batches:
        series = PackedSeries(batch)
        day_indices = np.searchsorted(days, series.slots)
        for column, vector in enumerate(vectors.T):
            dot_products = series.totals(series.values * vector[day_indices])
            partial_sums[:, column] += np.bincount(
                day_indices, series.values * dot_products[series.owners], len(days)
            )
    yield pa.record_batch(
        {"day": days}
        | {f"v{column}": values for column, values in enumerate(partial_sums.T)}
    )


def project(
    batches: Iterator[pa.RecordBatch], days: np.ndarray, vector: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each symbol's value count and the dot product of its values with ``vector``."""
    for batch in batches:
        series = PackedSeries(batch)
        dot_products = series.totals(
            series.values * vector[np.searchsorted(days, series.slots)]
        )
        yield pa.record_batch(
            {"symbol": batch["symbol"], "n": series.lengths, "product": dot_products}
        )
