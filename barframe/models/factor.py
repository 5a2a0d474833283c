"""The leading common factor of all symbols' returns: their first principal component.

The standardized return matrix has an unbounded number of columns, one per symbol, but only one row
per calendar date. The solver therefore keeps date-indexed vectors on the driver, and Spark
multiplies them by the distributed matrix. Per-symbol data is never collected.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit, stddev_samp, unix_date

from barframe.functions.stats import has_multiple_values
from barframe.kernels.projection import gram_products, project
from barframe.operators.indicators import get_non_null_returns
from barframe.plans.tiles import packed, unpacked
from barframe.sinks.scratch import materialize

_VECTORS_PER_PASS = 4
_MAX_BASIS = 48
_MAX_PASSES = 500

# Convergence tolerance for the factor, and the relative residual at which only rounding error remains.
_TOLERANCE = 1e-7
_NOISE_FLOOR = 1e-11


def compute_leading_factor(bars: DataFrame, min_returns: int = 60) -> DataFrame:
    """Compute each symbol's ``loading`` on the leading factor, and the factor's explained variance ratio.

    Symbols need at least ``min_returns`` returns, not all equal; missing returns are mean-imputed.
    The loadings have unit norm and a non-negative sum.
    """
    series = materialize(
        _standardize_returns(bars, min_returns), "standardized-returns"
    )
    daily_stats = (
        unpacked(series)
        .groupBy("slot")
        .agg(F.sum("value"), F.sum(expr("value * value")))
    )
    days, daily_sums, sums_of_squares = map(
        np.asarray, daily_stats.toArrow().sort_by("slot").columns
    )
    vector, explained_ratio = daily_sums, 0.0
    if len(days):
        eigenvalue, eigenvector = _compute_leading_eigenpair(series, days, daily_sums)
        vector = (
            np.copysign(1.0, daily_sums @ eigenvector)
            * eigenvector
            / np.sqrt(eigenvalue)
        )
        explained_ratio = float(eigenvalue / sums_of_squares.sum())
    loadings = series.mapInArrow(
        partial(project, days=days, vector=vector),
        "symbol string, n bigint, product double",
    )
    return loadings.toDF("symbol", "n_returns", "loading").withColumn(
        "explained_share", lit(explained_ratio)
    )


def _standardize_returns(bars: DataFrame, min_returns: int) -> DataFrame:
    return (
        get_non_null_returns(bars)
        .groupBy("symbol")
        .agg(
            *packed(unix_date("bar_date"), "return_pct"),
            avg("return_pct").alias("mean"),
            stddev_samp("return_pct").alias("spread"),
            has_multiple_values("return_pct").alias("varies"),
        )
        .filter(f"varies AND size(values) >= {min_returns}")
        .selectExpr(
            "symbol",
            "slots",
            "transform(values, value -> (value - mean) / spread) AS values",
        )
    )


def _compute_leading_eigenpair(
    series: DataFrame, days: np.ndarray, initial_vector: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the largest eigenvalue of ``A @ A.T`` and its eigenvector by block Krylov iteration.

    Each pass over the data costs the same, so earlier products are retained and combined by
    Rayleigh-Ritz projection. This takes far fewer passes than power iteration.
    """
    random_vectors = np.random.default_rng(0).standard_normal(
        (len(days), _VECTORS_PER_PASS - 1)
    )
    block = np.column_stack([initial_vector, random_vectors])
    basis = products = np.empty((len(days), 0))
    for _ in range(_MAX_PASSES):
        block = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        products = np.hstack([products, _multiply_gram_matrix(series, days, block)])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ products)
        top_vectors = eigenvectors[:, -_VECTORS_PER_PASS:]
        block = (
            products @ top_vectors
            - basis @ top_vectors * eigenvalues[-_VECTORS_PER_PASS:]
        )
        eigengap = eigenvalues[-1] - eigenvalues[-2]
        if np.linalg.norm(block[:, -1]) <= max(
            _TOLERANCE * eigengap, _NOISE_FLOOR * eigenvalues[-1]
        ):
            return eigenvalues[-1], basis @ top_vectors[:, -1]
        if basis.shape[1] >= _MAX_BASIS:
            restart_vectors = eigenvectors[:, -_MAX_BASIS // 2 :]
            basis = basis @ restart_vectors
            products = products @ restart_vectors
    raise ArithmeticError(f"the leading factor did not settle in {_MAX_PASSES} passes")


def _multiply_gram_matrix(
    series: DataFrame, days: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    vector_columns = [f"v{column}" for column in range(vectors.shape[1])]
    schema = ", ".join(["day int", *(f"{name} double" for name in vector_columns)])
    partial_products = series.drop("symbol").mapInArrow(
        partial(gram_products, days=days, vectors=vectors), schema
    )
    return np.column_stack(
        partial_products.groupBy("day")
        .sum(*vector_columns)
        .toArrow()
        .sort_by("day")
        .columns[1:]
    )
