"""Linear models, fitted by MLlib and applied as plain column expressions."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Train/test split: models are trained on bars before this date and evaluated on the rest.
DEFAULT_SPLIT_DATE = date(2024, 1, 1)

# Number of preceding valid bars a symbol needs before a bar can be used as an example.
MIN_HISTORY = 20

# Round coefficients to this many decimals so that distributed summation order does not affect results.
_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        terms = [
            f"{self.intercept!r}D",
            *(f"{weight!r}D * {name}" for name, weight in self.weights.items()),
        ]
        return expr(" + ".join(terms))

    def refit(self, estimator: Estimator, examples: DataFrame) -> Self:
        """Fit a new model on the same features with ``estimator``, or return this one if ``examples`` is empty."""
        if examples.isEmpty():
            return self
        fitted = estimator.fit(
            VectorAssembler(
                inputCols=list(self.weights), outputCol="features"
            ).transform(examples)
        )
        weights = [
            round(float(weight), _DECIMALS) for weight in fitted.coefficients.toArray()
        ]
        return type(self)(
            round(fitted.intercept, _DECIMALS), dict(zip(self.weights, weights))
        )
