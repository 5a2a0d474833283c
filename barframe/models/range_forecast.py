"""Forecasting a bar's high-low range from preceding ranges.

To capture volatility clustering, the model regresses on the mean log range over several horizons,
from the previous bar to the full history (Corsi, "A simple approximate long-memory model of
realized volatility", 2009). The log transform reduces the influence of bad prints and makes the
forecast a median, which keeps the absolute error low.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, exp, expr, greatest, lag, lit, row_number

from barframe.functions.prices import percent_change
from barframe.functions.windows import symbol_date_window, previous
from barframe.models.linear import MIN_HISTORY, LinearModel
from barframe.schemas import BAR_KEY

# Number of preceding bars that each feature averages; None means the full history.
_HORIZONS = {
    "level_1": 1,
    "level_3": 3,
    "level_10": 10,
    "level_20": 20,
    "level_all": None,
}

# Offset added to the percent range to avoid log(0).
_RANGE_OFFSET = 0.1

_DEFAULT_MODEL = LinearModel(0.0, dict.fromkeys(_HORIZONS, 1 / len(_HORIZONS)))


def cases(bars: DataFrame) -> DataFrame:
    """Build labels and lagged features from bars with 0 < low <= high, dropping the warm-up period."""
    history_columns = {
        name: avg("label").over(previous(horizon))
        for name, horizon in _HORIZONS.items()
    } | {
        "last_range": lag("range_pct").over(symbol_date_window()),
        "mean_range": avg("range_pct").over(previous(MIN_HISTORY)),
        "bar_no": row_number().over(symbol_date_window()),
    }
    return (
        bars.filter("low_price > 0 AND low_price <= high_price")
        .select(*BAR_KEY, percent_change("low_price", "high_price").alias("range_pct"))
        .withColumn("label", expr(f"ln(range_pct + {_RANGE_OFFSET})"))
        .withColumns(history_columns)
        .filter(f"bar_no > {MIN_HISTORY}")
        .drop("bar_no")
    )


def train(training_examples: DataFrame) -> LinearModel:
    """Fit by least squares in a single pass. With no training examples, all horizons get equal weight."""
    return _DEFAULT_MODEL.refit(
        LinearRegression(solver="normal", regParam=1e-3), training_examples
    )


def predict(model: LinearModel, examples: DataFrame) -> DataFrame:
    """Add ``predicted_range_pct``."""
    return examples.withColumn(
        "predicted_range_pct", greatest(exp(model.score()) - _RANGE_OFFSET, lit(0.0))
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of the previous-range and rolling-mean baselines."""
    return predictions.selectExpr(
        "count(*) AS n_cases",
        "avg(abs(range_pct - predicted_range_pct)) AS model_error",
        "avg(abs(range_pct - last_range)) AS last_range_error",
        "avg(abs(range_pct - mean_range)) AS mean_range_error",
    )
