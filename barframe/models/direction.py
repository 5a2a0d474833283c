"""Logistic regression on preceding bars to predict the probability that a bar closes above its open."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, exp, expr, lag, row_number

from barframe.functions.prices import bar_return
from barframe.functions.stats import clamp
from barframe.functions.windows import symbol_date_window, previous
from barframe.models.linear import MIN_HISTORY, LinearModel
from barframe.schemas import BAR_KEY
from barframe.sinks.scratch import materialize

# Whether the previous bar rose; its return over the recent mean absolute return; the recent fraction of flat bars.
_FEATURES = ("last_rose", "last_move", "flat_share")

_DEFAULT_MODEL = LinearModel(0.0, dict.fromkeys(_FEATURES, 0.0))

# Clip returns to this magnitude, in percent, to limit the influence of bad prints.
_MAX_RETURN = 10.0

# Pseudocount added to both labels of each feature combination, which keeps the coefficients finite.
_PRIOR_WEIGHT = 0.01


def build_examples(bars: DataFrame) -> DataFrame:
    """Build labels and lagged features from bars with a positive open and close, dropping the warm-up period."""
    lookback_window = previous(MIN_HISTORY)
    history_columns = {
        "last_rose": lag(expr("double(rose)")).over(symbol_date_window()),
        "last_return": lag("move").over(symbol_date_window()),
        "typical_return": avg(F.abs("move")).over(lookback_window),
        "flat_share": avg(expr("double(move = 0)")).over(lookback_window),
        "bar_no": row_number().over(symbol_date_window()),
    }
    last_move = clamp(
        expr("rint(4 * last_return / (typical_return + 0.01)) / 4"), -3.0, 3.0
    )
    return (
        bars.filter("open_price > 0 AND close_price > 0")
        .withColumn("rose", expr("close_price > open_price"))
        .withColumn("move", clamp(bar_return(), -_MAX_RETURN, _MAX_RETURN))
        .withColumns(history_columns)
        .filter(f"bar_no > {MIN_HISTORY}")
        .withColumn("last_move", last_move)
        .select(*BAR_KEY, "rose", *_FEATURES)
    )


def train(training_examples: DataFrame) -> LinearModel:
    """Fit the model. With no training examples, it always predicts a probability of 0.5.

    There are only about a thousand distinct feature combinations. Examples are aggregated once per
    combination, so the optimizer iterates over weighted counts instead of the full dataset.
    """
    weighted_labels = f"stack(2, 1D, rises + {_PRIOR_WEIGHT}D, 0D, falls + {_PRIOR_WEIGHT}D) AS (label, weight)"
    counts = (
        training_examples.groupBy(*_FEATURES)
        .agg(expr("count_if(rose) AS rises"), expr("count_if(NOT rose) AS falls"))
        .selectExpr(*_FEATURES, weighted_labels)
    )
    return _DEFAULT_MODEL.refit(
        LogisticRegression(weightCol="weight", regParam=1e-3),
        materialize(counts, "outcomes"),
    )


def predict(model: LinearModel, examples: DataFrame) -> DataFrame:
    """Add ``rise_probability``, which is never exactly 0 or 1."""
    return examples.withColumn(
        "rise_probability", 1 / (1 + exp(-clamp(model.score(), -20.0, 20.0)))
    )


def evaluate(predictions: DataFrame, training_examples: DataFrame) -> DataFrame:
    """Compute the mean log loss of the model and of a baseline: the training rise rate per previous direction."""
    base_rates = training_examples.groupBy("last_rose").agg(
        expr("avg(double(rose)) AS share")
    )

    def log_loss(probability: str) -> str:
        return f"-avg(ln(greatest(IF(rose, {probability}, 1 - {probability}), 1e-15)))"

    # Broadcast the base rates, which have at most two rows.
    return predictions.join(broadcast(base_rates), "last_rose", "left").selectExpr(
        "count(*) AS n_cases",
        f"{log_loss('rise_probability')} AS model_log_loss",
        f"{log_loss('coalesce(share, 0.5)')} AS baseline_log_loss",
    )
