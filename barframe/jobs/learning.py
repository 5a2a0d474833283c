"""Model training and scoring jobs. Results are written as tables, and fitted parameters to ``model.json``.

Jobs with ground-truth labels also write and log an ``evaluation`` table.
"""

import logging
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barframe.models import anomalies, direction, range_forecast, regimes, sectors
from barframe.models.linear import DEFAULT_SPLIT_DATE
from barframe.schemas import BAR_KEY
from barframe.sinks.outputs import JobOutputs
from barframe.sinks.scratch import materialize

_log = logging.getLogger(__name__)


def forecast_ranges(
    bars: DataFrame, output: str, split: date = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Train on bars before ``split`` and forecast high-low ranges for bars on or after it."""
    outputs = JobOutputs(output, "forecast_ranges", [bars], split=split)
    train_df, test_df = _train_test_split(range_forecast.cases(bars), split)
    model = range_forecast.train(train_df)
    outputs.write_json("model.json", asdict(model))
    scored = range_forecast.predict(model, test_df)
    predictions = scored.select(*BAR_KEY, "range_pct", "predicted_range_pct")
    return _write_model_results(outputs, predictions, range_forecast.evaluate(scored))


def predict_directions(
    bars: DataFrame, output: str, split: date = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Train on bars before ``split`` and predict the probability of a price rise for bars on or after it."""
    outputs = JobOutputs(output, "predict_directions", [bars], split=split)
    train_df, test_df = _train_test_split(direction.build_examples(bars), split)
    model = direction.train(train_df)
    outputs.write_json("model.json", asdict(model))
    scored = direction.predict(model, test_df)
    return _write_model_results(
        outputs,
        scored.select(*BAR_KEY, "rose", "rise_probability"),
        direction.evaluate(scored, train_df),
    )


def infer_sectors(bars: DataFrame, catalog: DataFrame, output: str) -> DataFrame:
    """Predict sectors for the catalog's unlabelled symbols, and evaluate on a holdout set."""
    outputs = JobOutputs(output, "infer_sectors", [bars, catalog])
    predictions = outputs.write(
        "predictions", lambda: sectors.infer_sectors(bars, catalog)
    )
    return _write_model_results(outputs, predictions, sectors.evaluate(predictions))


def detect_regimes(bars: DataFrame, output: str) -> DataFrame:
    """Fit a model of low- and high-volatility regimes, and write each bar's label to ``regimes``."""
    outputs = JobOutputs(output, "detect_regimes", [bars])
    feature_series = materialize(regimes.build_feature_series(bars), "regime-features")
    model = regimes.train(feature_series)
    outputs.write_json("model.json", regimes.describe_regimes(model))
    return outputs.write("regimes", regimes.predict_regimes(model, feature_series))


def score_anomalies(bars: DataFrame, actions: DataFrame, output: str) -> DataFrame:
    """Fit the anomaly detection model and write each bar's anomaly score to ``scores``."""
    outputs = JobOutputs(output, "score_anomalies", [bars, actions])
    z_scores = materialize(
        anomalies.compute_robust_z_scores(bars, actions), "deviations"
    )
    covariance = anomalies.train(z_scores)
    outputs.write_json(
        "model.json",
        {"features": anomalies.FEATURES, "covariance": covariance.tolist()},
    )
    return outputs.write("scores", anomalies.score(covariance, z_scores))


def _train_test_split(examples: DataFrame, split: date) -> tuple[DataFrame, DataFrame]:
    examples = materialize(examples, "cases")
    is_train = col("bar_date") < split
    return examples.filter(is_train), examples.filter(~is_train)


def _write_model_results(
    outputs: JobOutputs, predictions: DataFrame, evaluation: DataFrame
) -> DataFrame:
    written = outputs.write_all(predictions=predictions, evaluation=evaluation)
    if _log.isEnabledFor(logging.INFO):
        _log.info("evaluation: %s", written["evaluation"].first().asDict())
    return written["predictions"]
