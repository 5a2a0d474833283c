"""Machine learning queries that fit models across all symbols."""

from pyspark.sql import DataFrame, SparkSession

from barframe.jobs import learning
from barframe.models import clustering, factor
from barframe.sinks.scratch import new_scratch_path
from barframe.sources.tables import read_bars, read_tables


def leading_market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the leading common factor of daily returns."""
    return factor.compute_leading_factor(read_bars(spark, data_dir))


def forecast_next_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each bar's high-low range from 2024 onward, using a model trained on earlier bars."""
    return learning.forecast_ranges(
        read_bars(spark, data_dir), new_scratch_path(spark, "range-forecast")
    )


def predict_next_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each bar's probability of closing above its open from 2024 onward, training on earlier bars."""
    return learning.predict_directions(
        read_bars(spark, data_dir), new_scratch_path(spark, "direction-forecast")
    )


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into five clusters by volatility, liquidity and price level."""
    return clustering.cluster_symbols(read_bars(spark, data_dir))


def infer_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the sector of each unlabelled or held-out catalog symbol from price co-movement."""
    bars, catalog = read_tables(spark, data_dir, "daily_bars", "symbol_catalog")
    return learning.infer_sectors(bars, catalog, new_scratch_path(spark, "sectors"))


def detect_market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar with a calm or turbulent market regime, learned from returns, ranges and volumes."""
    return learning.detect_regimes(
        read_bars(spark, data_dir), new_scratch_path(spark, "regimes")
    )


def score_bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each bar to surface bad prints and unrecorded splits."""
    bars, actions = read_tables(spark, data_dir, "daily_bars", "corporate_actions")
    return learning.score_anomalies(bars, actions, new_scratch_path(spark, "anomalies"))
