"""Tests for the models on held-out data, synthetic data with known ground truth, and degenerate data."""

import tracemalloc
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from barframe.jobs import learning
from barframe.kernels import markov
from barframe.models import clustering, factor, sectors
from barframe.models.regimes import FEATURES
from barframe.sources.tables import read_bars, read_tables
from tests.comparison import assert_same_rows
from tests.markets import (
    bars_with_returns,
    make_bars_from_closes,
    make_dataframe,
    read_pandas,
    return_matrix,
    weekdays,
)

SPLIT = date(2024, 1, 1)


def with_lag_features(bars, target):
    """Add ``target``, its lag and its mean over the previous 20 bars, dropping each symbol's first 20 bars."""
    bars = bars.assign(value=target).sort_values("bar_date")
    values = bars.groupby("symbol").value
    rolling_mean = values.transform(lambda series: series.shift().rolling(20).mean())
    return bars.assign(previous=values.shift(), recent=rolling_mean)[
        values.cumcount() >= 20
    ]


def scored_cases(examples, predictions):
    test_set = examples[examples.bar_date >= SPLIT]
    assert len(test_set) == predictions.count() > 0
    scored = test_set.merge(
        predictions.toPandas(), on=["symbol", "bar_date"], validate="1:1"
    )
    assert len(scored) == len(test_set)
    return scored


def test_range_forecast_beats_lag_baseline_and_is_on_par_with_rolling_mean(
    spark, market, tmp_path
):
    bars = read_pandas(market).query("0 < low_price <= high_price")
    examples = with_lag_features(
        bars, (bars.high_price - bars.low_price) / bars.low_price * 100
    )
    scored = scored_cases(
        examples, learning.forecast_ranges(read_bars(spark, market), tmp_path)
    )
    errors = [
        (scored.value - scored[name]).abs().mean()
        for name in ("predicted_range_pct", "previous", "recent")
    ]
    np.testing.assert_allclose(scored.range_pct, scored.value)
    assert scored.predicted_range_pct.between(0, 1e9).all()
    assert errors[0] <= 0.9 * errors[1] and errors[0] <= 1.02 * errors[2]
    assert list(pd.read_parquet(tmp_path / "evaluation").iloc[0]) == pytest.approx(
        [len(scored), *errors]
    )


def test_direction_log_loss_is_no_worse_than_baseline(spark, sample, tmp_path):
    bars = read_pandas(sample).query("open_price > 0 and close_price > 0")
    examples = with_lag_features(
        bars, (bars.close_price > bars.open_price).astype(float)
    )
    scored = scored_cases(
        examples, learning.predict_directions(read_bars(spark, sample), tmp_path)
    )
    baseline = scored.previous.map(
        examples[examples.bar_date < SPLIT].groupby("previous").value.mean()
    )
    losses = [
        -np.log(probability.where(scored.rose, 1 - probability)).mean()
        for probability in (scored.rise_probability, baseline)
    ]
    assert (scored.rose == scored.value).all()
    assert losses[0] <= losses[1] + 0.002
    assert list(pd.read_parquet(tmp_path / "evaluation").iloc[0]) == pytest.approx(
        [len(scored), *losses]
    )


@pytest.mark.parametrize("job", [learning.forecast_ranges, learning.predict_directions])
def test_predictions_have_no_leakage_from_current_or_future_bars(
    spark, sample, tmp_path, job
):
    def predict(bars, subdir):
        return (
            job(bars, tmp_path / subdir)
            .where("bar_date <= '2024-02-01'")
            .drop("range_pct", "rose")
        )

    bars = read_bars(spark, sample)
    multiplier = expr("IF(bar_date >= '2024-02-01', 1.03, 1)")
    altered = bars.withColumns(
        {name: multiplier * bars[name] for name in ("high_price", "close_price")}
    ).repartition(5)
    assert_same_rows(
        predict(altered, "altered"), predict(bars, "original"), tolerance=0
    )


@pytest.mark.parametrize(
    "start", [date(2023, 11, 1), SPLIT], ids=["one outcome only", "nothing to train on"]
)
def test_predictions_stay_in_range_on_degenerate_data(spark, tmp_path, start):
    bars = make_dataframe(
        spark, "daily_bars", make_bars_from_closes("RISING", [11] * 100, start)
    )
    assert learning.forecast_ranges(
        bars, tmp_path / "a"
    ).first().predicted_range_pct == pytest.approx(50, rel=1e-4)
    assert (
        0.5
        <= learning.predict_directions(bars, tmp_path / "b").first().rise_probability
        < 1
    )


def assert_leading_factor(result, returns):
    returns = returns.loc[:, (returns.count() >= 60) & (returns.nunique() > 1)]
    _, singular_values, singular_vectors = np.linalg.svd(
        ((returns - returns.mean()) / returns.std()).fillna(0), full_matrices=False
    )
    actual = result.toPandas().set_index("symbol").sort_index()
    assert actual.n_returns.to_dict() == returns.count().to_dict()
    np.testing.assert_allclose(
        actual.loading[returns.columns],
        singular_vectors[0] * np.sign(singular_vectors[0].sum()),
        atol=1e-6,
    )
    np.testing.assert_allclose(
        actual.explained_share,
        singular_values[0] ** 2 / (singular_values**2).sum(),
        rtol=1e-10,
    )


def test_leading_factor_matches_first_singular_vector(spark, market):
    assert_leading_factor(
        factor.compute_leading_factor(read_bars(spark, market)),
        return_matrix(read_pandas(market)),
    )


@pytest.mark.parametrize("symbols", [1, 150])
def test_leading_factor_of_pure_noise(spark, symbols):
    returns = pd.DataFrame(
        np.random.default_rng(0).normal(size=(200, symbols)), weekdays(200)
    ).add_prefix("S")
    assert_leading_factor(
        factor.compute_leading_factor(
            make_dataframe(spark, "daily_bars", bars_with_returns(returns))
        ),
        returns,
    )


def test_clusters_are_compact_converged_and_deterministic(spark, market):
    bars = read_pandas(market).query(
        "0 < low_price <= high_price and close_price > 0 and volume >= 0"
    )
    features = {
        "range_pct": (bars.high_price - bars.low_price) / bars.low_price * 100,
        "log_volume": np.log1p(bars.volume),
        "log_close": np.log(bars.close_price),
    }
    expected = (
        pd.DataFrame(features)
        .groupby(bars.symbol)
        .mean()[bars.groupby("symbol").size() >= 20]
    )
    result = clustering.cluster_symbols(read_bars(spark, market))
    actual = result.toPandas().set_index("symbol").sort_index()
    pd.testing.assert_frame_equal(actual.drop(columns="cluster_no"), expected)

    points = (expected - expected.mean()) / expected.std(ddof=0)
    centroids = points.groupby(actual.cluster_no).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(points)), actual.cluster_no]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    assert (assigned_distances**2).sum() <= 0.55 * (points**2).to_numpy().sum()
    assert_same_rows(
        clustering.cluster_symbols(read_bars(spark, market).repartition(7)), result
    )


@pytest.mark.parametrize("levels", [[3, 3], [3, 3, 4, 4.001]])
def test_fewer_distinct_points_than_clusters(spark, levels):
    bars = [
        bar
        for index, level in enumerate(levels)
        for bar in make_bars_from_closes(f"S{index}", [level] * 20)
    ]
    actual = clustering.cluster_symbols(
        make_dataframe(spark, "daily_bars", bars)
    ).toPandas()
    assert sorted(actual.groupby("log_close").cluster_no.max()) == list(
        range(len(set(levels)))
    )


def test_held_out_sectors_are_predicted_without_label_leakage(
    spark, large_sample, tmp_path
):
    bars, catalog = read_tables(spark, large_sample, "daily_bars", "symbol_catalog")
    predictions = learning.infer_sectors(bars, catalog, tmp_path)
    actual = predictions.toPandas()
    catalog_pdf = read_pandas(large_sample, "symbol_catalog")
    eligible = catalog_pdf[
        catalog_pdf.symbol.map(return_matrix(read_pandas(large_sample)).count()) >= 60
    ]
    assert sorted(actual.symbol) == sorted(
        eligible.symbol[eligible.sector.isna() | (eligible.ordinal % 5 == 0)]
    )
    held_out = actual.dropna()
    accuracy = (held_out.sector == held_out.predicted_sector).mean()
    assert len(held_out) >= 50 and accuracy >= 0.8
    assert list(pd.read_parquet(tmp_path / "evaluation").iloc[0]) == pytest.approx(
        [len(held_out), accuracy]
    )
    mislabelled = catalog.withColumn(
        "sector", expr("IF(ordinal % 5 = 0, 'wrong', sector)")
    )
    assert_same_rows(
        sectors.infer_sectors(bars, mislabelled).drop("sector"),
        predictions.drop("sector"),
    )


@pytest.mark.parametrize("known", ["energy", None])
def test_sector_inference_without_overlapping_dates(spark, known):
    bars = make_dataframe(
        spark,
        "daily_bars",
        make_bars_from_closes("OLD", range(70), date(2020, 1, 1))
        + make_bars_from_closes("NEW", [10] * 70),
    )
    catalog = make_dataframe(
        spark,
        "symbol_catalog",
        [("OLD", "Old", 1, None, known), ("NEW", "New", 2, None, None)],
    )
    assert (
        sectors.infer_sectors(bars, catalog)
        .where("symbol = 'NEW'")
        .first()
        .predicted_sector
        == known
    )


def random_walk(symbol, volatilities, rng):
    """Generate valid OHLCV bars whose returns, ranges and volumes scale with each day's volatility."""
    bars, close = [], 50.0
    for day, volatility in zip(weekdays(len(volatilities)), volatilities):
        open_price = close * np.exp(0.3 * volatility * rng.normal())
        close = open_price * np.exp(volatility * rng.normal())
        high_factor, low_factor = np.exp(0.5 * volatility * np.abs(rng.normal(size=2)))
        volume = 1e7 * volatility * rng.lognormal(sigma=0.4)
        bars.append(
            [
                symbol,
                day,
                open_price,
                max(open_price, close) * high_factor,
                min(open_price, close) / low_factor,
                close,
                volume,
            ]
        )
    return bars


def test_detects_synthetic_regimes_for_low_and_high_volatility_symbols(spark, tmp_path):
    rng = np.random.default_rng(0)
    bars = []
    ground_truth = []
    for index in range(20):
        is_turbulent = (np.arange(400) + 13 * index) % 100 < 35
        bars += random_walk(
            f"S{index:02d}", 0.002 * (index + 2) * np.where(is_turbulent, 2.5, 1), rng
        )
        ground_truth += list(is_turbulent)
    for bar in bars[::17]:
        bar[2:] = [None] * 5
    bars += [("STILL", day, 5, 5, 5, 5, 0) for day in weekdays(50)]
    labels = learning.detect_regimes(
        make_dataframe(spark, "daily_bars", bars), tmp_path
    )
    actual = labels.toPandas().sort_values(["symbol", "bar_date"])
    assert len(actual) == len(bars) and actual.turbulent_probability.between(0, 1).all()
    assert (
        (actual.regime[: len(ground_truth)] == "turbulent") == ground_truth
    ).mean() > 0.93
    assert set(actual.regime[actual.symbol == "STILL"]) == {"calm"}


def make_feature_batch(lengths):
    """Build an Arrow record batch of synthetic features for series of the given lengths."""
    values = np.random.default_rng(0).normal(size=(len(FEATURES), sum(lengths)))
    features = pa.ListArray.from_arrays(
        np.cumsum([0, *lengths]), pa.StructArray.from_arrays(values, FEATURES)
    )
    return pa.record_batch(
        {
            "symbol": [f"S{index:04d}" for index in range(len(lengths))],
            "features": features,
        }
    )


TWO_STATE_MODEL = markov.MarkovModel(
    np.array([[0.9, 0.1], [0.2, 0.8]]), np.eye(2, 3), np.ones((2, 3)), np.ones(3)
)


@pytest.mark.parametrize("kernel", [markov.expected_sums, markov.state_chances])
def test_markov_kernel_peak_memory_is_bounded_on_large_batch(kernel):
    batch = make_feature_batch([200, 500, 800] * 700)
    tracemalloc.start()
    try:
        assert sum(map(len, kernel(iter([batch]), TWO_STATE_MODEL))) > 0
        assert tracemalloc.get_traced_memory()[1] < 60_000_000
    finally:
        tracemalloc.stop()


def test_regime_sums_and_probabilities_are_independent_of_chunk_size(monkeypatch):
    batch = make_feature_batch([30, 1, 250, 7, 99, 30, 2])
    sums = []
    probabilities = []
    for chunk_size in (10_000, 40):
        monkeypatch.setattr(markov, "_BARS_AT_ONCE", chunk_size)
        sums.append(
            sum(
                chunk["value"].to_numpy()
                for chunk in markov.expected_sums(iter([batch]), TWO_STATE_MODEL)
            )
        )
        posteriors = pa.Table.from_batches(
            markov.state_chances(iter([batch]), TWO_STATE_MODEL)
        ).sort_by("symbol")
        probabilities.append(np.concatenate(posteriors["chances"].to_numpy()))
    assert sums[1] == pytest.approx(sums[0], rel=1e-12) and probabilities[
        1
    ] == pytest.approx(probabilities[0], rel=1e-12)


def test_injected_anomalies_are_detected_and_classified(spark, tmp_path):
    rng = np.random.default_rng(0)
    days = weekdays(200)
    series = {
        symbol: random_walk(symbol, [0.015] * 200, rng)
        for symbol in "CLOSE BAR SPLIT KNOWN CRASH FINE".split()
    }

    def scale_prices(bars, multiplier):
        for bar in bars:
            bar[2:6] = [price * multiplier for price in bar[2:6]]

    series["CLOSE"][50][5] *= 100
    scale_prices(series["BAR"][60:61], 10)
    scale_prices(series["SPLIT"][70:], 1 / 3)
    scale_prices(series["KNOWN"][80:], 1 / 2)
    scale_prices(series["CRASH"][90:], 0.8)
    bars = make_dataframe(
        spark,
        "daily_bars",
        [bar for symbol_bars in series.values() for bar in symbol_bars],
    )
    actions = make_dataframe(
        spark, "corporate_actions", [("KNOWN", days[80], "split", 2)]
    )
    anomalies = (
        learning.score_anomalies(bars, actions, tmp_path).where("is_anomaly").collect()
    )
    assert {(row.symbol, row.bar_date, row.likely_cause) for row in anomalies} == {
        ("CLOSE", days[50], "bad_print"),
        ("BAR", days[60], "bad_print"),
        ("SPLIT", days[70], "unrecorded_split"),
        ("CRASH", days[90], "price_jump"),
    }


def test_every_edge_case_bar_has_regime_and_anomaly_score(spark, awkward, tmp_path):
    bars, actions = read_tables(spark, awkward, "daily_bars", "corporate_actions")
    regimes = learning.detect_regimes(bars, tmp_path / "regimes").where(
        "turbulent_probability BETWEEN 0 AND 1"
    )
    scores = learning.score_anomalies(bars, actions, tmp_path / "scores").where(
        "anomaly_score BETWEEN 0 AND 1e9"
    )
    for result in (regimes, scores):
        assert_same_rows(
            result.select("symbol", "bar_date"), bars.select("symbol", "bar_date")
        )
