import math

import numpy as np
import pytest

from barframe.llm import embedding_dedup
from barframe.llm.embedding_dedup import find_near_duplicates
from barframe.llm.kernels.binary_codes import Quantiser, l2_normalize
from tests.llm.corpora import (
    as_multiset,
    find_component_roots,
    sort_by_id,
    collect_as_multiset,
)

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(rows):
    rows = sort_by_id(rows)
    unit_vectors = l2_normalize(
        np.array([vector for _, vector in rows], np.float32).astype(float)
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(rows), dtype=bool)
    roots = find_component_roots(len(rows), lambda a, b: adjacency[a, b])
    n_links = adjacency.sum(axis=1).tolist()
    return as_multiset(
        (row[0], n_links[i], rows[roots[i]][0], roots[i] == i)
        for i, row in enumerate(rows)
    )


@pytest.mark.parametrize(
    ("bucket_vectors", "block_vectors"),
    [(256, 40), (2, 1024)],
    ids=["tiles", "many bits"],
)
def test_links_match_brute_force_near_threshold(
    spark, monkeypatch, bucket_vectors, block_vectors
):
    monkeypatch.setattr(embedding_dedup, "BUCKET_VECTORS", bucket_vectors)
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", block_vectors)
    rng = np.random.default_rng(0)
    bases = l2_normalize(rng.standard_normal((120, 32)))
    neighbors = make_vectors_at_cosine(rng, bases, rng.uniform(0.895, 0.905, (120, 1)))
    cluster = make_vectors_at_cosine(rng, bases[:1].repeat(200, axis=0), 0.95)
    vectors = np.concatenate(
        [
            bases,
            3 * neighbors,
            make_vectors_at_cosine(rng, neighbors, 0.91),
            cluster,
            bases[:5],
            bases[:2],
        ]
    ).tolist()
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    result = find_near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    assert collect_as_multiset(result, *COLUMNS) == brute_force_dedup(rows)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(100 + i, vector) for i, vector in enumerate(invalid_vectors)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (None, [1e300, 1e299]),
        (2, [1e-300, 0.0]),
        (3, [1.0, 0.0, 0.0]),
    ]
    rows += [(4, [2.0]), (5, [3.0]), (6, [-1.0])]
    expected += [
        (1, 3, 1, True),
        (1, 3, 1, False),
        (None, 3, 1, False),
        (2, 3, 1, False),
        (3, 0, 3, True),
    ]
    expected += [(4, 1, 4, True), (5, 1, 4, False), (6, 0, 6, True)]
    result = find_near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )
    assert collect_as_multiset(result, *COLUMNS) == as_multiset(expected)


@pytest.mark.parametrize("cosine", [0.0, 0.9])
def test_estimates_are_unbiased_with_reported_standard_error(cosine):
    rng = np.random.default_rng(1)
    left = l2_normalize(np.eye(1, 64) + 0.01)
    right = make_vectors_at_cosine(rng, left, cosine)
    z_scores = []
    for seed in range(400):
        quantiser = Quantiser(64, 4, 0.9, 0.1, seed)
        estimate, std_error = quantiser.estimate(
            quantiser.encode(left), quantiser.encode(right), cosine
        )
        z_scores.append((estimate.item() - cosine) / std_error.item())
    assert abs(np.mean(z_scores)) < 0.2 and 0.85 < np.std(z_scores) < 1.15


@pytest.mark.parametrize("band_bits", [4, 12, 22])
def test_lsh_recall_meets_target_across_band_sizes(band_bits):
    rng = np.random.default_rng(2)
    left = l2_normalize(rng.standard_normal((5000, 64)))
    quantiser = Quantiser(64, band_bits, 0.9, 0.02, 0)
    keys = [
        quantiser.band_keys(quantiser.encode(side))
        for side in (left, make_vectors_at_cosine(rng, left, 0.9))
    ]
    assert np.equal(*keys).any(axis=1).mean() > 0.97
