"""Binary quantisation of randomly rotated vectors, for estimating cosine similarity with known error (Gao and Long,
"RaBitQ: quantizing high-dimensional vectors with a theoretical error bound", 2024).

A code stores the sign bits of the rotated unit vector and a correction factor: the cosine between that vector and its
signs. Rotating the signs back and dividing by the factor reconstructs the vector up to an orthogonal, zero-mean
error. Since both vectors of a pair are quantised here, each gets two codes under independent rotations. The dot
product of one vector's first reconstruction with the other's second is then an unbiased estimate.
"""

import math

import numpy as np
import pyarrow as pa

from barframe.llm.kernels import ragged

MIN_CODE_BITS = 256

CANDIDATE_SCHEMA = "tile long, key long, copies long, partners binary"
VERIFIED_SCHEMA = "key long, n_links long, root long"


class Quantiser:
    """A binary quantiser holding the random rotations and LSH band bit positions for one vector ``dimension``.

    Two vectors are compared if they match on any band of ``band_bits`` bits. The band count is chosen so that a pair
    with a cosine similarity of exactly ``threshold`` matches on none with probability at most ``miss_chance``.
    """

    def __init__(
        self,
        dimension: int,
        band_bits: int,
        threshold: float,
        miss_chance: float,
        seed: int,
    ) -> None:
        rng = np.random.default_rng([seed, dimension])
        self.n_bits = max(MIN_CODE_BITS, 64 * math.ceil(dimension / 64))
        self._dimension = dimension
        self._rotations = [
            _random_orthonormal_matrix(rng, self.n_bits, dimension) for _ in range(2)
        ]
        self._layout = np.dtype(
            [("factor", "<f4", 2), ("signs", "u1", (2, self.n_bits // 8))]
        )
        n_bands = _compute_band_count(
            2 * self.n_bits, band_bits, threshold, miss_chance
        )
        self._bands = np.array(
            [
                rng.choice(2 * self.n_bits, band_bits, replace=False)
                for _ in range(n_bands)
            ]
        )

    def encode(self, vectors: np.ndarray) -> pa.Array:
        """Encode each row as two codes packed into one binary value."""
        unit_vectors = l2_normalize(vectors)
        codes = np.empty(len(vectors), self._layout)
        for side, rotation in enumerate(self._rotations):
            rotated = unit_vectors @ rotation.T
            codes["signs"][:, side] = np.packbits(rotated > 0, axis=1)
            codes["factor"][:, side] = np.abs(rotated).sum(axis=1) / math.sqrt(
                self.n_bits
            )
        return ragged.binary_array(
            codes.view(np.uint8), codes.itemsize * np.arange(len(codes) + 1)
        )

    def band_keys(self, codes: pa.Array, n_bands: int | None = None) -> np.ndarray:
        """Return each code's band keys, optionally limited to the first ``n_bands``."""
        bits = np.unpackbits(
            self._parse(codes)["signs"].reshape(len(codes), -1), axis=1
        )
        return bits[:, self._bands[:n_bands]] @ (1 << np.arange(self._bands.shape[1]))

    def estimate(
        self, left: pa.Array, right: pa.Array, true_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise cosine estimates and their standard deviations, assuming a similarity of ``true_cosine``."""
        left_vectors, left_variance = self._reconstruct(left, 0)
        right_vectors, right_variance = self._reconstruct(right, 1)
        variance = np.add.outer(left_variance, right_variance)
        variance *= 1 - true_cosine**2
        variance += np.outer((self._dimension - 1) * left_variance, right_variance)
        return left_vectors @ right_vectors.T, np.sqrt(variance, out=variance)

    def _parse(self, codes: pa.Array) -> np.ndarray:
        return ragged.flatten_bytes(codes)[0].view(self._layout)

    def _reconstruct(self, codes: pa.Array, side: int) -> tuple[np.ndarray, np.ndarray]:
        """Return unbiased reconstructions of the unit vectors and each one's error variance along any direction."""
        parsed = self._parse(codes)
        factor = parsed["factor"][:, side]
        signs = (
            2 * np.unpackbits(parsed["signs"][:, side], axis=1).astype(np.float32) - 1
        )
        vectors = (
            signs @ self._rotations[side] / (math.sqrt(self.n_bits) * factor[:, None])
        )
        return vectors, (1 / factor**2 - 1) / (self.n_bits - 1)


class QuantiserCache(dict):
    """A cache of one :class:`Quantiser` per dimension, created lazily from shared ``settings``."""

    def __init__(self, **settings: float) -> None:
        self._settings = settings

    def __missing__(self, dimension: int) -> Quantiser:
        self[dimension] = Quantiser(dimension, **self._settings)
        return self[dimension]

    def encode(self, vectors: pa.Array) -> pa.Array:
        """Return the ``code`` and ``bands`` of each vector. Dimensions may differ between vectors."""
        dimensions = vectors.value_lengths().to_numpy()
        parts = []
        for dimension in np.unique(dimensions).tolist():
            codes = self[dimension].encode(
                as_matrix(vectors.filter(dimensions == dimension))
            )
            keys = self[dimension].band_keys(codes)
            bands = ragged.list_array(
                keys.ravel(), keys.shape[1] * np.arange(len(keys) + 1)
            )
            parts.append(
                pa.record_batch({"code": codes, "bands": bands}).to_struct_array()
            )
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(dimensions, kind="stable"))
        )


def find_candidates(
    tile: pa.Table, quantiser: Quantiser, threshold: float, z_score: float
) -> pa.Table:
    """Return the vectors in a tile that belong to a pair whose upper confidence bound meets ``threshold``.

    ``partners`` is a bitmap over the returned vectors, in key order, that marks the candidate pairs. Pairs that
    match on an earlier band are handled by that band's tile, so no pair is emitted twice.
    """
    tile = tile.sort_by("key")
    codes = tile["code"].combine_chunks()
    block = tile["block"].to_numpy()
    other = tile["other"].to_numpy()
    left = np.flatnonzero(block <= other)
    right = np.flatnonzero(block >= other)
    is_eligible = np.less.outer(left, right) | (block[0] != other[0])
    for keys in quantiser.band_keys(codes, tile["band"][0].as_py()).T:
        is_eligible &= np.not_equal.outer(keys[left], keys[right])
    estimates, stddev = quantiser.estimate(
        codes.take(left), codes.take(right), threshold
    )
    is_candidate = np.zeros((len(tile), len(tile)), bool)
    is_candidate[np.ix_(left, right)] = is_eligible & (
        estimates + z_score * stddev >= threshold
    )

    candidate_rows = np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1))
    bits = np.packbits(is_candidate[np.ix_(candidate_rows, candidate_rows)], axis=1)
    bitmaps = ragged.binary_array(
        bits.ravel(), bits.shape[1] * np.arange(len(bits) + 1)
    )
    return (
        tile.select(["tile", "key", "copies"])
        .take(candidate_rows)
        .append_column("partners", bitmaps)
    )


def verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile's candidate pairs by computing their cosine similarity in double precision.

    For each linked vector, ``n_links`` sums its neighbors' ``copies`` and ``root`` is the smallest key in its connected
    component within the tile. A tile full of near-duplicates therefore yields one row per vector, not per pair.
    """
    tile = tile.sort_by("key")
    keys = tile["key"].to_numpy()
    unit_vectors = l2_normalize(as_matrix(tile["vector"].combine_chunks()))
    bits = ragged.flatten_bytes(tile["partners"])[0].reshape(len(keys), -1)
    adjacency = np.unpackbits(bits, axis=1, count=len(keys)).view(bool)
    for row in np.flatnonzero(bits.any(axis=1)):
        candidates = np.flatnonzero(adjacency[row])
        adjacency[row, candidates] = (
            unit_vectors[candidates] @ unit_vectors[row] >= threshold
        )
    adjacency = adjacency | adjacency.T

    root = np.arange(len(keys), dtype=np.int32)
    prev_root = None
    while not np.array_equal(root, prev_root):
        prev_root = root
        root = np.where(adjacency, root, root[:, None]).min(axis=1)
        root = root[root]
    n_links = adjacency @ tile["copies"].to_numpy()
    return pa.table({"key": keys, "n_links": n_links, "root": keys[root]}).filter(
        n_links > 0
    )


def as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length, first scaling by a power of two to avoid overflow or underflow when squaring."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _random_orthonormal_matrix(
    rng: np.random.Generator, n_bits: int, dimension: int
) -> np.ndarray:
    """Return the leading columns of a uniformly random rotation; the rest have no effect on a zero-padded vector."""
    q, r = np.linalg.qr(rng.standard_normal((n_bits, dimension)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def _compute_band_count(
    n_bits: int, band_bits: int, threshold: float, miss_chance: float
) -> int:
    """Return the number of bands needed to miss a pair at ``threshold`` with probability at most ``miss_chance``.

    Each bit differs with probability angle / pi. Given the Hamming distance, band misses are independent.
    """
    flip_prob = max(math.acos(threshold) / math.pi, 1e-9)
    distance = np.arange(n_bits + 1)
    log_binomial = np.append(0, np.cumsum(np.log(distance[:0:-1] / distance[1:])))
    miss_prob = np.exp(
        log_binomial
        + distance * math.log(flip_prob)
        + (n_bits - distance) * math.log1p(-flip_prob)
    )
    hit_prob = np.prod(
        [
            np.maximum(n_bits - distance - bit, 0) / (n_bits - bit)
            for bit in range(band_bits)
        ],
        axis=0,
    )
    n_bands = 0
    while miss_prob.sum() > miss_chance:
        miss_prob = miss_prob * (1 - hit_prob)
        n_bands = n_bands + 1
    return n_bands
