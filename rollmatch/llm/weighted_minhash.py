"""Improved consistent weighted sampling (Ioffe, 2010), and the weighted Jaccard similarity that it estimates."""

from dataclasses import dataclass
from functools import cache

import numpy as np

from rollmatch.llm.arrays import lookup_sorted, generate_odd_multipliers, splitmix64

_FEATURE_BATCH_SIZE = 256


@dataclass(frozen=True)
class LshBanding:
    """LSH banding scheme: two vectors share a bucket if all ``rows`` samples of any band are equal.

    With the defaults, about 2 in 10,000 pairs are missed at a similarity of 0.8, and fewer at higher similarities.
    """

    bands: int = 16
    rows: int = 4

    def buckets(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        count = self.bands * self.rows
        samples = (
            consistent_weighted_samples(features, weights, count)
            * _hash_multipliers(count)[0, 0]
        )
        return splitmix64(samples.reshape(self.bands, self.rows).sum(axis=1)).view(
            np.int64
        )


def consistent_weighted_samples(
    features: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Return ``count`` hashed samples of a vector of 64-bit features with positive weights.

    The probability that a sample is equal for two vectors is their weighted Jaccard similarity.
    """
    samples = np.zeros(count, np.uint64)
    min_log_a = np.full(count, np.inf, np.float32)
    sample_indices = np.arange(count)
    for start in range(0, len(features), _FEATURE_BATCH_SIZE):
        batch = slice(start, start + _FEATURE_BATCH_SIZE)
        u1, u2, u3, u4, beta = _hash_to_uniforms(features[batch], count)
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)
        t = np.floor(np.log(weights[batch], dtype=np.float32) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_indices = log_a.argmin(axis=1)
        batch_samples = features[batch][min_indices] + t[
            sample_indices, min_indices
        ].astype(np.int64).view(np.uint64)
        samples = np.where(
            log_a[sample_indices, min_indices] < min_log_a, batch_samples, samples
        )
        min_log_a = np.minimum(min_log_a, log_a[sample_indices, min_indices])
    return samples


def elementwise_min_weights(
    features: np.ndarray,
    weights: np.ndarray,
    other_features: np.ndarray,
    other_weights: np.ndarray,
) -> np.ndarray:
    """Return each feature's minimum weight across both vectors. ``other_features`` must be sorted ascending."""
    return np.minimum(
        weights, lookup_sorted(other_features, other_weights, features, 0)
    )


def _hash_to_uniforms(features: np.ndarray, count: int) -> np.ndarray:
    """Return five uniform values in the open interval (0, 1) per sample and feature, determined only by that pair."""
    low_multipliers, high_multipliers = _hash_multipliers(count).astype(np.uint32)[
        ..., None
    ]
    bits = features.astype(np.uint32) * low_multipliers
    bits += (features >> 32).astype(np.uint32) * high_multipliers
    # Constants from the MurmurHash3 finalizer.
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        bits ^= bits >> shift
        bits *= factor
    return (bits >> 8 | 1).astype(np.float32) * np.float32(2**-24)


@cache
def _hash_multipliers(count: int) -> np.ndarray:
    return generate_odd_multipliers(10 * count, 4).reshape(2, 5, count)
