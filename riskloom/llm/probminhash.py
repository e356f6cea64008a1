"""ProbMinHash (Ertl 2020): sketches whose register match rate estimates text similarity.

Each text is represented as a set of word shingles weighted by frequency. Similarity is the
probability Jaccard index, which equals the ordinary Jaccard index when no shingle is repeated.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskloom.llm.batches import Words, sizes_to_offsets, splitmix64, segment_indices
from riskloom.llm.components import merge

# Each register stores 16 bits of the hash of the shingle with the earliest arrival time.
REGISTER_TYPE = np.dtype("<u2")

_HASH_BASE = 0x9E3779B97F4A7C15
_MATRIX_CELLS = 1 << 21

# Pairs exactly at the threshold must match regardless of floating-point rounding.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Shingles:
    """Sorted distinct shingles per text. Text ``t`` spans ``bounds[t]:bounds[t + 1]``."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Build shingles of ``width`` lowercase words. Shorter or empty texts yield one shingle."""
        words = Words.of(pc.utf8_lower(texts))
        word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        # Zero-pad after each text so that shingles do not cross text boundaries.
        padded = np.zeros(len(words.codes) + width * len(texts), np.uint64)
        padded[np.arange(len(words.codes)) + width * words.owners] = word_hashes[
            words.codes
        ]
        rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for i in range(width):
            rolling_hashes = (
                rolling_hashes * np.uint64(_HASH_BASE)
                + padded[i : i + len(rolling_hashes)]
            )

        starts = words.bounds[:-1] + width * np.arange(len(texts))
        counts = np.maximum(np.diff(words.bounds) - width + 1, 1)
        hashes = np.concatenate(
            [np.sort(rolling_hashes[i : i + n]) for i, n in zip(starts, counts)]
        )
        is_new = np.append(True, hashes[1:] != hashes[:-1])
        is_new[sizes_to_offsets(counts)[:-1]] = True
        run_starts = np.flatnonzero(is_new)
        weights = np.diff(run_starts, append=len(hashes))
        return cls(
            hashes[run_starts],
            weights,
            np.searchsorted(run_starts, sizes_to_offsets(counts)),
        )

    def __getitem__(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and weights of the text at the given index."""
        span = slice(self.bounds[text], self.bounds[text + 1])
        return self.hashes[span], self.weights[span]


def compute_sketches(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute ProbMinHash sketches, with one row of registers per text.

    Each shingle generates a Poisson process whose rate is its weight, seeded only by its hash.
    Each arrival is assigned to a random register, which keeps the earliest shingle. A shingle is
    dropped once its elapsed time reaches the largest register time of its text, as it can no longer
    update any register. The cost per text is therefore about
    ``num_shingles + num_registers * log(num_registers)`` draws, not ``num_shingles * num_registers``.
    """
    sizes = np.diff(shingles.bounds)
    text_idx, _ = segment_indices(sizes)
    min_arrivals = np.full((len(sizes), num_registers), np.inf)
    sketches = np.zeros(min_arrivals.size, REGISTER_TYPE)
    seeds = splitmix64(shingles.hashes)
    weights = shingles.weights
    elapsed = np.zeros(len(text_idx))
    num_draws = 0
    while len(seeds):
        # Shingles of short texts need many arrivals, so the number of draws per pass grows.
        draw_idx = np.arange(num_draws, num_draws + num_draws // 2 + 1, dtype=np.uint64)
        bits = splitmix64(draw_idx[:, None] * np.uint64(_HASH_BASE) + seeds)
        time_bits = (bits >> np.uint64(24)).view(np.int64)
        register_bits = bits.view(np.int64) & (2**24 - 1)
        arrivals = np.log((time_bits + 0.5) * 2.0**-40) / -weights
        for intervals in arrivals:
            elapsed = np.add(intervals, elapsed, out=intervals)
        register_idx = (
            (register_bits * num_registers >> 24) + text_idx * num_registers
        ).ravel()
        np.minimum.at(min_arrivals.ravel(), register_idx, arrivals.ravel())
        min_idx = np.flatnonzero(min_arrivals.ravel()[register_idx] == arrivals.ravel())
        sketches[register_idx[min_idx]] = seeds[min_idx % len(seeds)].astype(
            REGISTER_TYPE
        )

        active = np.flatnonzero(elapsed < min_arrivals.max(axis=1)[text_idx])
        seeds = seeds[active]
        weights = weights[active]
        text_idx = text_idx[active]
        elapsed = elapsed[active]
        num_draws = num_draws + len(draw_idx)
    return sketches.reshape(min_arrivals.shape)


def min_matching_registers(threshold: float, num_registers: int) -> int:
    """Return the register match cutoff, which misses about 1 in 100,000 pairs at the threshold."""
    stddev = math.sqrt(num_registers * threshold * (1 - threshold))
    return max(1, math.floor(num_registers * threshold - 4.5 * stddev))


def probability_jaccard(left: tuple, right: tuple) -> float:
    """Compute the exact similarity of two texts, each given as sorted hashes and their weights.

    This is the sum over shared shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``. Sorting
    by ``x / y`` determines which term is larger, so it can be computed with cumulative sums.
    """
    (left_hashes, left_weights), (right_hashes, right_weights) = left, right
    positions = np.minimum(
        np.searchsorted(right_hashes, left_hashes), len(right_hashes) - 1
    )
    is_shared = right_hashes[positions] == left_hashes
    x = left_weights[is_shared]
    y = right_weights[positions[is_shared]]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sum = left_weights.sum() - np.cumsum(x)
    y_prefix_sum = right_weights.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def group_similar(
    shingles: Shingles, is_left: np.ndarray, is_right: np.ndarray, threshold: float
) -> np.ndarray:
    """Label the connected components formed by left-right text pairs that meet the threshold.

    If ``a`` and ``b`` are the fractions of two texts' weights on shared shingles, similarity is at
    most ``1 / (1 / a + 1 / b - 1)``, with equality when no shingle is repeated. Matrix products
    compute this upper bound for all pairs at once, so few pairs need to be verified individually.
    """
    left_idx = np.flatnonzero(is_left)
    right_idx = np.flatnonzero(is_right)
    totals = np.add.reduceat(shingles.weights, shingles.bounds[:-1])
    left_shared, right_shared = _shared_weights(shingles, is_left, is_right)
    with np.errstate(divide="ignore"):
        upper_bound = 1 / (
            totals[left_idx, None] / left_shared + totals[right_idx] / right_shared - 1
        )
    cutoff = threshold - _ROUNDING_TOLERANCE
    rows, columns = np.nonzero(upper_bound >= cutoff)
    src_idx = left_idx[rows]
    dst_idx = right_idx[columns]

    has_unit_weights = totals == np.diff(shingles.bounds)
    is_exact = has_unit_weights[src_idx] & has_unit_weights[dst_idx]
    labels = merge(np.arange(len(totals)), src_idx[is_exact], dst_idx[is_exact])
    for src, dst in zip(src_idx[~is_exact].tolist(), dst_idx[~is_exact].tolist()):
        low, high = sorted((labels[src], labels[dst]))
        if low < high and probability_jaccard(shingles[src], shingles[dst]) >= cutoff:
            labels[labels == high] = low
    return labels


def _shared_weights(
    shingles: Shingles, is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Return each side's total weight on shared shingles, for every left-right pair of texts."""
    text_idx, _ = segment_indices(np.diff(shingles.bounds))
    _, shingle_ids, counts = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    pair_counts = np.bincount(shingle_ids, is_left[text_idx]) * np.bincount(
        shingle_ids, is_right[text_idx]
    )
    is_shared = (counts > 1) & (pair_counts > 0)
    entries = np.flatnonzero(is_shared[shingle_ids])
    columns = np.cumsum(is_shared)[shingle_ids[entries]] - 1

    shared = np.zeros((2, is_left.sum(), is_right.sum()))
    block_width = max(1, min(is_shared.sum(), _MATRIX_CELLS // len(is_left)))
    for start in range(0, is_shared.sum(), block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        matrix = np.zeros((len(is_left), block_width))
        matrix[text_idx[entries[in_block]], columns[in_block] - start] = (
            shingles.weights[entries[in_block]]
        )
        left, right = matrix[is_left], matrix[is_right]
        shared += left @ np.sign(right).T, np.sign(left) @ right.T
    return shared
