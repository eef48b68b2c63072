"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", TKDE 2020).

The first byte of a hash selects one of 256 buckets. Each bucket stores its minimum remainder as a
16-bit register: six bits count the leading zeros and ten hold the bits that follow the leading one.
A register of 0 marks an empty bucket.
"""

import numpy as np

from reeltally.llm.arrays import GOLDEN_RATIO_64, mix64

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

_REMAINDER_BITS = 53


def build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return sketch registers indexed by set and bucket. Each set's hashes must be sorted."""
    n_sets = len(offsets) - 1
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
    cells = np.repeat(np.arange(n_sets) * BUCKETS, np.diff(offsets)) + buckets
    min_idx = np.flatnonzero(np.diff(cells, prepend=-1))
    remainders = (
        hashes[min_idx] << np.uint64(BUCKET_BITS) >> np.uint64(64 - _REMAINDER_BITS)
    )
    fractions, exponents = np.frexp((remainders | np.uint64(1)).astype(np.float64))
    mantissas = ((2 * fractions - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((n_sets, BUCKETS), np.uint16)
    registers.put(
        cells[min_idx], (_REMAINDER_BITS + 1 - exponents) << MANTISSA_BITS | mantissas
    )
    return registers


def registers_per_band(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band width that meets ``miss_rate`` at similarity ``threshold``."""
    widths = range(1, BUCKETS + 1)
    valid = [
        width
        for width in widths
        if (1 - threshold**width) ** (BUCKETS // width) <= miss_rate
    ]
    if not valid:
        raise ValueError(
            f"{BUCKETS} registers miss more than {miss_rate} of links at {threshold}"
        )
    return max(valid)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit key per sketch and band of ``width`` registers. Sets must be non-empty."""
    n_bands = BUCKETS // width
    bands = _densify(registers)[:, : n_bands * width].reshape(-1, n_bands, width)
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    for pos in range(width):
        keys = mix64(keys + bands[:, :, pos])
    return keys.view(np.int64)


def leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return the probability distribution of a register's leading-zero count for each set size."""
    bounds = 0.5 ** np.arange(_REMAINDER_BITS + 1) / BUCKETS
    return np.diff(np.exp(np.outer(sizes, np.log1p(-bounds))), axis=1)


def estimate_similarity(
    registers: np.ndarray, zero_probs: np.ndarray, query: int, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard estimate and occupied bucket count for each query-candidate pair.

    Unrelated minima collide if they have the same leading-zero count and mantissa, so the expected
    number of collisions is subtracted from the match count.
    """
    query_sketch = registers[query]
    candidate_sketches = registers[candidates]
    occupied = np.count_nonzero(candidate_sketches | query_sketch, axis=1)
    matches = np.count_nonzero(candidate_sketches == query_sketch, axis=1) - (
        BUCKETS - occupied
    )
    collisions = (
        BUCKETS
        * (zero_probs[candidates] * zero_probs[query]).sum(axis=1)
        / 2**MANTISSA_BITS
    )
    return (matches - collisions) / occupied, occupied


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first occupied bucket in its fixed random probe sequence.

    Otherwise all small sets would collide on their empty bands (Shrivastava, "Optimal Densification
    for Fast and Accurate Minwise Hashing", ICML 2017).
    """
    probes = np.argsort(
        mix64(np.arange(BUCKETS**2, dtype=np.uint64)).reshape(BUCKETS, BUCKETS)
    )
    filled = registers.copy()
    rows, buckets = np.nonzero(registers == 0)
    for source_buckets in probes.T:
        if not len(rows):
            break
        filled[rows, buckets] = fill_values = registers[rows, source_buckets[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return filled
