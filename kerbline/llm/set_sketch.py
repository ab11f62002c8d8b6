"""SetSketch (Ertl, 2021): a mergeable set sketch with locality-sensitive 16-bit registers.

Each element is hashed to one exponential variate per register. A register stores ``floor(1 - log_BASE(x))`` of the
minimum variate, clipped to 16 bits, so register values represent exponentially spaced minima.
"""

import numpy as np

from kerbline.llm.arrays import mix64, slice_by_weight

BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

# Small enough for a batch to stay in the CPU cache while all registers are computed.
_ELEMENTS_PER_BATCH = 32_768


def build_sketches(
    elements: np.ndarray, offsets: np.ndarray, num_registers: int
) -> np.ndarray:
    """Build one row of registers per set of well-mixed 64-bit hashes. Empty sets get all-zero registers."""
    sizes = np.diff(offsets)
    non_empty = np.flatnonzero(sizes)
    seeds = (
        mix64(mix64(np.arange(1, num_registers + 1)))
        .view(np.uint32)
        .reshape(num_registers, 2)
    )
    minima = np.empty((num_registers, len(non_empty)), np.uint32)
    for batch_slice in slice_by_weight(sizes[non_empty], _ELEMENTS_PER_BATCH):
        starts = offsets[non_empty[batch_slice]]
        values = elements[starts[0] : offsets[non_empty[batch_slice][-1] + 1]].astype(
            np.uint32
        )
        hashes = np.empty_like(values)
        starts = starts - starts[0]
        for register, (xor_mask, multiplier) in enumerate(seeds):
            np.multiply(
                np.bitwise_xor(values, xor_mask, out=hashes), multiplier | 1, out=hashes
            )
            minima[register, batch_slice] = np.minimum.reduceat(hashes, starts)

    variates = -np.log1p(-(minima.T + 0.5) / 2**32) / RATE
    sketches = np.zeros((len(sizes), num_registers), REGISTER_DTYPE)
    sketches[non_empty] = np.clip(
        np.floor(1 - np.log(variates) / np.log(BASE)), 0, np.iinfo(REGISTER_DTYPE).max
    )
    return sketches


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


class JointLikelihood:
    """Likelihood function of the Jaccard similarity for pairs of non-empty sets, given their sketches and sizes.

    The probabilities that a register compares greater, smaller or equal depend on the two set differences, so all
    three counts are informative, not just the number of equal registers.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ):
        self._greater = (left > right).sum(axis=1)
        self._smaller = (left < right).sum(axis=1)
        self._equal = left.shape[1] - self._greater - self._smaller
        self._share = left_size / (left_size + right_size)
        self._highest = np.minimum(left_size, right_size) / np.maximum(
            left_size, right_size
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        p_greater = _prob_register_greater(self._share - (1 - self._share) * similarity)
        p_smaller = _prob_register_greater(1 - self._share - self._share * similarity)
        outcomes = (
            (self._greater, p_greater),
            (self._smaller, p_smaller),
            (self._equal, 1 - p_greater - p_smaller),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in outcomes
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity, found by bisection on the slope of the concave log likelihood."""
        low = np.zeros_like(self._highest)
        high = self._highest
        for _ in range(12):
            mid = (low + high) / 2
            is_increasing = self.log_likelihood(mid * (1 + 1e-6)) > self.log_likelihood(
                mid
            )
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid)
        return (low + high) / 2

    def may_reach(self, similarity: float, deviations: float) -> np.ndarray:
        """Return False where a one-sided likelihood-ratio test rejects ``similarity`` at ``deviations`` sigma."""
        estimate = self.estimate()
        test_statistic = 2 * (
            self.log_likelihood(estimate) - self.log_likelihood(similarity)
        )
        return (estimate >= similarity) | (test_statistic <= deviations**2)


def _prob_register_greater(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is greater, given the fraction of the union exclusive to that set."""
    return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)
