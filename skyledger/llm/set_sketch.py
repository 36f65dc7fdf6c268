"""SetSketch (Ertl, VLDB 2021): a mergeable, similarity-preserving sketch of a set.

Every element draws an exponentially distributed value for each register. A register stores the
minimum over the set, quantized on a logarithmic scale with the given ``base``. The sketch of a
union is the element-wise maximum of the sketches, and the probability that two sets match in a
register is at least their Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from skyledger.llm.batches import splitmix64

REGISTER_DTYPE = np.dtype("<u2")
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_GRID = np.linspace(0, 1, 51)


@dataclass(frozen=True)
class SetSketch:
    """Sketch parameters. The defaults suit sets of 1 to 10^18 elements."""

    registers: int
    base: float = 1.001
    rate: float = 20.0

    def summarize(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute one row of registers per set, given as ``sizes`` consecutive 64-bit hashes.

        Each element draws values in ascending order, each for a random register, and stops once
        they exceed all of its set's minima. This takes about ``n + m ln m`` draws for ``n``
        elements and ``m`` registers, instead of ``n * m``.
        """
        minima = np.full((len(sizes), self.registers), np.inf)
        set_ids = np.repeat(np.arange(len(sizes)), sizes)
        last_values = np.zeros(len(hashes))
        num_draws = 0
        while len(hashes):
            draw_ids = np.arange(
                num_draws, num_draws + 1 + num_draws // 3, dtype=np.uint64
            )
            bits = splitmix64(hashes + (draw_ids[:, None] + 1) * _SPLITMIX_INCREMENT)
            values = last_values - np.log(((bits >> 24) + 0.5) / 2**40).cumsum(axis=0)
            slots = ((bits & 0xFFFFFF) * self.registers >> 24).astype(np.int64)
            np.minimum.at(
                minima.ravel(),
                (set_ids * self.registers + slots).ravel(),
                values.ravel(),
            )
            active = values[-1] < minima.max(axis=1)[set_ids]
            hashes = hashes[active]
            set_ids = set_ids[active]
            last_values = values[-1, active]
            num_draws += len(draw_ids)
        quantized = np.floor(
            1 - np.log(minima / (self.registers * self.rate)) / np.log(self.base)
        )
        return quantized.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)

    def compare(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> SketchComparison:
        """Compare sketches row by row, given the exact cardinalities of their sets."""
        above = (left > right).sum(axis=1)
        below = (left < right).sum(axis=1)
        return SketchComparison(
            self, above, below, left_size / (left_size + right_size)
        )


@dataclass(frozen=True)
class SketchComparison:
    """Comparison statistics for pairs of sketches.

    ``above`` and ``below`` count the registers where the left sketch is greater or less than the
    right. ``share`` is the left set's fraction of the summed cardinalities.
    """

    sketch: SetSketch
    above: np.ndarray
    below: np.ndarray
    share: np.ndarray

    def log_likelihood(self, jaccard: np.ndarray | float) -> np.ndarray:
        """Return the joint log-likelihood of each pair's registers given a Jaccard similarity."""
        base = self.sketch.base

        def probability_greater(share: np.ndarray) -> np.ndarray:
            exclusive = np.maximum(share - (1 - share) * jaccard, 0)
            return -np.log1p(-exclusive * (base - 1) / base) / np.log(base)

        p_above = probability_greater(self.share)
        p_below = probability_greater(1 - self.share)
        equal = self.sketch.registers - self.above - self.below
        outcomes = (
            (self.above, p_above),
            (self.below, p_below),
            (equal, 1 - p_above - p_below),
        )
        return sum(count * np.log(np.maximum(prob, 1e-300)) for count, prob in outcomes)

    def estimate(self) -> np.ndarray:
        """Return each pair's maximum-likelihood Jaccard similarity, to within 0.01.

        The estimate is bounded by the ratio of the two cardinalities.
        """
        min_share = np.minimum(self.share, 1 - self.share)
        max_jaccard = min_share / (1 - min_share)
        return (
            max_jaccard
            * _GRID[self.log_likelihood(_GRID[:, None] * max_jaccard).argmax(axis=0)]
        )

    def may_reach(self, threshold: float, max_log_ratio: float = 16.0) -> np.ndarray:
        """Check whether each pair may reach ``threshold``, using a likelihood ratio test.

        By default, the false negative rate is about 1 in 10^8 for pairs at the threshold.
        """
        estimate = self.estimate()
        log_ratio = self.log_likelihood(estimate) - self.log_likelihood(threshold)
        return (estimate >= threshold) | (log_ratio <= max_log_ratio)
