"""Isotonic calibration: a monotonic mapping from raw scores to probabilities."""

from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, floor, greatest, least, lit

_GRID_CELLS = 4096


class _Pool(NamedTuple):
    low: float
    high: float
    n: int
    chance: float

    def joined(self, next_pool: Self) -> Self:
        n = self.n + next_pool.n
        probability = (self.n * self.chance + next_pool.n * next_pool.chance) / n
        return self._make([self.low, next_pool.high, n, probability])


class IsotonicCurve(NamedTuple):
    """A piecewise linear calibration curve that is constant outside the fitted score range."""

    scores: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, score: Column, label: Column, low: float, high: float
    ) -> Self:
        """Fit with pool adjacent violators (PAVA), binning all scores from ``low`` to ``high``.

        Out-of-range scores are clipped to the bounds. Empty input gives a constant probability
        of 0.5.
        """
        clipped = least(greatest(score, lit(low)), lit(high))
        bin_index = floor((clipped - low) / (high - low) * _GRID_CELLS).alias("cell")
        aggregates = (
            F.min(clipped),
            F.max(clipped),
            count("*"),
            avg(label.cast("double")),
        )
        pools: list[_Pool] = []
        for _, *bin_stats in sorted(df.groupBy(bin_index).agg(*aggregates).collect()):
            pool = _Pool(*bin_stats)
            while pools and pools[-1].chance >= pool.chance:
                pool = pools.pop().joined(pool)
            pools.append(pool)
        knots = {x: pool.chance for pool in pools for x in (pool.low, pool.high)} or {
            low: 0.5
        }
        return cls(np.array(list(knots)), np.array(list(knots.values())))

    def chance(self, scores: np.ndarray) -> np.ndarray:
        """Return the calibrated probability for each raw score."""
        return np.interp(scores, self.scores, self.chances)
