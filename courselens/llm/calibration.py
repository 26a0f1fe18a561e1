"""Derive collision thresholds from a target recall."""

from __future__ import annotations

from itertools import accumulate
from math import comb


def max_collision_threshold(trials: int, probability: float, miss_rate: float) -> int:
    """Return the highest collision threshold with a false negative rate of at most ``miss_rate``.

    Assumes a matching pair collides with the given ``probability`` in each of ``trials`` independent trials.
    """
    binomial_pmf = (
        comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
        for k in range(trials)
    )
    return sum(cdf <= miss_rate for cdf in accumulate(binomial_pmf))
