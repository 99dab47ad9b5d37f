"""Empirical Bayes smoothing of account failure rates, to separate real differences from small-sample noise."""

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennyproof.analysis.failures import count_failures
from pennyproof.operators.execution import materialize

MIN_PRIOR_STRENGTH = 1.0
MAX_PRIOR_STRENGTH = 10_000.0


def smooth_failure_rates(settlements: DataFrame) -> DataFrame:
    """Shrink each account's failure rate towards the overall rate, using `prior_strength` as the pseudo-count.

    The prior strength is fitted by maximising the beta-binomial likelihood of the counts of all accounts.
    """
    account_counts = materialize(
        settlements.dropna(subset="is_reconciled")
        .groupBy("account_id")
        .agg(F.count("*").alias("settlements"), count_failures().alias("failed"))
    )
    rate, strength = _fit_prior(account_counts)
    smoothed_rate = (F.col("failed") + strength * rate) / (
        F.col("settlements") + strength
    )
    return account_counts.withColumns(
        {"prior_strength": F.lit(strength), "smoothed_rate": smoothed_rate}
    )


def _fit_prior(account_counts: DataFrame) -> tuple[float, float]:
    """Return the overall failure rate and the maximum-likelihood prior strength.

    The likelihood depends only on the histograms of failed, reconciled and total settlements per account.
    With n settlements, each histogram has fewer than sqrt(2n) + 1 entries.
    """
    counts_by_kind = F.posexplode(
        F.array("failed", F.expr("settlements - failed"), "settlements")
    ).alias("kind", "size")
    histogram = (
        account_counts.select(counts_by_kind)
        .filter("size > 0")
        .groupBy("kind", "size")
        .count()
        .toArrow()
    )
    if histogram.num_rows == 0:
        return 0.0, MAX_PRIOR_STRENGTH
    histogram = histogram.sort_by([("kind", "ascending"), ("size", "ascending")])
    kind, size, count = (column.to_numpy() for column in histogram.columns)
    failed, _, total = np.bincount(kind, weights=size * count)
    rate = float(failed / total)
    if rate in (0, 1) or size.max() < 2:
        return rate, MAX_PRIOR_STRENGTH

    prior_fraction = np.array([rate, 1 - rate, 1])[kind]
    weight = np.array([1, 1, -1])[kind] * count
    log_gamma = np.vectorize(math.lgamma)

    def log_likelihood(strength: float) -> float:
        return weight @ (
            log_gamma(prior_fraction * strength + size)
            - log_gamma(prior_fraction * strength)
        )

    def has_positive_gradient(strength: float) -> bool:
        return (weight * prior_fraction) @ _digamma_difference(
            prior_fraction * strength, size
        ) > 0

    candidates = [MAX_PRIOR_STRENGTH, MIN_PRIOR_STRENGTH]
    for low, high in pairwise(np.geomspace(MIN_PRIOR_STRENGTH, MAX_PRIOR_STRENGTH, 65)):
        if has_positive_gradient(low) and not has_positive_gradient(high):
            for _ in range(50):
                middle = (low + high) / 2
                low, high = (
                    (middle, high) if has_positive_gradient(middle) else (low, middle)
                )
            candidates.append(float(low))
    return rate, max(candidates, key=log_likelihood)


def _digamma_difference(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Compute digamma(start + length) - digamma(start) using the recurrence, then the asymptotic series."""

    def asymptotic_series(x: np.ndarray) -> np.ndarray:
        return (
            1 / (2 * x)
            + 1 / (12 * x**2)
            - 1 / (120 * x**4)
            + 1 / (252 * x**6)
            - 1 / (240 * x**8)
        )

    shift = 16
    recurrence_sum = sum(
        length / ((start + i) * (start + i + length)) for i in range(shift)
    )
    shifted = start + shift
    return (
        recurrence_sum
        + np.log1p(length / shifted)
        + asymptotic_series(shifted)
        - asymptotic_series(shifted + length)
    )
