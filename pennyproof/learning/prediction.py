"""Predict which settlements will fail to reconcile, to prioritise them for review.

The model is additive in the log odds of failure and fits one factor at a time. Each level's observed failure
rate is shrunk towards the rate predicted by the earlier factors, according to its settlement count and the
factor's between-level variance. Uninformative factors and levels unseen in training therefore have no effect.
Effects are stored in DataFrames to support high-cardinality factors such as the account.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennyproof import rules
from pennyproof.analysis.failures import count_failures
from pennyproof.functions.conditions import has_reason, is_failed
from pennyproof.operators.execution import materialize, materialize_as_parquet
from pennyproof.operators.joins import lookup

FACTORS = (
    ("processor", "risk_band"),
    ("known_codes",),
    ("amount_step",),
    ("account_id",),
)

# Log odds are clipped to this bound to keep probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 14.0
# Caps each level's weight at about this many settlements when estimating a factor's between-level variance.
_SPREAD_SAMPLE = 50


class FailureModel(NamedTuple):
    """The base log odds of failure and, for each of `FACTORS`, a table with the `effect` of each level."""

    base_log_odds: float
    effects: list[DataFrame]


def train(settlements: DataFrame) -> FailureModel:
    """Fit the model to the settlements with a non-null `is_reconciled` label."""
    group_counts = materialize(
        _with_factors(settlements.dropna(subset="is_reconciled"))
        .groupBy(*(column for factor in FACTORS for column in factor))
        .agg(F.count("*").alias("n"), count_failures().alias("failed"))
    )
    n, failed = (
        count or 0 for count in group_counts.agg(F.sum("n"), F.sum("failed")).first()
    )
    model = FailureModel(math.log((failed + 1) / (n - failed + 1)), [])
    for factor in FACTORS:
        model.effects.append(_fit_factor(_score(group_counts, model), factor))
    return model


def predict(settlements: DataFrame, model: FailureModel) -> DataFrame:
    """Add `failure_probability`. The `is_reconciled` label is not used."""
    return _score(_with_factors(settlements), model).select(
        *settlements.columns, "failure_probability"
    )


def evaluate(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the mean log loss of the predictions and of a baseline.

    The baseline predicts the smoothed training failure rate for each processor and risk band.
    """

    def log_loss(probability: Column) -> Column:
        return F.avg(-F.ln(F.when(is_failed(), probability).otherwise(1 - probability)))

    group_keys = ["processor", "risk_band"]
    baseline_rates = training.groupBy(*group_keys).agg(
        ((count_failures() + 1) / (F.count("is_reconciled") + 2)).alias("rate")
    )
    return lookup(
        predictions.dropna(subset="is_reconciled"),
        baseline_rates,
        group_keys,
        nulls_match=True,
    ).agg(
        F.count("*").alias("settlements"),
        log_loss(F.col("failure_probability")).alias("log_loss"),
        log_loss(F.coalesce("rate", F.lit(0.5))).alias("baseline_log_loss"),
    )


def _with_factors(settlements: DataFrame) -> DataFrame:
    return settlements.withColumns(
        {
            "known_codes": F.concat_ws(
                "+", *(F.when(has_reason(code), code) for code in rules.REASON_CODES)
            ),
            "amount_step": F.floor(F.log2(F.abs("gross_gbp"))),
        }
    )


def _score(df: DataFrame, model: FailureModel) -> DataFrame:
    df = df.withColumn("log_odds", F.lit(model.base_log_odds))
    for factor, effects in zip(FACTORS, model.effects, strict=False):
        joined = lookup(df, effects, factor, nulls_match=True)
        df = joined.withColumn(
            "log_odds", F.col("log_odds") + F.zeroifnull("effect")
        ).drop("effect")
    log_odds = F.greatest(
        F.lit(-_MAX_LOG_ODDS), F.least(F.lit(_MAX_LOG_ODDS), "log_odds")
    )
    return df.withColumn("failure_probability", 1 / (1 + F.exp(-log_odds)))


def _deterministic_sum(term: Column) -> Column:
    """Sum as decimals, because a floating-point sum depends on row order."""
    return F.sum(term.cast("decimal(28,12)")).cast("double")


def _fit_factor(scored_groups: DataFrame, factor: tuple[str, ...]) -> DataFrame:
    levels = materialize_as_parquet(
        scored_groups.groupBy(*factor).agg(
            F.sum("n").alias("n"),
            F.sum("failed").alias("failed"),
            (_deterministic_sum(F.expr("n * failure_probability")) / F.sum("n")).alias(
                "expected"
            ),
        )
    )
    n = F.col("n")
    failed = F.col("failed")
    expected = F.col("expected")

    # With independent outcomes, a level's squared standardised residual has mean 1. Each settlement after the
    # first adds the intraclass correlation, which is 1 / (prior strength + 1).
    overdispersion = (
        F.pow(failed - n * expected, 2) / (n * expected * (1 - expected)) - 1
    )
    weight = 1 / (n + _SPREAD_SAMPLE)
    (correlation,) = (
        levels.filter(n > 1)
        .agg(
            F.try_divide(
                _deterministic_sum(weight * overdispersion),
                _deterministic_sum(weight * (n - 1)),
            )
        )
        .first()
    )
    prior_strength = 1 / min(max(correlation or 0, 1e-4), 1 / 3) - 1

    smoothed_odds = (failed + prior_strength * expected) / (
        n - failed + prior_strength * (1 - expected)
    )
    return levels.select(
        *factor, (F.ln(smoothed_odds) - F.ln(expected / (1 - expected))).alias("effect")
    )
