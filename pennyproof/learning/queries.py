"""Queries that each fit one statistical model to the raw tables in a directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennyproof.learning import anomalies, effects, prediction, smoothing
from pennyproof.models.star import Star
from pennyproof.sources.store import open_target_store

log = logging.getLogger(__name__)


def failure_effects_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjusted odds ratio of failure for each processor, risk band and reason code."""
    return effects.fit_failure_odds_ratios(Star(spark, data_dir).stg_settlements)


def account_failure_rates_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's failure rate shrunk towards the overall rate, more strongly for low-volume accounts."""
    return smoothing.smooth_failure_rates(Star(spark, data_dir).stg_settlements)


def settlement_failure_model(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    recent_days: int = 14,
) -> DataFrame:
    """Predict the failure probability of recent settlements with a model trained only on older ones.

    The log loss of the model and of a simple baseline is logged and written to `failure_model_evaluation`,
    alongside the `failure_predictions` table.
    """
    settlements = Star(spark, data_dir).pinned("stg_settlements").fct_settlements
    training = settlements.filter(F.col("days_outstanding") >= recent_days)
    holdout = settlements.filter(F.col("days_outstanding") < recent_days)
    with open_target_store(spark, target_dir, "predictions").commit(
        "predict settlement failures"
    ) as commit:
        predictions = commit.replace(
            "failure_predictions",
            prediction.predict(holdout, prediction.train(training)),
        )
        evaluation = commit.replace(
            "failure_model_evaluation", prediction.evaluate(predictions, training)
        )
    log.info(
        "Log loss on %s recent settlements: %s, against %s for the baseline.",
        *evaluation.first()
    )
    return predictions.select(
        "settlement_id",
        "batch_date",
        "account_id",
        "is_reconciled",
        "failure_probability",
    )


def unusual_payment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with an anomaly score relative to its merchant and account."""
    return anomalies.score_payments(Star(spark, data_dir).int_payments_unioned)
