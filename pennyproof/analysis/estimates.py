"""Sketch-based approximations of metrics that would otherwise sort or shuffle every payment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennyproof.functions.money import count_or_zero, pence_to_pounds
from pennyproof.operators.execution import materialize
from pennyproof.operators.reshape import build_date_spine, union_by_name
from pennyproof.operators.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    build_partial_sketches,
)

# A KLL sketch of this size has a rank error of at most 0.02% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_384


def estimate_amount_quantiles(
    payments: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate amount percentiles per source and currency. Each is an observed amount within 0.1% rank error.

    The sketch stores integer pence, so even the largest amounts lose no precision.
    """
    group_keys = ["source_system", "currency"]
    pence_sketch = F.kll_sketch_agg_bigint(
        (F.col("amount_gbp") * 100).cast("bigint"), _QUANTILE_SKETCH_SIZE
    )
    partials = build_partial_sketches(
        payments.dropna(subset="amount_gbp"), group_keys, pence_sketch.alias("sketch")
    )
    merged = partials.groupBy(*group_keys).agg(
        F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    return merged.select(
        *group_keys,
        F.kll_sketch_get_n_bigint("sketch").alias("n"),
        F.posexplode(quantiles),
    ).select(
        *group_keys,
        F.get(F.lit(list(percentiles)), "pos").alias("pct_point"),
        "n",
        pence_to_pounds(F.col("col")).alias("amount"),
    )


def estimate_active_accounts(payments: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate the distinct known accounts that paid on each calendar day and in its trailing window.

    Payments are aggregated into one sketch per day, so only the sketches are replicated across windows.
    """
    payers = payments.dropna(subset="posted_date").select(
        "posted_date",
        F.when(~F.col("is_unknown_account"), F.col("account_id")).alias("payer"),
    )
    aggregations = (
        F.count("payer").alias("payments"),
        distinct_sketch("payer").alias("sketch"),
    )
    daily_sketches = materialize(
        build_partial_sketches(payers, ["posted_date"], *aggregations)
        .groupBy("posted_date")
        .agg(
            F.sum("payments").alias("payments"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )
    window_ends = F.sequence("posted_date", F.date_add("posted_date", window_days - 1))
    window_sketches = daily_sketches.withColumn("date_day", F.explode(window_ends))
    date_spine = build_date_spine(daily_sketches, "posted_date", "date_day").withColumn(
        "in_calendar", F.lit(True)
    )
    is_same_day = F.col("posted_date") == F.col("date_day")
    return (
        union_by_name([window_sketches, date_spine])
        .groupBy("date_day")
        .agg(
            F.bool_or("in_calendar").alias("in_calendar"),
            count_or_zero(F.when(is_same_day, F.col("payments"))).alias("payments"),
            estimate_distinct_count(F.when(is_same_day, F.col("sketch"))).alias(
                "accounts_day"
            ),
            estimate_distinct_count("sketch").alias(f"accounts_{window_days}_days"),
        )
        .filter("in_calendar")
        .drop("in_calendar")
    )
