"""Counts, amounts and breakdowns of settlements that fail to reconcile.

Every function operates on staged settlements. A null `is_reconciled` counts towards totals but not as a failure.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennyproof.functions.conditions import is_contradictory, is_failed
from pennyproof.functions.money import percent, total
from pennyproof.operators.execution import materialize


def count_failures() -> Column:
    """Count the failed settlements in a group."""
    return F.count_if(is_failed())


def sum_failed_amount() -> Column:
    """Sum the gross amount of the failed settlements in a group."""
    return total(F.when(is_failed(), F.col("gross_gbp")))


def headline(settlements: DataFrame) -> DataFrame:
    """Return one row with the total settlement count and the count, percentage and amount of failures."""
    return settlements.agg(
        F.count("*").alias("total_settlements"),
        count_failures().alias("unreconciled"),
        percent(count_failures(), F.count("*")).alias("pct"),
        sum_failed_amount().alias("gbp_unreconciled"),
    )


def contradictions(settlements: DataFrame) -> DataFrame:
    """Return one row with the count and amount of failures tagged OK, and their share of all failures."""
    return settlements.agg(
        count_failures().alias("failed"),
        F.count_if(is_contradictory()).alias("tagged_ok_but_failed"),
        total(F.when(is_contradictory(), F.col("gross_gbp"))).alias("gbp"),
    ).withColumn("pct", percent("tagged_ok_but_failed", "failed"))


def compute_processor_failure_rates(settlements: DataFrame) -> DataFrame:
    """Return the settlement count, failure count and failure rate per processor."""
    counts = settlements.groupBy("processor").agg(
        F.count("*").alias("total"), count_failures().alias("failed")
    )
    return counts.withColumn("fail_pct", percent("failed", "total"))


def aggregate_failures_by(settlements: DataFrame, *keys: str) -> DataFrame:
    """Return the count and amount of failed settlements grouped by `keys`, omitting groups with no failures."""
    failed = settlements.filter(is_failed())
    return failed.groupBy(*keys).agg(
        F.count("*").alias("failed_settlements"), total("gross_gbp").alias("gbp_stuck")
    )


def get_top_unreconciled_accounts(settlements: DataFrame, limit: int = 20) -> DataFrame:
    """Return the (account, risk band) groups with the largest unreconciled amounts."""
    sort_order = (
        F.desc_nulls_last("gbp_stuck"),
        F.asc_nulls_last("account_id"),
        F.asc_nulls_last("risk_band"),
    )
    return (
        aggregate_failures_by(settlements, "account_id", "risk_band")
        .orderBy(*sort_order)
        .limit(limit)
    )


def concentration(
    settlements: DataFrame, tops: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Return one row with the number of accounts with failures and the top N's share of the unreconciled amount."""
    account_totals = materialize(
        aggregate_failures_by(settlements, "account_id").select("gbp_stuck")
    )
    top_accounts = account_totals.orderBy(F.desc_nulls_last("gbp_stuck")).limit(
        max(tops)
    )
    top_amounts = top_accounts.agg(
        F.sort_array(F.collect_list("gbp_stuck"), asc=False)
    ).scalar()

    def top_n_share(n: int) -> Column:
        top_n_total = F.aggregate(
            F.slice("largest", 1, n),
            F.lit(0).cast("decimal(38,2)"),
            lambda acc, x: acc + x,
        )
        return percent(top_n_total, "gbp_stuck", digits=20).alias(f"top{n}_pct")

    totals = account_totals.agg(
        F.count("*").alias("accounts"), total("gbp_stuck").alias("gbp_stuck")
    )
    return totals.withColumn("largest", top_amounts).select(
        "accounts", "gbp_stuck", *map(top_n_share, tops)
    )
