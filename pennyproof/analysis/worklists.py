"""Prioritized worklists of unreconciled accounts and failed settlements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennyproof.analysis.failures import count_failures, sum_failed_amount
from pennyproof.functions.conditions import is_failed
from pennyproof.functions.money import TOTAL_TYPE
from pennyproof.operators.execution import materialize
from pennyproof.operators.ranking import number_rows


def compute_account_balances(settlements: DataFrame) -> DataFrame:
    """Aggregate the per-account totals needed to compute exposure on any date. Supports streaming input.

    sum(amount * (date - batch_date)) equals date * sum(amount) - sum(amount * batch_date).
    Neither sum depends on the date, so settlements are read once and need no reprocessing as the date advances.
    """
    failed_amount = F.when(is_failed(), F.col("gross_gbp"))
    return settlements.groupBy("account_id").agg(
        count_failures().alias("failed_settlements"),
        sum_failed_amount().alias("gbp_stuck"),
        F.sum(F.when(F.isnotnull("batch_date"), failed_amount)).alias("dated_gbp"),
        F.sum(failed_amount * F.unix_date("batch_date")).alias("gbp_times_date"),
        F.max("batch_date").alias("latest_batch_date"),
    )


def compute_account_exposure(balances: DataFrame) -> DataFrame:
    """Compute `pound_days` for accounts with failures, as of the latest batch date across all accounts.

    Pound-days weight each amount by its age, so small amounts outstanding for months are not overlooked.
    """
    pound_days = F.col("dated_gbp") * F.unix_date("as_at_date") - F.col(
        "gbp_times_date"
    )
    return (
        balances.filter("failed_settlements > 0")
        .withColumn("as_at_date", balances.agg(F.max("latest_batch_date")).scalar())
        .withColumn("pound_days", pound_days.cast(TOTAL_TYPE))
        .select(
            "account_id", "failed_settlements", "gbp_stuck", "pound_days", "as_at_date"
        )
    )


def rank_unreconciled_accounts(settlements: DataFrame) -> DataFrame:
    """Rank accounts with failed settlements by unreconciled amount, largest first, as `chase_order`."""
    exposure = compute_account_exposure(
        materialize(compute_account_balances(settlements))
    ).drop("as_at_date")
    return number_rows(
        exposure,
        [F.desc_nulls_last("gbp_stuck"), F.asc_nulls_last("account_id")],
        "chase_order",
    )


def build_ageing_queues(aged_settlements: DataFrame) -> DataFrame:
    """Assign each failed settlement a `queue_order` within its ageing bucket: oldest first, then largest."""
    output_columns = ("settlement_id", "account_id", "days_outstanding", "gross_gbp")
    sort_order = [
        F.desc_nulls_last("days_outstanding"),
        F.desc_nulls_last("gross_gbp"),
        F.asc_nulls_last("settlement_id"),
        F.asc_nulls_last("account_id"),
    ]
    failed = aged_settlements.filter(is_failed()).select(
        "ageing_bucket", *output_columns
    )
    ranked = number_rows(failed, sort_order, "queue_order", restart_on="ageing_bucket")
    return ranked.select("ageing_bucket", "queue_order", *output_columns)


def find_resolved_failures(settlements: DataFrame) -> DataFrame:
    """Find failed settlements that also have a reconciled record with the same or a later `delivered_on` date.

    A full rebuild keeps every record, so these still add `failed_records` and `gbp_overstated` to the backlog.
    Records match on `settlement_id` only; `account_id` comes from the latest failed record, even if the resend differs.
    """
    return (
        settlements.dropna(subset="settlement_id")
        .groupBy("settlement_id")
        .agg(
            F.max(F.when(is_failed(), F.struct("delivered_on", "account_id")))[
                "account_id"
            ].alias("account_id"),
            count_failures().alias("failed_records"),
            sum_failed_amount().alias("gbp_overstated"),
            F.max(F.when(is_failed(), F.col("delivered_on"))).alias("last_failed_on"),
            F.max(F.when(F.col("is_reconciled"), F.col("delivered_on"))).alias(
                "last_reconciled_on"
            ),
        )
        .filter("last_reconciled_on >= last_failed_on")
    )
