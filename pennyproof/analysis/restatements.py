"""Restatements of monthly payment totals: changes since they were reported at month-end close."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennyproof import rules
from pennyproof.functions.money import count_or_zero, total_or_zero
from pennyproof.models import marts, staging
from pennyproof.operators.dedup import sort_key


def _month_close_date(posted_date: Column | str) -> Column:
    """Return the month's inclusive delivery cutoff, which is the first day of the next month."""
    return F.date_add(F.last_day(posted_date), 1)


def _get_reported_or_current_card_rows(raw_card: DataFrame) -> DataFrame:
    """Return the card records that survive deduplication at month-end close (`reported`), now (`current`), or both.

    Deduplication keeps the earliest record, so a month's top-ranked record counts unless a duplicate from an earlier
    month had arrived by then. This resolves all months in one pass, without rebuilding the fact table for each.
    """
    rank_key = sort_key(staging.CARD_DEDUP_ORDER)
    monthly_candidates = (
        raw_card.dropna(subset="posted_date")
        .groupBy("txn_id", _month_close_date("posted_date").alias("closing_day"))
        .agg(
            F.min(rank_key).alias("best"),
            F.min(
                F.when(
                    F.col("delivered_on") <= _month_close_date("posted_date"), rank_key
                )
            ).alias("best_in_time"),
            F.min("delivered_on").alias("first_came"),
        )
    )
    prior_months = (
        Window.partitionBy("txn_id")
        .orderBy("closing_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    survivors = monthly_candidates.withColumn(
        "beaten_on", F.min("first_came").over(prior_months)
    ).selectExpr(
        "txn_id",
        "if(beaten_on <= closing_day, NULL, best_in_time) AS old",
        "if(isnull(beaten_on), best, NULL) AS new",
    )
    unpivot_expr = "stack(2, old, true, old <=> new, nullif(new, old), false, true) AS (copy, reported, current)"
    return (
        survivors.selectExpr("txn_id", unpivot_expr)
        .dropna(subset="copy")
        .select("txn_id", "copy.*", "reported", "current")
    )


def _count_and_sum_if(flag_col: str) -> Column:
    amount = total_or_zero(F.when(F.col(flag_col), F.col("amount_gbp")))
    return F.struct(F.count_if(flag_col).alias("rows"), amount.alias("amount"))


def compute_restated_totals(
    raw_card: DataFrame, raw_bank: DataFrame, raw_accounts: DataFrame
) -> DataFrame:
    """Return reported, added, removed and current fact row counts and amounts per month, source and currency.

    A card payment whose surviving record changed counts as both removed and added, unless the two records are
    identical after cleaning. Payments with a null `posted_date` are excluded.
    """
    bank = staging.clean_bank_payments(raw_bank, "delivered_on").dropna(
        subset="posted_date"
    )
    bank = bank.withColumns(
        {
            "reported": F.col("delivered_on") <= _month_close_date("posted_date"),
            "current": F.lit(True),
        }
    )
    card = _get_reported_or_current_card_rows(raw_card)
    accounts = staging.clean_accounts(raw_accounts)
    fact = marts.traced_payments(
        card, bank, accounts, "reported", "current", raw_card=raw_card
    )

    # Bank rows are append-only, so only changed card rows need a full-row comparison.
    has_changed = (F.col("source_system") == rules.CARD_SOURCE) & (
        F.col("reported") != F.col("current")
    )
    month = F.trunc("posted_date", "month").alias("month_start")
    grouped = fact.groupBy(
        month,
        "source_system",
        "currency",
        F.when(has_changed, F.struct(*marts.PAYMENT_COLUMNS)),
    )
    expr_templates = {
        "reported": "old.{0}",
        "added": "if(new.rows > old.rows, new.{0} - old.{0}, 0)",
        "removed": "if(new.rows < old.rows, old.{0} - new.{0}, 0)",
        "current": "new.{0}",
    }
    measures = (
        agg_func(F.expr(template.format(measure))).alias(f"{category}_{measure}")
        for category, template in expr_templates.items()
        for measure, agg_func in (("rows", count_or_zero), ("amount", total_or_zero))
    )
    snapshot_totals = grouped.agg(
        _count_and_sum_if("reported").alias("old"),
        _count_and_sum_if("current").alias("new"),
    )
    return snapshot_totals.groupBy("month_start", "source_system", "currency").agg(
        *measures
    )
