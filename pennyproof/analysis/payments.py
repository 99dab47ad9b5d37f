"""Payment aggregates for reporting. Amounts are never converted, so they are never summed across currencies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennyproof import rules
from pennyproof.analysis.failures import count_failures, sum_failed_amount
from pennyproof.functions.money import sum_columns, total
from pennyproof.operators.reshape import union_by_name


def _payment_measures() -> list[Column]:
    """Return aggregate expressions for the payment count, non-null amount count and total amount."""
    return [
        F.count("*").alias("payments"),
        F.count("amount_gbp").alias("with_amount"),
        total("amount_gbp").alias("amount"),
    ]


def aggregate_by_period(fct_payments: DataFrame) -> DataFrame:
    """Roll up daily payment counts and amounts per currency by month, quarter and weekday."""
    period_labels = {
        "month": F.substring_index(F.col("posted_date").cast("string"), "-", 2),
        "quarter": F.concat(
            F.lpad(F.year("posted_date"), 4, "0"), F.lit("-Q"), F.quarter("posted_date")
        ),
        "weekday": F.dayname("posted_date"),
    }
    daily_totals = fct_payments.groupBy("posted_date", "currency").agg(
        *_payment_measures()
    )
    return (
        daily_totals.withColumns(period_labels)
        .unpivot(
            ["currency", "payments", "with_amount", "amount"],
            list(period_labels),
            "period_kind",
            "period_label",
        )
        .groupBy("period_kind", "period_label", "currency")
        .agg(*sum_columns("payments", "with_amount", "amount"))
    )


def aggregate_by_region_and_risk(fct_payments: DataFrame) -> DataFrame:
    """Aggregate payments by source, status and currency at four grains: region and band, region, band, and overall.

    Payments are pre-aggregated per account, so only those totals are replicated across the four grouping sets.
    """
    base_keys = ["source_system", "status", "currency"]
    # Ordered by grouping_id, which sets a bit for each of region and risk_band that the grouping set omits.
    grains = {
        "region_band": ["region", "risk_band"],
        "region": ["region"],
        "band": ["risk_band"],
        "all": [],
    }
    account_totals = fct_payments.groupBy(
        *base_keys, "region", "risk_band", "account_id"
    ).agg(*_payment_measures())
    return (
        account_totals.groupingSets(
            [base_keys + keys for keys in grains.values()],
            *base_keys,
            "region",
            "risk_band",
        )
        .agg(
            F.get(F.lit(list(grains)), F.grouping_id().cast("int")).alias("grain"),
            F.count_distinct("account_id").alias("accounts"),
            *sum_columns("payments", "with_amount", "amount"),
        )
        .select(
            "grain",
            "region",
            "risk_band",
            *base_keys,
            "payments",
            "with_amount",
            "accounts",
            "amount",
        )
    )


def compute_account_positions(
    dim_accounts: DataFrame, payments: DataFrame, settlements: DataFrame
) -> DataFrame:
    """Return one row per account in any input, with its payment counts, GBP totals and settlement metrics.

    The tables are unioned and aggregated instead of joined, to avoid join fan-out.
    """
    activity = union_by_name(
        [
            dim_accounts.select(
                "account_id", F.isnotnull("account_id").alias("is_listing")
            ),
            payments.select(
                "account_id", "source_system", "currency", "amount_gbp", "posted_date"
            ),
            settlements.select(
                "account_id",
                "is_reconciled",
                "gross_gbp",
                "batch_date",
                F.lit(1).alias("record"),
            ),
        ]
    )

    def build_source_measures(source: str, prefix: str) -> list[Column]:
        is_from_source = F.col("source_system") == source
        gbp_amount = F.when(
            is_from_source & (F.col("currency") == rules.HOME_CURRENCY),
            F.col("amount_gbp"),
        )
        return [
            F.count_if(is_from_source).alias(f"{prefix}_payments"),
            total(gbp_amount).alias(f"{prefix}_gbp"),
        ]

    return activity.groupBy("account_id").agg(
        (F.count_if("is_listing") > 0).alias("in_dimension"),
        *build_source_measures(rules.CARD_SOURCE, "card"),
        *build_source_measures(rules.BANK_SOURCE, "bank"),
        F.count("record").alias("settlements"),
        count_failures().alias("failed_settlements"),
        sum_failed_amount().alias("gbp_stuck"),
        F.max(F.coalesce("posted_date", "batch_date")).alias("last_activity"),
    )
