"""Dimension and fact tables of the star schema."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennyproof import rules
from pennyproof.functions.conditions import is_after, is_contradictory
from pennyproof.models import staging
from pennyproof.operators.joins import lookup_in_place
from pennyproof.operators.reshape import create_literal_df, build_date_spine

PAYMENT_COLUMNS = (
    "txn_id",
    "posted_date",
    "account_id",
    "is_unknown_account",
    "merchant_name",
    "amount_gbp",
    "has_amount",
    "currency",
    "channel",
    "status",
    "source_system",
    "region",
    "risk_band",
)


def build_account_dimension(accounts: DataFrame) -> DataFrame:
    """Build the account dimension from the cleaned accounts, adding an unknown member for unmatched payments."""
    unknown_member = create_literal_df(
        accounts.sparkSession,
        "account_id string, account_name string, region string, risk_band string, opened_date date",
        [(rules.UNKNOWN_ACCOUNT, "Unmatched account", "Unknown", "Unknown", None)],
    )
    return accounts.select(unknown_member.columns).unionByName(unknown_member)


def build_date_dimension(
    payments: DataFrame, period_end: date = rules.PERIOD_END
) -> DataFrame:
    """Build one row per day in the payments' date range. `day_of_week` starts at 0 for Sunday."""
    return build_date_spine(payments, "posted_date", "date_day").withColumns(
        {
            "year": F.year("date_day"),
            "quarter": F.quarter("date_day"),
            "month": F.month("date_day"),
            "month_name": F.monthname("date_day"),
            "day_of_week": F.dayofweek("date_day") - 1,
            "day_name": F.dayname("date_day"),
            "month_start": F.trunc("date_day", "month"),
            "is_outside_q1": is_after("date_day", period_end),
        }
    )


def _build_account_lookup(accounts: DataFrame) -> DataFrame:
    """Return each dimension id's source row count (`_listings`) and distinct attributes with counts (`_details`)."""
    is_unknown_member = (F.col("account_id") == rules.UNKNOWN_ACCOUNT).cast("int")
    grouped = (
        build_account_dimension(accounts)
        .dropna(subset="account_id")
        .groupBy("account_id", "region", "risk_band")
    )
    details = F.collect_list(F.struct("region", "risk_band", "count")).alias("_details")
    return (
        grouped.count()
        .groupBy("account_id")
        .agg((F.sum("count") - is_unknown_member).alias("_listings"), details)
    )


def traced_payments(
    card: DataFrame,
    bank: DataFrame,
    accounts: DataFrame,
    *carried: str,
    raw_card: DataFrame | None = None
) -> DataFrame:
    """Build the payment fact from deduplicated raw card rows and cleaned bank rows, keeping the `carried` columns.

    No payments are dropped: those without an account have null attributes, and `has_amount` flags missing
    amounts. An account that appears n times fans out to n staged rows per card payment, and n fact rows per staged
    row of either feed. Accounts are joined once and the duplicates generated locally: `_staged` marks one fact row
    per staged row, and `_first` one per payment. Hot account keys are detected from `raw_card`, if provided.
    """
    cleaned_card = card.withColumn("is_unknown_account", F.lit(False)).selectExpr(
        *staging.CARD_CLEANING_EXPRS, *carried
    )
    join_keys = bank.select("account_id").union(
        (card if raw_card is None else raw_card).select(F.trim("account_id"))
    )
    account_lookup = _build_account_lookup(accounts)
    joined = lookup_in_place(
        staging.union_payments(cleaned_card, bank),
        account_lookup,
        ["account_id"],
        traffic=join_keys,
    )

    is_card = F.col("source_system") == rules.CARD_SOURCE
    is_unknown = is_card & (F.zeroifnull("_listings") == 0)
    unknown_details = (
        account_lookup.filter(F.col("account_id") == rules.UNKNOWN_ACCOUNT)
        .select("_details")
        .scalar()
    )
    resolved_cols = {
        "is_unknown_account": is_unknown,
        "account_id": F.when(is_unknown, rules.UNKNOWN_ACCOUNT).otherwise(
            F.col("account_id")
        ),
        "has_amount": F.isnotnull("amount_gbp"),
        "_details": F.when(is_unknown, unknown_details).otherwise(F.col("_details")),
        "_listings": F.when(is_card & ~is_unknown, F.col("_listings")).otherwise(1),
    }
    return (
        joined.withColumns(resolved_cols)
        .selectExpr("*", "posexplode_outer(_details) AS (_place, _detail)")
        .selectExpr(
            "*",
            "_detail.*",
            "explode(sequence(1, _listings * ifnull(_detail.count, 1))) AS _copy",
        )
        .selectExpr(
            *PAYMENT_COLUMNS,
            *carried,
            "ifnull(_place, 0) = 0 AND _copy <= _listings AS _staged",
            "ifnull(_place, 0) = 0 AND _copy = 1 AS _first",
        )
    )


def build_payment_fact(
    card: DataFrame, raw_bank: DataFrame, raw_accounts: DataFrame
) -> DataFrame:
    """Build payment fact rows from raw inputs. The card rows must already be deduplicated."""
    traced = traced_payments(
        card,
        staging.clean_bank_payments(raw_bank),
        staging.clean_accounts(raw_accounts),
    )
    return traced.select(*PAYMENT_COLUMNS)


def ageing_bucket(days_outstanding: Column) -> Column:
    """Return a settlement's ageing bucket. A null outcome counts as unreconciled, and a null age as the oldest."""
    *bounded_buckets, oldest_bucket = rules.AGEING_BUCKETS
    label = F.when(F.col("is_reconciled"), rules.RECONCILED_BUCKET)
    for bucket in bounded_buckets:
        label = label.when(days_outstanding <= bucket.last_day, bucket.label)
    return label.otherwise(oldest_bucket.label)


def age_settlements(
    settlements: DataFrame, as_of_date: Column | None = None
) -> DataFrame:
    """Add `days_outstanding` and `ageing_bucket`.

    `as_of_date` defaults to the latest batch date in the input rather than today, so rebuilds are reproducible.
    In that case the input is read twice; materialise it first if it is expensive to compute.
    """
    if as_of_date is None:
        as_of_date = settlements.agg(F.max("batch_date")).scalar()
    aged = settlements.withColumn(
        "days_outstanding", F.datediff(as_of_date, "batch_date")
    )
    return aged.withColumn("ageing_bucket", ageing_bucket(F.col("days_outstanding")))


def build_settlement_fact(
    settlements: DataFrame, as_of_date: Column | None = None
) -> DataFrame:
    """Build one row per settlement, with ageing columns and `is_contradictory`. Use this fact to sum amounts."""
    return age_settlements(settlements, as_of_date).withColumn(
        "is_contradictory", is_contradictory()
    )


def build_reason_fact(fct_settlements: DataFrame) -> DataFrame:
    """Build one row per settlement and reason code. Use it for counts only, as the gross amount repeats per code."""
    settlement_cols = (
        "settlement_id",
        "batch_date",
        "account_id",
        "is_reconciled",
        "ageing_bucket",
        "gross_gbp",
    )
    return fct_settlements.select(
        *settlement_cols, F.explode("reason_codes").alias("reason_code")
    )
