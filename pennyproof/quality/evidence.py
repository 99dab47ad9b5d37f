"""Drill-down reports of the rows and amounts behind the defect counts, for data providers and auditors."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennyproof import rules
from pennyproof.functions.conditions import (
    is_after,
    is_invalid_negative,
    is_miscased_currency,
    is_padded,
)
from pennyproof.functions.money import total, total_or_zero
from pennyproof.models.staging import (
    CARD_DEDUP_ORDER,
    clean_bank_payments,
    deduplicate_card_rows,
    flag_unknown_accounts,
    get_distinct_account_ids,
)
from pennyproof.operators.dedup import deduplicate, find_duplicate_keys
from pennyproof.operators.execution import materialize_as_parquet
from pennyproof.operators.joins import equi_join, lookup
from pennyproof.operators.reshape import union_by_name


def card_defect_conditions(period_end: date = rules.PERIOD_END) -> dict[str, Column]:
    """Return row-level defect conditions by name. Apply `flag_unknown_accounts` to the raw card rows first."""
    return {
        "currency_case": is_miscased_currency(),
        "padded_account": is_padded("account_id"),
        "unknown_account": F.col("is_unknown_account"),
        "missing_amount": F.isnull("gross_amount"),
        "bad_negative": is_invalid_negative(),
        "after_period": is_after("posted_date", period_end),
    }


def find_card_defects(
    raw_card: DataFrame, raw_accounts: DataFrame, period_end: date = rules.PERIOD_END
) -> DataFrame:
    """Return one row per raw card row and `defect`. All rows that share a duplicate ID are included."""
    output_cols = (
        "txn_id",
        "posted_date",
        "account_id",
        "gross_amount",
        "currency",
        "status",
        "delivered_on",
    )
    df = flag_unknown_accounts(
        raw_card.select(*output_cols), get_distinct_account_ids(raw_accounts)
    )
    df = lookup(
        df,
        find_duplicate_keys(raw_card, "txn_id"),
        ["txn_id"],
        nulls_match=True,
        weight="copies",
    )
    conditions = {
        "duplicate_id": F.isnotnull("copies"),
        **card_defect_conditions(period_end),
    }
    defect_names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return df.select(*output_cols, F.explode(defect_names).alias("defect")).filter(
        F.isnotnull("defect")
    )


def find_dropped_card_duplicates(raw_card: DataFrame) -> DataFrame:
    """Return the raw card rows that staging drops as duplicates, with the retained row's date and amount."""

    def join_on_txn_id(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return lookup(
            df, lookup_df, ["txn_id"], "inner", nulls_match=True, weight="copies"
        )

    # Duplicates can match in every column, so identify the retained row by an ID, materialized to keep it stable.
    duplicates = join_on_txn_id(raw_card, find_duplicate_keys(raw_card, "txn_id"))
    duplicates = materialize_as_parquet(
        duplicates.withColumn("_row", F.monotonically_increasing_id())
    )
    retained = deduplicate(
        duplicates, "txn_id", [*CARD_DEDUP_ORDER, "delivered_on", "_row"]
    ).select(
        "txn_id",
        "copies",
        F.col("_row").alias("_kept_row"),
        F.struct(*CARD_DEDUP_ORDER).alias("kept"),
    )
    return (
        join_on_txn_id(duplicates.drop("copies"), retained)
        .filter("_row != _kept_row")
        .select(
            *raw_card.columns,
            F.col("kept.posted_date").alias("kept_date"),
            F.col("kept.gross_amount").alias("kept_amount"),
            F.equal_null(F.struct(*CARD_DEDUP_ORDER), "kept").alias("is_exact_copy"),
        )
    )


def compute_unlisted_account_exposure(
    records: DataFrame, raw_accounts: DataFrame
) -> DataFrame:
    """Return totals per feed and currency for each account reference missing from the account list.

    Records are aggregated before the join, so a hot key contributes only a few rows and does not cause skew.
    """
    account_totals = records.groupBy("feed", "account_id", "currency").agg(
        F.count("*").alias("records"),
        total("amount").alias("amount"),
        F.min("record_date").alias("first_date"),
        F.max("record_date").alias("last_date"),
    )
    orphans = equi_join(
        account_totals,
        get_distinct_account_ids(raw_accounts),
        ["account_id"],
        "left_anti",
    )
    return orphans.withColumnRenamed("account_id", "account_ref")


def suggest_account_matches(orphans: DataFrame, raw_accounts: DataFrame) -> DataFrame:
    """Return orphan references that match exactly one account ID, ignoring case and invisible characters."""

    def normalize_id(column: str) -> Column:
        return F.nullif(
            F.upper(F.regexp_replace(column, r"[\s\p{Z}\p{Cf}]", "")), F.lit("")
        ).alias("_loose_id")

    unambiguous_ids = (
        get_distinct_account_ids(raw_accounts)
        .groupBy(normalize_id("account_id"))
        .agg(
            F.when(F.count("*") == 1, F.min("account_id")).alias("suggested_account_id")
        )
        .dropna()
    )
    return (
        orphans.select("*", normalize_id("account_ref"))
        .join(unambiguous_ids, "_loose_id")
        .drop("_loose_id")
    )


def find_risk_band_mismatches(settlements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return, per known account, the settlement risk bands that match none of its rows in the account list."""
    settlement_bands = (
        settlements.dropna(subset="risk_band")
        .groupBy("account_id", "risk_band")
        .agg(F.count("*").alias("settlements"), total("gross_gbp").alias("gross_gbp"))
    )
    account_bands = accounts.select("account_id", "risk_band").dropna().distinct()
    mismatches = settlement_bands.join(
        account_bands, ["account_id", "risk_band"], "left_anti"
    )
    min_bands = account_bands.groupBy("account_id").agg(
        F.min("risk_band").alias("listed_band")
    )
    return mismatches.join(min_bands, "account_id").select(
        "account_id",
        "listed_band",
        F.col("risk_band").alias("stated_band"),
        "settlements",
        "gross_gbp",
    )


def reconcile_payment_totals(
    raw_card: DataFrame, raw_bank: DataFrame, fct_payments: DataFrame
) -> DataFrame:
    """Reconcile raw payments to the fact table per source and currency: raw - dropped + added = fact.

    Row counts and amounts are measured at three stages: raw, deduplicated and fact. Added rows come from
    join fan-out on accounts that appear more than once in the account list.
    """

    def normalize_card(df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(rules.CARD_SOURCE).alias("source_system"),
            F.upper("currency").alias("currency"),
            F.col("gross_amount").alias("amount_gbp"),
        )

    def tag_stages(df: DataFrame, *stages: str) -> DataFrame:
        return df.select(
            "source_system",
            "currency",
            "amount_gbp",
            *(F.lit(True).alias(stage) for stage in stages),
        )

    def row_count(stage: str) -> Column:
        return F.count(stage)

    def total_amount(stage: str) -> Column:
        return total_or_zero(F.when(F.col(stage), F.col("amount_gbp")))

    bank = clean_bank_payments(raw_bank).withColumn(
        "source_system", F.lit(rules.BANK_SOURCE)
    )
    tagged_dfs = [
        tag_stages(normalize_card(raw_card), "sent"),
        tag_stages(normalize_card(deduplicate_card_rows(raw_card)), "kept"),
        tag_stages(bank, "sent", "kept"),
        tag_stages(fct_payments, "fact"),
    ]
    return (
        union_by_name(tagged_dfs)
        .groupBy("source_system", "currency")
        .agg(
            row_count("sent").alias("raw_rows"),
            total_amount("sent").alias("raw_amount"),
            (row_count("sent") - row_count("kept")).alias("dropped_rows"),
            (total_amount("sent") - total_amount("kept")).alias("dropped_amount"),
            (row_count("fact") - row_count("kept")).alias("added_rows"),
            (total_amount("fact") - total_amount("kept")).alias("added_amount"),
            row_count("fact").alias("fact_rows"),
            total_amount("fact").alias("fact_amount"),
        )
    )
