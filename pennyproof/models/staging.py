"""Clean the raw feeds. Incorrect values are fixed; incomplete records are kept and flagged."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennyproof import rules
from pennyproof.functions import documents
from pennyproof.functions.conditions import is_miscased_currency, is_padded
from pennyproof.functions.money import AMOUNT_TYPE
from pennyproof.functions.text import (
    ISO_DATE,
    SCIENTIFIC_NUMERAL,
    to_date,
    to_decimal,
    to_boolean,
)
from pennyproof.operators.dedup import deduplicate, split_duplicate_candidates, sort_key
from pennyproof.operators.joins import (
    lookup,
    lookup_in_place,
    exceeds_broadcast_threshold,
)

# Card deduplication keeps the earliest row, then the lowest amount. The remaining columns are tie-breakers
# that make the result deterministic.
CARD_DEDUP_ORDER = (
    "posted_date",
    "gross_amount",
    "account_id",
    "merchant_name",
    "currency",
    "channel",
    "status",
)

_BANK_STATUS_CASES = " ".join(
    f"WHEN '{source}' THEN '{target}'" for source, target in rules.BANK_STATUSES.items()
)

# Column expressions for each cleaned feed, written in SQL so that catalog views and jobs can share them.
ACCOUNT_CLEANING_EXPRS = (
    "trim(account_id) AS account_id",
    "account_name",
    "region",
    "opened_date",
    "risk_band",
)
CARD_CLEANING_EXPRS = (
    "txn_id",
    "posted_date",
    f"if(is_unknown_account, '{rules.UNKNOWN_ACCOUNT}', trim(account_id)) AS account_id",
    "is_unknown_account",
    "merchant_name",
    "gross_amount AS amount_gbp",
    "upper(currency) AS currency",
    "channel",
    "status",
)
BANK_CLEANING_EXPRS = (
    "transaction_reference AS txn_id",
    "value_date AS posted_date",
    "trim(customer_account) AS account_id",
    "counterparty AS merchant_name",
    f"CAST(amount_minor_units * 0.01 AS {AMOUNT_TYPE}) AS amount_gbp",
    "upper(currency_code) AS currency",
    "lower(transaction_type) AS channel",
    f"CASE settlement_status {_BANK_STATUS_CASES} END AS status",
)


def clean_accounts(raw_accounts: DataFrame) -> DataFrame:
    """Trim account ids so that they match in joins. No rows are dropped."""
    return raw_accounts.selectExpr(*ACCOUNT_CLEANING_EXPRS)


def get_distinct_account_ids(raw_accounts: DataFrame) -> DataFrame:
    """Return the distinct cleaned account ids, for joins that must not fan out."""
    return clean_accounts(raw_accounts).select("account_id").distinct()


def deduplicate_card_rows_single_pass(card: DataFrame) -> DataFrame:
    """Deduplicate raw card rows by transaction id in a single pass that shuffles every row."""
    return deduplicate(
        card.select("txn_id", *CARD_DEDUP_ORDER), "txn_id", CARD_DEDUP_ORDER
    )


def deduplicate_card_rows(raw_card: DataFrame) -> DataFrame:
    """Deduplicate raw card rows by transaction id. For large tables, only duplicate candidates are shuffled."""
    if not exceeds_broadcast_threshold(raw_card):
        return deduplicate_card_rows_single_pass(raw_card)
    duplicate_candidates, unique_rows = split_duplicate_candidates(
        raw_card.select("txn_id", *CARD_DEDUP_ORDER), "txn_id"
    )
    return unique_rows.unionByName(
        deduplicate_card_rows_single_pass(duplicate_candidates)
    )


def deduplicate_card_rows_with_counts(raw_card: DataFrame) -> DataFrame:
    """Deduplicate like `deduplicate_card_rows`, adding a `_sent` struct of row and defect counts per transaction."""
    conditions = {
        "copies": F.lit(True),
        "miscased": is_miscased_currency(),
        "padded": is_padded("account_id"),
    }

    def deduplicate_and_count(df: DataFrame) -> DataFrame:
        raw_counts = F.struct(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        deduplicated = df.groupBy("txn_id").agg(
            F.min(sort_key(CARD_DEDUP_ORDER)).alias("best"), raw_counts.alias("_sent")
        )
        return deduplicated.select(
            "txn_id", *(f"best.{column}" for column in CARD_DEDUP_ORDER), "_sent"
        )

    if not exceeds_broadcast_threshold(raw_card):
        return deduplicate_and_count(raw_card)
    duplicate_candidates, unique_rows = split_duplicate_candidates(raw_card, "txn_id")
    single_row_counts = F.struct(
        *(
            F.when(condition, 1).otherwise(0).cast("bigint").alias(name)
            for name, condition in conditions.items()
        )
    )
    return unique_rows.select(
        "txn_id", *CARD_DEDUP_ORDER, single_row_counts.alias("_sent")
    ).unionByName(deduplicate_and_count(duplicate_candidates))


def flag_unknown_accounts(
    card: DataFrame, accounts: DataFrame, raw_card: DataFrame | None = None
) -> DataFrame:
    """Card rows as sent, with `is_unknown_account`. A row comes once for each listing of its account.

    If the rows were derived from `raw_card`, the busiest accounts are sought there, which is cheaper, and their
    rows are not shuffled.
    """
    known_accounts = accounts.select(
        F.col("account_id").alias("_account"), F.lit(True).alias("_listed")
    )
    join_keys = (card if raw_card is None else raw_card).select(
        F.trim("account_id").alias("_account")
    )
    join_fn = lookup if raw_card is None else lookup_in_place
    joined = join_fn(
        card.withColumn("_account", F.trim("account_id")),
        known_accounts,
        ["_account"],
        traffic=join_keys,
    )
    return joined.select(*card.columns, F.isnull("_listed").alias("is_unknown_account"))


def clean_card_payments(
    card: DataFrame,
    accounts: DataFrame,
    *extra_cols: str,
    raw_card: DataFrame | None = None,
) -> DataFrame:
    """Normalise whitespace and case in deduplicated card rows, passing through `extra_cols`.

    Payments to unknown accounts still count towards totals, so they are flagged rather than dropped. A duplicate
    account doubles its payments; this is deliberately left for the data quality checks to detect.
    """
    return flag_unknown_accounts(card, accounts, raw_card).selectExpr(
        *CARD_CLEANING_EXPRS, *extra_cols
    )


def clean_bank_payments(raw_bank: DataFrame, *extra_cols: str) -> DataFrame:
    """Map the bank feed to the card feed's columns, case, statuses and currency unit, passing through `extra_cols`."""
    return raw_bank.selectExpr(*BANK_CLEANING_EXPRS, *extra_cols)


def union_payments(card: DataFrame, bank: DataFrame) -> DataFrame:
    """Union the cleaned feeds and tag each row with its source system. Rows are not matched across feeds."""
    card_cols = {
        "amount_gbp": F.col("amount_gbp").cast(AMOUNT_TYPE),
        "source_system": F.lit(rules.CARD_SOURCE),
    }
    bank_cols = {
        "is_unknown_account": F.lit(False),
        "source_system": F.lit(rules.BANK_SOURCE),
    }
    return card.withColumns(card_cols).unionByName(
        bank.withColumns(bank_cols), allowMissingColumns=True
    )


def get_payment_dates(raw_card: DataFrame, raw_bank: DataFrame) -> DataFrame:
    """Return the unioned payments' dates without reading full rows. Relies on deduplication keeping the earliest."""
    card_dates = raw_card.groupBy("txn_id").agg(
        F.min("posted_date").alias("posted_date")
    )
    return card_dates.select("posted_date").union(raw_bank.select("value_date"))


class SettlementField(NamedTuple):
    """A column's path in a settlement document and the function that builds the SQL to extract and convert it."""

    column: str
    path: str
    read: Callable[[str], str]


def _extract_date(path: str) -> str:
    return to_date(documents.raw_text(path), ISO_DATE)


def _extract_pounds(path: str) -> str:
    return to_decimal(documents.raw_text(path), "decimal(12,2)", SCIENTIFIC_NUMERAL)


def _extract_boolean(path: str) -> str:
    return to_boolean(documents.raw_text(path))


SETTLEMENT_FIELDS = (
    SettlementField("settlement_id", "settlement_id", documents.text),
    SettlementField("batch_date", "batch.batch_date", _extract_date),
    SettlementField("processor", "batch.processor", documents.text),
    SettlementField("account_id", "account.id", documents.text),
    SettlementField("risk_band", "account.risk_band", documents.text),
    SettlementField("gross_gbp", "amounts.gross", _extract_pounds),
    SettlementField("fees_gbp", "amounts.fees", _extract_pounds),
    SettlementField("is_reconciled", "reconciled", _extract_boolean),
    SettlementField("reason_codes", "reason_codes", documents.text_list),
)
SETTLEMENT_COLUMNS = tuple(field.column for field in SETTLEMENT_FIELDS)
SETTLEMENT_PATHS = tuple(field.path for field in SETTLEMENT_FIELDS)


def _with_settlement_fields(raw_settlements: DataFrame) -> DataFrame:
    parsed = documents.with_document(raw_settlements, "payload", SETTLEMENT_PATHS)
    return parsed.withColumns(
        {field.column: F.expr(field.read(field.path)) for field in SETTLEMENT_FIELDS}
    )


def _clean_settlement_fields(parsed: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return parsed.select(*SETTLEMENT_COLUMNS, *extra_cols).withColumn(
        "account_id", F.trim("account_id")
    )


def parse_settlements(raw_settlements: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse settlement documents into typed columns without trimming, passing through `extra_cols`.

    A value that is missing or fails conversion becomes null without affecting other columns.
    """
    return _with_settlement_fields(raw_settlements).select(
        *SETTLEMENT_COLUMNS, *extra_cols
    )


def clean_settlements(raw_settlements: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse settlements and trim account ids. Reason codes stay in an array to avoid double-counting amounts."""
    return _clean_settlement_fields(
        _with_settlement_fields(raw_settlements), *extra_cols
    )


def clean_settlements_with_audit(raw_settlements: DataFrame) -> DataFrame:
    """Clean settlements, adding `delivered_on` and an `unconverted` struct of raw values that failed conversion.

    A document that is not a JSON object is stored in full in the struct's `payload` field.
    """
    raw_values = {
        field.column: F.expr(documents.raw_text(field.path))
        for field in SETTLEMENT_FIELDS
    }
    failed_values = [
        F.when(F.isnull(column), value).alias(column)
        for column, value in raw_values.items()
    ]
    malformed_payload = F.when(
        F.isnull("settlement_id") & ~F.expr(documents.is_object()), F.col("payload")
    ).alias("payload")
    return _clean_settlement_fields(
        _with_settlement_fields(raw_settlements),
        "delivered_on",
        F.struct(*failed_values, malformed_payload).alias("unconverted"),
    )


def summarise_conversion_failures(audited: DataFrame) -> DataFrame:
    """Return each raw value that failed conversion, with its record count and first and last delivery dates."""
    failures = audited.select("delivered_on", "unconverted.*")
    name_value_pairs = (
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("sent_value"))
        for name in failures.columns[1:]
    )
    return (
        failures.dropna("all", subset=failures.columns[1:])
        .select("delivered_on", F.inline(F.array(*name_value_pairs)))
        .dropna(subset="sent_value")
        .groupBy("column_name", "sent_value")
        .agg(
            F.count("*").alias("records"),
            F.min("delivered_on").alias("first_seen"),
            F.max("delivered_on").alias("last_seen"),
        )
    )
