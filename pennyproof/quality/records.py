"""Raw feed records mapped to a common schema, without deduplication or account lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennyproof import rules
from pennyproof.models.staging import clean_bank_payments, clean_settlements
from pennyproof.sources.feeds import BANK, CARD, SETTLEMENTS
from pennyproof.sources.tables import RawTables

_COLUMNS = ("feed", "delivered_on", "record_date", "account_id", "currency", "amount")


def get_raw_payments(raw: RawTables) -> DataFrame:
    """Return the union of raw card and bank rows, with amounts in major currency units."""
    card = raw.card.select(
        F.lit(CARD.name),
        "delivered_on",
        "posted_date",
        F.trim("account_id"),
        F.upper("currency"),
        "gross_amount",
    )
    bank = clean_bank_payments(raw.bank, "delivered_on").select(
        F.lit(BANK.name),
        "delivered_on",
        "posted_date",
        "account_id",
        "currency",
        "amount_gbp",
    )
    return card.toDF(*_COLUMNS).union(bank)


def records_as_sent(raw: RawTables) -> DataFrame:
    """Return the union of raw payments and settlements."""
    settlements = clean_settlements(raw.settlements, "delivered_on").select(
        F.lit(SETTLEMENTS.name),
        "delivered_on",
        "batch_date",
        "account_id",
        F.lit(rules.HOME_CURRENCY),
        "gross_gbp",
    )
    return get_raw_payments(raw).union(settlements)
