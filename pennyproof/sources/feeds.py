"""Definitions of the four source feeds: file naming, schemas and target raw tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

from pennyproof.functions.text import DAY_FIRST, YEAR_FIRST


@dataclass(frozen=True)
class Feed:
    """A source feed definition. A file matches every feed whose `marker` appears in its name.

    Feeds with a `date_format` are CSV, with a header line and `columns` in order. Feeds without one are
    JSON Lines. Rows of a `daily` feed include their file's delivery date as `delivered_on`.
    """

    name: str
    marker: str
    table: str
    columns: StructType
    date_format: str | None = None
    daily: bool = True

    @property
    def is_csv(self) -> bool:
        return self.date_format is not None

    @property
    def raw_schema(self) -> StructType:
        metadata_fields = (
            [StructField("delivered_on", DateType())] if self.daily else []
        )
        return StructType([*self.columns, *metadata_fields])

    @property
    def quarantine(self) -> str:
        """Name of the quarantine table for this feed's rejected records."""
        return f"rejected_{self.name}"


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


CARD = Feed(
    name="card",
    marker="payments_source_a",
    table="raw_card_payments",
    date_format=DAY_FIRST,
    columns=_build_schema(
        txn_id=StringType(),
        posted_date=DateType(),
        account_id=StringType(),
        merchant_name=StringType(),
        gross_amount=DecimalType(12, 2),
        currency=StringType(),
        channel=StringType(),
        status=StringType(),
    ),
)

BANK = Feed(
    name="bank",
    marker="payments_source_b",
    table="raw_bank_payments",
    date_format=YEAR_FIRST,
    columns=_build_schema(
        transaction_reference=StringType(),
        value_date=DateType(),
        customer_account=StringType(),
        counterparty=StringType(),
        amount_minor_units=DecimalType(18, 0),
        currency_code=StringType(),
        transaction_type=StringType(),
        settlement_status=StringType(),
    ),
)

ACCOUNTS = Feed(
    name="accounts",
    marker="accounts",
    table="raw_accounts",
    date_format=DAY_FIRST,
    daily=False,
    columns=_build_schema(
        account_id=StringType(),
        account_name=StringType(),
        region=StringType(),
        opened_date=DateType(),
        risk_band=StringType(),
    ),
)

SETTLEMENTS = Feed(
    name="settlements",
    marker="settlements",
    table="raw_settlements",
    columns=_build_schema(payload=StringType()),
)

FEEDS = (CARD, BANK, ACCOUNTS, SETTLEMENTS)
