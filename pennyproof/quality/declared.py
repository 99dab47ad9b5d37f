"""Data quality checks that run on every build. To validate another column, add it here."""

from collections.abc import Mapping, Sequence

from pennyproof import rules
from pennyproof.models.register import DEFECT_STATUSES
from pennyproof.quality.checks import (
    ACCEPTED_VALUES,
    NOT_NULL,
    UNIQUE,
    WARN,
    ColumnCheck,
    RelationshipCheck,
    RowCountCheck,
)


def _build_column_checks(
    model: str,
    id_column: str,
    *,
    unique: bool = True,
    same_ids: str | None = None,
    required: Sequence[str] = (),
    expected: Sequence[str] = (),
    allowed: Mapping[str, Sequence[str]] | None = None,
) -> list[ColumnCheck]:
    """Build a model's column checks. Nulls are errors in `id_column` and `required`, and warnings in `expected`."""
    return [
        *(
            [ColumnCheck(model, id_column, UNIQUE, same_values=same_ids)]
            if unique
            else []
        ),
        *(
            ColumnCheck(model, column, NOT_NULL, shown=id_column)
            for column in (id_column, *required)
        ),
        *(
            ColumnCheck(model, column, NOT_NULL, shown=id_column, severity=WARN)
            for column in expected
        ),
        *(
            ColumnCheck(model, column, ACCEPTED_VALUES, values)
            for column, values in (allowed or {}).items()
        ),
    ]


COLUMN_CHECKS = (
    *_build_column_checks(
        "stg_accounts", "account_id", allowed={"risk_band": rules.RISK_BANDS}
    ),
    *_build_column_checks(
        "stg_card_payments",
        "txn_id",
        required=["account_id", "is_unknown_account"],
        allowed={"currency": rules.CURRENCIES, "status": rules.PAYMENT_STATUSES},
    ),
    *_build_column_checks(
        "stg_bank_payments",
        "txn_id",
        expected=["amount_gbp"],
        allowed={"status": tuple(rules.BANK_STATUSES.values())},
    ),
    *_build_column_checks(
        "stg_settlements",
        "settlement_id",
        same_ids="fct_settlements",
        required=["is_reconciled"],
    ),
    *_build_column_checks(
        "int_payments_unioned",
        "txn_id",
        unique=False,
        required=["posted_date", "account_id", "source_system"],
        allowed={
            "source_system": (rules.CARD_SOURCE, rules.BANK_SOURCE),
            "currency": rules.CURRENCIES,
        },
    ),
    *_build_column_checks("dim_accounts", "account_id"),
    *_build_column_checks("dim_dates", "date_day"),
    *_build_column_checks(
        "fct_payments",
        "txn_id",
        unique=False,
        required=["account_id", "has_amount"],
        allowed={"status": rules.PAYMENT_STATUSES},
    ),
    *_build_column_checks(
        "fct_settlements",
        "settlement_id",
        required=["is_reconciled", "days_outstanding"],
        allowed={"ageing_bucket": rules.BUCKET_LABELS},
    ),
    ColumnCheck(
        "fct_settlement_reasons", "reason_code", ACCEPTED_VALUES, rules.REASON_CODES
    ),
    *_build_column_checks(
        "fct_data_quality_log",
        "issue",
        required=["row_count"],
        allowed={"status": DEFECT_STATUSES},
    ),
)

ROW_COUNT_CHECKS = (
    RowCountCheck("fact_matches_source", "fct_payments", ["int_payments_unioned"]),
    RowCountCheck(
        "union_did_not_fan_out",
        "int_payments_unioned",
        ["stg_card_payments", "stg_bank_payments"],
    ),
)

# Orphaned account IDs are a known, accepted defect, so these checks run on demand and never fail a build.
RELATIONSHIPS = (
    RelationshipCheck("fct_payments", "account_id", "dim_accounts", "account_id"),
    RelationshipCheck("fct_settlements", "account_id", "dim_accounts", "account_id"),
    RelationshipCheck("fct_payments", "posted_date", "dim_dates", "date_day"),
)
