"""Tests that reports match hand-calculated results on small synthetic datasets covering nulls, ties and rounding."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from decimal import Decimal as D

import pytest

from pennyproof.cli import REPORTS
from tests.support import (
    account,
    to_multiset,
    bank,
    card,
    day,
    make_settlement,
    values,
    write_tables,
)

CARD, BANK = "card_acquirer", "bank_feed"
YOUNG = "0-7 days"
MIDDLE = "8-30 days"
OLD = "31+ days"
OPENED_DATE = date(2020, 2, 29)

# Five of the sixteen settlements failed, so the 31.25% failure rate must round half up.
SETTLED = {
    "settlements": [
        make_settlement("S1", gross=100, codes=["OK", "OK"], on=day(1)),
        make_settlement(
            "S2", gross=-20, codes=["ok", None], on=day(9), account_id="A1 "
        ),
        make_settlement(
            "S3", gross=None, codes=None, on=None, account_id=None, processor=None
        ),
        *[
            make_settlement(
                "S4",
                gross=40,
                codes=["PARTIAL", "OK"],
                on=day(9),
                account_id="A2",
                risk_band="B",
            )
        ]
        * 2,
        make_settlement("S5", None, gross=7, codes=["OK"], on=day(2)),
        make_settlement(
            "S1",
            True,
            gross=1,
            codes=["OK"],
            on=day(9),
            account_id="a1",
            delivered_on=day(3),
        ),
        *[make_settlement("S6", True, gross=1, codes=[], on=day(9))] * 9,
    ],
    "accounts": [
        account("A1"),
        account("A1", risk_band="C"),
        account("A2", risk_band="C"),
        account(None),
    ],
}
PAYMENT_TABLES = {
    "cards": [
        card("T1", "10.00", currency="gbp", account_id=" A1"),
        card("T1", "10.00", currency="gbp", account_id=" A1", delivered_on=day(4)),
        card("T1", "12.00", posted_date=day(91)),
        card(None, "-5.00", posted_date=day(3), account_id="a1\t"),
        card("T3", None, posted_date=None, currency=None, status=None),
    ],
    "banks": [
        bank("B1"),
        bank("B1"),
        bank("B2", 250, customer_account="A2", value_date=day(3)),
    ],
    "accounts": [account("A1"), account("A2"), account("A2 ")],
}


def make_timestamp(hour, on=1):
    return datetime(2026, 1, on, hour, tzinfo=UTC)


def make_account_version(version_id, *args, **overrides):
    return {"version_id": version_id} | account(*args, **overrides)


VERSIONED_TABLES = {
    "versions": [
        {
            "version_id": version_id,
            "committed_at": committed_at,
            "change_kind": "update",
        }
        for version_id, committed_at in (
            (1, make_timestamp(0)),
            (2, make_timestamp(0)),
            (3, make_timestamp(5)),
            (9, make_timestamp(6)),
            (4, make_timestamp(1, on=2)),
        )
    ],
    "version_rows": [
        make_account_version(1, risk_band="C"),
        *[make_account_version(2, risk_band="B")] * 2,
        make_account_version(3, risk_band="B"),
        make_account_version(3, " A1", risk_band=None),
        make_account_version(4, risk_band="B"),
        make_account_version(77),
    ],
    "cards": [card(f"T{n}", posted_date=day(n)) for n in range(4)],
    "accounts": [account()],
}
# The month-end close includes deliveries through day 32 for January and day 60 for February.
RESTATED_TABLES = {
    "cards": [
        card("moves", "5.00", posted_date=day(33), delivered_on=day(60)),
        card("moves", "6.00", delivered_on=day(61)),
        card("respelled", "1.00", currency="gbp", delivered_on=day(32)),
        card("respelled", "1.00", delivered_on=day(40)),
        card("undated", posted_date=None),
    ],
    "banks": [bank(), bank(delivered_on=day(33))],
}


def make_example(input_tables, expected_rows, columns="", where="true"):
    return input_tables, expected_rows, columns.split(), where


EXAMPLES = {
    "unreconciled_headline": make_example(SETTLED, [(16, 5, D("31.3"), 160)]),
    "contradictory_settlements": make_example(SETTLED, [(5, 3, 180, 60)]),
    "failure_by_processor": make_example(
        SETTLED, [(None, 1, 1, 100), ("North", 15, 4, D("26.7"))]
    ),
    "failure_driver_tests": make_example(
        SETTLED,
        [
            ("processor", 2, 15 / 7, 1, (1 / 7) ** 0.5),
            ("account_id", 4, 84 / 11, 3, (28 / 55) ** 0.5),
            ("risk_band", 2, 60 / 13, 1, (4 / 13) ** 0.5),
            ("batch_date", 3, 60 / 13, 2, (4 / 13) ** 0.5),
        ],
    ),
    "top_stuck_accounts": make_example(
        SETTLED,
        [
            ("A1", "A", 1, 100),
            ("A2", "B", 2, 80),
            ("A1 ", "A", 1, -20),
            (None, "A", 1, None),
        ],
    ),
    "account_concentration": make_example(SETTLED, [(3, 160, 50, 100, 100)]),
    "failure_reasons": make_example(
        SETTLED, [("OK", 4, 280), ("PARTIAL", 2, 80), ("ok", 1, -20), (None, 1, -20)]
    ),
    "reason_base_rates": make_example(
        SETTLED,
        [
            *[
                (False, "OK", 4, 50),
                (False, "PARTIAL", 2, 25),
                (False, "ok", 1, 12.5),
                (False, None, 1, 12.5),
            ],
            *[(True, "OK", 1, 100), (None, "OK", 1, 100)],
        ],
    ),
    "reason_prevalence": make_example(
        SETTLED,
        [(False, "OK", 3, 60), (False, "PARTIAL", 2, 40), (False, "ok", 1, 20)]
        + [(True, "OK", 1, 10), (None, "OK", 1, 100)],
    ),
    "reason_combinations": make_example(
        SETTLED,
        [
            ("OK", 3, 1, D("33.3"), 100),
            ("ok", 1, 1, 100, -20),
            ("OK+PARTIAL", 2, 2, 100, 80),
            ("", 10, 1, 10, None),
        ],
    ),
    "ageing_worklist": make_example(
        SETTLED,
        [
            *[
                (YOUNG, 1, "S4", "A2", 0, 40),
                (YOUNG, 2, "S4", "A2", 0, 40),
                (YOUNG, 3, "S2", "A1", 0, -20),
            ],
            *[(MIDDLE, 1, "S1", "A1", 8, 100), (OLD, 1, "S3", None, None, None)],
        ],
    ),
    "ageing_summary": make_example(
        SETTLED,
        [
            (*scope, *metrics)
            for scope in ((True, None), (False, "North"))
            for metrics in (
                ("Reconciled", 10, 2, 10),
                (YOUNG, 4, 2, 67),
                (MIDDLE, 1, 1, 100),
            )
        ]
        + [
            (True, None, OLD, 1, 0, 0),
            (False, "North", OLD, 0, 0, 0),
            (False, None, OLD, 1, 0, 0),
        ]
        + [(False, None, bucket, 0, 0, 0) for bucket in ("Reconciled", YOUNG, MIDDLE)],
    ),
    "late_reconciliations": make_example(
        SETTLED, [("S1", "A1", 1, 100, day(2), day(3))]
    ),
    "backlog_by_day": make_example(
        SETTLED,
        [(day(1 + age), YOUNG, 1, 100, 100 * age) for age in range(8)]
        + [(day(n), bucket, 0, 0, 0) for n in range(1, 9) for bucket in (MIDDLE, OLD)]
        + [
            (day(9), YOUNG, 3, 60, 0),
            (day(9), MIDDLE, 1, 100, 800),
            (day(9), OLD, 0, 0, 0),
        ],
    ),
    "risk_band_disagreements": make_example(SETTLED, [("A2", "C", "B", 2, 80)]),
    "check_relationships": make_example(
        SETTLED
        | {
            "cards": [card(account_id="A8")],
            "banks": [bank(customer_account="A9")] * 2,
        },
        [
            ("fct_settlements", "account_id", "a1", "dim_accounts", 1),
            ("fct_payments", "account_id", "A9", "dim_accounts", 2),
        ],
    ),
    "dq_raw_report": make_example(
        PAYMENT_TABLES, enumerate("5330221111", start=1), "ord actual"
    ),
    "monthly_profile": make_example(
        PAYMENT_TABLES, [(day(1), 3), (day(91), 1), (None, 1)]
    ),
    "card_defect_rows": make_example(
        PAYMENT_TABLES,
        [
            ("T1", 10, defect)
            for defect in ("duplicate_id", "currency_case", "padded_account")
        ]
        * 2
        + [
            ("T1", 12, "duplicate_id"),
            ("T1", 12, "after_period"),
            ("T3", None, "missing_amount"),
        ]
        + [(None, -5, "unknown_account"), (None, -5, "bad_negative")],
        "txn_id gross_amount defect",
    ),
    "dropped_card_duplicates": make_example(
        PAYMENT_TABLES,
        [("T1", 10, day(4), day(1), 10, True), ("T1", 12, day(2), day(1), 10, False)],
        "txn_id gross_amount delivered_on kept_date kept_amount is_exact_copy",
    ),
    "orphan_account_exposure": make_example(
        SETTLED,
        [
            ("settlements", "a1", "GBP", 1, 1, day(9), day(9)),
            ("settlements", None, "GBP", 1, None, None, None),
        ],
    ),
    "account_id_repairs": make_example(
        PAYMENT_TABLES
        | {
            "banks": [bank(customer_account="b1\t")],
            "accounts": [account(), account("B1"), account("b1")],
        },
        [("card", "a1\t", -5, "A1")],
        "feed account_ref amount suggested_account_id",
    ),
    "feed_money_bridge": make_example(
        PAYMENT_TABLES,
        [
            (CARD, "GBP", 4, 27, 2, 22, 0, 0, 2, 5),
            (CARD, None, 1, 0, 0, 0, 0, 0, 1, 0),
            (BANK, "GBP", 3, 22.5, 0, 0, 1, 2.5, 4, 25),
        ],
    ),
    "delivery_monitor": make_example(
        PAYMENT_TABLES,
        [("card", day(2), 4, False, 0, 2, 1, 1), ("card", day(4), 1, False, 1, 0, 0, 3)]
        + [("bank", day(2), 3, False, 0, 1, 0, 1)]
        + [
            (feed, day(n), 0, True, 0, 0, 0, None)
            for feed, missed_days in (
                ("card", [3]),
                ("bank", [3, 4]),
                ("settlements", [2, 3, 4]),
            )
            for n in missed_days
        ],
    ),
    "payment_totals": make_example(
        PAYMENT_TABLES,
        [("month", "2026-01", "GBP", 6, 6, 30), ("quarter", "2026-Q1", "GBP", 6, 6, 30)]
        + [("weekday", "Thu", "GBP", 3, 3, 30), ("weekday", "Sat", "GBP", 3, 3, 0)]
        + [
            (grain, None, None, 1, 0, None) for grain in ("month", "quarter", "weekday")
        ],
    ),
    "payments_by_region_and_risk": make_example(
        PAYMENT_TABLES,
        [
            *[
                ("region_band", "Wales", "A", 1, 1, 10),
                ("region_band", "Unknown", "Unknown", 1, 1, -5),
            ],
            *[
                ("region", "Wales", None, 1, 1, 10),
                ("region", "Unknown", None, 1, 1, -5),
            ],
            *[
                ("band", None, "A", 1, 1, 10),
                ("band", None, "Unknown", 1, 1, -5),
                ("all", None, None, 2, 2, 5),
            ],
            ("all", None, None, 0, 1, None),
        ],
        "grain region risk_band with_amount accounts amount",
        where=f"source_system = '{CARD}' AND (status = 'settled' OR grain = 'all')",
    ),
    "account_position": make_example(
        PAYMENT_TABLES | {"settlements": SETTLED["settlements"][:3]},
        [
            ("A1", True, 2, 10, 2, 20, 2, 2, 80, day(9)),
            ("A2", True, 0, None, 1, 2.5, 0, 0, None, day(3)),
            ("UNKNOWN", True, 1, -5, 0, None, 0, 0, None, day(3)),
            (None, False, 0, None, 0, None, 1, 1, None, None),
        ],
    ),
    "daily_feed_comparison": make_example(
        PAYMENT_TABLES,
        [
            (day(1), "GBP", 1, 2, 10, 20, -10, -10),
            (day(2), "GBP", 0, 0, 0, 0, 0, -10),
            (day(3), "GBP", 1, 1, -5, 2.5, -7.5, -17.5),
        ],
    ),
    "cross_feed_overlap": make_example(
        PAYMENT_TABLES, [("A1", day(1), "GBP", 10, 1, 2, 10)]
    ),
    "account_version_changes": make_example(
        VERSIONED_TABLES,
        [
            *[
                (1, "A1", "C", 1),
                (2, "A1", "C", -1),
                (2, "A1", "B", 2),
                (3, "A1", "B", -1),
                (3, " A1", None, 1),
            ],
            *[(9, "A1", "B", -1), (9, " A1", None, -1), (4, "A1", "B", 1)],
        ],
        "version_id account_id risk_band copies_delta",
    ),
    "payments_by_risk_as_posted": make_example(
        VERSIONED_TABLES, [("B", "A", "GBP", 2, 20), (None, "A", "GBP", 2, 20)]
    ),
    "dim_accounts_history": make_example(
        VERSIONED_TABLES,
        [
            (
                "A1",
                1,
                "Test Ltd",
                "Wales",
                "C",
                OPENED_DATE,
                make_timestamp(0),
                make_timestamp(0),
                False,
            ),
            (
                "A1",
                2,
                "Test Ltd",
                "Wales",
                "B",
                OPENED_DATE,
                make_timestamp(0),
                make_timestamp(6),
                False,
            ),
            (
                "A1",
                4,
                "Test Ltd",
                "Wales",
                "B",
                OPENED_DATE,
                make_timestamp(1, on=2),
                None,
                True,
            ),
        ],
    ),
    "restated_payment_totals": make_example(
        RESTATED_TABLES,
        [
            (day(1), CARD, "GBP", 1, 1, 1, 6, 0, 0, 2, 7),
            (day(32), CARD, "GBP", 1, 5, 0, 0, 1, 5, 0, 0),
            (day(1), BANK, "GBP", 1, 10, 1, 10, 0, 0, 2, 20),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Return a future of each selected report's rows, keyed by name. The jobs are small, so they run concurrently."""

    def run_report(name, data_dir):
        input_tables, _, columns, where = EXAMPLES[name]
        return values(
            REPORTS[name](spark, write_tables(data_dir, **input_tables)).filter(where),
            *columns,
        )

    selected_reports = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_report, name, tmp_path_factory.mktemp("example"))
            for name in selected_reports
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_expected_rows(results, name):
    assert results[name].result() == to_multiset(EXAMPLES[name][1])
