"""Tests for the business rules in the staging and mart models, each using a minimal dataset."""

from collections import Counter
from decimal import Decimal

from pennyproof.models import queries
from pennyproof.models.star import Star
from tests.support import (
    account,
    bank,
    card,
    day,
    collect_by_key,
    payload,
    make_settlement,
    values,
)


def test_card_dedup_keeps_earliest_date_then_lowest_amount_regardless_of_arrival(
    spark, tables
):
    cards = [
        card("dates", "1.00", posted_date=day(5)),
        card("dates", "2.00", posted_date=day(4), delivered_on=day(60)),
        card("dates", "3.00", posted_date=None),
        *(card("amounts", amount) for amount in ("9.00", None, "5.00")),
        *(card(None, amount) for amount in ("8.00", "7.00")),
    ]
    staged_df = Star(spark, tables(cards=cards)).stg_card_payments
    assert collect_by_key(staged_df, "txn_id", "amount_gbp") == {
        "dates": 2,
        "amounts": 5,
        None: 7,
    }


def test_unmatched_accounts_map_to_unknown_for_card_payments_only(spark, tables):
    account_ids = {"padded": " A1 ", "tab": "A1\t", "case": "a1", "null": None}
    data_dir = tables(
        cards=[
            card(name, account_id=account_id)
            for name, account_id in account_ids.items()
        ],
        banks=[bank("bank", customer_account="A9 ")],
        accounts=[account("A1  "), account(None)],
    )
    assert collect_by_key(
        Star(spark, data_dir).fct_payments,
        "txn_id",
        "account_id",
        "is_unknown_account",
        "region",
    ) == {
        "padded": ("A1", False, "Wales"),
        "bank": ("A9", False, None),
        **dict.fromkeys(["tab", "case", "null"], ("UNKNOWN", True, "Unknown")),
    }


def test_bank_payments_are_normalised_to_card_feed_conventions(spark, tables):
    banks = [
        bank(
            "B1",
            12345,
            settlement_status="RETURNED",
            currency_code="eur",
            transaction_type="PRÉLÈVEMENT",
        ),
        bank("B2", None, settlement_status="settled"),
    ]
    staged_df = queries.stg_bank_payments(spark, tables(banks=banks))
    assert collect_by_key(
        staged_df, "txn_id", "amount_gbp", "currency", "channel", "status"
    ) == {
        "B1": (Decimal("123.45"), "EUR", "prélèvement", "failed"),
        "B2": (None, "GBP", "card", None),
    }
    assert spark.sql("SELECT * FROM stg_bank_payments").count() == 2


def test_duplicate_account_causes_join_fan_out_and_is_logged(spark, tables, caplog):
    fact_df = queries.fct_payments(
        spark,
        tables(cards=[card()], banks=[bank()], accounts=[account(), account("A1 ")]),
    )
    assert values(fact_df, "source_system") == {"card_acquirer": 4, "bank_feed": 2}
    assert "6 rows but the stacked feeds have 3" in caplog.text

    caplog.clear()
    queries.fct_payments(
        spark, tables(cards=[card()], banks=[bank("T1")], accounts=[account()])
    )
    assert "stacked feeds" not in caplog.text


def test_account_id_colliding_with_unknown_sentinel_fans_out(spark, tables):
    cards = [card("listed", account_id="UNKNOWN"), card("unlisted")]
    fact_df = Star(
        spark, tables(cards=cards, accounts=[account("UNKNOWN")] * 2)
    ).fct_payments
    assert values(fact_df, "txn_id", "is_unknown_account", "region") == {
        ("listed", False, "Wales"): 4,
        ("listed", False, "Unknown"): 2,
        ("unlisted", True, "Wales"): 2,
        ("unlisted", True, "Unknown"): 1,
    }


def test_invalid_settlement_value_nulls_only_its_column_and_is_reported(
    spark, tables, caplog
):
    invalid_settlement = make_settlement(
        42,
        "yes",
        on="2026-02-30",
        gross="12.345",
        codes="OK",
        account_id=" A1\t ",
        processor={"a": 1},
    )
    staged_df = queries.stg_settlements(spark, tables(settlements=[invalid_settlement]))
    assert values(staged_df) == {
        ("42", None, None, "A1\t", "A", Decimal("12.35"), Decimal("1.5"), None, None): 1
    }
    assert collect_by_key(
        spark.table("unconverted_settlement_values"), "column_name", "sent_value"
    ) == {
        "is_reconciled": "yes",
        "batch_date": "2026-02-30",
        "reason_codes": "OK",
        "processor": '{"a":1}',
    }
    assert "sent for batch_date could not be converted" in caplog.text


def test_settlement_amounts_must_be_numeric_and_fit_precision(spark, tables):
    expected = {
        "1.005": Decimal("1.01"),
        '"-2.675"': Decimal("-2.68"),
        "1.5e2": 150,
        "1E-9": 0,
        "7": 7,
    }
    expected |= dict.fromkeys(
        ["1e10", "1e999", "true", '"n/a"', '""', '"NaN"', "[1]", "null"]
    )
    documents = [
        f'{{"settlement_id": {n}, "amounts": {{"gross": {raw_amount}}}}}'
        for n, raw_amount in enumerate(expected)
    ]
    staged_df = Star(spark, tables(settlements=map(payload, documents))).stg_settlements
    assert collect_by_key(staged_df, "settlement_id", "gross_gbp") == {
        str(n): value for n, value in enumerate(expected.values())
    }


def test_malformed_or_non_object_json_yields_null_row(spark, tables):
    # Synthetic documents, deliberately malformed.
    documents = [
        None,
        "",
        "[]",
        '"S1"',
        '{"settlement_id": "S1"',
        '{"settlement_id": "S1"} and more',
    ]
    assert values(
        Star(spark, tables(settlements=map(payload, documents))).stg_settlements
    ) == {(None,) * 9: len(documents)}


def test_extra_json_fields_do_not_affect_parsing(spark, tables):
    base_document = make_settlement(
        42, "true", gross=12.345, codes=["OK", None, 7], processor="1.5", risk_band=1.5
    )["payload"]
    extras = ["1", '{"hop": 1, "hop": 2}', "9" * 1100, "[" * 20_000 + "]" * 20_000]
    documents = [f'{{"extra": {extra}, {base_document[1:]}' for extra in extras]
    # Add deliberately malformed variants of the same documents.
    documents += [
        malformed
        for doc in documents
        for malformed in (doc[:-1], f'{doc}, "more": 1', f"{doc}, 1", f"{doc} x")
    ]
    expected_row = (
        "42",
        day(1),
        "1.5",
        "A1",
        None,
        Decimal("12.35"),
        Decimal("1.5"),
        True,
        ("OK", None, "7"),
    )
    staged_df = Star(spark, tables(settlements=map(payload, documents))).stg_settlements
    assert values(staged_df) == {expected_row: 4, (None,) * 9: 16}


def test_settlement_ageing_uses_latest_batch_date_even_if_reconciled(spark, tables):
    rows = [make_settlement(str(age), on=day(50 - age)) for age in (1, 7, 8, 30, 31)]
    rows += [
        make_settlement("latest", True, on=day(50)),
        make_settlement("undated", on=None),
    ]
    rows.append(make_settlement("no flag", None, on=day(49)))
    fact_df = Star(spark, tables(settlements=rows)).fct_settlements
    assert collect_by_key(
        fact_df, "settlement_id", "days_outstanding", "ageing_bucket"
    ) == {
        "latest": (0, "Reconciled"),
        "1": (1, "0-7 days"),
        "no flag": (1, "0-7 days"),
        "7": (7, "0-7 days"),
        "8": (8, "8-30 days"),
        "30": (30, "8-30 days"),
        "31": (31, "31+ days"),
        "undated": (None, "31+ days"),
    }


def test_flags_contradictory_settlements_and_explodes_reason_codes(spark, tables):
    cases = {
        "twice ok": (False, ["OK", "OK"], True),
        "null code": (False, ["ok", None], False),
        "empty": (False, [], False),
        "no list": (False, None, None),
        "no flag": (None, ["OK"], None),
        "no flag or ok": (None, ["PARTIAL"], False),
        "reconciled": (True, None, False),
    }
    rows = [
        make_settlement(name, reconciled, codes=codes)
        for name, (reconciled, codes, _) in cases.items()
    ]
    star = Star(spark, tables(settlements=rows))
    expected = {
        name: is_contradictory for name, (_, _, is_contradictory) in cases.items()
    }
    assert (
        collect_by_key(star.fct_settlements, "settlement_id", "is_contradictory")
        == expected
    )
    assert values(
        star.fct_settlement_reasons, "settlement_id", "reason_code"
    ) == Counter(
        (name, code) for name, (_, codes, _) in cases.items() for code in codes or ()
    )


def test_date_dimension_ignores_dropped_duplicates_and_respects_period_end(
    spark, tables
):
    cards = [
        card(posted_date=day(3)),
        card(posted_date=day(300)),
        card("T2", posted_date=day(5)),
    ]
    dates_df = Star(spark, tables(cards=cards), period_end=day(4)).dim_dates
    assert collect_by_key(
        dates_df, "date_day", "day_name", "day_of_week", "is_outside_q1"
    ) == {
        day(3): ("Sat", 6, False),
        day(4): ("Sun", 0, False),
        day(5): ("Mon", 1, True),
    }


def test_data_quality_log_lists_all_known_issues_in_order_on_clean_data(spark, tables):
    entries = queries.fct_data_quality_log(
        spark, tables(cards=[card()], accounts=[account()])
    ).collect()
    metrics = [
        (entry.sort_order, entry.row_count, entry.gbp_value) for entry in entries
    ]
    assert metrics == [(n, 0, None) for n in range(1, 8)]
    assert len({entry.issue for entry in entries}) == 7
    assert all(entry.detail and entry.decision and entry.rationale for entry in entries)
