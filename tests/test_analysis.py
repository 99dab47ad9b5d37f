"""Tests that the optimized report queries match straightforward reference calculations."""

import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pennyproof.analysis import queries, significance
from pennyproof.models.star import Star
from pennyproof.operators.reshape import create_literal_df
from tests.support import (
    account,
    bank,
    card,
    day,
    collect_by_key,
    make_settlement,
    values,
)


def max_matching_size(card_days, bank_days):
    """Return the size of a maximum bipartite matching, using augmenting paths."""
    card_to_bank = {}

    def try_augment(bank_row, visited):
        for card_row, card_day in enumerate(card_days):
            if 0 <= bank_days[bank_row] - card_day <= 2 and card_row not in visited:
                visited.add(card_row)
                if card_row not in card_to_bank or try_augment(
                    card_to_bank[card_row], visited
                ):
                    card_to_bank[card_row] = bank_row
                    return True
        return False

    return sum(try_augment(bank_row, set()) for bank_row in range(len(bank_days)))


def test_reconciliation_finds_maximum_matching(spark, tables):
    rng = random.Random(9)
    cards = [
        card("no amount", None),
        card("no date", posted_date=None),
        card("unlisted", account_id="A99"),
    ]
    banks = [bank(pence=None), bank(currency_code=None)]
    expected = defaultdict(lambda: [0] * 6)
    for account_id, pounds in (
        (f"A{n}", pounds) for n in range(30) for pounds in (-5, 0, 7)
    ):
        card_days, bank_days = (
            rng.choices(range(12), k=rng.randint(min_count, 14)) for min_count in (0, 1)
        )
        cards += [
            card(f"T{rng.random()}", pounds, account_id=account_id, posted_date=day(n))
            for n in card_days
        ]
        banks += [
            bank(pence=100 * pounds, customer_account=account_id, value_date=day(n))
            for n in bank_days
        ]
        matched = max_matching_size(card_days, bank_days)
        for i, count in enumerate(
            [matched, len(card_days) - matched, len(bank_days) - matched]
        ):
            expected[account_id][2 * i] += count
            expected[account_id][2 * i + 1] += count * pounds
    data_dir = tables(cards=cards, banks=banks, accounts=map(account, expected))
    result = queries.cross_feed_reconciliation(spark, data_dir)
    unmatchable = {"A1": (2, 10, 1, 0)}
    assert values(result) == Counter(
        [
            *(
                (account_id, "GBP", *metrics, *unmatchable.get(account_id, [0] * 4))
                for account_id, metrics in expected.items()
            ),
            ("UNKNOWN", "GBP", *[0] * 6, 1, 10, 0, 0),
            ("A1", None, *[0] * 8, 1, 10),
        ]
    )


def test_reconciliation_totals_match_payment_totals(spark, awkward_dir):
    result = queries.cross_feed_reconciliation(spark, awkward_dir)
    total_template = "2 * matched_{0} + card_only_{0} + bank_only_{0} + card_unmatchable_{0} + bank_unmatchable_{0}"
    totals = result.groupBy("currency").agg(
        *(
            F.sum(F.expr(total_template.format(metric)))
            for metric in ("payments", "amount")
        )
    )
    payments = Star(spark, awkward_dir).int_payments_unioned
    assert values(totals) == values(
        payments.groupBy("currency").agg(
            F.count("*"), F.zeroifnull(F.sum("amount_gbp"))
        )
    )


@pytest.mark.parametrize(
    ("counts", "differ"),
    [
        ([(100, 20)], False),
        ([(100, 20), (100, 25), (100, 30), (50, 12)], False),
        ([(100, 20), (100, 27), (100, 34)], True),
        ([(100, 20), (100, 30), (1000, 300)], True),
        ([(10, 0), (20, 0)], False),
    ],
)
def test_significance_check_on_extremes_matches_pairwise_comparison(
    spark, counts, differ
):
    rows = [
        (f"P{n}", *processor_counts) for n, processor_counts in enumerate(counts)
    ] + [(None, 1000, 1000)]
    rates = create_literal_df(
        spark, "processor string, total bigint, failed bigint", rows
    )
    assert (
        any(
            row.is_significant
            for row in significance.compare_processors(rates).collect()
        )
        == differ
    )
    assert values(significance.any_processors_differ(rates)) == {(differ,): 1}


def test_worklist_ranks_by_unreconciled_amount_and_reports_ageing(spark, tables):
    rows = [
        make_settlement(account_id="large", gross=500, on=day(100)),
        make_settlement(account_id="old ", gross=10, on=day(1)),
        make_settlement(account_id="old", gross=5, on=None),
        make_settlement(account_id=None, gross=None),
        make_settlement(account_id="clear", reconciled=True, on=day(101)),
    ]
    worklist = queries.chase_worklist(spark, tables(settlements=rows))
    assert collect_by_key(
        worklist, "chase_order", "account_id", "gbp_stuck", "pound_days"
    ) == {
        1: ("large", 500, 500),
        2: ("old", 15, 1000),
        3: (None, None, None),
    }


def test_widest_gap_tie_is_broken_by_lowest_reason_code(spark, tables):
    # In floating point, 3/10 - 1/10 is less than 2/10 - 0/10.
    failed = [
        make_settlement(codes=["A"] * (n < 3) + ["B"] * (n < 2)) for n in range(10)
    ]
    reconciled = [
        make_settlement(reconciled=True, codes=["A"] * (n < 1)) for n in range(10)
    ]
    findings = queries.reconciliation_findings(
        spark, tables(settlements=failed + reconciled)
    ).first()
    assert (findings.widest_code, findings.widest_gap, findings.top1_pct) == (
        "A",
        20,
        Decimal(100),
    )
