"""Synthetic tables with frequent edge cases: nulls, ties, duplicates, extreme values and one skewed account key."""

import random
from datetime import UTC, datetime, timedelta

from tests.support import account, bank, card, day, payload, make_settlement

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
_ACCOUNT_IDS = ["A1"] * 6 + [
    "A2",
    " A2 ",
    "a2",
    "A3",
    "A3\t",
    "A4",
    "UNKNOWN",
    "",
    "  ",
    None,
    "Ａ",
    "\U0001d400",
]
_CURRENCIES = ["GBP", "GBP", "gbp", "EUR", "GBP ", "chf", "", None]
_DATES = [day(n) for n in (-3, 1, 1, 2, 3, 33, 34, 59, 60, 82, 83, 90, 91)] + [None]
_DELIVERY_DAYS = [day(n) for n in (2, 3, 4, 7, 35, 91)]
_CODES = ["OK", "OK", "PARTIAL", "FX_LAG", "DUP_REF", "ok", "", None]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, as keyword arguments for `write_tables`."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_random_account() -> dict:
        regions = ["Scotland", "scotland", "Scotland ", "Wales", "Unknown", None]
        return account(
            pick(_ACCOUNT_IDS[5:]),
            region=pick(regions),
            risk_band=pick(["A", "B", "C", "b", None]),
        )

    def make_random_card_payment() -> dict:
        return card(
            pick(
                [
                    None,
                    "",
                    "HOT",
                    "HOT",
                    "B1",
                    *(f"T{rng.randrange(150)}" for _ in range(12)),
                ]
            ),
            pick(["5.00", "5.00", "12.34", "0.00", "-5.00", "9999999999.99", None]),
            posted_date=pick(_DATES),
            account_id=pick(_ACCOUNT_IDS),
            merchant_name=pick(["Bakery", 'The "Mill", Ltd', None]),
            currency=pick(_CURRENCIES),
            status=pick(["settled", "reversed", "REVERSED", "failed", None]),
            delivered_on=pick(_DELIVERY_DAYS),
        )

    def make_random_bank_payment() -> dict:
        return bank(
            pick([None, "HOT", *(f"B{rng.randrange(90)}" for _ in range(6))]),
            pick([500, 500, 1234, 0, -500, 1, 999_999_999_999_999_999, None]),
            value_date=pick(_DATES),
            customer_account=pick(_ACCOUNT_IDS),
            currency_code=pick(_CURRENCIES),
            transaction_type=pick(["CARD", "PRÉLÈVEMENT", None]),
            settlement_status=pick(
                ["SETTLED", "UNSETTLED", "RETURNED", "settled", "SETTLED ", None]
            ),
            delivered_on=pick(_DELIVERY_DAYS[1:]),
        )

    def make_random_settlement() -> dict:
        return make_settlement(
            pick([None, 17, *(f"S{rng.randrange(120)}" for _ in range(8))]),
            pick([True, True, False, False, "false", "true", "pending", 1, None]),
            on=pick([*_DATES[:-2], None, "2026-02-30", "1/2/2026"]),
            gross=pick(
                [100, 100, 0.005, "12.345", -40.5, 9999999999.99, 1e11, "n/a", None]
            ),
            codes=pick(
                [
                    None,
                    "OK",
                    *(rng.choices(_CODES, k=size) for size in (0, 1, 1, 2, 2, 3, 5)),
                ]
            ),
            account_id=pick(_ACCOUNT_IDS),
            processor=pick(
                ["North", "North", "NORTH", "South", "Ａ", "\U0001d400", None]
            ),
            risk_band=pick(["A", "B", None]),
            delivered_on=pick(_DELIVERY_DAYS),
        )

    def generate_with_duplicates(make_row, count: int) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        return rng.sample(
            rows + rows[: count // 5] + rows[:1] * (count // 3),
            count + count // 5 + count // 3,
        )

    midnight = datetime(2026, 2, 2, tzinfo=UTC)
    month_seconds = 86_400 * 30
    offsets_by_version = {
        4: 1 - month_seconds,
        2: -1,
        3: 0,
        1: 0,
        9: 0.000001,
        5: month_seconds,
        7: month_seconds,
        6: month_seconds + 300,
    }
    malformed_payloads = [None, "null", "[1, [2]]", '"text"', '{"settlement_id": "cut']
    malformed_payloads.append('{"batch": 5, "Reconciled": false, "a.b": {}}')
    return {
        "cards": generate_with_duplicates(make_random_card_payment, 240),
        "banks": generate_with_duplicates(make_random_bank_payment, 120),
        "accounts": [
            account("A1"),
            account("A1 ", risk_band="C"),
            *generate_with_duplicates(make_random_account, 7),
        ],
        "settlements": generate_with_duplicates(make_random_settlement, 200)
        + [payload(text) for text in malformed_payloads],
        "versions": [
            {
                "version_id": version,
                "committed_at": midnight + timedelta(seconds=offset),
                "change_kind": "load",
            }
            for version, offset in offsets_by_version.items()
        ],
        "version_rows": generate_with_duplicates(
            lambda: make_random_account()
            | {"version_id": pick([1, 2, 3, 4, 5, 6, 7, 10])},
            70,
        ),
    }
