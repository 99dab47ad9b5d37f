"""Business rules and constants shared by the models, checks and reports."""

from datetime import date
from typing import NamedTuple

# Last day of the reporting period that the feeds are expected to cover.
PERIOD_END = date(2026, 3, 31)

# Source system labels that identify a payment's feed.
CARD_SOURCE = "card_acquirer"
BANK_SOURCE = "bank_feed"

# Placeholder account for card payments with no match in the account list.
UNKNOWN_ACCOUNT = "UNKNOWN"

# Maps bank statuses to card feed statuses. Any other status has no known meaning.
BANK_STATUSES = {"SETTLED": "settled", "UNSETTLED": "pending", "RETURNED": "failed"}

# Accepted values agreed with the data providers.
CURRENCIES = ("GBP", "EUR", "USD")
PAYMENT_STATUSES = ("settled", "pending", "failed", "reversed")
RISK_BANDS = ("A", "B", "C")
REASON_CODES = ("OK", "PARTIAL", "DUP_REF", "FX_LAG", "ZERO_DEST_BAL")

# The settlement currency, the status that allows a negative amount, and the reason code for success.
HOME_CURRENCY = "GBP"
REVERSED = "reversed"
OK_REASON_CODE = "OK"


class AgeingBucket(NamedTuple):
    """An inclusive age range in days. `last_day` is None for the oldest, open-ended bucket."""

    label: str
    first_day: int
    last_day: int | None


# Settlement ageing buckets in ascending order of age. Reconciled settlements are not aged.
RECONCILED_BUCKET = "Reconciled"
AGEING_BUCKETS = (
    AgeingBucket("0-7 days", 0, 7),
    AgeingBucket("8-30 days", 8, 30),
    AgeingBucket("31+ days", 31, None),
)
BUCKET_LABELS = (RECONCILED_BUCKET, *(bucket.label for bucket in AGEING_BUCKETS))
