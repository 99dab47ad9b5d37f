"""Data quality and settlement failure predicates shared by all models, counters and reports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from pennyproof import rules


def is_padded(column: str) -> Column:
    """Check for leading or trailing spaces, which prevent join keys from matching."""
    return F.col(column) != F.trim(column)


def is_miscased_currency() -> Column:
    """Check whether `currency` is not uppercase, which splits one currency into several groups."""
    return F.col("currency") != F.upper("currency")


def is_invalid_negative() -> Column:
    """Check whether a raw card row has a negative amount but is not a reversal."""
    return (F.col("gross_amount") < 0) & (F.col("status") != rules.REVERSED)


def is_after(column: str, period_end: date) -> Column:
    """Check whether a date falls after the end of the feeds' reporting period."""
    return F.col(column) > F.lit(period_end.isoformat()).cast("date")


def is_failed() -> Column:
    """Check whether a settlement failed to reconcile; null if `is_reconciled` is null."""
    return ~F.col("is_reconciled")


def has_reason(code: str) -> Column:
    """Check whether `reason_codes` contains `code`, ignoring null elements; null if the array is null."""
    contains_code = F.array_contains("reason_codes", code)
    return F.when(F.isnotnull("reason_codes"), F.coalesce(contains_code, F.lit(False)))


def is_contradictory() -> Column:
    """Check whether a settlement has the OK reason code but failed to reconcile."""
    return is_failed() & has_reason(rules.OK_REASON_CODE)
