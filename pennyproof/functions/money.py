"""Exact arithmetic on monetary amounts and counts, with no floating-point operations."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"


def pence_to_pounds(pence: Column) -> Column:
    """Convert minor currency units to major units."""
    return (pence * F.lit(Decimal("0.01"))).cast(AMOUNT_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts; null if there are none, since an unknown amount is not zero."""
    return F.sum(amount).cast(TOTAL_TYPE)


def total_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, defaulting to 0, for reports whose cells must add up."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def count_or_zero(count: Column | str) -> Column:
    """Sum partial counts, defaulting to 0 if there are none."""
    return F.coalesce(F.sum(count), F.lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column under its original name, for rolling up partial aggregates."""
    return [F.sum(column).alias(column) for column in columns]


def percent(
    numerator: Column | str, denominator: Column | str, digits: int = 4
) -> Column:
    """Compute a percentage, rounded half away from zero to one decimal place; null if `denominator` is 0.

    The quotient is truncated to two decimal places to avoid double rounding.
    """
    numerator, denominator = (
        F.col(arg) if isinstance(arg, str) else arg for arg in (numerator, denominator)
    )
    basis_points = F.call_function("div", numerator * 10_000, F.nullifzero(denominator))
    return (basis_points * F.lit(Decimal("0.01"))).cast(f"decimal({digits},1)")
