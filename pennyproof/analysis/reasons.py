"""Analysis of the association between reason codes and settlement failures.

A code that is common among failures is uninformative if it is equally common among reconciled settlements, so most
of these reports show both outcomes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennyproof.analysis.failures import count_failures, sum_failed_amount
from pennyproof.functions.conditions import is_failed
from pennyproof.functions.money import percent, total
from pennyproof.operators.execution import materialize
from pennyproof.operators.joins import equi_join


def _distinct_codes() -> Column:
    """Return a settlement's distinct non-null codes, or an empty array if `reason_codes` is null."""
    return F.array_except(F.coalesce("reason_codes", F.array()), F.array(F.lit(None)))


def _explode_codes_with_total() -> Column:
    """Explode each settlement into one row per distinct code, plus a null-code row used to compute totals."""
    return F.explode(F.array_append(_distinct_codes(), F.lit(None))).alias(
        "reason_code"
    )


def _with_outcome_share(
    counts: DataFrame, totals: DataFrame, count_col: str, output_col: str
) -> DataFrame:
    """Add `count_col` as a percentage of its outcome's `whole`. `totals` has at most three rows, so it is broadcast."""
    joined = equi_join(counts, F.broadcast(totals), ["is_reconciled"], nulls_match=True)
    return joined.select(*counts.columns, percent(count_col, "whole").alias(output_col))


def aggregate_failures_by_code(settlements: DataFrame) -> DataFrame:
    """Return failure counts and amounts per code. These are non-additive: a settlement counts under each code."""
    occurrences = settlements.filter(is_failed()).select(
        "gross_gbp", F.explode("reason_codes").alias("reason_code")
    )
    return occurrences.groupBy("reason_code").agg(
        F.count("*").alias("n"), total("gross_gbp").alias("gbp")
    )


def compute_code_shares(settlements: DataFrame) -> DataFrame:
    """Return each code's share of all code occurrences, per outcome."""
    occurrences = settlements.select(
        "is_reconciled", F.explode("reason_codes").alias("reason_code")
    )
    counts = occurrences.groupBy("is_reconciled", "reason_code").agg(
        F.count("*").alias("n")
    )
    totals = counts.groupBy("is_reconciled").agg(F.sum("n").alias("whole"))
    shares = _with_outcome_share(counts, totals, "n", "pct_of_group")
    return shares.withColumnRenamed("is_reconciled", "reconciled")


def compute_code_prevalence(settlements: DataFrame) -> DataFrame:
    """Return the percentage of settlements with each code, per outcome."""
    exploded = settlements.select("is_reconciled", _explode_codes_with_total())
    counts = materialize(
        exploded.groupBy("is_reconciled", "reason_code").agg(
            F.count("*").alias("settlements")
        )
    )
    totals = counts.filter(F.isnull("reason_code")).select(
        "is_reconciled", F.col("settlements").alias("whole")
    )
    return _with_outcome_share(
        counts.dropna(subset="reason_code"), totals, "settlements", "pct"
    )


def most_telling_code(settlements: DataFrame) -> DataFrame:
    """Return the code whose prevalence differs most between failed and reconciled settlements, and the difference.

    The result has at most one row and is empty unless both outcomes occur. Differences are compared as exact
    fractions, so ties are detected reliably and broken by the lowest code.
    """
    counts = materialize(
        settlements.dropna(subset="is_reconciled")
        .select("is_reconciled", _explode_codes_with_total())
        .groupBy("reason_code")
        .agg(
            count_failures().cast("decimal(18,0)").alias("failed"),
            F.count_if("is_reconciled").cast("decimal(18,0)").alias("reconciled"),
        )
    )
    outcome_totals = (
        counts.filter(F.isnull("reason_code"))
        .select(F.struct("failed", "reconciled"))
        .scalar()
    )
    numerator = F.expr("failed * overall.reconciled - reconciled * overall.failed")
    denominator = F.expr("overall.failed * overall.reconciled")
    prevalence_gap = 100 * F.try_divide(
        numerator.cast("double"), denominator.cast("double")
    )
    return (
        counts.dropna(subset="reason_code")
        .withColumn("overall", outcome_totals)
        .filter(denominator > 0)
        .orderBy(F.abs(numerator).desc(), "reason_code")
        .limit(1)
        .select(
            F.col("reason_code").alias("widest_code"),
            prevalence_gap.alias("widest_gap"),
        )
    )


def aggregate_failures_by_code_set(settlements: DataFrame) -> DataFrame:
    """Return the failure rate and amount per code set. Each settlement has one set, so amounts are additive."""
    code_set = F.array_join(F.sort_array(_distinct_codes()), "+")
    return settlements.groupBy(code_set.alias("code_set")).agg(
        F.count("*").alias("settlements"),
        count_failures().alias("failed"),
        percent(count_failures(), F.count("*")).alias("fail_pct"),
        sum_failed_amount().alias("gbp_stuck"),
    )
