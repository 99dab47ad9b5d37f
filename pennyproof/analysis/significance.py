"""Statistical significance tests for differences in failure rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennyproof.analysis.failures import count_failures
from pennyproof.operators.execution import materialize
from pennyproof.operators.ranking import number_rows
from pennyproof.operators.reshape import create_literal_df

# Two-sided critical value of the normal distribution at the 5% level.
CRITICAL_Z = 1.96

FACTORS = ("processor", "account_id", "risk_band", "batch_date")


def _run_pairwise_z_tests(
    group_counts: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Run a pooled two-proportion z-test on each pair of groups (`a`, `b`), where `a` precedes `b` by `order_by`.

    `group_counts` must hold aggregated `total` and `failed` counts, not individual settlements.
    """
    ranked = number_rows(group_counts, order_by, "place").select(
        "place", F.struct(*group_counts.columns).alias("a")
    )
    preceding_ranks = F.explode(F.sequence(F.lit(1), F.col("place") - 1))
    right_groups = ranked.filter("place > 1").select(
        preceding_ranks.alias("place"), F.col("a").alias("b")
    )
    pooled_rate = F.expr("(a.failed + b.failed) / (a.total + b.total)")
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * F.expr("1 / a.total + 1 / b.total")
    )
    z = F.try_divide(F.expr("a.failed / a.total - b.failed / b.total"), standard_error)
    is_significant = F.coalesce(F.abs(z) > CRITICAL_Z, F.lit(False))
    return ranked.join(right_groups, "place").select(
        "a", "b", z.alias("z"), is_significant.alias("is_significant")
    )


def compare_processors(rates: DataFrame) -> DataFrame:
    """Run a z-test per pair of non-null processors from `compute_processor_failure_rates`; z is null if undefined."""
    z_tests = _run_pairwise_z_tests(
        rates.dropna(subset="processor").select("processor", "total", "failed"),
        ["processor"],
    )
    return z_tests.select(
        F.col("a.processor").alias("processor_a"),
        F.col("b.processor").alias("processor_b"),
        "z",
        "is_significant",
    )


def any_processors_differ(rates: DataFrame) -> DataFrame:
    """Return one row indicating whether `compare_processors` would find a significant pair, without testing all pairs.

    For fixed totals, |z| increases as the failure counts diverge. So among processors with the same total, only the
    minimum and maximum failure counts need testing, and n settlements yield fewer than sqrt(2n) distinct totals.
    """
    extremes = (
        rates.dropna(subset="processor")
        .groupBy("total")
        .agg(
            F.array_distinct(F.array(F.min("failed"), F.max("failed"))).alias("failed")
        )
        .withColumn("failed", F.explode("failed"))
    )
    return _run_pairwise_z_tests(extremes, ["total", "failed"]).agg(
        (F.count_if("is_significant") > 0).alias("processors_differ")
    )


def run_independence_tests(
    settlements: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Compute Pearson's chi-square for each factor against the outcome, with Cramer's V as the effect size.

    Both are null unless the settlements with a non-null `is_reconciled` cover both outcomes and at least two levels.
    """
    factor_levels = (
        F.struct(F.lit(name).alias("factor"), F.col(name).cast("string").alias("level"))
        for name in factors
    )
    level_counts = materialize(
        settlements.dropna(subset="is_reconciled")
        .select("is_reconciled", F.inline(F.array(*factor_levels)))
        .groupBy("factor", "level")
        .agg(F.count("*").alias("n"), count_failures().alias("failed"))
        .drop("level")
    )
    # With a binary outcome, the contributions of a level's two contingency table cells reduce to a single term.
    chi_square_term = F.expr(
        "try_divide(pow(failed - n * rate, 2), n * rate * (1 - rate))"
    )
    factor_stats = (
        level_counts.withColumn(
            "rate", level_counts.agg(F.sum("failed") / F.sum("n")).scalar()
        )
        .groupBy("factor")
        .agg(
            F.count("*").alias("levels"),
            F.sum("n").alias("n"),
            F.sum(chi_square_term).alias("statistic"),
        )
    )
    chi_square = F.when(F.col("levels") > 1, F.col("statistic"))
    all_factors = create_literal_df(
        settlements.sparkSession, "factor string", ((name,) for name in factors)
    )
    return all_factors.join(F.broadcast(factor_stats), "factor", "left").select(
        "factor",
        F.zeroifnull("levels").alias("levels"),
        chi_square.alias("chi_square"),
        F.when(chi_square.isNotNull(), F.col("levels") - 1).alias("degrees_of_freedom"),
        F.sqrt(chi_square / F.col("n")).alias("cramers_v"),
    )
