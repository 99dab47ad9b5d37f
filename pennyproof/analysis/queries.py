"""Entry points that each run one report on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennyproof.analysis import (
    ageing,
    estimates,
    failures,
    feeds,
    findings,
    payments,
    reasons,
    significance,
    worklists,
)
from pennyproof.analysis.restatements import compute_restated_totals
from pennyproof.models.marts import age_settlements
from pennyproof.models.staging import clean_settlements, parse_settlements
from pennyproof.models.star import Star
from pennyproof.operators.execution import materialize
from pennyproof.operators.sampling import stratified_sample
from pennyproof.sources.tables import RawTables


def _read_aged_settlements(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the given settlement columns with ageing added, materialized so the documents are parsed only once."""
    return age_settlements(
        materialize(
            Star(spark, data_dir).stg_settlements.select(
                "batch_date", "is_reconciled", *columns
            )
        )
    )


def unreconciled_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, percentage and amount of unreconciled settlements."""
    return failures.headline(Star(spark, data_dir).stg_settlements)


def contradictory_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, amount and percentage of failures that are tagged OK."""
    return failures.contradictions(Star(spark, data_dir).stg_settlements)


def failure_by_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate per processor, highest first."""
    return failures.compute_processor_failure_rates(
        Star(spark, data_dir).stg_settlements
    ).orderBy(F.desc("fail_pct"), "processor")


def processor_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of processors for a statistically significant difference in failure rate."""
    return significance.compare_processors(
        failures.compute_processor_failure_rates(Star(spark, data_dir).stg_settlements)
    )


def failure_driver_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether failure is associated with processor, account, risk band or batch date."""
    return significance.run_independence_tests(Star(spark, data_dir).stg_settlements)


def top_stuck_accounts(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the `top` accounts by unreconciled amount, using the raw account ids from the source."""
    return failures.get_top_unreconciled_accounts(
        parse_settlements(RawTables(spark, data_dir).settlements), top
    )


def account_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of the unreconciled amount held by the top 1, 5 and 20 accounts."""
    return failures.concentration(Star(spark, data_dir).stg_settlements)


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and amount of failed settlements per reason code, largest amount first."""
    code_totals = reasons.aggregate_failures_by_code(
        Star(spark, data_dir).stg_settlements
    )
    return code_totals.orderBy(F.desc_nulls_last("gbp"), "reason_code")


def reason_base_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reason code's share of all code occurrences, per outcome."""
    return reasons.compute_code_shares(Star(spark, data_dir).stg_settlements)


def reason_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of settlements with each reason code, per outcome."""
    return reasons.compute_code_prevalence(Star(spark, data_dir).stg_settlements)


def reason_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate and unreconciled amount per set of reason codes."""
    return reasons.aggregate_failures_by_code_set(Star(spark, data_dir).stg_settlements)


def reconciliation_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the unreconciled amount and its possible causes."""
    return findings.summarise_findings(Star(spark, data_dir).stg_settlements)


def chase_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts with unreconciled settlements by follow-up priority."""
    return worklists.rank_unreconciled_accounts(Star(spark, data_dir).stg_settlements)


def ageing_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all failed settlements, in one queue per ageing bucket."""
    return worklists.build_ageing_queues(
        _read_aged_settlements(
            spark, data_dir, "settlement_id", "account_id", "gross_gbp"
        )
    )


def ageing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aged balance, per processor and overall."""
    return ageing.summarise_aged_balance(
        _read_aged_settlements(spark, data_dir, "processor", "account_id", "gross_gbp")
    )


def late_reconciliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failed settlements that were later redelivered as reconciled and need no further follow-up."""
    return worklists.find_resolved_failures(
        clean_settlements(RawTables(spark, data_dir).settlements, "delivered_on")
    )


def backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily history of the current backlog by ageing bucket."""
    return ageing.compute_daily_backlog(Star(spark, data_dir).stg_settlements)


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment counts and amounts per month, quarter and weekday."""
    return payments.aggregate_by_period(Star(spark, data_dir).fct_payments)


def restated_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the totals reported at each month-end close with current totals, showing additions and removals."""
    raw = RawTables(spark, data_dir)
    return compute_restated_totals(raw.card, raw.bank, raw.accounts)


def payments_by_region_and_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by region, risk band, source and status, with subtotals."""
    return payments.aggregate_by_region_and_risk(Star(spark, data_dir).fct_payments)


def account_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account with its card payment, bank payment and settlement totals."""
    star = Star(spark, data_dir)
    return payments.compute_account_positions(
        star.dim_accounts, star.int_payments_unioned, star.stg_settlements
    )


def daily_feed_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare card and bank totals for every day."""
    return feeds.compute_daily_feed_gaps(Star(spark, data_dir).int_payments_unioned)


def cross_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate payments across the two feeds, which their union may double-count."""
    return feeds.find_cross_feed_duplicates(Star(spark, data_dir).int_payments_unioned)


def cross_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts matched and unmatched across feeds per account, allowing a bank lag of up to two days."""
    return feeds.match_feeds(Star(spark, data_dir).int_payments_unioned)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per feed and currency, to help detect amounts in the wrong unit."""
    return estimates.estimate_amount_quantiles(
        Star(spark, data_dir).int_payments_unioned
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of paying accounts per day and per trailing 30-day window."""
    return estimates.estimate_active_accounts(
        Star(spark, data_dir).int_payments_unioned
    )


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 1
) -> DataFrame:
    """Draw a reproducible payment sample, stratified by source and status, to audit against the raw feeds."""
    strata = ["source_system", "status"]
    audit_columns = ["txn_id", "posted_date", "account_id", "amount_gbp", "currency"]
    sample = stratified_sample(
        Star(spark, data_dir).fct_payments.select(*strata, *audit_columns),
        strata,
        size,
        seed,
    )
    return sample.select(*strata, "stratum_rows", *audit_columns)
