"""Data quality checks and profiling queries for the raw tables in a directory and the models built from them."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennyproof import rules
from pennyproof.models.star import Star
from pennyproof.quality import checks, deliveries, evidence, profile, shapes
from pennyproof.quality.declared import COLUMN_CHECKS, RELATIONSHIPS, ROW_COUNT_CHECKS
from pennyproof.quality.records import get_raw_payments, records_as_sent
from pennyproof.sources.feeds import FEEDS
from pennyproof.sources.store import open_target_store
from pennyproof.sources.tables import RawTables


def _load_models_for_checks(
    spark: SparkSession, data_dir: str, wanted: Sequence[checks.ColumnCheck]
) -> Star:
    return Star(spark, data_dir).narrowed(
        {name for check in wanted for name in (check.column, check.shown) if name}
    )


def _find_violations_by_kind(
    spark: SparkSession, data_dir: str, kind: str, value_name: str, *more: str
) -> DataFrame:
    selected_checks = [check for check in COLUMN_CHECKS if check.kind == kind]
    violations = checks.find_violations(
        _load_models_for_checks(spark, data_dir, selected_checks), selected_checks
    )
    return violations.select(
        "model", "column_name", F.col("value").alias(value_name), "n", *more
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate key values in each model."""
    return _find_violations_by_kind(spark, data_dir, checks.UNIQUE, "bad_value")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a null in a required column, along with the check's severity."""
    return _find_violations_by_kind(
        spark, data_dir, checks.NOT_NULL, "record_id", "severity"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values that are not among their column's accepted values."""
    return _find_violations_by_kind(
        spark, data_dir, checks.ACCEPTED_VALUES, "bad_value"
    )


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that unioning the feeds and joining account details preserves the payment row count."""
    counts = checks.count_model_rows(
        Star(spark, data_dir).for_counting(), ROW_COUNT_CHECKS
    )
    return checks.compare_row_counts(counts, ROW_COUNT_CHECKS)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account and date keys in the fact tables that have no matching dimension row."""
    star = Star(spark, data_dir).narrowed(
        {name for rel in RELATIONSHIPS for name in (rel.column, rel.parent_key)}
    )
    return checks.find_relationship_violations(star, RELATIONSHIPS)


def check_report(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Run the declared checks and write their statuses (pass, warn or error) to the `check_report` table."""
    star = _load_models_for_checks(spark, data_dir, COLUMN_CHECKS)
    star.account_for_cards()
    results, _ = checks.evaluate_checks(star, COLUMN_CHECKS, ROW_COUNT_CHECKS)
    with open_target_store(spark, target_dir, "checks").commit(
        "run the checks"
    ) as commit:
        return commit.replace(
            checks.REPORT_TABLE, checks.build_check_report(spark, results)
        )


def dq_raw_report(
    spark: SparkSession,
    data_dir: str,
    expected: Mapping[str, str] | None = None,
    period_end: date = rules.PERIOD_END,
) -> DataFrame:
    """Report raw row counts and card defects not caught at load time, alongside the `expected` values."""
    return profile.build_raw_report(RawTables(spark, data_dir), expected, period_end)


def currency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count card rows per raw currency value."""
    return profile.count_rows_by_currency(RawTables(spark, data_dir).card)


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw card rows per month to help locate dates outside the reporting period."""
    return profile.count_rows_by_month(RawTables(spark, data_dir).card)


def preview_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten settlement payloads with their parsed fields."""
    return profile.build_settlement_preview(RawTables(spark, data_dir).settlements)


def approx_raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, padding and approximate distinct counts for each column of the card, bank and account tables."""
    raw = RawTables(spark, data_dir)
    return profile.profile_columns(
        {feed.table: raw.of(feed) for feed in FEEDS if feed.is_csv}
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with a large share of the raw card or bank rows."""
    return profile.find_heavy_hitter_accounts(
        get_raw_payments(RawTables(spark, data_dir))
    )


def payload_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON path and type in the settlement payloads, with first-seen and last-seen dates."""
    return shapes.profile_payload_schemas(RawTables(spark, data_dir).settlements)


def card_defect_rows(
    spark: SparkSession, data_dir: str, period_end: date = rules.PERIOD_END
) -> DataFrame:
    """Return the raw card rows affected by each defect."""
    raw = RawTables(spark, data_dir)
    return evidence.find_card_defects(raw.card, raw.accounts, period_end)


def dropped_card_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card rows dropped as duplicates, with the retained row's date and amount."""
    return evidence.find_dropped_card_duplicates(RawTables(spark, data_dir).card)


def orphan_account_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts that each feed posted to accounts missing from the account list."""
    raw = RawTables(spark, data_dir)
    return evidence.compute_unlisted_account_exposure(
        records_as_sent(raw), raw.accounts
    )


def account_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest account IDs for orphan references that differ only in case or invisible characters."""
    return evidence.suggest_account_matches(
        orphan_account_exposure(spark, data_dir), RawTables(spark, data_dir).accounts
    )


def risk_band_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose risk band differs between the settlements and the account list."""
    star = Star(spark, data_dir)
    return evidence.find_risk_band_mismatches(star.stg_settlements, star.stg_accounts)


def feed_money_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts between the raw feeds and the payment fact table."""
    star = Star(spark, data_dir)
    return evidence.reconcile_payment_totals(
        star.raw.card, star.raw.bank, star.fct_payments
    )


def delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing deliveries and late-arriving or future-dated rows per feed and day."""
    daily_feeds = [feed.name for feed in FEEDS if feed.daily]
    return deliveries.build_delivery_calendar(
        records_as_sent(RawTables(spark, data_dir)), daily_feeds
    )


def unit_shift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment delivery's median amount, flagging likely unit errors."""
    return deliveries.detect_unit_shifts(get_raw_payments(RawTables(spark, data_dir)))
