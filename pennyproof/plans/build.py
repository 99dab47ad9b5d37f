"""Rebuild every model from the raw tables and run data quality checks."""

from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pennyproof import rules
from pennyproof.models import staging
from pennyproof.models.star import MART_TABLES, STAGING_VIEWS, Star
from pennyproof.operators.execution import materialize_as_parquet
from pennyproof.operators.reshape import create_literal_df
from pennyproof.quality import checks
from pennyproof.quality.declared import COLUMN_CHECKS, ROW_COUNT_CHECKS
from pennyproof.session import run_concurrently, map_concurrently, working_folder
from pennyproof.sources.store import Commit, open_target_store

SUMMARY_TABLE = "build_summary"
UNCONVERTED_TABLE = "unconverted_settlement_values"


def nightly_build(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    period_end: date = rules.PERIOD_END,
) -> DataFrame:
    """Rebuild and check all models, and return one summary row per model.

    The marts, `check_report` and `build_summary` are replaced atomically, even if checks fail: `build_ok`
    indicates whether they can be trusted. If the card payments do not reconcile, the build raises and publishes
    nothing. Raw tables are not modified.
    """
    with open_target_store(spark, target_dir, "marts").commit(
        "rebuild all models"
    ) as commit:
        return build_and_check(Star(spark, data_dir, period_end), commit)


def build_and_check(star: Star, commit: Commit) -> DataFrame:
    """Register the staging views, add the marts and the check report to the commit, and return the summary.

    Raw card rows feed directly into the payment fact, and settlements are parsed once. After that, `star`
    reads the stored marts, so the checks run against the data that readers will see.
    """
    spark = commit.store.spark
    map_concurrently(
        spark,
        lambda store_fn: store_fn(star, commit),
        [_store_payments, _store_settlements, _store_accounts],
    )
    derived_marts = ["dim_dates", "fct_settlement_reasons", "fct_data_quality_log"]
    map_concurrently(spark, lambda mart: star.store(mart, commit), derived_marts)

    check_results, row_counts = checks.evaluate_checks(
        star, COLUMN_CHECKS, ROW_COUNT_CHECKS
    )
    commit.replace(checks.REPORT_TABLE, checks.build_check_report(spark, check_results))
    return commit.replace(SUMMARY_TABLE, _summarise(spark, check_results, row_counts))


def _store_accounts(star: Star, commit: Commit) -> None:
    star.stg_accounts.createOrReplaceTempView("stg_accounts")
    star.store("dim_accounts", commit)


def _store_payments(star: Star, commit: Commit) -> None:
    for view in ("stg_card_payments", "stg_bank_payments", "int_payments_unioned"):
        star[view].createOrReplaceTempView(view)
    star.store("fct_payments", commit)
    star.account_for_cards()


def _store_settlements(star: Star, commit: Commit) -> None:
    """Store the settlement fact. Parsed rows are temporarily materialized, as ageing needs the latest batch date first."""
    star.stg_settlements.createOrReplaceTempView("stg_settlements")
    with working_folder(commit.store.spark, "settlements") as temp_dir:
        audited = materialize_as_parquet(
            staging.clean_settlements_with_audit(star.raw.settlements), temp_dir
        )
        star.stg_settlements = audited.select(*staging.SETTLEMENT_COLUMNS)
        run_concurrently(
            commit.store.spark,
            lambda: star.store("fct_settlements", commit),
            lambda: commit.replace(
                UNCONVERTED_TABLE, staging.summarise_conversion_failures(audited)
            ),
        )
    star.stg_settlements = star.fct_settlements.select(*staging.SETTLEMENT_COLUMNS)


def _summarise(
    spark: SparkSession,
    check_results: Sequence[checks.CheckResult],
    row_counts: dict[str, int],
) -> DataFrame:
    """Return each model's layer, materialization, row count and check counts, plus the overall build status."""
    model_metadata = dict.fromkeys(STAGING_VIEWS, ("staging", "view")) | dict.fromkeys(
        MART_TABLES, ("marts", "table")
    )
    build_ok = all(result.status != checks.ERROR for result in check_results)
    rows = []
    for model, metadata in model_metadata.items():
        status_counts = Counter(
            result.status for result in check_results if result.model == model
        )
        rows.append(
            (
                model,
                *metadata,
                row_counts[model],
                status_counts.total(),
                status_counts[checks.WARN],
                status_counts[checks.ERROR],
                build_ok,
            )
        )
    schema = (
        "model string, layer string, stored_as string, row_count bigint, "
        "checks bigint, warnings bigint, errors bigint, build_ok boolean"
    )
    return create_literal_df(spark, schema, rows).coalesce(1)
