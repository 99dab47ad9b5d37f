"""Build and publish individual models from the raw tables in a directory.

Staging models are registered as temporary views. Marts overwrite their table in the store at `target_dir`, which
defaults to a new directory under `spark.checkpoint.dir`. Each function returns the DataFrame it published.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennyproof import rules
from pennyproof.models import marts, staging
from pennyproof.models.star import Star
from pennyproof.operators.execution import materialize_as_parquet
from pennyproof.sources.store import open_target_store
from pennyproof.sources.tables import RawTables

log = logging.getLogger(__name__)


def _publish_view(star: Star, model: str) -> DataFrame:
    star[model].createOrReplaceTempView(model)
    return star.raw.spark.table(model)


def _publish_mart(star: Star, model: str, target_dir: str | None) -> DataFrame:
    with open_target_store(star.raw.spark, target_dir, "marts").commit(
        f"rebuild {model}"
    ) as commit:
        return star.store(model, commit)


def stg_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the accounts with trimmed ids."""
    return _publish_view(Star(spark, data_dir), "stg_accounts")


def stg_card_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the deduplicated, cleaned card feed with unknown accounts flagged."""
    return _publish_view(Star(spark, data_dir), "stg_card_payments")


def stg_bank_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bank feed, normalised to the card feed's schema and currency unit."""
    return _publish_view(Star(spark, data_dir), "stg_bank_payments")


def stg_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the settlement documents as typed columns.

    Conversion failures are counted in the log and listed in the `unconverted_settlement_values` view.
    Each document is parsed once for both views.
    """
    star = Star(spark, data_dir)
    audited = materialize_as_parquet(
        staging.clean_settlements_with_audit(star.raw.settlements)
    )
    star.stg_settlements = audited.select(*staging.SETTLEMENT_COLUMNS)
    failures = staging.summarise_conversion_failures(audited)
    failures.createOrReplaceTempView("unconverted_settlement_values")
    for column, n_failures in failures.groupBy("column_name").sum("records").collect():
        log.warning(
            "%d settlement values sent for %s could not be converted.",
            n_failures,
            column,
        )
    return _publish_view(star, "stg_settlements")


def unconverted_settlement_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The settlement values that were sent but could not be converted, to raise with their sender."""
    return staging.summarise_conversion_failures(
        staging.clean_settlements_with_audit(RawTables(spark, data_dir).settlements)
    )


def int_payments_unioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the union of the cleaned card and bank payments."""
    return _publish_view(Star(spark, data_dir), "int_payments_unioned")


def dim_accounts(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the account dimension, including an unknown member for unmatched payments."""
    return _publish_mart(Star(spark, data_dir), "dim_accounts", target_dir)


def dim_dates(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    period_end: date = rules.PERIOD_END,
) -> DataFrame:
    """Publish the date dimension covering the payments' date range."""
    star = Star(spark, data_dir)
    star.dim_dates = marts.build_date_dimension(
        staging.get_payment_dates(star.raw.card, star.raw.bank), period_end
    )
    return _publish_mart(star, "dim_dates", target_dir)


def fct_payments(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the payment fact, logging a warning if the account join changed the row count."""
    star = Star(spark, data_dir)
    star.traced_payments = star.trace_payments(tally=False)
    fact = _publish_mart(star, "fct_payments", target_dir)
    n_fact_rows, n_staged_rows = star.traced_payments.agg(
        F.count("*"), F.count_if("_staged")
    ).first()
    if n_fact_rows != n_staged_rows:
        log.warning(
            "The payment fact has %d rows but the stacked feeds have %d.",
            n_fact_rows,
            n_staged_rows,
        )
    return fact


def fct_settlements(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the settlement fact, with days outstanding, ageing buckets and contradiction flags."""
    return _publish_mart(
        Star(spark, data_dir).pinned("stg_settlements"), "fct_settlements", target_dir
    )


def fct_settlement_reasons(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the reason fact, with one row per settlement and reason code."""
    return _publish_mart(
        Star(spark, data_dir).pinned("stg_settlements"),
        "fct_settlement_reasons",
        target_dir,
    )


def fct_data_quality_log(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    period_end: date = rules.PERIOD_END,
) -> DataFrame:
    """Publish the register of known defects with their current counts."""
    return _publish_mart(
        Star(spark, data_dir, period_end), "fct_data_quality_log", target_dir
    )
