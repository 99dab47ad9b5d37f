"""Type 2 slowly changing dimension (SCD) of accounts, for point-in-time joins with fact tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennyproof.history.versions import (
    AccountHistory,
    commit_order_window,
    next_version_value,
)
from pennyproof.operators.dedup import sort_key
from pennyproof.operators.joins import lookup

_TRACKED_COLUMNS = ("account_name", "region", "risk_band", "opened_date")
# Sort order for deduplicating rows that share an account id within a version.
_ACCOUNT_DEDUP_ORDER = ("risk_band", "region", "account_name", "opened_date")


def build_validity_periods(history: AccountHistory) -> DataFrame:
    """Build one SCD Type 2 row per account and run of consecutive versions with unchanged attributes.

    `valid_from` is inclusive; `valid_to` is exclusive, and null when `is_current`. Removing an account closes its
    period, and re-adding it opens a new one. Each window partition holds at most one row per version.
    """
    versions = history.log.select(
        "version_id",
        "committed_at",
        F.row_number().over(commit_order_window()).alias("place"),
        next_version_value("committed_at").alias("superseded_at"),
    )
    deduped_accounts = (
        history.rows.dropna(subset="account_id")
        .groupBy("version_id", F.trim("account_id").alias("account_id"))
        .agg(F.min(sort_key(_ACCOUNT_DEDUP_ORDER)).alias("details"))
    )
    # Gaps and islands: `place` minus the row number is constant within a run of consecutive versions.
    island_id = F.col("place") - F.row_number().over(
        Window.partitionBy("account_id", "details").orderBy("place")
    )
    periods = (
        lookup(
            deduped_accounts, versions, ["version_id"], "inner", traffic=history.rows
        )
        .withColumn("run", island_id)
        .groupBy("account_id", "details", "run")
        .agg(
            F.min_by("version_id", "place").alias("from_version"),
            F.min("committed_at").alias("valid_from"),
            F.max_by("superseded_at", "place").alias("valid_to"),
        )
    )
    attribute_columns = (f"details.{name}" for name in _TRACKED_COLUMNS)
    is_current = F.isnull("valid_to").alias("is_current")
    return periods.select(
        "account_id",
        "from_version",
        *attribute_columns,
        "valid_from",
        "valid_to",
        is_current,
    )
