"""Query the account history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pennyproof.history import dimension, restore, risk, versions
from pennyproof.models.star import Star
from pennyproof.sources.store import open_target_store

FIVE_MINUTES = 300


def snapshot_as_of(
    spark: SparkSession, data_dir: str, seconds_back: int = FIVE_MINUTES
) -> DataFrame:
    """Return the account snapshot as of `seconds_back` seconds before the latest commit."""
    history = versions.read_history(spark, data_dir)
    return versions.rows_as_of(
        history, versions.timestamp_before_last_commit(history.log, seconds_back)
    )


def account_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account rows added and removed by each commit, to help identify which one to roll back."""
    return versions.compute_version_changes(versions.read_history(spark, data_dir))


def dim_accounts_history(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 account dimension and overwrite the stored table."""
    periods = dimension.build_validity_periods(versions.read_history(spark, data_dir))
    with open_target_store(spark, target_dir, "marts").commit(
        "rebuild dim_accounts_history"
    ) as commit:
        return commit.replace("dim_accounts_history", periods)


def restore_snapshot(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    seconds_back: int = FIVE_MINUTES,
) -> DataFrame:
    """Restore a stored copy of the history to the `snapshot_as_of` state and return the resulting versions."""
    store = open_target_store(spark, target_dir, "history")
    history = versions.read_history(spark, data_dir)
    if versions.LOG_TABLE not in store.snapshot().tables:
        restore.write_history(history, store)
    restore.restore_as_of(
        store, versions.timestamp_before_last_commit(history.log, seconds_back)
    )
    sizes = versions.compute_version_sizes(restore.read_stored_history(store))
    return sizes.select(
        "version_id", "row_count", "account_ids", "restored_from", "is_current"
    )


def payments_by_risk_as_posted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment volume by risk band at posting time and current risk band."""
    star = Star(spark, data_dir)
    return risk.compute_band_migration(
        star.int_payments_unioned,
        star.raw.accounts,
        versions.read_history(spark, data_dir),
    )
