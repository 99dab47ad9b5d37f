"""Account version history: a commit log and a full account snapshot for each commit."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from pennyproof.operators.joins import lookup
from pennyproof.sources.feeds import ACCOUNTS
from pennyproof.sources.tables import RawTables

LOG_TABLE = "account_versions"
ROWS_TABLE = "account_version_rows"

LOG_SCHEMA = (
    StructType()
    .add("version_id", LongType())
    .add("committed_at", TimestampType())
    .add("change_kind", StringType())
)
ROWS_SCHEMA = StructType([StructField("version_id", LongType()), *ACCOUNTS.columns])


class AccountHistory(NamedTuple):
    """Commit `log` and snapshot `rows`. The log has one row per commit and defines all versions, even empty ones."""

    log: DataFrame
    rows: DataFrame


def read_history(spark: SparkSession, data_dir: str) -> AccountHistory:
    """Read the account history tables from a data directory."""
    tables = RawTables(spark, data_dir)
    return AccountHistory(
        tables.table(LOG_TABLE, LOG_SCHEMA), tables.table(ROWS_TABLE, ROWS_SCHEMA)
    )


def latest_version() -> Column:
    """Aggregate log rows to the most recently committed version id, breaking ties by highest id."""
    return F.max_by("version_id", F.struct("committed_at", "version_id"))


def commit_order_window() -> WindowSpec:
    """Return an unpartitioned window in commit order. It holds one row per commit, not per account."""
    return Window.orderBy("committed_at", "version_id")


def next_version_value(column: Column | str) -> Column:
    """Return the value of `column` from the next log row in commit order."""
    return F.lead(column).over(commit_order_window())


def timestamp_before_last_commit(log: DataFrame, seconds: int) -> Column:
    """Return the latest commit timestamp minus `seconds`."""
    return log.agg(
        F.timestamp_micros(F.unix_micros(F.max("committed_at")) - seconds * 1_000_000)
    ).scalar()


def version_id_as_of(log: DataFrame, timestamp: Column) -> Column:
    """Return the id of the version in effect at `timestamp`; null if no version existed then."""
    return log.filter(F.col("committed_at") <= timestamp).agg(latest_version()).scalar()


def rows_as_of(history: AccountHistory, timestamp: Column) -> DataFrame:
    """Return the account snapshot as of `timestamp`. An empty snapshot does not fall back to an older version."""
    return history.rows.filter(
        F.col("version_id") == version_id_as_of(history.log, timestamp)
    )


def compute_version_changes(history: AccountHistory) -> DataFrame:
    """Return the account rows whose occurrence count changed in each commit, with the delta.

    Each row counts +1 for its own version and -1 for the next, so a single aggregation diffs all versions.
    """
    next_versions = history.log.select(
        "version_id", next_version_value("version_id").alias("next_id")
    )
    deltas = F.array(
        F.struct("version_id", F.lit(1).alias("copies")),
        F.struct(F.col("next_id").alias("version_id"), F.lit(-1).alias("copies")),
    )
    return (
        lookup(history.rows, next_versions, ["version_id"], "inner")
        .select(F.inline(deltas), *ACCOUNTS.columns.names)
        .dropna(subset="version_id")
        .groupBy("version_id", *ACCOUNTS.columns.names)
        .agg(F.sum("copies").alias("copies_delta"))
        .filter("copies_delta != 0")
    )


def compute_version_sizes(history: AccountHistory) -> DataFrame:
    """Return the log with each version's row count, distinct account id count and `is_current` flag."""
    sizes = history.rows.groupBy("version_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("account_id").alias("account_ids"),
    )
    return (
        history.log.join(sizes, "version_id", "left")
        .fillna(0, ["row_count", "account_ids"])
        .withColumn(
            "is_current",
            F.col("version_id") == history.log.agg(latest_version()).scalar(),
        )
    )
