"""Roll back account changes by appending a new version, without rewriting history."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pennyproof.history.versions import (
    LOG_TABLE,
    ROWS_TABLE,
    AccountHistory,
    version_id_as_of,
)
from pennyproof.operators.joins import lookup
from pennyproof.sources.store import TableStore


def write_history(history: AccountHistory, store: TableStore) -> None:
    """Write the account history to a store, excluding rows from uncommitted versions."""
    with store.commit("import the account history") as commit:
        commit.replace(
            LOG_TABLE,
            history.log.withColumn("restored_from", F.lit(None).cast("bigint")),
        )
        commit.replace(
            ROWS_TABLE,
            lookup(
                history.rows,
                history.log.select("version_id"),
                ["version_id"],
                "left_semi",
            ),
        )


def read_stored_history(store: TableStore) -> AccountHistory:
    """Read the account history from a store. Its log includes a nullable `restored_from` version id."""
    snapshot = store.snapshot()
    return AccountHistory(snapshot.read(LOG_TABLE), snapshot.read(ROWS_TABLE))


def restore_as_of(store: TableStore, timestamp: Column) -> int | None:
    """Restore the snapshot as of `timestamp` and return the new version id, or None if no version existed then.

    The rows and their log entry are committed atomically. If the current version is already a restore of
    that snapshot, nothing is written and its id is returned.
    """
    log, rows = read_stored_history(store)
    # Guard against clock skew: the new version must sort after the one it rolls back.
    commit_timestamp = F.greatest(
        F.current_timestamp(), F.max("committed_at") + F.expr("INTERVAL 1 MICROSECOND")
    )
    log_entry = log.agg(
        (F.max("version_id") + 1).alias("version_id"),
        commit_timestamp.alias("committed_at"),
        F.lit("restore").alias("change_kind"),
    ).withColumn("restored_from", version_id_as_of(log, timestamp))
    new_id, restored_from = log_entry.select("version_id", "restored_from").first()
    if restored_from is None:
        return None
    current = log.orderBy(F.desc("committed_at"), F.desc("version_id")).first()
    if current.restored_from == restored_from:
        return current.version_id
    with store.commit(f"restore account version {restored_from}") as commit:
        restored = rows.filter(F.col("version_id") == restored_from)
        commit.append(
            ROWS_TABLE, restored.withColumn("version_id", F.lit(new_id).cast("bigint"))
        )
        commit.append(LOG_TABLE, log_entry)
    return new_id
