"""Maintain tables from a stream of raw settlements. Results are independent of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pennyproof.analysis.worklists import (
    compute_account_balances,
    compute_account_exposure,
)
from pennyproof.functions.conditions import is_contradictory
from pennyproof.models.staging import clean_settlements
from pennyproof.sources.store import Commit, TableStore
from pennyproof.streaming.sink import held, start_idempotent_sink

WORKLIST_TABLE = "live_chase_worklist"
ALERTS_TABLE = "contradiction_alerts"


def maintain_worklist(
    raw_settlements: DataFrame, store: TableStore, poll_seconds: int | None = None
) -> StreamingQuery:
    """Maintain the accounts to chase in `WORKLIST_TABLE`. A later batch date ages every account, so all are rewritten."""

    def overwrite_worklist(commit: Commit, balances: DataFrame) -> None:
        with held(balances):
            commit.replace(WORKLIST_TABLE, compute_account_exposure(balances))

    balances = compute_account_balances(clean_settlements(raw_settlements))
    return start_idempotent_sink(
        balances, store, WORKLIST_TABLE, overwrite_worklist, poll_seconds, "complete"
    )


def raise_alerts(
    raw_settlements: DataFrame, store: TableStore, poll_seconds: int | None = None
) -> StreamingQuery:
    """Append settlements that are tagged OK but did not reconcile to `ALERTS_TABLE`, deduplicated across batches."""
    alerts = (
        clean_settlements(raw_settlements)
        .filter(is_contradictory())
        .select("settlement_id", "batch_date", "processor", "account_id", "gross_gbp")
        .dropDuplicates()
    )
    return start_idempotent_sink(
        alerts,
        store,
        ALERTS_TABLE,
        lambda commit, batch: commit.append(ALERTS_TABLE, batch),
        poll_seconds,
    )
