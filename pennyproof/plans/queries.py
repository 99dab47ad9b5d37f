"""Entry points that run a job on the raw tables in a directory and return its stored output.

Tables are written to the store at `target_dir`, or to a new directory under `spark.checkpoint.dir` by default.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennyproof import rules
from pennyproof.plans import backfill, incremental, maintenance, periods
from pennyproof.session import new_scratch_dir
from pennyproof.sources.feeds import ACCOUNTS, BANK, CARD, FEEDS, SETTLEMENTS, Feed
from pennyproof.sources.store import TableStore, open_target_store
from pennyproof.sources.tables import RawTables

QUARTER_ENDS = (rules.PERIOD_END, date(2026, 6, 30))


def _compute_run_end_dates(
    raw: RawTables, store: TableStore, feeds: Sequence[Feed], runs: int
) -> list[date]:
    """Return end dates that split pending deliveries into roughly equal runs, so a failure loses at most one run."""
    pending_dates = sorted(
        set().union(
            *incremental.get_pending_deliveries(raw, store.snapshot(), feeds).values()
        )
    )
    split_indices = {len(pending_dates) * run // runs for run in range(1, runs)} - {0}
    return [*(pending_dates[index - 1] for index in sorted(split_indices)), date.max]


def incremental_payment_fact(
    spark: SparkSession, data_dir: str, target_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Merge all pending deliveries into the stored payment fact over several runs, oldest first."""
    raw = RawTables(spark, data_dir)
    store = open_target_store(spark, target_dir, "payments")
    for until in _compute_run_end_dates(raw, store, [CARD, BANK], runs):
        incremental.merge_payments(raw, store, until)
    return store.read(incremental.MERGED_PAYMENTS_TABLE)


def incremental_settlement_upsert(
    spark: SparkSession, data_dir: str, target_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Upsert all pending deliveries into the stored settlements over several runs, oldest first."""
    raw = RawTables(spark, data_dir)
    store = open_target_store(spark, target_dir, "settlements")
    for until in _compute_run_end_dates(raw, store, [SETTLEMENTS], runs):
        incremental.merge_settlements(raw, store, until)
    return incremental.read_current_settlements(store)


def backfill_corrected_deliveries(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Backfill the payment fact for deliveries sent in the wrong unit, and return daily totals before and after."""
    raw = RawTables(spark, data_dir)
    store = open_target_store(spark, target_dir, "payments")
    backfill.store_payment_fact(raw, store)
    return backfill.correct_deliveries(
        raw, store, backfill.detect_unit_corrections(raw)
    )


def period_close(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    period_ends: Sequence[date] = QUARTER_ENDS,
    expected: Mapping[str, str] | None = None,
) -> DataFrame:
    """Close reporting periods and return one summary row for each. Defaults to the configured quarter and the next."""
    return periods.close_periods(
        spark,
        data_dir,
        target_dir or new_scratch_dir(spark, "periods"),
        period_ends,
        expected,
    )


def delete_where(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    region: str = "Scotland",
) -> DataFrame:
    """Reversibly delete one region from a working copy of the accounts table, creating the copy on the first run."""
    store = open_target_store(spark, target_dir, "accounts")
    if ACCOUNTS.table not in store.snapshot().tables:
        with store.commit("copy the account list") as commit:
            commit.replace(ACCOUNTS.table, RawTables(spark, data_dir).accounts)
    return maintenance.delete_rows(store, ACCOUNTS.table, F.col("region") == region)


def copy_tables(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Copy the four raw tables, with all their columns, to a sandbox and verify the row counts."""
    raw = RawTables(spark, data_dir)
    tables = {feed.table: raw.table(feed.table) for feed in FEEDS}
    return maintenance.copy_to_sandbox(
        tables, open_target_store(spark, target_dir, "sandbox")
    )
