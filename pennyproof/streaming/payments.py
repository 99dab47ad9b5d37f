"""Maintain tables from streams of raw payments. Results are independent of arrival order."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pennyproof import rules
from pennyproof.functions.money import sum_columns, total
from pennyproof.models import staging
from pennyproof.operators.dedup import sort_key
from pennyproof.operators.execution import materialize_as_parquet
from pennyproof.operators.joins import equi_join
from pennyproof.operators.reshape import union_by_name
from pennyproof.quality.evidence import card_defect_conditions
from pennyproof.session import working_folder
from pennyproof.sources.store import Commit, TableStore, month_partition
from pennyproof.streaming.sink import current_batch_id, held, start_idempotent_sink

STAGED_CARD_PAYMENTS_TABLE = "staged_card_payments"
DAILY_TOTALS_TABLE = "daily_payment_totals"
LATE_UPDATES_TABLE = "late_winning_copies"
QUALITY_COUNTERS_TABLE = "card_quality_counters"

# Maps each card defect to its counter column.
_DEFECT_COUNTER_COLUMNS = {
    "currency_case": "currency_case",
    "padded_account": "padded_accounts",
    "unknown_account": "unknown_accounts",
    "missing_amount": "missing_amounts",
    "bad_negative": "bad_negatives",
    "after_period": "after_period",
}


def stage_card_payments(
    raw_card: DataFrame,
    raw_accounts: DataFrame,
    store: TableStore,
    poll_seconds: int | None = None,
) -> StreamingQuery:
    """Maintain one cleaned row per transaction in `STAGED_CARD_PAYMENTS_TABLE`, with its `times_sent` count.

    Deduplication keeps the earliest-dated record, not the first to arrive, so the top-ranked record for each ID is
    kept in streaming state. A batch updates only its own IDs, regardless of table size.
    """
    deduplicated = raw_card.groupBy("txn_id").agg(
        F.min(sort_key(staging.CARD_DEDUP_ORDER)).alias("best"),
        F.count("*").alias("times_sent"),
    )
    account_ids = staging.get_distinct_account_ids(raw_accounts)

    def upsert_batch(commit: Commit, batch: DataFrame) -> None:
        updates = batch.select("txn_id", "best.*", "times_sent")
        with held(updates), working_folder(store.spark, "resent") as scratch_dir:
            # Materializing gives joins an accurate size estimate. It also evaluates the full batch, advancing Spark's state.
            resent_ids = materialize_as_parquet(
                updates.filter("times_sent > 1").select("txn_id"), scratch_dir
            )
            cleaned = staging.clean_card_payments(updates, account_ids, "times_sent")
            commit.upsert(
                STAGED_CARD_PAYMENTS_TABLE,
                cleaned,
                resent_ids,
                month_partition("posted_date"),
                unique=True,
            )

    return start_idempotent_sink(
        deduplicated,
        store,
        STAGED_CARD_PAYMENTS_TABLE,
        upsert_batch,
        poll_seconds,
        "update",
    )


def aggregate_daily_payments(
    raw_card: DataFrame,
    raw_bank: DataFrame,
    store: TableStore,
    poll_seconds: int | None = None,
) -> StreamingQuery:
    """Maintain counts and amounts per day, source and currency in `DAILY_TOTALS_TABLE`, counting each card ID once.

    When a higher-ranked duplicate arrives, the superseded record is retracted from its day's totals. That is either
    the record counted first, kept in streaming state by ID, or an earlier correction from `LATE_UPDATES_TABLE`.
    A batch therefore never scans the payment history. The batch itself is read twice: for late updates and for totals.
    """
    deduplicated = _deduplicate_card_stream(raw_card)
    late_update_column = F.when(
        F.isnotnull("first_counted"), F.struct(*deduplicated.columns)
    ).alias("late")
    card_deltas = _compute_total_deltas(
        deduplicated.select("copy.*", late_update_column),
        rules.CARD_SOURCE,
        "gross_amount",
        1,
        "late",
    )
    bank_deltas = _compute_total_deltas(
        staging.clean_bank_payments(raw_bank), rules.BANK_SOURCE, "amount_gbp", 1
    )
    deltas = union_by_name([card_deltas, bank_deltas])

    def update_totals(commit: Commit, batch: DataFrame) -> None:
        with held(batch), held(
            batch.dropna(subset="late").select("late.*")
        ) as late_updates:
            superseded = _apply_late_updates(commit, late_updates)
            contributions = [
                batch.drop("late"),
                _compute_total_deltas(
                    superseded, rules.CARD_SOURCE, "gross_amount", -1
                ),
                *(
                    [commit.read(DAILY_TOTALS_TABLE)]
                    if DAILY_TOTALS_TABLE in commit.tables
                    else []
                ),
            ]
            amount = F.when(F.sum("with_amount") > 0, total("amount")).alias("amount")
            daily_groups = union_by_name(contributions).groupBy(
                "posted_date", "source_system", "currency"
            )
            commit.replace(
                DAILY_TOTALS_TABLE,
                daily_groups.agg(
                    *sum_columns("payments", "with_amount"), amount
                ).filter("payments > 0"),
            )

    return start_idempotent_sink(
        deltas, store, DAILY_TOTALS_TABLE, update_totals, poll_seconds, "update"
    )


def _deduplicate_card_stream(raw_card: DataFrame) -> DataFrame:
    """Emit IDs whose top-ranked record (`copy`) is in this batch, with the `first_counted` record if seen earlier."""
    record = sort_key(staging.CARD_DEDUP_ORDER).alias("copy")
    with_batch_id = raw_card.withColumn("batch", current_batch_id("posted_date"))
    state_by_id = with_batch_id.groupBy("txn_id").agg(
        F.min(F.struct(record, "batch")).alias("best"),
        F.min(F.struct("batch", record)).alias("first"),
        F.max("batch").alias("batch"),
    )
    first_counted = F.when(
        F.col("first.batch") < F.col("batch"), F.col("first.copy")
    ).alias("first_counted")
    return state_by_id.filter("best.batch = batch").select(
        "txn_id", "best.copy", first_counted
    )


def _apply_late_updates(commit: Commit, late_updates: DataFrame) -> DataFrame:
    """Upsert late updates for IDs that were already counted, and return the records they supersede."""
    # Counting gives joins an accurate size estimate. It also evaluates the full batch, advancing Spark's state.
    if not late_updates.count():
        return late_updates.select("copy.*").limit(0)
    corrections = late_updates.select("txn_id", "copy")
    previous_corrections = (
        commit.read(LATE_UPDATES_TABLE)
        if LATE_UPDATES_TABLE in commit.tables
        else corrections.limit(0)
    )
    commit.upsert(
        LATE_UPDATES_TABLE,
        corrections,
        late_updates.select("txn_id"),
        month_partition("copy.posted_date"),
        unique=True,
    )
    previously_counted = equi_join(
        late_updates.select("txn_id", "first_counted"),
        previous_corrections,
        ["txn_id"],
        nulls_match=True,
    )
    return previously_counted.select(
        F.coalesce("copy", "first_counted").alias("copy")
    ).select("copy.*")


def _compute_total_deltas(
    payments: DataFrame,
    source: str,
    amount_column: str,
    sign: int,
    *passthrough_columns: str
) -> DataFrame:
    """Return each payment's delta to its daily totals, plus `passthrough_columns`. A `sign` of -1 retracts it."""
    return payments.select(
        "posted_date",
        F.lit(source).alias("source_system"),
        F.upper("currency").alias("currency"),
        F.lit(sign).alias("payments"),
        (F.isnotnull(amount_column).cast("int") * sign).alias("with_amount"),
        (F.col(amount_column) * sign).alias("amount"),
        *passthrough_columns,
    )


def compute_defect_counters(
    raw_card: DataFrame, raw_accounts: DataFrame, period_end: date
) -> DataFrame:
    """Count a batch's card rows per delivery date, in total and for each known defect."""
    defect_counts = [
        F.count_if(condition).alias(_DEFECT_COUNTER_COLUMNS[name])
        for name, condition in card_defect_conditions(period_end).items()
    ]
    flagged = staging.flag_unknown_accounts(
        raw_card, staging.get_distinct_account_ids(raw_accounts)
    )
    return flagged.groupBy("delivered_on").agg(
        F.count("*").alias("row_count"), *defect_counts
    )


def count_card_defects(
    raw_card: DataFrame,
    raw_accounts: DataFrame,
    store: TableStore,
    poll_seconds: int | None = None,
    period_end: date = rules.PERIOD_END,
) -> StreamingQuery:
    """Maintain running totals of `compute_defect_counters` in `QUALITY_COUNTERS_TABLE`."""

    def update_counters(commit: Commit, batch: DataFrame) -> None:
        counters = compute_defect_counters(batch, raw_accounts, period_end)
        if QUALITY_COUNTERS_TABLE in commit.tables:
            combined = union_by_name([commit.read(QUALITY_COUNTERS_TABLE), counters])
            counters = combined.groupBy("delivered_on").agg(
                *sum_columns("row_count", *_DEFECT_COUNTER_COLUMNS.values())
            )
        commit.replace(QUALITY_COUNTERS_TABLE, counters)

    projected = raw_card.select(
        "delivered_on",
        "posted_date",
        "account_id",
        "gross_amount",
        "currency",
        "status",
    )
    return start_idempotent_sink(
        projected, store, QUALITY_COUNTERS_TABLE, update_counters, poll_seconds
    )
