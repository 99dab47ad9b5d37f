"""Backfill the stored payment fact for deliveries with amounts in the wrong unit. Raw tables are not modified."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennyproof import rules
from pennyproof.functions.money import count_or_zero, total, total_or_zero
from pennyproof.models import marts, staging
from pennyproof.operators.execution import materialize_as_parquet
from pennyproof.operators.joins import filter_by_keys
from pennyproof.operators.reshape import create_literal_df, union_by_name
from pennyproof.plans.incremental import to_payment_keys, payment_partition
from pennyproof.quality.deliveries import detect_unit_shifts
from pennyproof.quality.records import get_raw_payments
from pennyproof.session import working_folder
from pennyproof.sources.feeds import BANK, CARD, Feed
from pennyproof.sources.store import Commit, TableStore
from pennyproof.sources.tables import RawTables

FACT_TABLE = "fct_payments"
CORRECTIONS_TABLE = "corrected_deliveries"
REPORT_TABLE = "correction_totals"


class Correction(NamedTuple):
    """A scaling `factor` for all amounts that a feed delivered on a given day."""

    feed: str
    delivered_on: date
    factor: Decimal


def detect_unit_corrections(raw: RawTables) -> list[Correction]:
    """Return corrections for deliveries whose median amount is far from the overall payment median."""
    return sorted(
        Correction(
            row.feed,
            row.delivered_on,
            Decimal("100" if row.median_amount < row.overall_median else "0.01"),
        )
        for row in detect_unit_shifts(get_raw_payments(raw))
        .filter("is_suspect")
        .collect()
    )


def store_payment_fact(raw: RawTables, store: TableStore) -> None:
    """Write the uncorrected payment fact, partitioned by source and month, unless it already exists."""
    if FACT_TABLE not in store.snapshot().tables:
        fact = marts.build_payment_fact(
            staging.deduplicate_card_rows(raw.card), raw.bank, raw.accounts
        )
        with store.commit("store the payment fact") as commit:
            commit.append_in_parts(FACT_TABLE, fact, payment_partition())


def correct_deliveries(
    raw: RawTables, store: TableStore, corrections: Sequence[Correction]
) -> DataFrame:
    """Apply pending corrections and return the daily totals before and after the latest backfill.

    The corrected rows, the correction log and the totals are committed atomically. Amounts are always
    recomputed from the raw tables, so a correction cannot be applied twice.
    """
    snapshot = store.snapshot()
    applied = (
        [Correction(*row) for row in snapshot.read(CORRECTIONS_TABLE).collect()]
        if REPORT_TABLE in snapshot.tables
        else []
    )
    pending = [
        correction
        for correction in corrections
        if correction[:2] not in {existing[:2] for existing in applied}
    ]
    if not pending and REPORT_TABLE in snapshot.tables:
        return snapshot.read(REPORT_TABLE)
    with store.commit("correct deliveries") as commit:
        if pending:
            _recompute_affected_rows(raw, commit, pending, applied + pending)
        schema = "feed string, delivered_on date, factor decimal(12,4)"
        commit.append(
            CORRECTIONS_TABLE,
            create_literal_df(store.spark, schema, pending).coalesce(1),
        )
        return commit.replace(
            REPORT_TABLE,
            _compare_totals(snapshot.read(FACT_TABLE), commit.read(FACT_TABLE)),
        )


def _correction_factor(feed: Feed, corrections: Sequence[Correction]) -> Column:
    """Return the correction factor for a raw row's delivery, or null if none applies."""
    feed_corrections = (c for c in corrections if c.feed == feed.name)
    cases = (
        F.when(F.col("delivered_on") == c.delivered_on.isoformat(), c.factor)
        for c in feed_corrections
    )
    return F.coalesce(*cases, F.lit(None)).cast("decimal(12,4)")


def _recompute_affected_rows(
    raw: RawTables,
    commit: Commit,
    pending: Sequence[Correction],
    all_corrections: Sequence[Correction],
) -> None:
    """Recompute all rows for each ID in a corrected delivery, since deduplication may now keep a different row."""

    def correct_feed(
        feed: Feed, id_column: str, amount_column: str
    ) -> tuple[DataFrame, DataFrame]:
        raw_df = raw.of(feed)
        ids = materialize_as_parquet(
            raw_df.filter(_correction_factor(feed, pending).isNotNull())
            .select(id_column)
            .distinct(),
            temp_dir,
        )
        corrected_amount = (
            F.col(amount_column)
            * F.coalesce(_correction_factor(feed, all_corrections), F.lit(1))
        ).try_cast(raw_df.schema[amount_column].dataType)
        return ids, filter_by_keys(raw_df, ids).withColumn(
            amount_column, corrected_amount
        )

    with working_folder(raw.spark, "affected") as temp_dir:
        card_ids, card = correct_feed(CARD, "txn_id", "gross_amount")
        bank_ids, bank = correct_feed(
            BANK, "transaction_reference", "amount_minor_units"
        )
        replaced_keys = to_payment_keys(rules.CARD_SOURCE, card_ids).union(
            to_payment_keys(rules.BANK_SOURCE, bank_ids)
        )
        corrected_fact = marts.build_payment_fact(
            staging.deduplicate_card_rows_single_pass(card), bank, raw.accounts
        )
        commit.upsert(FACT_TABLE, corrected_fact, replaced_keys, payment_partition())


def _compare_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    group_columns = ("source_system", "posted_date", "currency")
    versions = {"before": before, "after": after}
    totals = union_by_name(
        fact.groupBy(*group_columns).agg(
            F.count("*").alias(f"payments_{suffix}"),
            total("amount_gbp").alias(f"amount_{suffix}"),
        )
        for suffix, fact in versions.items()
    )
    return totals.groupBy(*group_columns).agg(
        *(
            count_or_zero(f"payments_{suffix}").alias(f"payments_{suffix}")
            for suffix in versions
        ),
        *(
            total_or_zero(f"amount_{suffix}").alias(f"amount_{suffix}")
            for suffix in versions
        ),
    )
