"""Incrementally update the fact tables by merging new deliveries instead of running a full rebuild.

A delivery is one feed's data for one day. Each run commits its rows atomically with the list of applied
deliveries, so each delivery is applied exactly once even if a run is interrupted. Only merge complete days:
a run fails if a previously merged day is missing or its row count has changed.

A run reads only the pending date partitions of a loaded raw table. From the target tables it reads the ID columns,
and reads full rows only from the partitions that contain a redelivered ID.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennyproof import rules
from pennyproof.models import marts, staging
from pennyproof.operators.dedup import sort_key
from pennyproof.operators.execution import materialize_as_parquet
from pennyproof.operators.joins import (
    equi_join,
    exceeds_broadcast_threshold,
    prefilter_by_key_bitmap,
    split_by_key_bitmap,
)
from pennyproof.operators.reshape import union_by_name
from pennyproof.session import working_folder
from pennyproof.sources.feeds import BANK, CARD, SETTLEMENTS, Feed
from pennyproof.sources.store import Commit, Snapshot, TableStore, month_partition
from pennyproof.sources.tables import RawTables

DEDUPLICATED_CARDS_TABLE = "kept_card_copies"
MERGED_PAYMENTS_TABLE = "merged_payments"
MERGED_SETTLEMENTS_TABLE = "merged_settlements"
SETTLEMENTS_WITHOUT_ID_TABLE = "settlements_without_id"

# Row count by delivery date.
Deliveries = dict[date, int]


class DeliveryChangedError(RuntimeError):
    """Raised when a delivery's row count has changed since it was merged, leaving the target tables out of sync."""


def get_applied_deliveries(snapshot: Snapshot, feed: Feed) -> Deliveries:
    """Return the deliveries already merged for a feed."""
    return {
        date.fromisoformat(day): count
        for day, count in snapshot.notes.get(f"applied_{feed.name}", {}).items()
    }


def get_pending_deliveries(
    raw: RawTables, snapshot: Snapshot, feeds: Sequence[Feed], until: date = date.max
) -> dict[str, Deliveries]:
    """Return the unmerged deliveries up to and including `until`, keyed by feed name."""
    pending = {}
    for feed in feeds:
        applied, delivered = get_applied_deliveries(snapshot, feed), raw.deliveries(
            feed
        )
        for day, merged_count in applied.items():
            if (count := delivered.get(day, 0)) != merged_count:
                raise DeliveryChangedError(
                    f"The {feed.name} delivery of {day} has {count} rows; {merged_count} were merged."
                )
        pending[feed.name] = {
            day: count
            for day, count in delivered.items()
            if day <= until and day not in applied
        }
    return pending


def _consume_pending_rows(
    raw: RawTables, commit: Commit, feed: Feed, pending: dict[str, Deliveries]
) -> DataFrame:
    """Return a feed's pending rows and mark their deliveries as applied, effective once the commit is published."""
    applied = get_applied_deliveries(commit, feed) | pending[feed.name]
    commit.notes[f"applied_{feed.name}"] = {
        day.isoformat(): count for day, count in sorted(applied.items())
    }
    return raw.of(feed).filter(F.col("delivered_on").isin(sorted(pending[feed.name])))


@contextmanager
def merged_card_copies(commit: Commit, raw_card: DataFrame) -> Iterator[DataFrame]:
    """Upsert the new card rows that survive staging deduplication, and yield them uncleaned for use within the block.

    A row that supersedes one from an earlier delivery carries the previous version in the `_displaced` struct.
    """
    with working_folder(commit.store.spark, "winners") as temp_dir:
        upserts_df = materialize_as_parquet(
            _select_card_upserts(commit, raw_card, temp_dir), temp_dir
        )
        cards_df = upserts_df.drop("_displaced")
        superseded_ids_df = _find_superseded_ids(upserts_df, temp_dir)
        commit.upsert(
            DEDUPLICATED_CARDS_TABLE,
            cards_df,
            superseded_ids_df,
            month_partition("posted_date"),
            bulk=exceeds_broadcast_threshold(upserts_df),
        )
        yield upserts_df


def _select_card_upserts(
    commit: Commit, raw_card: DataFrame, temp_dir: str
) -> DataFrame:
    """Return the top-ranked new row per ID, unless a stored row ranks at least as high.

    Only redelivered IDs go through the join.
    """
    rank = sort_key(staging.CARD_DEDUP_ORDER)

    def filter_upserts(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        joined_df = equi_join(
            incoming_df,
            existing_df.select("txn_id", rank.alias("_displaced")),
            ["txn_id"],
            nulls_match=True,
        )
        return joined_df.filter(F.isnull("_displaced") | (rank < F.col("_displaced")))

    if DEDUPLICATED_CARDS_TABLE not in commit.tables:
        return filter_upserts(
            staging.deduplicate_card_rows(raw_card), raw_card.limit(0)
        )
    ids_df = materialize_as_parquet(
        _find_overlapping_ids(
            commit.read(DEDUPLICATED_CARDS_TABLE).select("txn_id"),
            raw_card.select("txn_id"),
        ),
        temp_dir,
    )
    existing_df = prefilter_by_key_bitmap(
        commit.store.scan(commit.holding(DEDUPLICATED_CARDS_TABLE, ids_df)),
        ids_df,
        "txn_id",
    )
    redelivered_df, new_df = split_by_key_bitmap(
        raw_card, ids_df, "txn_id", nulls_match=True
    )
    return union_by_name(
        [
            filter_upserts(
                staging.deduplicate_card_rows_single_pass(redelivered_df), existing_df
            ),
            staging.deduplicate_card_rows(new_df),
        ]
    )


def _find_overlapping_ids(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the IDs present in both the existing and incoming rows, including null."""
    tagged_df = union_by_name(
        [
            prefilter_by_key_bitmap(existing_df, incoming_df, "txn_id").withColumn(
                "stored", F.lit(True)
            ),
            incoming_df.withColumn("new", F.lit(True)),
        ]
    )
    overlap_df = tagged_df.groupBy("txn_id").agg(
        (F.bool_or("stored") & F.bool_or("new")).alias("in_both")
    )
    return overlap_df.filter("in_both").select("txn_id")


def _find_superseded_ids(upserts_df: DataFrame, temp_dir: str) -> DataFrame:
    """Return the IDs of superseded rows, materialized for large batches so joins get an accurate size estimate."""
    ids_df = upserts_df.dropna(subset="_displaced").select("txn_id")
    return (
        materialize_as_parquet(ids_df, temp_dir)
        if exceeds_broadcast_threshold(upserts_df)
        else ids_df
    )


def to_payment_keys(source_system: str, ids_df: DataFrame) -> DataFrame:
    """Convert a single-column DataFrame of a feed's IDs to payment fact keys."""
    return ids_df.toDF("txn_id").select(
        F.lit(source_system).alias("source_system"), "txn_id"
    )


def payment_partition() -> Column:
    """Return the payment fact's partition key: source system and month, so card upserts never rewrite bank rows."""
    return F.concat_ws("-", "source_system", month_partition("posted_date"))


def merge_payments(raw: RawTables, store: TableStore, until: date = date.max) -> int:
    """Merge pending card and bank deliveries into `MERGED_PAYMENTS_TABLE` and return the number of deliveries merged.

    The result matches a full rebuild of the payment fact from the same deliveries. Rows retain the account
    attributes they had at merge time, so start a new store when the account list changes.
    """
    snapshot = store.snapshot()
    pending = get_pending_deliveries(raw, snapshot, [CARD, BANK], until)
    if any(pending.values()) or MERGED_PAYMENTS_TABLE not in snapshot.tables:
        with store.commit("merge payment deliveries") as commit, working_folder(
            store.spark, "displaced"
        ) as temp_dir:
            with merged_card_copies(
                commit, _consume_pending_rows(raw, commit, CARD, pending)
            ) as upserts_df:
                fact_df = marts.build_payment_fact(
                    upserts_df,
                    _consume_pending_rows(raw, commit, BANK, pending),
                    raw.accounts,
                )
                superseded_keys_df = to_payment_keys(
                    rules.CARD_SOURCE, _find_superseded_ids(upserts_df, temp_dir)
                )
                commit.upsert(
                    MERGED_PAYMENTS_TABLE,
                    fact_df,
                    superseded_keys_df,
                    payment_partition(),
                    bulk=exceeds_broadcast_threshold(upserts_df),
                )
    return sum(map(len, pending.values()))


def merge_settlements(raw: RawTables, store: TableStore, until: date = date.max) -> int:
    """Merge pending settlement deliveries into `MERGED_SETTLEMENTS_TABLE` and return the number of deliveries merged.

    Keep the most recently delivered record per ID, breaking same-day ties by the greatest payload. Records
    without an ID are appended to `SETTLEMENTS_WITHOUT_ID_TABLE`.
    """
    snapshot = store.snapshot()
    pending = get_pending_deliveries(raw, snapshot, [SETTLEMENTS], until)
    if any(pending.values()) or MERGED_SETTLEMENTS_TABLE not in snapshot.tables:
        with store.commit("merge settlement deliveries") as commit, working_folder(
            store.spark, "sent"
        ) as temp_dir:
            incoming_df = _consume_pending_rows(raw, commit, SETTLEMENTS, pending)
            cleaned_df = materialize_as_parquet(
                staging.clean_settlements(incoming_df, "delivered_on", "payload"),
                temp_dir,
            )
            missing_id_df = cleaned_df.filter(F.isnull("settlement_id")).select(
                "payload", "delivered_on"
            )
            commit.append(SETTLEMENTS_WITHOUT_ID_TABLE, missing_id_df.hint("rebalance"))
            valid_df = cleaned_df.dropna(subset="settlement_id").withColumn(
                "times_sent", F.lit(1)
            )
            ids_df, matched_df = valid_df.select("settlement_id"), valid_df.limit(0)
            if MERGED_SETTLEMENTS_TABLE in commit.tables:
                existing_df = prefilter_by_key_bitmap(
                    store.scan(commit.holding(MERGED_SETTLEMENTS_TABLE, ids_df)),
                    ids_df,
                    "settlement_id",
                )
                matched_df = materialize_as_parquet(
                    existing_df.join(ids_df.distinct(), "settlement_id", "left_semi"),
                    temp_dir,
                )
            latest_df = _get_latest_records(union_by_name([valid_df, matched_df]))
            commit.upsert(
                MERGED_SETTLEMENTS_TABLE,
                latest_df,
                matched_df.select("settlement_id"),
                month_partition("batch_date"),
            )
    return len(pending[SETTLEMENTS.name])


def _get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest record per settlement ID.

    Stored records have no payload and need no tiebreaker, since no new record shares their delivery date.
    """
    record = F.struct(*staging.SETTLEMENT_COLUMNS, "delivered_on")
    return (
        df.groupBy("settlement_id")
        .agg(
            F.max_by(record, F.struct("delivered_on", "payload")).alias("latest"),
            F.sum("times_sent").alias("times_sent"),
        )
        .select("latest.*", "times_sent")
    )


def read_current_settlements(store: TableStore) -> DataFrame:
    """Return each settlement's merged record with its ageing columns, `delivered_on` and `times_sent`.

    Ageing is computed at read time, so every row reflects the latest batch date without any
    stored rows being rewritten.
    """
    ageing_columns = ("days_outstanding", "ageing_bucket", "is_contradictory")
    fact_df = marts.build_settlement_fact(store.read(MERGED_SETTLEMENTS_TABLE))
    return fact_df.select(
        *staging.SETTLEMENT_COLUMNS, *ageing_columns, "delivered_on", "times_sent"
    )
