"""Daily incremental job: load only new files and merge their records into the stored facts.

The raw tables, quarantine tables, loaded file names and both facts are committed atomically, so an interrupted
run changes nothing. After every run the facts match a full rebuild from all files loaded so far.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennyproof import rules
from pennyproof.analysis.failures import count_failures, sum_failed_amount
from pennyproof.functions.conditions import is_failed
from pennyproof.functions.money import total
from pennyproof.models import marts, staging
from pennyproof.operators.execution import materialize_as_parquet
from pennyproof.operators.joins import filter_by_keys
from pennyproof.operators.reshape import union_by_name
from pennyproof.plans.incremental import (
    DEDUPLICATED_CARDS_TABLE,
    merged_card_copies,
    to_payment_keys,
    payment_partition,
)
from pennyproof.plans.load import register_new_files, write_feeds
from pennyproof.session import run_concurrently, working_folder
from pennyproof.sources.feeds import ACCOUNTS, BANK, CARD, SETTLEMENTS
from pennyproof.sources.landing import list_files
from pennyproof.sources.store import Commit, Snapshot, TableStore

PAYMENT_FACT = "fct_payments"
SETTLEMENT_FACT = "fct_settlements"
_AS_OF_DATE_KEY = "settlements_aged_to"


def run_daily_pipeline(
    spark: SparkSession, landing_dir: str, target_dir: str, ignore: str | None = None
) -> DataFrame:
    """Update the store at `target_dir` and return per-account totals. Each file name is loaded only once."""
    store = TableStore(spark, target_dir)
    snapshot = store.snapshot()
    with store.commit("daily run") as commit:
        new_files = register_new_files(commit, list_files(spark, landing_dir, ignore))
        if PAYMENT_FACT not in snapshot.tables or not new_files.isEmpty():
            new_rows = {}
            for parsed in write_feeds(store, new_files):
                parsed.append_to(commit)
                new_rows[parsed.feed.name] = store.scan(parsed.accepted)
            run_concurrently(
                spark,
                lambda: _merge_payments(
                    snapshot,
                    commit,
                    new_rows[CARD.name],
                    new_rows[BANK.name],
                    new_rows[ACCOUNTS.name],
                ),
                lambda: _merge_settlements(commit, new_rows[SETTLEMENTS.name]),
            )
    return compute_account_totals(
        commit.read(PAYMENT_FACT), commit.read(SETTLEMENT_FACT)
    )


def compute_account_totals(
    fct_payments: DataFrame, fct_settlements: DataFrame
) -> DataFrame:
    """Return counts and GBP totals of payments and failed settlements for each account in either fact."""
    return (
        union_by_name([fct_payments, fct_settlements])
        .groupBy("account_id")
        .agg(
            F.count_if(F.col("source_system") == rules.CARD_SOURCE).alias(
                "card_payments"
            ),
            F.count_if(F.col("source_system") == rules.BANK_SOURCE).alias(
                "bank_payments"
            ),
            total(
                F.when(F.col("currency") == rules.HOME_CURRENCY, F.col("amount_gbp"))
            ).alias("payments_gbp"),
            count_failures().alias("failed_settlements"),
            sum_failed_amount().alias("gbp_stuck"),
            total(
                F.when(is_failed(), F.col("gross_gbp") * F.col("days_outstanding"))
            ).alias("pound_days"),
        )
    )


def _merge_payments(
    snapshot: Snapshot,
    commit: Commit,
    card: DataFrame,
    bank: DataFrame,
    accounts: DataFrame,
) -> None:
    """Upsert new payments, recomputing those superseded by a later duplicate or linked to a late-arriving account."""
    with merged_card_copies(commit, card) as card_upserts, working_folder(
        commit.store.spark, "outdated"
    ) as temp_dir:
        card = card_upserts.drop("_displaced")
        replaced_keys = to_payment_keys(
            rules.CARD_SOURCE, card_upserts.dropna(subset="_displaced").select("txn_id")
        )
        if PAYMENT_FACT in snapshot.tables and not accounts.isEmpty():
            card_ids, bank_refs = (
                materialize_as_parquet(ids.distinct(), temp_dir)
                for ids in _get_payment_ids_for_accounts(snapshot, accounts)
            )
            card = staging.deduplicate_card_rows_single_pass(
                card.union(
                    filter_by_keys(snapshot.read(DEDUPLICATED_CARDS_TABLE), card_ids)
                )
            )
            bank = bank.union(filter_by_keys(snapshot.read(BANK.table), bank_refs))
            replaced_keys = union_by_name(
                [
                    replaced_keys,
                    to_payment_keys(rules.CARD_SOURCE, card_ids),
                    to_payment_keys(rules.BANK_SOURCE, bank_refs),
                ]
            )
        fact = marts.build_payment_fact(card, bank, commit.read(ACCOUNTS.table))
        commit.upsert(PAYMENT_FACT, fact, replaced_keys, payment_partition())


def _get_payment_ids_for_accounts(
    snapshot: Snapshot, raw_accounts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the card IDs and bank references of stored payments whose source or booked account is in `raw_accounts`."""
    account_ids = staging.get_distinct_account_ids(raw_accounts)
    booked_payments = filter_by_keys(snapshot.read(PAYMENT_FACT), account_ids)
    source_cards = filter_by_keys(
        snapshot.read(DEDUPLICATED_CARDS_TABLE).withColumn(
            "account_id", F.trim("account_id")
        ),
        account_ids,
    )
    is_card = F.col("source_system") == rules.CARD_SOURCE
    card_ids = (
        booked_payments.filter(is_card)
        .select("txn_id")
        .union(source_cards.select("txn_id"))
    )
    return card_ids, booked_payments.filter(~is_card).select(
        F.col("txn_id").alias("transaction_reference")
    )


def _merge_settlements(commit: Commit, raw_settlements: DataFrame) -> None:
    """Append new settlements. If the latest batch date advances, recompute ageing of stored rows without reparsing."""
    with working_folder(commit.store.spark, "settlements") as temp_dir:
        settlements = materialize_as_parquet(
            staging.clean_settlements(raw_settlements), temp_dir
        )
        previous_as_of = commit.notes.get(_AS_OF_DATE_KEY)
        (as_of,) = settlements.agg(
            F.greatest(F.max("batch_date"), F.lit(previous_as_of).cast("date")).cast(
                "string"
            )
        ).first()
        commit.notes[_AS_OF_DATE_KEY] = as_of
        if as_of != previous_as_of and SETTLEMENT_FACT in commit.tables:
            settlements = settlements.union(
                commit.read(SETTLEMENT_FACT).select(settlements.columns)
            )
            commit.replace(
                SETTLEMENT_FACT,
                marts.build_settlement_fact(settlements, F.lit(as_of).cast("date")),
            )
        else:
            commit.append(
                SETTLEMENT_FACT,
                marts.build_settlement_fact(settlements, F.lit(as_of).cast("date")),
            )
