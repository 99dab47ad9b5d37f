"""Tests that table store commits are atomic and that previous versions remain readable."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pennyproof.operators.reshape import create_literal_df
from pennyproof.plans import maintenance
from pennyproof.plans.queries import copy_tables, delete_where
from pennyproof.sources.store import ConcurrentCommitError, TableStore
from pennyproof.sources.tables import RawTables
from tests.support import account, card, stopped_at_commit, values

REGIONS = ["Scotland", "Scotland", "scotland", "Wales", None]


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "a store"))
    with store.commit("first") as commit:
        commit.replace(
            "regions",
            create_literal_df(
                spark, "region string", [(region,) for region in REGIONS]
            ),
        )
    return store


def upsert(store, *rows):
    with store.commit("upsert") as commit:
        changes_df = create_literal_df(
            store.spark, "key string, value int, corrects boolean", rows
        )
        commit.upsert(
            "pairs",
            changes_df.drop("corrects"),
            changes_df.filter("corrects").select("key"),
            F.col("value"),
        )


def test_failed_write_aborts_entire_commit(spark, store):
    with pytest.raises(Exception, match="broken row"), store.commit("second") as commit:
        commit.replace("regions", spark.range(1))
        commit.replace(
            "other", spark.range(1).select(F.raise_error("broken row").cast("int"))
        )
    assert store.latest_version() == 1
    assert values(store.read("regions"), "region") == Counter(REGIONS)


def test_rejects_later_of_two_concurrent_commits(spark, store):
    with pytest.raises(ConcurrentCommitError), store.commit("slow") as slow_commit:
        slow_commit.notes["writer"] = "slow"
        with TableStore(spark, store.root).commit("fast") as fast_commit:
            fast_commit.notes["writer"] = "fast"
    assert store.snapshot().notes == {"writer": "fast"}


def test_lookup_error_identifies_unknown_table_or_version(store):
    with pytest.raises(LookupError, match="no table missing"):
        store.read("missing")
    with pytest.raises(LookupError, match="no version 5"):
        store.read("regions", 5)


def test_delete_keeps_null_predicate_rows_and_is_idempotent_and_reversible(store):
    for _ in range(2):
        remaining_df = maintenance.delete_rows(
            store, "regions", F.col("region") == "Scotland"
        )
        assert values(remaining_df, "region") == Counter(REGIONS[2:])
        assert store.latest_version() == 2

    maintenance.restore_table(store, "regions", 1)
    assert values(store.read("regions"), "region") == Counter(REGIONS)
    assert values(store.read("regions", 2), "region") == Counter(REGIONS[2:])


def test_interrupted_delete_leaves_table_unchanged(store):
    with stopped_at_commit():
        maintenance.delete_rows(store, "regions", F.lit(True))
    assert values(store.read("regions"), "region") == Counter(REGIONS)


def test_upsert_replaces_all_existing_rows_for_key(store):
    upsert(store, ("a", 1, False), ("a", 2, False), (None, 1, False), ("b", 1, True))
    upsert(store, ("a", 3, True), (None, 3, True), ("c", 3, False))
    assert values(store.read("pairs")) == Counter(
        [("a", 3), (None, 3), ("b", 1), ("c", 3)]
    )

    upsert(store, ("a", 4, True), ("a", 4, True))
    assert values(store.read("pairs")) == Counter(
        [("a", 4), ("a", 4), (None, 3), ("b", 1), ("c", 3)]
    )


def test_upsert_rewrites_only_partitions_with_updated_keys(store):
    upsert(store, ("a", 1, False), ("b", 1, False), ("c", 2, False))
    dir_with_a, dir_with_c = store.snapshot().entry("pairs")["folders"]
    upsert(store, ("a", 3, True))
    partition_dirs = store.snapshot().entry("pairs")["folders"]
    assert (dir_with_a in partition_dirs, dir_with_c in partition_dirs) == (False, True)
    assert values(store.read("pairs")) == Counter([("a", 3), ("b", 1), ("c", 2)])


def test_repeated_region_delete_creates_no_new_version(spark, tables, tmp_path):
    data_dir = tables(accounts=[account("A1", region="Scotland"), account("A2")])
    for _ in range(2):
        assert values(delete_where(spark, data_dir, str(tmp_path)), "account_id") == {
            "A2": 1
        }
        assert TableStore(spark, str(tmp_path)).latest_version() == 2


def test_sandbox_is_overwritten_on_rerun_and_isolated_from_source(
    spark, tables, tmp_path
):
    data_dir = tables(cards=[card(), card(), card(None, None)], accounts=[account()])
    source = RawTables(spark, data_dir)
    sandbox = TableStore(spark, str(tmp_path))
    for _ in range(2):
        copy_tables(spark, data_dir, sandbox.root)
    assert values(RawTables(spark, sandbox.root).card) == values(source.card)

    maintenance.delete_rows(sandbox, "raw_accounts", F.lit(True))
    assert (sandbox.read("raw_accounts").count(), source.accounts.count()) == (0, 1)
