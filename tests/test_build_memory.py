"""Tests that warehouse builds and reads stream payments through each task instead of buffering them."""

import re

import pytest

from pennyproof.crosscheck import build_expected_sql
from pennyproof.models.star import Star
from pennyproof.operators.execution import estimate_size_bytes
from pennyproof.plans.warehouse import _build_view_definitions
from pennyproof.sources.store import TableStore
from tests.support import to_multiset, plans_run, run_sql, settings, values


def read_card_view(spark, data_dir, fitting_share):
    """Return the view's rows and plan, with a broadcast threshold of `fitting_share` times the account IDs' size."""
    star = Star(spark, data_dir)
    star.stg_accounts.createOrReplaceGlobalTempView("stg_accounts")
    threshold = int(
        estimate_size_bytes(star.raw.accounts.select("account_id")) * fitting_share
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}
    ), plans_run(spark) as plans:
        rows = values(
            spark.sql(
                _build_view_definitions(star.raw, "global_temp")["stg_card_payments"]
            )
        )
    return rows, plans[-1]


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("fact", ["fct_payments", "fct_settlements"])
def test_writes_complete_fact_table_without_sorting(
    spark, request, tmp_path, fact, folder
):
    data_dir = request.getfixturevalue(folder)
    store = TableStore(spark, str(tmp_path))
    with plans_run(spark) as plans, store.commit("build") as commit:
        Star(spark, data_dir).store(fact, commit)
    assert not re.search(r"Sort \[(posted|batch)_date", "".join(plans))
    assert values(store.read(fact)) == to_multiset(
        run_sql(data_dir, build_expected_sql(fact))[1]
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_card_view_uses_shuffled_hash_join_with_accounts_as_build_side(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    rows, plan = read_card_view(spark, data_dir, fitting_share=0.5)
    assert re.search("ShuffledHashJoin.*account_id.*LeftOuter, BuildRight", plan)
    assert "SortMergeJoin" not in plan
    assert rows == to_multiset(
        run_sql(data_dir, build_expected_sql("stg_card_payments"))[1]
    )


@pytest.mark.parametrize(
    ("fitting_share", "join"), [(2, "BroadcastHashJoin"), (0.05, "SortMergeJoin")]
)
def test_card_view_uses_default_join_for_small_and_huge_account_tables(
    spark, awkward_dir, fitting_share, join
):
    _, plan = read_card_view(spark, awkward_dir, fitting_share)
    assert re.search(f"{join}.*account_id.*LeftOuter", plan)
