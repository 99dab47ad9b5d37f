"""Tests for physical plan properties that matter at scale but do not show up in results on small data."""

import re

import pytest

from pennyproof.analysis import queries as analysis
from pennyproof.models import queries as models
from pennyproof.models.star import Star
from pennyproof.operators.joins import MAX_HOT_KEYS
from pennyproof.plans.build import nightly_build
from pennyproof.quality import queries as quality
from pennyproof.sources.feeds import FEEDS
from pennyproof.sources.landing import list_files, parse_feed
from tests.landed import CLEAN_FILES
from tests.support import NO_BROADCAST_SETTINGS, plans_run, settings, write_files


def get_executed_plan(df) -> str:
    """Run the query and return its final physical plan, omitting the initial AQE plans for it and its subqueries."""
    df.collect()
    plan_lines, initial_plan_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().split("\n"):
        depth = len(line) - len(line.lstrip(" :"))
        if initial_plan_depth is None or depth <= initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)


def test_payments_are_partially_deduplicated_before_single_shuffle(spark, small_dir):
    star = Star(spark, small_dir)
    for model, dedup_pattern in (
        ("fct_payments", "WindowGroupLimit .*Partial"),
        ("traced_payments", "txn_id.*partial_min"),
    ):
        plan = get_executed_plan(star[model])
        assert re.search(dedup_pattern, plan)
        assert plan.count("Exchange hashpartitioning(txn_id") == 1
        assert "SortMergeJoin" not in plan


def test_large_accounts_table_is_joined_once_and_only_hot_keys_are_replicated(
    spark, small_dir
):
    with settings(spark, NO_BROADCAST_SETTINGS):
        plan = get_executed_plan(Star(spark, small_dir).fct_payments)
    assert (
        len(re.findall(r"SortMergeJoin.*_salt", plan))
        == plan.count("SortMergeJoin")
        == 1
    )
    assert (
        plan.count("+- BroadcastExchange")
        == plan.count(f"TakeOrderedAndProject(limit={MAX_HOT_KEYS}")
        > 0
    )


def test_aqe_splits_partitions_still_skewed_after_salting(spark, medium_dir):
    skew_join_settings = NO_BROADCAST_SETTINGS | {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    }
    with settings(spark, skew_join_settings):
        star = Star(spark, medium_dir)
        star.stg_bank_payments = star.stg_bank_payments.repartition(32)
        assert "skew=true" in get_executed_plan(star.fct_payments)


@pytest.mark.parametrize(
    "query",
    [analysis.failure_reasons, analysis.top_stuck_accounts, analysis.reason_base_rates],
)
def test_filters_and_reuse_do_not_reparse_json(spark, small_dir, query):
    assert get_executed_plan(query(spark, small_dir)).count("parseJson") == 1


@pytest.mark.parametrize(
    "job",
    [
        quality.check_unique,
        quality.check_not_null,
        quality.check_accepted_values,
        quality.check_row_counts,
        quality.check_relationships,
        quality.check_report,
        models.stg_settlements,
        nightly_build,
    ],
)
def test_job_parses_json_and_scans_raw_cards_at_most_once(spark, small_dir, job):
    with plans_run(spark) as plans:
        job(spark, small_dir).collect()
    combined_plans = "".join(plans)
    json_parses = combined_plans.count("parseJson")
    card_scans = len(re.findall("FileScan.*gross_amount", combined_plans))
    assert max(json_parses, card_scans) == 1


def test_profile_prunes_unused_columns(spark, small_dir):
    assert "ReadSchema: struct<currency:string>" in get_executed_plan(
        quality.currency_profile(spark, small_dir)
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_landed_lines_are_parsed_once_and_never_shuffled(spark, tmp_path, feed):
    records_df = parse_feed(list_files(spark, write_files(tmp_path, CLEAN_FILES)), feed)
    plan = get_executed_plan(records_df.filter("error IS NULL"))
    assert plan.count("MapInArrow") == 1
    assert plan.count("regexp_extract_all" if feed.is_csv else "parseJson") == 1
    assert "Exchange" not in plan.split("MapInArrow")[0]


@pytest.mark.parametrize(
    "model", ["fct_settlement_reasons", "fct_data_quality_log", "dim_dates"]
)
def test_models_avoid_python_udfs_and_nested_loop_joins(spark, small_dir, model):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        get_executed_plan(Star(spark, small_dir)[model]),
    )
