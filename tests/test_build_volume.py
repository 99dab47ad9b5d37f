"""Tests that the large-feed code path builds the same models as the small-feed path without shuffling most rows."""

import pytest

from pennyproof.models.star import Star
from pennyproof.operators import joins
from pennyproof.plans.warehouse import _build_view_definitions
from pennyproof.quality import checks
from tests.support import settings, values
from tests.volume import (
    TINY_BROADCAST_SETTINGS,
    make_skewed_feed,
    measure_shuffle_bytes,
)


def test_payment_fact_and_card_view_avoid_shuffling_most_rows(spark, tables):
    star = Star(spark, tables(**make_skewed_feed()))
    full_shuffle_bytes = measure_shuffle_bytes(
        spark, star.raw.card.repartition("txn_id").collect
    )
    with settings(spark, TINY_BROADCAST_SETTINGS):
        assert (
            measure_shuffle_bytes(spark, lambda: star.traced_payments.collect())
            < full_shuffle_bytes / 2
        )

    star.stg_accounts.createOrReplaceGlobalTempView("stg_accounts")
    view = spark.sql(
        _build_view_definitions(star.raw, "global_temp")["stg_card_payments"]
    )
    assert measure_shuffle_bytes(spark, view.collect) < full_shuffle_bytes / 2


@pytest.mark.parametrize("model", ["traced_payments", "stg_card_payments"])
def test_prefiltered_models_match_full_shuffle_results(
    spark, awkward_dir, monkeypatch, model
):
    expected = values(Star(spark, awkward_dir)[model])
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 4)
    with settings(spark, TINY_BROADCAST_SETTINGS):
        assert values(Star(spark, awkward_dir)[model]) == expected


def test_prefiltered_uniqueness_check_finds_all_duplicates_and_ignores_nulls(spark):
    models = {
        "ids": spark.range(1003).selectExpr(
            "CAST(nullif(id % 1000, 0) AS STRING) AS id"
        )
    }
    with settings(spark, TINY_BROADCAST_SETTINGS):
        violations = checks.find_violations(
            models, [checks.ColumnCheck("ids", "id", checks.UNIQUE)]
        )
        assert values(violations, "value", "n") == {("1", 2): 1, ("2", 2): 1}
