"""Tests for the daily run, backfill, period close and warehouse publishing. All records are synthetic."""

from collections import Counter
from decimal import Decimal

import pytest

from pennyproof.cli import main
from pennyproof.models.star import MART_TABLES, STAGING_VIEWS, Star
from pennyproof.plans import backfill, daily, load, periods, warehouse
from pennyproof.session import map_concurrently
from pennyproof.sources.store import TableStore
from pennyproof.sources.tables import RawTables
from tests.landed import BROKEN_FILES, CLEAN_FILES
from tests.support import (
    account,
    bank,
    card,
    day,
    collect_by_key,
    make_settlement,
    stopped_at_commit,
    values,
    write_files,
)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def test_daily_runs_match_full_rebuild_with_late_arriving_accounts_and_duplicates(
    spark, tmp_path, store
):
    initial_files = {
        name: lines
        for name, lines in (CLEAN_FILES | BROKEN_FILES).items()
        if name != "accounts.csv"
    }
    updated_files = initial_files | {
        "accounts.csv": [
            "header",
            "A1,Test Ltd,Wales,1/1/2020,A",
            "A1 ,Twin Ltd,London,,B",
        ],
        "payments_source_a_1.csv": [
            "header",
            "T9,1/1/2026,A1,Never loaded,1.00,GBP,chip,settled",
        ],
        "payments_source_a_3.csv": [
            "header",
            "T2,1/1/2026,A7,Bakery,6.00,GBP,chip,settled",
        ],
        "payments_source_b_2.csv": [
            "header",
            "B1,2026-01-02,A1,Bakery,250,GBP,CARD,SETTLED",
        ],
        "settlements_2.json": [make_settlement("S3", True, on=day(41))["payload"]],
    }
    landing_dir = write_files(tmp_path / "landing", initial_files)
    assert values(daily.run_daily_pipeline(spark, landing_dir, store.root)) == Counter(
        [
            ("UNKNOWN", 2, 0, 15, 0, None, None),
            ("A1", 0, 3, Decimal("3.50"), 1, 100, 1000),
        ]
    )
    write_files(tmp_path / "landing", updated_files)
    with stopped_at_commit():
        daily.run_daily_pipeline(spark, landing_dir, store.root)
    assert main(["daily", landing_dir, store.root], spark) == 0
    assert values(daily.run_daily_pipeline(spark, landing_dir, store.root)) == Counter(
        [("UNKNOWN", 1, 0, 6, 0, None, None), ("A1", 4, 8, 52, 1, 100, 4000)]
    )
    rebuilt = Star(spark, store.root)
    for fact_table in (daily.PAYMENT_FACT, daily.SETTLEMENT_FACT):
        assert values(store.read(fact_table)) == values(rebuilt[fact_table])
    assert load.read_rejected_records(store.snapshot()).count() == 4


def test_backfill_reapplies_deduplication_and_is_idempotent(spark, tables, store):
    cards = [
        card("T1", "0.10", delivered_on=day(3)),
        card("T1", "9.00"),
        card("T2", "999999999", delivered_on=day(3)),
    ]
    banks = [
        bank(None, -250, delivered_on=day(4)),
        bank(None, 700),
        bank("B2", None, delivered_on=day(4)),
    ]
    raw = RawTables(spark, tables(cards=cards, banks=banks, accounts=[account()]))
    corrections = [
        backfill.Correction("card", day(3), Decimal(100)),
        backfill.Correction("bank", day(4), Decimal("0.01")),
    ]
    backfill.store_payment_fact(raw, store)
    with stopped_at_commit():
        backfill.correct_deliveries(raw, store, corrections)
    for _ in range(2):
        totals_df = backfill.correct_deliveries(raw, store, corrections)
        assert collect_by_key(
            totals_df,
            "source_system",
            "payments_after",
            "amount_before",
            "amount_after",
        ) == {
            "card_acquirer": (2, Decimal("999999999.10"), 9),
            "bank_feed": (3, Decimal("4.50"), Decimal("6.97")),
        }
    assert store.latest_version() == 2
    assert values(store.read(backfill.CORRECTIONS_TABLE)) == Counter(corrections)


def test_reclosing_period_does_not_affect_other_periods(spark, tmp_path, store):
    load.load_raw_layer(
        spark, write_files(tmp_path / "landing", CLEAN_FILES | BROKEN_FILES), store.root
    )
    summary_df = periods.close_periods(
        spark, store.root, str(tmp_path), [day(1), day(2)]
    )
    assert values(summary_df) == Counter(
        [
            (day(1), 1, 4, 0, 10, Decimal("8.50"), 2, 1, 1, 1),
            (day(2), 4, 1, 0, Decimal("17.50"), 1, 1, 0, 0, 0),
        ]
    )
    reclose_args = [
        "close",
        store.root,
        str(tmp_path),
        "--period-end",
        str(day(1)),
        "--expected",
        "bank rows=4",
    ]
    assert main(reclose_args, spark) == 0
    first_store, second_store = (
        TableStore(spark, str(tmp_path / str(day(n)))) for n in (1, 2)
    )
    assert (first_store.latest_version(), second_store.latest_version()) == (2, 1)
    assert collect_by_key(
        first_store.read("dq_raw_report"), "check_name", "actual", "expected"
    )["bank rows"] == ("3", "4")
    assert values(first_store.read("card_quality_counters"), "row_count") == {2: 1}


def test_published_models_are_readable_from_new_session_after_rebuild(
    spark, awkward_dir, tmp_path, store
):
    files = {
        name: lines for name, lines in CLEAN_FILES.items() if name != "accounts.csv"
    }
    load.load_raw_layer(spark, write_files(tmp_path / "landing", files), store.root)
    target_dir = str(tmp_path / "it's here")
    assert (
        main(
            ["build", store.root, target_dir, "--catalog", warehouse.SESSION_CATALOG],
            spark,
        )
        == 0
    )
    assert spark.newSession().table("staging.int_payments_unioned").count() == 3
    load.load_raw_layer(
        spark, write_files(tmp_path / "landing", BROKEN_FILES), store.root
    )
    assert main(["views", store.root], spark) == 0
    assert [
        spark.table(name).count()
        for name in ("staging.int_payments_unioned", "marts.fct_payments")
    ] == [5, 3]
    warehouse.publish_models(spark, awkward_dir, target_dir)

    reader_session = spark.newSession()
    star = Star(spark, awkward_dir)

    def published_matches_model(model):
        published_df = reader_session.table(
            f"{'staging' if model in STAGING_VIEWS else 'marts'}.{model}"
        )
        return published_df.dtypes == star[model].dtypes and values(
            published_df
        ) == values(star[model])

    assert (
        map_concurrently(spark, published_matches_model, STAGING_VIEWS + MART_TABLES)
        == [True] * 11
    )
