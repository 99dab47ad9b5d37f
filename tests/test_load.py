"""Tests that loads account for every record and that reruns or interruptions cause no duplicates or data loss."""

from collections import Counter
from decimal import Decimal

import pytest

from pennyproof.plans import load
from pennyproof.plans.end_to_end import run_pipeline
from pennyproof.sources.feeds import CARD, SETTLEMENTS
from pennyproof.sources.store import TableStore
from tests.landed import BROKEN_FILES, CLEAN_FILES
from tests.support import collect_by_key, stopped_at_commit, values, write_files


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "raw"))


def test_load_reports_each_file_and_is_idempotent(spark, tmp_path, store):
    landing_dir = write_files(tmp_path / "landing", CLEAN_FILES | BROKEN_FILES)
    with stopped_at_commit():
        load.load_raw_layer(spark, landing_dir, store.root)
    assert store.snapshot().tables == {}

    for _ in range(2):
        assert values(load.load_raw_layer(spark, landing_dir, store.root)) == Counter(
            [
                ("payments_source_a_1.csv", "card", 1, 1, 0, "loaded"),
                ("payments_source_a_2.csv", "card", 3, 1, 2, "partial"),
                ("payments_source_b_1.csv", "bank", 2, 2, 0, "loaded"),
                ("payments_source_b_holiday.csv", "bank", 0, 0, 0, "loaded"),
                ("payments_source_b_settlements.csv", "bank", 1, 1, 0, "loaded"),
                ("payments_source_b_settlements.csv", "settlements", 2, 0, 2, "failed"),
                ("accounts.csv", "accounts", 1, 1, 0, "loaded"),
                ("settlements_1.json", "settlements", 2, 2, 0, "loaded"),
            ]
        )
    cards = collect_by_key(store.read(CARD.table), "txn_id", "account_id", "currency")
    assert cards == {"T1": ("A1 ", "gbp"), "T2": ("A1", "GBP")}
    assert values(load.read_rejected_records(store.snapshot()), "feed", "error") == {
        ("card", "bad_layout"): 2,
        ("settlements", "bad_json"): 2,
    }
    lineage_df = load.get_settlement_lineage(store.read("raw_settlements"))
    first_payload, second_payload = CLEAN_FILES["settlements_1.json"]
    assert collect_by_key(lineage_df, "settlement_id", "payload") == {
        "S1": first_payload,
        "S2": second_payload,
    }


def test_load_feed_writes_only_its_own_tables(spark, tmp_path, store):
    loaded_df = load.load_feed(
        spark,
        write_files(tmp_path / "landing", CLEAN_FILES | BROKEN_FILES),
        store.root,
        CARD,
    )
    assert values(loaded_df, "txn_id") == {"T1": 1, "T2": 1}
    assert set(store.snapshot().tables) == {
        CARD.table,
        CARD.quarantine,
        load.LANDED_FILES_TABLE,
    }
    rejected_df = load.read_rejected_records(store.snapshot())
    assert values(rejected_df) == {
        ("card", "payments_source_a_2.csv", "T3,cut", "bad_layout"): 2
    }


def test_settlement_id_preserves_source_formatting(spark, tmp_path, store):
    expected = {
        "1.50": "1.50",
        "1e3": "1e3",
        "true": "true",
        '"\\u0053 1"': "S 1",
        "null": None,
    }
    expected["7" * 1100] = "7" * 1100
    lines = {
        f'{{"inner": {{"settlement_id": 0}}, "settlement_id" : {raw_id} }}': parsed_id
        for raw_id, parsed_id in expected.items()
    }
    loaded_df = load.load_feed(
        spark,
        write_files(tmp_path / "landing", {"settlements": lines}),
        store.root,
        SETTLEMENTS,
    )
    assert (
        collect_by_key(
            load.get_settlement_lineage(loaded_df), "payload", "settlement_id"
        )
        == lines
    )


def test_aborted_feed_keeps_previous_table_and_does_not_block_other_feeds(
    spark, tmp_path, store
):
    load.load_raw_layer_strict(
        spark, write_files(tmp_path / "monday", CLEAN_FILES), store.root
    )
    report_df = load.load_raw_layer_strict(
        spark, write_files(tmp_path / "tuesday", BROKEN_FILES), store.root
    )
    assert collect_by_key(
        report_df, "feed", "files", "status", "rows_loaded", "bad_file"
    ) == {
        "card": (1, "stopped", 0, "payments_source_a_2.csv"),
        "bank": (1, "loaded", 1, None),
        "accounts": (0, "loaded", 0, None),
        "settlements": (1, "stopped", 0, "payments_source_b_settlements.csv"),
    }
    assert collect_by_key(report_df, "feed", "bad_record")["card"] == "T3,cut"
    assert values(store.read("raw_card_payments"), "txn_id") == {"T1": 1}
    assert values(store.read("raw_bank_payments"), "transaction_reference") == {"B3": 1}
    assert store.read("raw_accounts").count() == 0


def test_pipeline_resumes_after_interruption_and_detects_new_files(
    spark, tmp_path, store
):
    landing_dir = write_files(tmp_path / "landing", CLEAN_FILES)
    expected_worklist = {("A1", 1, Decimal(100), Decimal(1000), 1): 1}
    with stopped_at_commit(after=True):
        run_pipeline(spark, landing_dir, str(tmp_path))

    resumed = run_pipeline(spark, landing_dir, str(tmp_path))
    assert store.latest_version() == 1
    assert values(resumed.worklist) == expected_worklist
    assert resumed.succeeded
    assert values(resumed.check_report, "status") == {"pass": 41, "warn": 1}

    write_files(tmp_path / "landing", BROKEN_FILES)
    rerun = run_pipeline(spark, landing_dir, str(tmp_path))
    assert store.latest_version() == 2
    assert values(rerun.worklist) == expected_worklist
    assert not rerun.succeeded
