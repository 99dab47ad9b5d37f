"""Tests that streaming results match batch results despite interruptions before and after a micro-batch commit."""

import os
import re
from collections import Counter
from decimal import Decimal

import pytest

from pennyproof.crosscheck import build_expected_sql
from pennyproof.sources.feeds import BANK, CARD, SETTLEMENTS
from pennyproof.sources.store import TableStore
from pennyproof.sources.tables import RawTables
from pennyproof.streaming import inputs, landing, payments, settlements
from tests import awkward
from tests.landed import EDGE_CASE_FILE_NAMES, BROKEN_FILES, CLEAN_FILES
from tests.support import (
    to_multiset,
    card,
    day,
    plans_run,
    run_sql,
    settings,
    stopped_at_commit,
    values,
    write_files,
    write_parquet,
)
from tests.volume import make_skewed_feed, measure_records_read

ROWS = awkward.tables(seed=11)
NUM_BATCHES = 3


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def data_dir(tables):
    return tables(**ROWS)


@pytest.fixture
def arriving(spark, tmp_path):
    """Return a factory that streams a feed's rows in NUM_BATCHES micro-batches."""

    def create_stream(feed, rows):
        for batch_id in range(NUM_BATCHES):
            path = tmp_path / feed.name / f"{batch_id}.parquet"
            write_parquet(path, rows[batch_id::NUM_BATCHES], feed.raw_schema)
            os.utime(path, (batch_id + 1, batch_id + 1))
        return inputs.read_parquet_stream(
            spark, str(tmp_path / feed.name), feed, files_per_batch=1
        )

    return create_stream


def run_with_restarts(start_query, store):
    with stopped_at_commit(2):
        start_query().awaitTermination()
    assert store.latest_version() == 1
    with stopped_at_commit(after=True):
        start_query().awaitTermination()
    start_query().awaitTermination()
    assert store.latest_version() == NUM_BATCHES


def query_expected_batch_rows(data_dir, select_list, model, extra_clauses=""):
    return to_multiset(
        run_sql(
            data_dir,
            f"SELECT {select_list} FROM ({build_expected_sql(model)}) {extra_clauses}",
        )[1]
    )


def test_card_staging(spark, arriving, store, data_dir):
    card_stream = arriving(CARD, ROWS["cards"])
    accounts_df = RawTables(spark, data_dir).accounts
    run_with_restarts(
        lambda: payments.stage_card_payments(card_stream, accounts_df, store), store
    )
    staged_df = store.read(payments.STAGED_CARD_PAYMENTS_TABLE)
    assert values(staged_df.drop("times_sent")) == query_expected_batch_rows(
        data_dir, "DISTINCT *", "stg_card_payments"
    )
    assert values(staged_df, "txn_id", "times_sent") == Counter(
        Counter(row["txn_id"] for row in ROWS["cards"]).items()
    )


@pytest.mark.parametrize(
    ("broadcast_limit", "scans"),
    [("16k", 1), ("1", 2)],
    ids=["few ids", "too many ids"],
)
def test_card_staging_upserts_large_partition_with_bounded_scans(
    spark, arriving, store, tables, broadcast_limit, scans
):
    feed = make_skewed_feed(payments=5_000)
    rows = feed["cards"] + ROWS["cards"] + [card(None, f"{n}.00") for n in (3, 2, 1)]
    data_dir = tables(cards=rows, accounts=feed["accounts"] + ROWS["accounts"])
    card_stream = arriving(CARD, rows)
    accounts_df = RawTables(spark, data_dir).accounts
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ), plans_run(spark) as plans:
        payments.stage_card_payments(card_stream, accounts_df, store).awaitTermination()

    assert (
        max(len(re.findall("FileScan.*part=2026-01", plan)) for plan in plans) == scans
    )
    assert sum("InMemoryTableScan" in plan for plan in plans) == 2 * NUM_BATCHES
    staged_df = store.read(payments.STAGED_CARD_PAYMENTS_TABLE)
    assert values(staged_df.drop("times_sent")) == query_expected_batch_rows(
        data_dir, "DISTINCT *", "stg_card_payments"
    )
    assert values(staged_df, "txn_id", "times_sent") == Counter(
        Counter(row["txn_id"] for row in rows).items()
    )


def test_card_staging_writes_empty_table_for_empty_batches(
    spark, arriving, store, empty_dir
):
    payments.stage_card_payments(
        arriving(CARD, []), RawTables(spark, empty_dir).accounts, store
    ).awaitTermination()
    assert store.read(payments.STAGED_CARD_PAYMENTS_TABLE).isEmpty()


def test_daily_totals(arriving, store, tables):
    card_stream = arriving(CARD, ROWS["cards"])
    bank_stream = arriving(BANK, ROWS["banks"])
    run_with_restarts(
        lambda: payments.aggregate_daily_payments(card_stream, bank_stream, store),
        store,
    )
    select_list = "posted_date, source_system, currency, count(*), count(amount_gbp), sum(amount_gbp)"
    no_accounts_dir = tables(cards=ROWS["cards"], banks=ROWS["banks"])
    expected = query_expected_batch_rows(
        no_accounts_dir, select_list, "int_payments_unioned", "GROUP BY ALL"
    )
    assert values(store.read(payments.DAILY_TOTALS_TABLE)) == expected


def test_daily_totals_scan_each_batch_twice(spark, arriving, store, tables):
    rows = (
        make_skewed_feed(payments=5_000)["cards"]
        + ROWS["cards"]
        + [card(None, f"{n}.00") for n in (3, 2, 1)]
    )
    card_stream = arriving(CARD, rows)
    bank_stream = arriving(BANK, ROWS["banks"])
    # Spark counts each cached columnar batch as one input record, so use one row per batch.
    with settings(spark, {"spark.sql.inMemoryColumnarStorage.batchSize": "1"}):
        records_read = measure_records_read(
            spark, payments.aggregate_daily_payments(card_stream, bank_stream, store)
        )

    num_input_rows = len(rows) + len(ROWS["banks"])
    assert round(records_read / num_input_rows) == 2
    assert not store.read(payments.LATE_UPDATES_TABLE).isEmpty()
    select_list = "posted_date, source_system, currency, count(*), count(amount_gbp), sum(amount_gbp)"
    expected = query_expected_batch_rows(
        tables(cards=rows, banks=ROWS["banks"]),
        select_list,
        "int_payments_unioned",
        "GROUP BY ALL",
    )
    assert values(store.read(payments.DAILY_TOTALS_TABLE)) == expected


def test_daily_totals_are_empty_for_empty_batches(arriving, store):
    payments.aggregate_daily_payments(
        arriving(CARD, []), arriving(BANK, []), store
    ).awaitTermination()
    assert store.read(payments.DAILY_TOTALS_TABLE).isEmpty()


def test_daily_totals_retract_superseded_duplicates(arriving, store):
    initial_rows = [
        card("moves", "5.00", posted_date=day(9)),
        card("stays", None, posted_date=day(9)),
    ]
    late_updates = [
        card("moves", "6.00", posted_date=day(8)),
        card("moves", "7.00", posted_date=day(7)),
    ]
    card_stream = arriving(CARD, [initial_rows[0], *late_updates, initial_rows[1]])
    payments.aggregate_daily_payments(
        card_stream, arriving(BANK, []), store
    ).awaitTermination()
    columns = ("posted_date", "payments", "amount")
    assert values(store.read(payments.DAILY_TOTALS_TABLE, 1), *columns) == {
        (day(9), 2, 5): 1
    }
    assert values(store.read(payments.DAILY_TOTALS_TABLE), *columns) == {
        (day(9), 1, None): 1,
        (day(7), 1, 7): 1,
    }


@pytest.mark.parametrize("txn_id", ["moves", None])
def test_only_ids_updated_in_later_batch_are_stored(arriving, store, txn_id):
    updated_txn_rows = [
        card(txn_id, f"{n}.00", posted_date=day(n)) for n in (9, 7, 5, 8, 6, 4)
    ]
    unchanged_txn_rows = [
        card("stays", "1.00", posted_date=day(n)) for n in (2, 3, 1, 1, 2, 3)
    ]
    card_stream = arriving(CARD, updated_txn_rows + unchanged_txn_rows)
    bank_stream = arriving(BANK, [])
    run_with_restarts(
        lambda: payments.aggregate_daily_payments(card_stream, bank_stream, store),
        store,
    )
    for version, earliest_day in enumerate((8, 6, 4), start=1):
        totals = values(
            store.read(payments.DAILY_TOTALS_TABLE, version),
            "posted_date",
            "payments",
            "amount",
        )
        assert totals == {(day(1), 1, 1): 1, (day(earliest_day), 1, earliest_day): 1}
    assert values(store.read(payments.LATE_UPDATES_TABLE), "txn_id") == {txn_id: 1}
    assert set(store.snapshot().tables) == {
        payments.DAILY_TOTALS_TABLE,
        payments.LATE_UPDATES_TABLE,
    }


def test_quality_counters(spark, arriving, store, data_dir):
    card_stream = arriving(CARD, ROWS["cards"])
    accounts_df = RawTables(spark, data_dir).accounts
    run_with_restarts(
        lambda: payments.count_card_defects(card_stream, accounts_df, store), store
    )
    defect_counts = query_expected_batch_rows(
        data_dir, "delivered_on, defect", "card_defect_rows"
    )
    defects = (
        "currency_case",
        "padded_account",
        "unknown_account",
        "missing_amount",
        "bad_negative",
        "after_period",
    )
    row_counts = Counter(row["delivered_on"] for row in ROWS["cards"])
    expected = Counter(
        (date, count, *(defect_counts[date, defect] for defect in defects))
        for date, count in row_counts.items()
    )
    assert values(store.read(payments.QUALITY_COUNTERS_TABLE)) == expected


def test_worklist(arriving, store, data_dir):
    stream = arriving(SETTLEMENTS, ROWS["settlements"])
    run_with_restarts(lambda: settlements.maintain_worklist(stream, store), store)
    expected = query_expected_batch_rows(
        data_dir, f"* EXCLUDE (chase_order), DATE '{day(90)}'", "chase_worklist"
    )
    assert values(store.read(settlements.WORKLIST_TABLE)) == expected
    assert not store.read(settlements.WORKLIST_TABLE, 1).isEmpty()


def test_alerts_are_raised_exactly_once_and_missing_checkpoint_fails(
    arriving, store, data_dir
):
    stream = arriving(SETTLEMENTS, ROWS["settlements"])
    run_with_restarts(lambda: settlements.raise_alerts(stream, store), store)
    select_list = "DISTINCT settlement_id, batch_date, processor, account_id, gross_gbp"
    expected = query_expected_batch_rows(
        data_dir, select_list, "fct_settlements", "WHERE is_contradictory"
    )
    assert values(store.read(settlements.ALERTS_TABLE)) == expected

    store_without_checkpoint = TableStore(
        store.spark, f"{store.root}-without-checkpoint"
    )
    with store_without_checkpoint.commit("moved") as commit:
        commit.notes.update(store.snapshot().notes)
    with pytest.raises(Exception, match="does not follow"):
        settlements.raise_alerts(stream, store_without_checkpoint).awaitTermination()


def test_ingests_each_file_exactly_once_regardless_of_name_or_mtime(tmp_path, store):
    landing_dir = write_files(tmp_path / "landing", CLEAN_FILES | BROKEN_FILES)

    def start_query():
        inputs.enqueue_new_files(landing_dir, store, files_per_batch=3)
        return landing.ingest_files(inputs.read_landed_file_stream(store), store)

    run_with_restarts(start_query, store)
    resent_content = CLEAN_FILES["payments_source_a_1.csv"]
    write_files(
        tmp_path / "landing",
        {
            "payments_source_a_1.csv": resent_content,
            "payments_source_a_old.csv": resent_content,
        },
    )
    write_files(
        tmp_path / "landing",
        dict.fromkeys(EDGE_CASE_FILE_NAMES, CLEAN_FILES["accounts.csv"]),
    )
    os.utime(tmp_path / "landing" / "payments_source_a_old.csv", (1, 1))
    start_query().awaitTermination()
    assert values(landing.compute_control_totals(store.snapshot())) == Counter(
        [
            ("card", "loaded", 3, 3, Decimal("25.00")),
            ("card", "bad_layout", 1, 2, None),
            ("bank", "loaded", 2, 3, Decimal("3.50")),
            ("accounts", "loaded", 6, 6, None),
            ("settlements", "loaded", 1, 2, None),
            ("settlements", "bad_json", 1, 2, None),
        ]
    )
