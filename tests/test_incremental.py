"""Tests that incremental merges match a full rebuild, regardless of batch boundaries or interruptions."""

import os
import re
from datetime import UTC, datetime, time

import pytest

from pennyproof.models.star import Star
from pennyproof.plans import incremental, load
from pennyproof.sources.feeds import CARD
from pennyproof.sources.store import TableStore
from pennyproof.sources.tables import RawTables
from tests.landed import CLEAN_FILES
from tests.support import (
    account,
    bank,
    card,
    day,
    collect_by_key,
    plans_run,
    make_settlement,
    stopped_at_commit,
    values,
    write_files,
)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def test_later_duplicate_replaces_payment_only_if_its_raw_values_rank_first(
    spark, tables, store
):
    cards = [
        card("twice corrected", "9.00"),
        card("twice corrected", "8.00", delivered_on=day(3)),
        card("twice corrected", "7.00", delivered_on=day(4), account_id="A9"),
        card("padding decides", channel="chip"),
        card("padding decides", channel="phone", account_id=" A1", delivered_on=day(3)),
        card(None, "1.00"),
        card(None, None, delivered_on=day(4)),
    ]
    data_dir = tables(
        cards=cards,
        banks=[bank("twice corrected")] * 2,
        accounts=[account(), account()],
    )
    raw = RawTables(spark, data_dir)
    assert incremental.merge_payments(raw, store, day(2)) == 2
    with stopped_at_commit():
        incremental.merge_payments(raw, store)
    assert incremental.get_applied_deliveries(store.snapshot(), CARD) == {day(2): 3}
    with stopped_at_commit(after=True):
        incremental.merge_payments(raw, store, day(3))
    assert [incremental.merge_payments(raw, store) for _ in range(2)] == [1, 0]
    assert store.latest_version() == 3
    assert values(store.read(incremental.MERGED_PAYMENTS_TABLE)) == values(
        Star(spark, data_dir).fct_payments
    )


def test_merges_late_arriving_delivery_and_rejects_changed_deliveries(
    spark, tables, store
):
    cards = [card(), card("T2", delivered_on=day(9))]
    incremental.merge_payments(RawTables(spark, tables(cards=cards)), store)
    assert (
        incremental.merge_payments(
            RawTables(spark, tables(cards=cards, banks=[bank()])), store
        )
        == 1
    )
    assert values(store.read(incremental.MERGED_PAYMENTS_TABLE), "txn_id") == {
        "T1": 1,
        "T2": 1,
        "B1": 1,
    }

    with pytest.raises(
        incremental.DeliveryChangedError,
        match="card delivery of 2026-01-02 has 2 rows; 1 were merged",
    ):
        incremental.merge_payments(
            RawTables(spark, tables(cards=[*cards, card("T3")])), store
        )
    with pytest.raises(
        incremental.DeliveryChangedError,
        match="bank delivery of 2026-01-02 has 0 rows; 1 were merged",
    ):
        incremental.merge_payments(
            RawTables(spark, tables(cards=cards, banks=[bank(delivered_on=day(3))])),
            store,
        )


def land_and_load_files(spark, base_dir, files, on):
    """Write landing files with modification date `on`, load them and return the raw tables."""
    write_files(base_dir / "landing", files)
    for name in files:
        os.utime(
            base_dir / "landing" / name,
            (datetime.combine(on, time(12), UTC).timestamp(),) * 2,
        )
    load.load_raw_layer(spark, str(base_dir / "landing"), str(base_dir / "raw"))
    return RawTables(spark, str(base_dir / "raw"))


def test_merge_ignores_mtime_only_changes_and_prunes_partitions(spark, tmp_path, store):
    march_files = {
        "payments_source_a_march.csv": [
            "header",
            "T3,1/3/2026,A1,Bakery,9.00,GBP,chip,settled",
        ]
    }
    incremental.merge_payments(
        land_and_load_files(spark, tmp_path, CLEAN_FILES | march_files, on=day(70)),
        store,
    )
    resent_files = {
        "payments_source_a_resent.csv": [
            "header",
            "T3,1/3/2026,A1,Bakery,8.00,GBP,chip,settled",
        ]
    }
    raw = land_and_load_files(spark, tmp_path, CLEAN_FILES | resent_files, on=day(71))
    with plans_run(spark) as plans:
        assert incremental.merge_payments(raw, store) == 1
    assert values(store.read(incremental.MERGED_PAYMENTS_TABLE)) == values(
        Star(spark, str(tmp_path / "raw")).fct_payments
    )

    scans = re.findall("FileScan.*", "\n".join(plans))
    raw_card_scans = [scan for scan in scans if f"/{CARD.table}/" in scan]
    january_scans = [scan for scan in scans if re.search("part=[^,]*2026-01", scan)]
    assert raw_card_scans and january_scans
    assert all(
        re.search(rf"PartitionFilters: \[[^]]*delivered_on#\d+ = {day(71)}", scan)
        for scan in raw_card_scans
    )
    assert not any("merchant_name" in scan for scan in january_scans)


def test_upserts_resent_settlements_and_recomputes_ageing_from_latest_batch(
    spark, tables, store
):
    settlements = [
        make_settlement("untouched", on=day(1)),
        make_settlement("resent", on=day(40)),
        make_settlement(None, on=day(80)),
        make_settlement("resent", False, on=day(5), delivered_on=day(3)),
        make_settlement("resent", True, on=day(5), gross=None, delivered_on=day(3)),
    ]
    raw = RawTables(spark, tables(settlements=settlements))

    def collect_settlements():
        merged = incremental.read_current_settlements(store)
        return collect_by_key(
            merged, "settlement_id", "ageing_bucket", "gross_gbp", "times_sent"
        )

    incremental.merge_settlements(raw, store, day(2))
    assert collect_settlements() == {
        "untouched": ("31+ days", 100, 1),
        "resent": ("0-7 days", 100, 1),
    }
    with stopped_at_commit():
        incremental.merge_settlements(raw, store)
    assert [incremental.merge_settlements(raw, store) for _ in range(2)] == [1, 0]
    assert collect_settlements() == {
        "untouched": ("0-7 days", 100, 1),
        "resent": ("Reconciled", None, 3),
    }
    assert values(store.read(incremental.SETTLEMENTS_WITHOUT_ID_TABLE), "payload") == {
        settlements[2]["payload"]: 1
    }
