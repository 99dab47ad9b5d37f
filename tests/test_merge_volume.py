"""Tests that large incremental merges match a full rebuild without shuffling unchanged rows."""

from pennyproof.models.star import Star
from pennyproof.plans.incremental import MERGED_PAYMENTS_TABLE
from pennyproof.plans.queries import incremental_payment_fact
from pennyproof.sources.store import TableStore
from tests.support import account, bank, card, day, settings, values
from tests.volume import (
    TINY_BROADCAST_SETTINGS,
    make_skewed_feed,
    measure_shuffle_bytes,
)


def test_large_merges_match_full_rebuild_with_bounded_shuffle(spark, tables, tmp_path):
    feed = make_skewed_feed()
    feed["cards"] += [card(None, "2.00"), card(None, "1.00", delivered_on=day(3))]
    feed["cards"] += [card("stays", "1.00"), card("stays", "2.00", delivered_on=day(3))]
    feed["accounts"].append(account("A1"))
    data_dir = tables(**feed, banks=[bank(None), bank(feed["cards"][0]["txn_id"])])
    star = Star(spark, data_dir)
    with settings(spark, TINY_BROADCAST_SETTINGS):
        merge_shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: incremental_payment_fact(spark, data_dir, str(tmp_path))
        )
    assert values(
        TableStore(spark, str(tmp_path)).read(MERGED_PAYMENTS_TABLE)
    ) == values(star.fct_payments)
    assert merge_shuffle_bytes < 1.5 * measure_shuffle_bytes(
        spark, star.raw.card.repartition("txn_id").collect
    )
