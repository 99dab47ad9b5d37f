"""Tests that scores are independent of the profile join strategy and that hot-key payments are not shuffled."""

from pennyproof.learning.queries import unusual_payment_scores
from pennyproof.sources.tables import RawTables
from tests.support import bank, card, settings, values
from tests.volume import (
    TINY_BROADCAST_SETTINGS,
    make_skewed_feed,
    measure_shuffle_bytes,
)


def test_large_profiles_give_same_scores_without_full_payment_shuffle(spark, tables):
    feed = make_skewed_feed()
    feed["cards"].append(
        card(
            None, None, account_id=None, merchant_name=None, channel=None, currency=None
        )
    )
    feed["cards"] += [card(f"rare {n}", merchant_name=f"Stall {n}") for n in range(100)]
    data_dir = tables(**feed, banks=[bank(customer_account=None)] * 2)
    scores = []
    with settings(spark, TINY_BROADCAST_SETTINGS):
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: scores.append(values(unusual_payment_scores(spark, data_dir))),
        )
    assert scores == [values(unusual_payment_scores(spark, data_dir))]
    assert shuffle_bytes < measure_shuffle_bytes(
        spark, RawTables(spark, data_dir).card.repartition("txn_id").collect
    )
