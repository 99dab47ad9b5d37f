"""Helpers for generating synthetic feeds with a low duplicate rate and measuring shuffle and input volume."""

import random
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tests.support import account, card, day

# Broadcast joins stay enabled, but every table exceeds the threshold.
TINY_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "1"}


def make_skewed_feed(
    payments: int = 20_000, num_accounts: int = 400
) -> dict[str, list[dict]]:
    """Generate two card deliveries skewed by account. Every 200th payment is resent on day two with a lower amount."""
    rng = random.Random(5)
    cards = [
        card(
            f"{rng.getrandbits(48):012X}",
            f"{rng.uniform(2, 500):.2f}",
            account_id=f"A{int(num_accounts * rng.random() ** 12)}",
            merchant_name=f"Shop {random.Random(rng.randrange(150)).getrandbits(512):x}",
            delivered_on=day(2 + 2 * n // payments),
        )
        for n in range(payments)
    ]
    duplicates = [
        card(original["txn_id"], "1.00", delivered_on=day(3))
        for original in cards[::200]
    ]
    return {
        "cards": cards + duplicates,
        "accounts": [account(f"A{n}") for n in range(num_accounts)],
    }


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return its total shuffle write bytes."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


def measure_records_read(spark: SparkSession, query: StreamingQuery) -> int:
    """Wait for a streaming query to terminate and return the number of records it read from files and caches."""
    query.awaitTermination()
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(query.runId)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_stage_ids
    )
