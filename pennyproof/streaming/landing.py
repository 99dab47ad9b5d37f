"""Streaming ingestion of landed files into the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pennyproof.functions.money import AMOUNT_TYPE, pence_to_pounds, total
from pennyproof.operators.reshape import union_by_name
from pennyproof.plans.load import read_rejected_records, write_feeds
from pennyproof.sources.feeds import BANK, CARD, FEEDS
from pennyproof.sources.store import Commit, Snapshot, TableStore
from pennyproof.streaming.sink import start_idempotent_sink


def ingest_files(
    files: DataFrame, store: TableStore, poll_seconds: int | None = None
) -> StreamingQuery:
    """Append valid records from a stream of landed files to the raw tables, and quarantine the rejected ones."""

    def append_batch(commit: Commit, batch: DataFrame) -> None:
        for parsed_feed in write_feeds(store, batch):
            parsed_feed.append_to(commit)

    return start_idempotent_sink(
        files, store, "landing_ingest", append_batch, poll_seconds
    )


def compute_control_totals(snapshot: Snapshot) -> DataFrame:
    """Compute a snapshot's file count, record count and total payment amount per feed and outcome."""
    amounts = {
        CARD.name: F.col("gross_amount"),
        BANK.name: pence_to_pounds(F.col("amount_minor_units")),
    }
    null_amount = F.lit(None).cast(AMOUNT_TYPE)
    accepted = (
        snapshot.read(feed.table).select(
            F.lit(feed.name).alias("feed"),
            "file_name",
            amounts.get(feed.name, null_amount).alias("amount"),
        )
        for feed in FEEDS
        if feed.table in snapshot.tables
    )
    return (
        union_by_name(
            [
                *accepted,
                read_rejected_records(snapshot).withColumn("amount", null_amount),
            ]
        )
        .groupBy("feed", F.coalesce("error", F.lit("loaded")).alias("outcome"))
        .agg(
            F.count_distinct("file_name").alias("files"),
            F.count("*").alias("records"),
            total("amount").alias("amount"),
        )
    )
