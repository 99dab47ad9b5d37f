"""Streaming sources for landed files and raw rows. Files must appear atomically, for example through a rename.

Spark's file source skips some file names and tracks all others indefinitely. Landed files are therefore enqueued in
a small table next to the stream's checkpoint, and the stream reads that table instead.
"""

from pyspark.sql import DataFrame, SparkSession

from pennyproof.sources.feeds import Feed
from pennyproof.sources.landing import FILE_LISTING_SCHEMA, list_files, parse_feed
from pennyproof.sources.store import TableStore

FILES_PER_BATCH = 1_000
_FILE_QUEUE = "announced_files"


def enqueue_new_files(
    landing_dir: str,
    store: TableStore,
    files_per_batch: int = FILES_PER_BATCH,
    ignore: str | None = None,
) -> None:
    """Add files with unseen names to the store's queue. Call before starting the stream, and again to poll for more."""
    queue_dir = store.stream_folder(_FILE_QUEUE)
    queued_files = store.spark.read.schema(FILE_LISTING_SCHEMA).parquet(queue_dir)
    new_files = list_files(store.spark, landing_dir, ignore).join(
        queued_files, "file_name", "left_anti"
    )
    if not new_files.isEmpty():
        oldest_first = new_files.repartition(1).sortWithinPartitions(
            "modified_at", "file_name"
        )
        oldest_first.write.option("maxRecordsPerFile", files_per_batch).parquet(
            queue_dir, mode="append"
        )


def read_landed_file_stream(store: TableStore) -> DataFrame:
    """Stream the store's file queue, in which each file name appears once."""
    reader = store.spark.readStream.schema(FILE_LISTING_SCHEMA).option(
        "maxFilesPerTrigger", 1
    )
    return reader.parquet(store.stream_folder(_FILE_QUEUE))


def read_landed_row_stream(store: TableStore, feed: Feed) -> DataFrame:
    """Stream a feed's parseable records as raw rows, directly from the store's queued files."""
    return (
        parse_feed(read_landed_file_stream(store), feed)
        .filter("error IS NULL")
        .select(feed.raw_schema.names)
    )


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    feed: Feed,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a feed's raw rows from the Parquet files that arrive in a directory, regardless of file age."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(feed.raw_schema).parquet(input_dir)
