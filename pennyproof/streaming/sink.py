"""An idempotent `foreachBatch` sink that applies each micro-batch to a store exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pennyproof.session import is_local_mode
from pennyproof.sources.store import Commit, TableStore

# These jobs accept arbitrarily late data, so their state never expires and belongs on disk, not on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class CheckpointMismatchError(RuntimeError):
    """A stream's checkpoint does not match the one used to write the stored tables."""


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings while a query starts."""
    defaults = dict(_STATE_SETTINGS)
    if is_local_mode(spark):
        # Each shuffle partition permanently gets its own state store, and Spark defaults to 200 partitions.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_idempotent_sink(
    stream: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[Commit, DataFrame], None],
    poll_seconds: int | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` with an open commit for each micro-batch.

    The batch ID is committed with the tables, so a batch that Spark replays after a restart is detected and
    skipped. The checkpoint is kept inside the store, as the two must stay consistent. The query polls for
    new input every `poll_seconds` or, if that is None, stops after processing all available input.
    """

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_committed = store.snapshot().notes.get(
            name, {"query": query_id, "batch": -1}
        )
        if last_committed["query"] != query_id or batch_id - last_committed[
            "batch"
        ] not in (0, 1):
            raise CheckpointMismatchError(
                f"Batch {batch_id} of query {query_id} does not follow {last_committed} in {store.root}."
            )
        if batch_id == last_committed["batch"]:
            # This batch is already committed, but Spark's own state advances only if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
            return
        with store.commit(f"{name}, batch {batch_id}") as commit:
            process_batch(commit, batch)
            commit.notes[name] = {"query": query_id, "batch": batch_id}

    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    writer = (
        stream.writeStream.foreachBatch(process_batch_once)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _apply_state_store_defaults(stream.sparkSession):
        return writer.option("checkpointLocation", store.stream_folder(name)).start()


def current_batch_id(narrow_column: str) -> Column:
    """Return the ID of the micro-batch containing each row. Unlike the batch timestamp, it never decreases.

    The ID is only available in the task context. `narrow_column` can be any narrow column; the UDF only needs its length.
    """

    def repeat_batch_id(values: pa.Array) -> pa.Array:
        return pa.repeat(
            int(TaskContext.get().getLocalProperty("streaming.sql.batchId")),
            len(values),
        )

    return F.arrow_udf(repeat_batch_id, "bigint")(narrow_column)


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for reuse within the block. Lineage is preserved, so it can be recomputed after executor loss."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()
