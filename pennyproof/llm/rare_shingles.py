"""Prefix filtering for similarity joins: bucket texts by rarest shingles so near duplicates always share a bucket.

Two texts can only align on their rarest shared shingle and more frequent ones. A text therefore only needs
buckets for its few rarest shingles, and none for shingles that are unique to it.

Texts are hash-partitioned into cells of bounded size, which pre-aggregate their shingle counts. Each cell and reducer
exchange one message of arrays, so even a shingle found in a third of all texts is shuffled only once per cell.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennyproof.llm.order_minhash import OrderMinHash
from pennyproof.llm.texts import concat_ranges, sanitise_text

SHINGLES_PER_CELL = 1 << 20
_SHINGLE_MESSAGE_SCHEMA = (
    "receiver bigint, sender bigint, shingles array<bigint>, counts array<bigint>"
)


def assign_rare_shingle_buckets(texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Map rows of `doc_id`, `text` and `length` (in shingles) to `bucket`s, each with an upper bound on `matches`."""
    total_shingles = texts.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_shingles // SHINGLES_PER_CELL + 1,
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    cell = F.pmod(F.xxhash64("doc_id", "text"), num_partitions).alias("cell")
    cells = texts.select(cell, "doc_id", sanitise_text("text").alias("text")).groupBy(
        "cell"
    )
    partial_counts = cells.applyInArrow(
        lambda table: _count_cell_shingles(table, minhash, num_partitions),
        _SHINGLE_MESSAGE_SCHEMA,
    )
    totals = partial_counts.groupBy("receiver").applyInArrow(
        _merge_shingle_counts, _SHINGLE_MESSAGE_SCHEMA
    )
    return cells.cogroup(totals.groupBy("receiver")).applyInArrow(
        lambda table, messages: _select_rarest_shingles(table, messages, minhash),
        "bucket bigint, doc_id bigint, length bigint, matches bigint",
    )


def _pack_messages(
    receivers: np.ndarray, sender: int, shingles: np.ndarray, counts: np.ndarray
) -> pa.Table:
    order = np.argsort(receivers)
    unique_receivers, starts = np.unique(receivers[order], return_index=True)
    as_lists = partial(
        pa.ListArray.from_arrays, np.append(starts, len(order)).astype(np.int32)
    )
    columns = [
        unique_receivers,
        np.full(len(unique_receivers), sender),
        as_lists(shingles[order]),
        as_lists(counts[order]),
    ]
    return pa.table(columns, ["receiver", "sender", "shingles", "counts"])


def _unpack_messages(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        pc.list_flatten(parcels["shingles"]).to_numpy(),
        pc.list_flatten(parcels["counts"]).to_numpy(),
    )


def _count_cell_shingles(
    cell: pa.Table, minhash: OrderMinHash, num_partitions: int
) -> pa.Table:
    """Count a cell's shingles and route each partial count to that shingle's reducer."""
    shingles, counts = np.unique(
        np.concatenate(minhash.labelled_shingles(cell["text"])), return_counts=True
    )
    return _pack_messages(
        shingles % num_partitions, cell["cell"][0].as_py(), shingles, counts
    )


def _merge_shingle_counts(parcels: pa.Table) -> pa.Table:
    """Sum partial counts and route the totals of shingles found in multiple texts back to their source cells."""
    shingles, counts = _unpack_messages(parcels)
    senders = np.repeat(
        parcels["sender"].to_numpy(),
        pc.list_value_length(parcels["shingles"]).to_numpy(),
    )
    inverse_indices = np.unique(shingles, return_inverse=True)[1]
    totals = np.bincount(inverse_indices, counts).astype(np.int64)[inverse_indices]
    is_shared = totals > 1
    return _pack_messages(
        senders[is_shared],
        parcels["receiver"][0].as_py(),
        shingles[is_shared],
        totals[is_shared],
    )


def _select_rarest_shingles(
    cell: pa.Table, parcels: pa.Table, minhash: OrderMinHash
) -> pa.Table:
    shared_shingles, totals = _unpack_messages(parcels)
    order = np.argsort(shared_shingles)
    shingles_by_text = minhash.labelled_shingles(cell["text"])
    lengths = np.array([len(text_shingles) for text_shingles in shingles_by_text])
    shingles = np.concatenate(shingles_by_text)
    text_indices = np.repeat(np.arange(len(lengths)), lengths)
    is_shared = np.isin(shingles, shared_shingles)
    shingles = shingles[is_shared]
    text_indices = text_indices[is_shared]

    frequencies = totals[
        order[np.searchsorted(shared_shingles, shingles, sorter=order)]
    ]
    most_frequent_first = shingles[np.lexsort((shingles, -frequencies, text_indices))]
    max_matches = concat_ranges(np.bincount(text_indices)) + 1
    columns = {
        "bucket": most_frequent_first,
        "doc_id": cell["doc_id"].cast(pa.int64()).take(text_indices),
    }
    bucket_members = pa.table(
        columns | {"length": lengths[text_indices], "matches": max_matches}
    )
    return bucket_members.filter(
        max_matches >= np.floor(minhash.threshold * lengths[text_indices])
    )
