"""Deduplicate passages across documents using content-defined chunking.

Texts are split at local minima of a gear rolling hash over the preceding bytes. Boundaries depend only on local
content, so a passage yields the same chunks regardless of its offset or any insertions before it. Chunks are
compared by digest, and a chunk's owner is the lowest document ID that contains it. Passages rarely align with
chunk boundaries, so the text around each run of duplicate chunks is then compared with the owner's, byte by byte.
"""

import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennyproof.llm.texts import (
    CONTINUATION_BYTES,
    WHITESPACE,
    TextBlock,
    concat_ranges,
    apply_text_kernel,
    sanitise_text,
    to_struct_array,
    mix64,
)
from pennyproof.operators.execution import materialize_as_parquet
from pennyproof.operators.joins import split_by_key_bitmap
from pennyproof.session import working_folder

# Rolling window size in bytes, which equals the hash width in bits.
GEAR_WINDOW = 16
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
# A boundary must hash lower than this many candidates on each side, giving chunks of seven words on average.
HORIZON = 3
# Force a boundary after this many candidates when repetitive text has no local hash minimum.
MAX_CHUNK_LENGTH = 32
# Boundaries fall before words, and also between characters once a word reaches this many bytes.
LONG_WORD_BYTES = 32
MIN_PASSAGE_BYTES = 100
_TEXT_KEYS = ["doc_id", "text_hash"]
_END_OF_TEXT = (1 << 31) - 1
_WORD_PATTERN = re.compile(rb"\S*")


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash after each byte. Each step doubles the hash and adds the byte's gear value."""
    hashes = GEAR_TABLE.take(data)
    window_size = 1
    while window_size < GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << np.uint16(window_size)
        window_size *= 2
    return hashes


def content_defined_chunks(text: Column | str = "text") -> Column:
    """Split a whole text into contiguous chunks, each with a `digest` and a `start` and `size` in UTF-8 bytes."""
    return apply_text_kernel(
        _chunk_texts, "array<struct<digest: bigint, start: int, size: int>>", text
    )


def find_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_PASSAGE_BYTES
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `start_byte` and `end_byte` for each passage also found under a lower ID.

    A passage is a maximal run of chunks owned by lower IDs, extended over the surrounding words that also match
    the owners of its first and last chunks. Adjacent or overlapping passages are merged.

    Runs shorter than `min_bytes` are treated as common phrases and ignored. `text_hash` distinguishes texts that
    share an ID. Each digest is aggregated to its owner before the shuffle, then joined back between materialized
    tables so that adaptive query execution can split a skewed digest.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    chunked = docs_with_id.select(
        "doc_id",
        F.hash("text").alias("text_hash"),
        content_defined_chunks().alias("chunks"),
    )
    with working_folder(docs.sparkSession, "chunks") as work_dir:
        chunks = materialize_as_parquet(chunked, work_dir).select(
            "doc_id", "text_hash", F.inline("chunks")
        )
        id_ranges = chunks.groupBy("digest").agg(
            F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")
        )
        owners = materialize_as_parquet(
            id_ranges.filter("owner != last").drop("last"), work_dir
        )
        duplicates = (
            chunks.join(owners, "digest")
            .filter("doc_id != owner")
            .select(*_TEXT_KEYS, "start", "size", "owner")
        )
        runs = _merge_adjacent_chunks(duplicates.distinct()).filter(
            F.col("end_byte") - F.col("start_byte") >= min_bytes
        )
        runs = materialize_as_parquet(runs, work_dir)
        return materialize_as_parquet(
            _merge_spans(
                runs.drop("first", "last").unionByName(
                    _extend_run_boundaries(runs, docs_with_id, work_dir)
                )
            )
        )


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_PASSAGE_BYTES
) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, `removed_bytes` and `removed_spans` for each row of `docs`.

    The lowest ID keeps all its occurrences of a passage, so no content is lost from the corpus. Other occurrences
    are removed from first word to last, and a full duplicate becomes empty. Null and empty texts, and rows with a
    null ID, are returned unchanged. Rows sharing an ID are not deduplicated against each other. Other columns are
    ignored, and empty input produces empty output.
    """
    passages = find_repeated_passages(docs, min_bytes).groupBy("doc_id", "text_hash")
    spans = materialize_as_parquet(
        passages.agg(
            F.sort_array(F.collect_list(F.struct("start_byte", "end_byte"))).alias(
                "spans"
            )
        )
    )
    candidates, unaffected = split_by_key_bitmap(
        docs.select("doc_id", "text"), spans, "doc_id"
    )
    joined = candidates.withColumn("text_hash", F.hash("text")).join(
        spans, ["doc_id", "text_hash"], "left"
    )
    remaining_text = F.arrow_udf(_remove_spans, "string")(
        sanitise_text("text"), "spans"
    )
    deduplicated = joined.withColumn(
        "text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(remaining_text)
    )
    removed_spans = F.coalesce("spans", F.array())
    removed_bytes = F.aggregate(
        removed_spans,
        F.lit(0),
        lambda acc, span: acc + span["end_byte"] - span["start_byte"],
    )
    return deduplicated.unionByName(unaffected, allowMissingColumns=True).select(
        "doc_id",
        "text",
        removed_bytes.cast("bigint").alias("removed_bytes"),
        removed_spans.alias("removed_spans"),
    )


def _merge_adjacent_chunks(chunks: DataFrame) -> DataFrame:
    """Merge adjacent chunks into runs (gaps and islands). Chunks in a run follow the same number of gap bytes."""
    end = F.col("start") + F.col("size")
    run_id = end - F.sum("size").over(
        Window.partitionBy("doc_id", "text_hash").orderBy("start")
    )
    runs = chunks.withColumn("run", run_id).groupBy("doc_id", "text_hash", "run")
    chunk = F.struct("start", "size", "owner")
    boundary_chunks = F.min(chunk).alias("first"), F.max(chunk).alias("last")
    return runs.agg(
        F.min("start").alias("start_byte"),
        F.max(end).alias("end_byte"),
        *boundary_chunks,
    ).drop("run")


def _extend_run_boundaries(
    runs: DataFrame, docs: DataFrame, work_dir: str
) -> DataFrame:
    """Extend the spans of each run's first and last chunks outwards while they match the chunk owner's text.

    Only the segment from the chunk to the neighbouring run is shuffled, to avoid replicating the full text per run.
    """
    window = Window.partitionBy(*_TEXT_KEYS).orderBy("start_byte")

    def build_search_range(chunk_col: str, start: Column, stop: Column) -> Column:
        matched_bytes = F.col(f"{chunk_col}.size").alias("known")
        backwards = F.lit(chunk_col == "first").alias("backwards")
        return F.struct(
            f"{chunk_col}.owner",
            start.alias("start"),
            stop.alias("stop"),
            matched_bytes,
            backwards,
        )

    before = build_search_range(
        "first",
        F.lag("end_byte", 1, 0).over(window),
        F.col("first.start") + F.col("first.size"),
    )
    after = build_search_range(
        "last", F.col("last.start"), F.lead("start_byte", 1, _END_OF_TEXT).over(window)
    )
    search_ranges = runs.select(
        *_TEXT_KEYS, F.array(before, after).alias("ends")
    ).select(*_TEXT_KEYS, F.inline("ends"))

    referenced_ids = runs.select(
        F.explode(F.array("doc_id", "first.owner", "last.owner")).alias("doc_id")
    )
    texts = split_by_key_bitmap(
        docs.select("doc_id", "text"), referenced_ids, "doc_id"
    )[0].distinct()
    text_bytes = sanitise_text("text").cast("binary").alias("data")
    # Force a sort-merge join: duplicates compress so well that their on-disk size could trigger an oversized broadcast.
    texts = materialize_as_parquet(
        texts.select("doc_id", F.hash("text").alias("text_hash"), text_bytes), work_dir
    ).hint("merge")

    segment = F.substring("data", F.col("start") + 1, F.col("stop") - F.col("start"))
    extendable = (
        search_ranges.join(texts, _TEXT_KEYS)
        .withColumn("stretch", segment)
        .filter(F.length("stretch") > F.col("known"))
    )
    segment_list = F.collect_list(
        F.struct("stretch", "start", "known", "backwards")
    ).alias("ends")
    pairs = (
        extendable.groupBy(*_TEXT_KEYS, "owner")
        .agg(segment_list)
        .join(texts.selectExpr("doc_id AS owner", "data"), "owner")
    )
    extended = F.arrow_udf(
        _extend_spans, "array<struct<start_byte: int, end_byte: int>>"
    ).asNondeterministic()("data", "ends")
    return materialize_as_parquet(
        pairs.select(*_TEXT_KEYS, extended.alias("spans")), work_dir
    ).select(*_TEXT_KEYS, F.inline("spans"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans."""
    window = Window.partitionBy(*_TEXT_KEYS).orderBy("start_byte", "end_byte")
    prev_max_end = F.max("end_byte").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("after_gap", F.col("start_byte") > prev_max_end)
    passages = flagged.withColumn(
        "passage", F.count_if("after_gap").over(window)
    ).groupBy(*_TEXT_KEYS, "passage")
    return passages.agg(
        F.min("start_byte").alias("start_byte"), F.max("end_byte").alias("end_byte")
    ).drop("passage")


def _extend_spans(owners: pa.Array, ends: pa.Array) -> pa.Array:
    def extend_span(
        owner_text: bytes, stretch: bytes, start: int, known: int, backwards: bool
    ) -> tuple[int, int]:
        if backwards:
            boundary = len(stretch) - _matching_prefix_length(
                stretch[::-1], known, owner_text[::-1]
            )
            # As with chunks, preserve whitespace before the passage so the surrounding words stay separated.
            while (
                0 < boundary < len(stretch) - known
                and stretch[boundary] in CONTINUATION_BYTES + WHITESPACE
            ):
                boundary += 1
            return start + boundary, start + len(stretch)
        boundary = _matching_prefix_length(stretch, known, owner_text)
        while boundary < len(stretch) and stretch[boundary] in CONTINUATION_BYTES:
            boundary -= 1
        return start, start + boundary

    pairs = zip((owner_text.as_py() for owner_text in owners), ends.to_pylist())
    spans = [
        [extend_span(owner_text, **segment) for segment in segments]
        for owner_text, segments in pairs
    ]
    return pa.array(
        spans,
        pa.list_(pa.struct([("start_byte", pa.int32()), ("end_byte", pa.int32())])),
    )


def _matching_prefix_length(segment: bytes, min_length: int, owner_text: bytes) -> int:
    """Return the length of the longest prefix found in `owner_text`, at least `min_length`. Only splits long words."""
    length = min_length + bisect_left(
        range(min_length, len(segment)),
        True,
        key=lambda i: segment[: i + 1] not in owner_text,
    )
    prefix = segment[:length]
    word_start, word_end = _WORD_PATTERN.match(
        segment, max(map(prefix.rfind, WHITESPACE)) + 1
    ).span()
    if word_start < min_length or word_end - word_start >= LONG_WORD_BYTES:
        return length
    if word_end == length and (
        owner_text.endswith(prefix)
        or any(prefix + bytes([space]) in owner_text for space in WHITESPACE)
    ):
        return length
    return word_start


def _find_candidate_boundaries(texts: TextBlock) -> np.ndarray:
    """Return candidate offsets: text starts and, past the first hash window, word starts or within long words."""
    in_word = ~texts.among(WHITESPACE)
    in_long_word = in_word.copy()
    window_size = 1
    while window_size < LONG_WORD_BYTES:
        in_long_word &= np.roll(in_long_word, window_size)
        window_size *= 2
    is_candidate = (in_word & ~np.roll(in_word, 1)) | (
        in_long_word & ~texts.among(CONTINUATION_BYTES)
    )
    is_candidate.put(
        texts.bounds[:-1, None] + np.arange(GEAR_WINDOW), False, mode="clip"
    )
    is_candidate[texts.bounds[:-1]] = True
    return np.flatnonzero(is_candidate)


def _chunk_texts(block: pa.Array) -> pa.Array:
    texts = TextBlock(block)
    candidates = _find_candidate_boundaries(texts)
    text_start_indices = np.searchsorted(candidates, texts.bounds[:-1])
    hashes = gear_hashes(texts.data)[candidates - 1].astype(np.int32)
    # Text starts get a sentinel below every hash, so boundaries never depend on another text.
    hashes[text_start_indices] = -1
    padded_hashes = np.pad(hashes, HORIZON, constant_values=-1)
    is_boundary = np.ones(len(candidates), bool)
    for offset in (*range(HORIZON), *range(HORIZON + 1, 2 * HORIZON + 1)):
        is_boundary &= hashes < padded_hashes[offset : offset + len(candidates)]
    is_boundary[text_start_indices] = True
    steps_since_boundary = concat_ranges(
        np.diff(np.flatnonzero(is_boundary), append=len(candidates))
    )
    starts = candidates[steps_since_boundary % MAX_CHUNK_LENGTH == 0]

    text_indices = np.searchsorted(texts.bounds, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(texts.data)), texts.bounds[text_indices + 1] - 1
    )
    is_nonempty = ends > starts
    chunks = texts.spans(starts[is_nonempty], ends[is_nonempty])
    chunk_structs = to_struct_array(
        digest=chunks.hashes().view(np.int64),
        start=(chunks.starts - texts.bounds[text_indices[is_nonempty]]).astype(
            np.int32
        ),
        size=(chunks.ends - chunks.starts).astype(np.int32),
    )
    return pa.ListArray.from_arrays(chunks.bounds.astype(np.int32), chunk_structs)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def get_remaining_text(text: bytes, removed_spans: list[dict[str, int]]) -> bytes:
        boundaries = [
            0,
            *(offset for span in removed_spans for offset in span.values()),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    pairs = zip(texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist())
    return pa.array(
        [
            get_remaining_text(text, removed_spans or [])
            for text, removed_spans in pairs
        ],
        pa.string(),
    )
