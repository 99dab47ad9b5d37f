"""Parse the files in a landing directory into typed records, each marked as accepted or rejected.

Spark's built-in readers are unsafe for these files: they silently skip some file names, infer a codec from
others, strip byte order marks and accept malformed quoting. Executors instead read raw byte ranges, which
splits large files across tasks without shuffling any lines. The lines are then parsed in the JVM.
"""

import logging
import re
from collections.abc import Iterator
from datetime import UTC
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType

from pennyproof.functions import documents
from pennyproof.functions.evaluation import evaluate_once
from pennyproof.functions.json_values import iter_json_values
from pennyproof.functions.text import (
    split_csv_record,
    parse_csv_field,
    to_date,
    to_decimal,
)
from pennyproof.operators.reshape import create_literal_df
from pennyproof.session import resolve_hadoop_path
from pennyproof.sources.feeds import FEEDS, Feed

log = logging.getLogger(__name__)

FILE_LISTING_SCHEMA = "folder string, file_name string, size_bytes bigint, modified_at timestamp, delivered_on date"
_RANGE_BYTES = 2 << 20
_LOOKAHEAD_BYTES = 16 << 10


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Convert a Spark directory path to a URI that PyArrow can open."""
    return (
        resolve_hadoop_path(spark, folder)[1]
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def matching_feed_names() -> Column:
    """Return an array of the names of feeds whose marker appears in the `file_name` column."""
    return F.array_compact(
        F.array(*(F.when(F.col("file_name").contains(f.marker), f.name) for f in FEEDS))
    )


def list_files(
    spark: SparkSession, landing_dir: str, ignore: str | None = None
) -> DataFrame:
    """List all landing files using `FILE_LISTING_SCHEMA`. `delivered_on` is the file's modification date in UTC.

    Files whose names match the `ignore` regex, such as in-progress uploads, are logged and skipped.
    """
    folder_uri = resolve_folder_uri(spark, landing_dir)
    file_system, path = FileSystem.from_uri(folder_uri)
    rows = []
    for file in file_system.get_file_info(FileSelector(path)):
        if not file.is_file or (ignore and re.search(ignore, file.base_name)):
            log.warning("Ignoring %s in %s.", file.base_name, landing_dir)
        else:
            rows.append(
                (
                    folder_uri,
                    file.base_name,
                    file.size,
                    file.mtime,
                    file.mtime.astimezone(UTC).date(),
                )
            )
    return create_literal_df(spark, FILE_LISTING_SCHEMA, rows)


def list_landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List landing files with their sizes and matching feeds. `feeds` is null if no feed matches."""
    feeds = F.nullif(F.array_join(matching_feed_names(), ","), F.lit(""))
    return list_files(spark, landing_dir).select(
        "file_name", "size_bytes", feeds.alias("feeds")
    )


def read_lines(files: DataFrame, *, skip_first: bool = False) -> DataFrame:
    """Read each non-empty line of the listed files as a `record`, without its line ending. `files` may be streaming."""
    spark = files.sparkSession
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    range_bytes = min(max_partition_bytes, _RANGE_BYTES)
    num_tasks = spark.sparkContext.defaultParallelism
    if not files.isStreaming:
        total_bytes = sum(
            file.size_bytes for file in files.select("size_bytes").collect()
        )
        num_tasks = max(
            total_bytes // max_partition_bytes + 1,
            min(num_tasks, 2 * total_bytes // range_bytes + 1),
        )

    offsets = F.explode(
        F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(range_bytes))
    )
    ranges = files.filter("size_bytes > 0").select(
        "folder", "file_name", "delivered_on", offsets.alias("start")
    )
    read_ranges = partial(
        _read_byte_ranges, range_bytes=range_bytes, skip_first=skip_first
    )
    lines = ranges.repartition(num_tasks).mapInArrow(
        read_ranges, "file_name string, delivered_on date, line binary"
    )
    line = F.col("line").cast("string")
    record = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    return lines.select("file_name", "delivered_on", record.alias("record")).filter(
        "record != ''"
    )


def _read_byte_ranges(
    batches: Iterator[pa.RecordBatch], range_bytes: int, skip_first: bool
) -> Iterator[pa.RecordBatch]:
    """Read the line after each newline in a byte range. A file's first range also reads line 1 unless `skip_first`."""
    fs_cache = {}
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        if byte_range["folder"] not in fs_cache:
            fs_cache[byte_range["folder"]] = FileSystem.from_uri(byte_range["folder"])
        file_system, path = fs_cache[byte_range["folder"]]
        with file_system.open_input_file(f"{path}/{byte_range['file_name']}") as file:
            file.seek(byte_range["start"])
            chunks, newline = [file.read(range_bytes)], b""
            while not newline and (lookahead := file.read(_LOOKAHEAD_BYTES)):
                rest_of_line, newline, _ = lookahead.partition(b"\n")
                chunks.append(rest_of_line)
        lines = pc.split_pattern(pa.array([b"".join(chunks)]), b"\n").flatten()
        lines = lines[1:] if byte_range["start"] or skip_first else lines
        file_metadata = {
            name: pa.repeat(byte_range[name], len(lines))
            for name in ("file_name", "delivered_on")
        }
        yield pa.record_batch(file_metadata | {"line": lines})


def parse_feed(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's files into typed columns, setting `error` on records that must be rejected."""
    feed_files = files.filter(F.col("file_name").contains(feed.marker))
    records = read_lines(feed_files, skip_first=feed.is_csv)
    return _parse_csv(records, feed) if feed.is_csv else _parse_json(records)


def _parse_csv(records: DataFrame, feed: Feed) -> DataFrame:
    split_df = records.withColumn(
        "fields", evaluate_once(split_csv_record(F.col("record"), len(feed.columns)))
    )
    untyped_df = split_df.withColumns(
        {
            name: parse_csv_field(F.get("fields", index))
            for index, name in enumerate(feed.columns.names)
        }
    )
    dates = {
        column.name: to_date(column.name, feed.date_format)
        for column in feed.columns
        if isinstance(column.dataType, DateType)
    }
    amounts = {
        column.name: to_decimal(column.name, column.dataType.simpleString())
        for column in feed.columns
        if isinstance(column.dataType, DecimalType)
    }
    typed_df = untyped_df.withColumns(
        {f"typed_{name}": F.expr(expr) for name, expr in (dates | amounts).items()}
    )

    error = F.when(F.isnull("fields"), "bad_layout")
    for error_code, column_names in (("bad_date", dates), ("bad_amount", amounts)):
        for name in column_names:
            error = error.when(
                F.isnotnull(name) & F.isnull(f"typed_{name}"), error_code
            )
    data_cols = (
        F.col(f"typed_{name}").alias(name) if name in dates | amounts else name
        for name in feed.columns.names
    )
    return typed_df.select(
        *data_cols, "delivered_on", "file_name", "record", error.alias("error")
    )


def _is_single_json_value(text: str) -> bool:
    try:
        return all(iter_json_values(text, unique_names=True))
    except ValueError:
        return False


def _parse_json(records: DataFrame) -> DataFrame:
    """Validate JSON records. Spark also rejects valid JSON that is too deep or long, so recheck failures in Python."""

    @F.arrow_udf("string")
    def validate_json_udf(unparsed: pa.Array) -> pa.Array:
        errors = (
            None if text is None or _is_single_json_value(text) else "bad_json"
            for text in unparsed.to_pylist()
        )
        return pa.array(errors, pa.string())

    return documents.with_document(records, "record").select(
        F.col("record").alias("payload"),
        "delivered_on",
        "file_name",
        "record",
        evaluate_once(
            validate_json_udf(F.when(~F.expr(documents.is_parsed()), F.col("record")))
        ).alias("error"),
    )
