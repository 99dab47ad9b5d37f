"""Load landed files into the raw tables exactly as received, including defects.

No cleaning is applied here: the raw tables are the audit trail of what each source delivered.
"""

import json
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pennyproof.functions import documents
from pennyproof.functions.json_values import replace_lone_surrogates, iter_json_values
from pennyproof.operators.reshape import create_literal_df, count_rows, union_by_name
from pennyproof.session import run_concurrently, map_concurrently
from pennyproof.sources.feeds import FEEDS, Feed
from pennyproof.sources.landing import matching_feed_names, list_files, parse_feed
from pennyproof.sources.store import Commit, ParquetFileSet, Snapshot, TableStore
from pennyproof.sources.tables import ROWS_BY_DAY

REPORT_TABLE = "load_report"
LANDED_FILES_TABLE = "landed_files"
STOPPED = "stopped"

_REJECTED_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("file_name", "record", "error")]
)


class ParsedFeed(NamedTuple):
    """A feed's accepted and rejected records, written but not yet committed."""

    feed: Feed
    accepted: ParquetFileSet
    rejected: ParquetFileSet
    rows_by_day: dict[str, int]

    def append_to(self, commit: Commit) -> None:
        """Append the records to the feed's raw and quarantine tables."""
        commit.append(self.feed.table, self.accepted)
        commit.append(self.feed.quarantine, self.rejected)
        entry = commit.entry(self.feed.table)
        # Only maintain the daily row counts if they cover the whole table.
        if ROWS_BY_DAY in entry or entry["folders"] == self.accepted.folders:
            entry[ROWS_BY_DAY] = Counter(entry.get(ROWS_BY_DAY)) + Counter(
                self.rows_by_day
            )

    def replace_in(self, commit: Commit) -> None:
        """Overwrite the feed's raw and quarantine tables with the records."""
        for table in (self.feed.table, self.feed.quarantine):
            commit.tables.pop(table, None)
        self.append_to(commit)


def write_feeds(
    store: TableStore, files_df: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> list[ParsedFeed]:
    """Parse each feed once and write accepted and rejected rows with their file names, partitioned by delivery date."""

    def write_feed(feed: Feed) -> ParsedFeed:
        is_rejected = F.isnotnull("error")
        records_df = parse_feed(files_df, feed).withColumns(
            {
                "record": F.when(is_rejected, F.col("record")),
                "outcome": F.when(is_rejected, "rejected").otherwise("accepted"),
            }
        )
        folders = store.write_parts(feed.table, records_df, "outcome", "delivered_on")
        raw_schema = StructType(
            [*feed.raw_schema, StructField("file_name", StringType())]
        )
        accepted, rejected = (
            ParquetFileSet(schema, [folders[outcome]] if outcome in folders else [])
            for outcome, schema in (
                ("accepted", raw_schema),
                ("rejected", _REJECTED_SCHEMA),
            )
        )
        daily_counts = (
            store.scan(accepted).groupBy("delivered_on").count().collect()
            if feed.daily
            else []
        )
        return ParsedFeed(
            feed,
            accepted,
            rejected,
            {day.isoformat(): count for day, count in daily_counts},
        )

    return map_concurrently(store.spark, write_feed, feeds)


def register_new_files(commit: Commit, files_df: DataFrame) -> DataFrame:
    """Register and return the files whose names are not yet recorded in the store."""
    if LANDED_FILES_TABLE in commit.tables:
        files_df = files_df.join(
            commit.read(LANDED_FILES_TABLE), "file_name", "left_anti"
        )
    return commit.append(LANDED_FILES_TABLE, files_df.hint("rebalance"))


def _write_with_first_delivery_date(
    commit: Commit, files_df: DataFrame, feeds: Sequence[Feed]
) -> list[ParsedFeed]:
    """Write the feeds using each file name's first delivery date, so touching a file does not create a new delivery."""
    dated_files_df = files_df
    if LANDED_FILES_TABLE in commit.tables:
        known_files_df = commit.read(LANDED_FILES_TABLE).select(
            "file_name", F.col("delivered_on").alias("first_came")
        )
        delivery_date = F.coalesce("first_came", "delivered_on")
        dated_files_df = files_df.join(known_files_df, "file_name", "left").withColumn(
            "delivered_on", delivery_date
        )
    store = commit.store
    parsed_feeds, _ = run_concurrently(
        store.spark,
        lambda: write_feeds(store, dated_files_df, feeds),
        lambda: register_new_files(commit, files_df),
    )
    return parsed_feeds


def replace_feeds(
    commit: Commit, files_df: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Overwrite each feed's raw table with its parsed records and its quarantine table with the malformed ones."""
    for parsed in _write_with_first_delivery_date(commit, files_df, feeds):
        parsed.replace_in(commit)


def build_load_report(snapshot: Snapshot, files_df: DataFrame) -> DataFrame:
    """Count loaded and rejected records per file and feed, including files with no records."""
    file_feeds_df = files_df.select(
        "file_name", F.explode(matching_feed_names()).alias("feed")
    )
    record_dfs = (
        snapshot.read(table).select(
            "file_name",
            F.lit(feed.name).alias("feed"),
            F.lit(is_accepted).alias("accepted"),
        )
        for feed in FEEDS
        for table, is_accepted in ((feed.table, True), (feed.quarantine, False))
    )
    status = F.expr(
        "CASE WHEN rows_rejected = 0 THEN 'loaded' WHEN rows_loaded = 0 THEN 'failed' ELSE 'partial' END"
    )
    return (
        union_by_name([file_feeds_df, *record_dfs])
        .groupBy("file_name", "feed")
        .agg(
            F.count("accepted").alias("rows_parsed"),
            F.count_if("accepted").alias("rows_loaded"),
            F.count_if(~F.col("accepted")).alias("rows_rejected"),
        )
        .withColumn("status", status)
    )


def read_rejected_records(snapshot: Snapshot) -> DataFrame:
    """Return all quarantined records with their feed, file name and error, so they can be fixed upstream."""
    empty_df = create_literal_df(
        snapshot.store.spark, f"feed string, {_REJECTED_SCHEMA.toDDL()}"
    )
    feeds = [feed for feed in FEEDS if feed.quarantine in snapshot.tables]
    return union_by_name(
        [
            empty_df,
            *(
                snapshot.read(feed.quarantine).withColumn("feed", F.lit(feed.name))
                for feed in feeds
            ),
        ]
    )


def get_settlement_lineage(raw_settlements: DataFrame) -> DataFrame:
    """Return each loaded document with its file name and raw ID, to trace a settlement back to its delivery."""

    def extract_raw_id(payload: str) -> str | None:
        for path, json_type, span in iter_json_values(payload):
            if path == ["settlement_id"] and json_type != "null":
                return (
                    replace_lone_surrogates(json.loads(payload[span]))
                    if json_type == "string"
                    else payload[span]
                )
        return None

    @F.arrow_udf("string")
    def extract_raw_id_udf(payloads: pa.Array) -> pa.Array:
        return pa.array(
            (payload and extract_raw_id(payload) for payload in payloads.to_pylist()),
            pa.string(),
        )

    # Spark preserves a number's value but not its formatting, so extract non-string IDs from the raw JSON text.
    is_string = F.expr(documents.kind("settlement_id")).eqNullSafe("STRING")
    non_string_id = extract_raw_id_udf(F.when(~is_string, F.col("payload")))
    raw_id = F.when(is_string, F.expr(documents.raw_text("settlement_id"))).otherwise(
        non_string_id
    )
    parsed_df = documents.with_document(raw_settlements, "payload")
    return parsed_df.select("file_name", raw_id.alias("settlement_id"), "payload")


def load_feed(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    feed: Feed,
    ignore: str | None = None,
) -> DataFrame:
    """Load one feed, quarantining malformed records, and return its raw table."""
    with TableStore(spark, target_dir).commit(f"load the {feed.name} feed") as commit:
        replace_feeds(commit, list_files(spark, landing_dir, ignore), [feed])
    return commit.read(feed.table)


def load_raw_layer(
    spark: SparkSession, landing_dir: str, target_dir: str, ignore: str | None = None
) -> DataFrame:
    """Load all four feeds, quarantining malformed records, and return a per-file load report."""
    files_df = list_files(spark, landing_dir, ignore)
    with TableStore(spark, target_dir).commit("load all feeds") as commit:
        replace_feeds(commit, files_df)
        return commit.replace(REPORT_TABLE, build_load_report(commit, files_df))


def load_raw_layer_strict(
    spark: SparkSession, landing_dir: str, target_dir: str, ignore: str | None = None
) -> DataFrame:
    """Load each feed on an all-or-nothing basis and return a per-feed load report.

    A feed with any malformed record is marked `stopped`: its raw table is left unchanged, all malformed records
    are quarantined, and one is included in the report as a sample. Other feeds are unaffected.
    """
    store = TableStore(spark, target_dir)
    files_df = list_files(spark, landing_dir, ignore)
    file_counts = dict(
        files_df.select(F.explode(matching_feed_names()).alias("feed"))
        .groupBy("feed")
        .count()
        .collect()
    )
    report_rows = []
    with store.commit("load the feeds that are wholly readable") as commit:
        parsed_feeds = _write_with_first_delivery_date(commit, files_df, FEEDS)
        row_counts = count_rows(
            {parsed.feed.name: store.scan(parsed.accepted) for parsed in parsed_feeds}
        ).first()
        for parsed in parsed_feeds:
            first_rejected = commit.replace(
                parsed.feed.quarantine, parsed.rejected
            ).first()
            if first_rejected is None:
                parsed.replace_in(commit)
                outcome = ("loaded", row_counts[parsed.feed.name], None, None)
            else:
                outcome = (STOPPED, 0, first_rejected.file_name, first_rejected.record)
            report_rows.append(
                (parsed.feed.name, file_counts.get(parsed.feed.name, 0), *outcome)
            )
    schema = "feed string, files bigint, status string, rows_loaded bigint, bad_file string, bad_record string"
    return create_literal_df(spark, schema, report_rows)
