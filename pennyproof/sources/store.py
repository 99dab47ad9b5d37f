"""Atomic commits for Parquet tables: readers see either the old state or the new one, never a mix.

Overwriting a directory deletes it first, so a job that fails halfway leaves a corrupt table. Here every write
goes to a new directory, and a job commits by adding one small manifest that lists each table's directories:

    <root>/<table>/<id>/part-*.parquet
    <root>/_commits/00000001.json

Files are never modified or deleted, so earlier versions stay readable. A store supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pennyproof.operators.execution import PARQUET_CODEC
from pennyproof.operators.joins import (
    fits_broadcast,
    equi_join,
    lookup,
    exceeds_broadcast_threshold,
    prefilter_by_key_bitmap,
    split_by_key_bitmap,
)
from pennyproof.session import new_scratch_dir, map_concurrently

# The partition column used by upserts, and the regex that extracts the data directory from a file path.
_PARTITION_COLUMN = "part"
_DATA_DIR_PATTERN = rf"/([^/]+/[0-9a-f]{{32}}(?:/{_PARTITION_COLUMN}=[^/]+)?)/[^/]+$"


class ConcurrentCommitError(RuntimeError):
    """Another job committed to the store while this one was writing."""


class ParquetFileSet(NamedTuple):
    """A schema and a list of Parquet directories, relative to the store root."""

    schema: StructType
    folders: list[str]


class TableStore:
    """Versioned tables under a root directory on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def latest_version(self) -> int:
        """Find the latest committed version by binary search. Version 0 is the empty store."""

        def is_missing(version: int) -> bool:
            return not self._fs.exists(self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def stream_folder(self, name: str) -> str:
        """Return a directory in the store for a stream's checkpoint or metadata, creating it if needed."""
        self._fs.mkdirs(self._path(f"_streams/{name}"))
        return f"{self.root}/_streams/{name}"

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return a snapshot of the tables at the given version, by default the latest."""
        version = self.latest_version() if version is None else version
        return Snapshot(self, version, self._state(version))

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """Read a table at the given version, by default the latest."""
        return self.snapshot(version).read(table)

    def scan(self, files: ParquetFileSet) -> DataFrame:
        """Read a file set, whether or not it has been committed."""
        if not files.folders:
            columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in files.schema
            )
            return self.spark.range(0).select(*columns).limit(0)
        # Each directory is partitioned independently, which Spark's partition discovery would otherwise reject.
        reader = self.spark.read.schema(files.schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(
            *(f"{self.root}/{name}" for name in files.folders)
        ).select(files.schema.names)

    def write(self, table: str, df: DataFrame, *subdirs: str) -> ParquetFileSet:
        """Write rows to a new directory that stays invisible to readers until it is committed."""
        output_dir = "/".join([table, uuid.uuid4().hex, *subdirs])
        df.write.parquet(f"{self.root}/{output_dir}", compression=PARQUET_CODEC)
        return ParquetFileSet(df.schema, [output_dir])

    def write_parts(
        self,
        table: str,
        df: DataFrame,
        partition_column: str,
        *subpartition_columns: str,
    ) -> dict[str, str]:
        """Write partitioned rows, and return the new directory for each value of `partition_column`."""
        output_dir = f"{table}/{uuid.uuid4().hex}"
        df.write.partitionBy(partition_column, *subpartition_columns).parquet(
            f"{self.root}/{output_dir}", compression=PARQUET_CODEC
        )
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(output_dir))
        )
        return {
            name.partition("=")[2]: f"{output_dir}/{name}"
            for name in names
            if name.startswith(f"{partition_column}=")
        }

    @contextmanager
    def commit(self, description: str) -> Iterator["Commit"]:
        """Atomically commit everything written in the block, or nothing if the block raises."""
        base_version = self.latest_version()
        commit = Commit(self, base_version + 1, self._state(base_version))
        yield commit
        header = {
            "committed_at": datetime.now(UTC).isoformat(),
            "description": description,
        }
        self._publish(
            commit.version, header | {"tables": commit.tables, "notes": commit.notes}
        )

    def _state(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "notes": {}}
        if not self._fs.exists(self._commit_path(version)):
            raise LookupError(f"{self.root} has no version {version}.")
        stream = self._fs.open(self._commit_path(version))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _publish(self, version: int, manifest: dict) -> None:
        temp_path = self._path(f"_commits/{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        commit_path = self._commit_path(version)
        if self._fs.exists(commit_path) or not self._fs.rename(temp_path, commit_path):
            raise ConcurrentCommitError(
                f"Version {version} of {self.root} was published by another job."
            )

    def _commit_path(self, version: int):
        return self._path(f"_commits/{version:08d}.json")

    def _path(self, relative_path: str):
        return self._hadoop_path(f"{self.root}/{relative_path}")


class Snapshot:
    """One version of a store: its tables, and the `notes` metadata in which jobs record their progress."""

    def __init__(self, store: TableStore, version: int, manifest: dict):
        self.store = store
        self.version = version
        self.tables: dict[str, dict] = manifest["tables"]
        self.notes: dict = manifest["notes"]

    def entry(self, table: str) -> dict:
        """Return a table's manifest entry: its schema, its directories and any metadata added by its writer."""
        if table not in self.tables:
            raise LookupError(
                f"Version {self.version} of {self.store.root} has no table {table}."
            )
        return self.tables[table]

    def files(self, table: str) -> ParquetFileSet:
        """Return a table's schema and data directories."""
        entry = self.entry(table)
        return ParquetFileSet(
            StructType.fromJson(entry["schema"]), list(entry["folders"])
        )

    def read(self, table: str) -> DataFrame:
        """Read a table with a plain scan of its directories."""
        return self.store.scan(self.files(table))

    def holding(self, table: str, keys: DataFrame) -> ParquetFileSet:
        """Return the table's directories that contain any of `keys`, whose last column must be an ID.

        Only the key columns are read, and a bitmap prefilter drops most unmatched rows before the shuffle.
        """
        files = self.files(table)
        if not files.folders or keys.isEmpty():
            return files._replace(folders=[])
        data_dir = F.regexp_extract("_metadata.file_path", _DATA_DIR_PATTERN, 1).alias(
            "folder"
        )
        candidates = prefilter_by_key_bitmap(
            self.store.scan(files).select(*keys.columns, data_dir),
            keys,
            keys.columns[-1],
        )
        matches = equi_join(
            candidates.distinct(),
            keys.distinct(),
            keys.columns,
            "left_semi",
            nulls_match=True,
        )
        return files._replace(
            folders=[
                row.folder for row in matches.select("folder").distinct().collect()
            ]
        )


class Commit(Snapshot):
    """The pending next version of a store. Reads include its uncommitted changes."""

    def replace(self, table: str, data: DataFrame | ParquetFileSet) -> DataFrame:
        """Overwrite a table with `data`, and return a scan of the written rows."""
        self.tables.pop(table, None)
        return self.append(table, data)

    def append(self, table: str, data: DataFrame | ParquetFileSet) -> DataFrame:
        """Append `data` to a table, and return a scan of the appended rows."""
        files = (
            data if isinstance(data, ParquetFileSet) else self.store.write(table, data)
        )
        entry = self.tables.setdefault(
            table, {"schema": files.schema.jsonValue(), "folders": []}
        )
        entry["folders"] += files.folders
        return self.store.scan(files)

    def append_in_parts(
        self, table: str, df: DataFrame, partition_expr: Column, *, bulk: bool = False
    ) -> None:
        """Append rows partitioned by `partition_expr`, so that `upsert` can rewrite only the affected partitions.

        Rows are rebalanced to avoid small files. Set `bulk` to skip that shuffle when each task can fill its own files.
        """
        with_partition = df.withColumn(_PARTITION_COLUMN, partition_expr)
        partition_dirs = self.store.write_parts(
            table,
            (
                with_partition
                if bulk
                else with_partition.hint("rebalance", _PARTITION_COLUMN)
            ),
            _PARTITION_COLUMN,
        )
        self.append(table, ParquetFileSet(df.schema, sorted(partition_dirs.values())))

    def upsert(
        self,
        table: str,
        df: DataFrame,
        delete_keys: DataFrame,
        partition_expr: Column,
        *,
        bulk: bool = False,
        unique: bool = False,
    ) -> None:
        """Delete the rows matching `delete_keys` (null-safe), and append `df` partitioned by `partition_expr`.

        Only directories that contain a deleted key are fully read and rewritten. Small partitions are merged with
        the new rows; large ones are rewritten without shuffling the retained rows. Set `unique` if the table's keys
        are unique: it then has no hot keys, so the extra scan for skew is skipped.
        """

        def drop_deleted_rows(existing: DataFrame) -> DataFrame:
            skew_source = delete_keys if unique else existing
            return lookup(
                existing,
                delete_keys,
                delete_keys.columns,
                "left_anti",
                nulls_match=True,
                traffic=skew_source,
            )

        if (
            table in self.tables
            and (affected_files := self.holding(table, delete_keys)).folders
        ):
            self.tables[table]["folders"] = sorted(
                set(self.tables[table]["folders"]) - set(affected_files.folders)
            )
            if (
                small_partitions := self._copy_large_parts(
                    table, affected_files, delete_keys, drop_deleted_rows
                )
            ).folders:
                df = df.unionByName(
                    drop_deleted_rows(self.store.scan(small_partitions))
                )
        self.append_in_parts(table, df, partition_expr, bulk=bulk)

    def _copy_large_parts(
        self,
        table: str,
        affected_files: ParquetFileSet,
        delete_keys: DataFrame,
        drop_deleted_rows: Callable[[DataFrame], DataFrame],
    ) -> ParquetFileSet:
        """Rewrite each large partition without `delete_keys`, and return the remaining partitions' directories.

        Each partition is written separately, since Spark sorts all rows of a partitioned write. It is read once if the
        keys can be broadcast. Otherwise it is split by a key bitmap, which reads it twice but shuffles few rows.
        """
        partitions = defaultdict(lambda: affected_files._replace(folders=[]))
        for data_dir in affected_files.folders:
            _, _, *subdirs = data_dir.split("/")
            partitions[tuple(subdirs)].folders.append(data_dir)
        large_partitions = {
            partition: df
            for partition, files in partitions.items()
            if exceeds_broadcast_threshold(df := self.store.scan(files))
        }

        def rewrite_partition(partition: tuple[str, ...]) -> ParquetFileSet:
            if fits_broadcast(delete_keys):
                return self.store.write(
                    table, drop_deleted_rows(large_partitions[partition]), *partition
                )
            candidates, unmatched = split_by_key_bitmap(
                large_partitions[partition],
                delete_keys,
                delete_keys.columns[-1],
                nulls_match=True,
            )
            return self.store.write(
                table, unmatched.unionByName(drop_deleted_rows(candidates)), *partition
            )

        for files in map_concurrently(
            self.store.spark, rewrite_partition, large_partitions
        ):
            self.append(table, files)
        return affected_files._replace(
            folders=[
                name
                for partition in partitions
                if partition not in large_partitions
                for name in partitions[partition].folders
            ]
        )


def month_partition(date_column: str) -> Column:
    """Return a date's month as a partition value. Most corrections are recent, so older months are rarely rewritten."""
    return F.coalesce(F.date_format(date_column, "yyyy-MM"), F.lit("undated"))


def open_target_store(
    spark: SparkSession, target_dir: str | None, purpose: str
) -> TableStore:
    """Open the store at `target_dir`, or a new one in the shared scratch directory if no target is given."""
    return TableStore(spark, target_dir or new_scratch_dir(spark, purpose))
