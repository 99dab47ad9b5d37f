"""Read input tables from a data directory."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pennyproof.session import resolve_hadoop_path
from pennyproof.sources.feeds import ACCOUNTS, BANK, CARD, SETTLEMENTS, Feed
from pennyproof.sources.store import TableStore

# The key in a table's manifest entry under which a load records the row count per delivery date.
ROWS_BY_DAY = "rows_by_day"


class RawTables:
    """Reader for a directory that is either a table store or holds one `<table>.parquet` per table.

    All tables in a store are read from the same snapshot, even if a load commits in the meantime.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._published = TableStore(spark, data_dir).snapshot()

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table by name. Passing its schema avoids a schema inference job."""
        if self._published.version:
            return self._published.read(name).select(schema.names if schema else "*")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self._published.store.root}/{name}.parquet")

    def of(self, feed: Feed) -> DataFrame:
        """Read a feed's raw table."""
        return self.table(feed.table, feed.raw_schema)

    def deliveries(self, feed: Feed) -> dict[date, int]:
        """Return a daily feed's row count per delivery date, from the manifest if recorded, otherwise by counting."""
        recorded_counts = self._published.tables.get(feed.table, {}).get(ROWS_BY_DAY)
        if recorded_counts is None:
            return dict(self.of(feed).groupBy("delivered_on").count().collect())
        return {
            date.fromisoformat(day): row_count
            for day, row_count in recorded_counts.items()
        }

    def stream(self, feed: Feed) -> DataFrame:
        """Read a feed's raw table as a file stream."""
        root = self._published.store.root
        reader = self.spark.readStream.schema(feed.raw_schema).options(
            basePath=root, ignoreInvalidPartitionPaths=True
        )
        data_dirs = ",".join(self._folders(feed)) or f"{feed.table}/none"
        return reader.parquet(f"{root}/{{{data_dirs}}}").select(feed.raw_schema.names)

    def sql(self, feed: Feed) -> str:
        """Build a subquery that reads a feed's columns directly from its files, so it works in any session."""
        root = (
            resolve_hadoop_path(self.spark, self._published.store.root)[1]
            .toString()
            .replace("`", "``")
        )
        scans = [
            f"SELECT {', '.join(feed.columns.names)} FROM parquet.`{root}/{name}`"
            for name in self._folders(feed)
        ]
        null_columns = ", ".join(
            f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
            for column in feed.columns
        )
        return f"({' UNION ALL '.join(scans) or f'SELECT {null_columns} LIMIT 0'})"

    def _folders(self, feed: Feed) -> list[str]:
        return (
            self._published.files(feed.table).folders
            if self._published.version
            else [f"{feed.table}.parquet"]
        )

    @cached_property
    def card(self) -> DataFrame:
        return self.of(CARD)

    @cached_property
    def bank(self) -> DataFrame:
        return self.of(BANK)

    @cached_property
    def accounts(self) -> DataFrame:
        return self.of(ACCOUNTS)

    @cached_property
    def settlements(self) -> DataFrame:
        return self.of(SETTLEMENTS)
