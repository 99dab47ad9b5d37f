"""Table maintenance: delete rows, restore versions and copy tables. Every operation is reversible."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from pennyproof.operators.reshape import create_literal_df, count_rows
from pennyproof.session import map_concurrently
from pennyproof.sources.store import TableStore


class IncompleteCopyError(RuntimeError):
    """Raised when a copied table's row count differs from its source's."""


def delete_rows(store: TableStore, table: str, condition: Column) -> DataFrame:
    """Delete the rows matching `condition` and return the updated table. Rows where it evaluates to null are kept.

    The previous version remains readable. If no rows match, nothing is written.
    """
    df = store.read(table)
    if df.filter(condition).isEmpty():
        return df
    with store.commit(f"delete from {table}") as commit:
        return commit.replace(
            table, commit.read(table).filter(~condition.eqNullSafe(True))
        )


def restore_table(store: TableStore, table: str, version: int) -> DataFrame:
    """Restore a table to an earlier version in a new commit, without copying any data."""
    with store.commit(f"restore {table} from version {version}") as commit:
        commit.tables[table] = store.snapshot(version).entry(table)
    return commit.read(table)


def copy_to_sandbox(tables: Mapping[str, DataFrame], sandbox: TableStore) -> DataFrame:
    """Overwrite the sandbox tables with independent copies, committing only if row counts match the sources."""
    with sandbox.commit("copy tables") as commit:
        map_concurrently(
            sandbox.spark, lambda name: commit.replace(name, tables[name]), tables
        )
        source_counts = count_rows(tables).first()
        copy_counts = count_rows({name: commit.read(name) for name in tables}).first()
        if source_counts != copy_counts:
            raise IncompleteCopyError(
                f"Copied {copy_counts.asDict()} of {source_counts.asDict()} rows."
            )
    schema = "table_name string, source_rows bigint, copy_rows bigint"
    return create_literal_df(
        sandbox.spark, schema, zip(tables, source_counts, copy_counts, strict=True)
    )
