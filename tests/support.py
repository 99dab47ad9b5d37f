"""Builders for synthetic rows and files, and helpers to compare results."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pennyproof.history import versions
from pennyproof.sources.feeds import ACCOUNTS, BANK, CARD, SETTLEMENTS
from pennyproof.sources.store import TableStore

_TABLES = {
    "cards": (CARD.table, CARD.raw_schema),
    "banks": (BANK.table, BANK.raw_schema),
    "accounts": (ACCOUNTS.table, ACCOUNTS.raw_schema),
    "settlements": (SETTLEMENTS.table, SETTLEMENTS.raw_schema),
    "versions": (versions.LOG_TABLE, versions.LOG_SCHEMA),
    "version_rows": (versions.ROWS_TABLE, versions.ROWS_SCHEMA),
}

# Session settings that simulate tables too large to broadcast or to fit in a single task.
NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def day(number: int) -> date:
    """Return the date for the given 1-based day of 2026."""
    return date(2025, 12, 31) + timedelta(days=number)


def card(txn_id="T1", amount="10.00", **changes) -> dict:
    return {
        "txn_id": txn_id,
        "posted_date": day(1),
        "account_id": "A1",
        "merchant_name": "Bakery",
        "gross_amount": None if amount is None else Decimal(amount),
        "currency": "GBP",
        "channel": "chip",
        "status": "settled",
        "delivered_on": day(2),
    } | changes


def bank(txn_id="B1", pence=1000, **changes) -> dict:
    return {
        "transaction_reference": txn_id,
        "value_date": day(1),
        "customer_account": "A1",
        "counterparty": "Bakery",
        "amount_minor_units": None if pence is None else Decimal(pence),
        "currency_code": "GBP",
        "transaction_type": "CARD",
        "settlement_status": "SETTLED",
        "delivered_on": day(2),
    } | changes


def account(account_id="A1", **changes) -> dict:
    defaults = {
        "account_name": "Test Ltd",
        "region": "Wales",
        "opened_date": date(2020, 2, 29),
        "risk_band": "A",
    }
    return {"account_id": account_id} | defaults | changes


def make_settlement(
    settlement_id="S1",
    reconciled=False,
    *,
    on=day(1),
    gross=100,
    codes=("PARTIAL",),
    account_id="A1",
    processor="North",
    risk_band="A",
    delivered_on=day(2),
) -> dict:
    document = {
        "settlement_id": settlement_id,
        "batch": {"batch_date": on, "processor": processor},
        "account": {"id": account_id, "risk_band": risk_band},
        "amounts": {"gross": gross, "fees": 1.5},
        "reconciled": reconciled,
        "reason_codes": codes,
    }
    return payload(json.dumps(document, default=str), delivered_on)


def payload(text: str | None, delivered_on=day(2)) -> dict:
    return {"payload": text, "delivered_on": delivered_on}


def write_parquet(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_tables(output_dir: Path, **rows: Iterable[dict]) -> str:
    assert rows.keys() <= _TABLES.keys()
    for alias, (table, schema) in _TABLES.items():
        write_parquet(output_dir / f"{table}.parquet", rows.get(alias, ()), schema)
    return str(output_dir)


def write_files(output_dir: Path, files: dict[str, Iterable[str]]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (output_dir / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(output_dir)


def values(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset, optionally selecting columns. Selecting a single column yields scalars."""
    rows = to_multiset((df.select(*columns) if columns else df).collect())
    return (
        Counter({row[0]: n for row, n in rows.items()}) if len(columns) == 1 else rows
    )


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect columns into a dict indexed by `key`, which must be unique. A single column yields scalars."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def to_multiset(rows: Iterable[Iterable]) -> Counter:
    def normalize(value):
        if isinstance(value, float):
            return float(f"{round(value, 10):.9g}")
        if isinstance(value, datetime):
            return value.astimezone(UTC)
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize, row)) for row in rows)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the Parquet tables in `data_dir` and return the column names and rows."""

    def ensure_timezone(value):
        return (
            value.replace(tzinfo=value.tzinfo or UTC)
            if isinstance(value, datetime)
            else value
        )

    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = conn.execute(sql)
        return [column[0] for column in result.description], [
            tuple(map(ensure_timezone, row)) for row in result.fetchall()
        ]


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every collect and Parquet write in the block."""
    plans = []

    def with_plan_capture(action):
        def wrapper(self, *args, **kwargs):
            df = self._df if isinstance(self, DataFrameWriter) else self
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(self, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, settings(
        spark, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        for cls, method_name in (
            (type(spark.range(0)), "collect"),
            (DataFrameWriter, "parquet"),
        ):
            patch.setattr(
                cls, method_name, with_plan_capture(getattr(cls, method_name))
            )
        yield plans


@contextmanager
def stopped_at_commit(number: int = 1, *, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the n-th commit is published, and expect the block to raise it."""
    original_publish = TableStore._publish
    remaining = iter(range(number, 0, -1))

    def publish_with_failure(store, version, state):
        should_fail = next(remaining) == 1
        if after or not should_fail:
            original_publish(store, version, state)
        if should_fail:
            raise RuntimeError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(TableStore, "_publish", publish_with_failure)
        yield
