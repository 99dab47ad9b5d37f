"""Tests for time travel on the accounts table and for restoring snapshots without rewriting history."""

from datetime import UTC, datetime, timedelta

import pytest

from pennyproof.history import queries, restore
from pennyproof.sources.store import TableStore
from tests.support import account, collect_by_key, stopped_at_commit, values


@pytest.fixture
def history_dir(tables):
    """Write three versions ten minutes apart: version 1 has two identical rows, 2 is empty and 3 has one row."""
    base_time = datetime(2026, 1, 1, 12, tzinfo=UTC)
    commit_times = {n: base_time + timedelta(minutes=10 * n) for n in (1, 2, 3)}
    log = [
        {"version_id": n, "committed_at": time, "change_kind": "load"}
        for n, time in commit_times.items()
    ]
    return tables(
        versions=log, version_rows=[account() | {"version_id": n} for n in (1, 1, 3, 4)]
    )


@pytest.mark.parametrize(
    ("seconds_back", "rows"),
    [(0, {3: 1}), (600, {}), (601, {1: 2}), (1200, {1: 2}), (1201, {})],
)
def test_snapshot_as_of_reads_effective_version_even_if_empty(
    spark, history_dir, seconds_back, rows
):
    assert (
        values(queries.snapshot_as_of(spark, history_dir, seconds_back), "version_id")
        == rows
    )


def test_restoring_an_empty_version_adds_an_empty_version(spark, history_dir):
    versions = queries.restore_snapshot(spark, history_dir)
    assert collect_by_key(
        versions, "version_id", "row_count", "restored_from", "is_current"
    ) == {
        1: (2, None, False),
        2: (0, None, False),
        3: (1, None, False),
        4: (0, 2, True),
    }


def test_restore_before_first_version_is_noop(spark, history_dir):
    versions = queries.restore_snapshot(spark, history_dir, seconds_back=9999)
    assert collect_by_key(versions, "version_id", "is_current") == {
        1: False,
        2: False,
        3: True,
    }


def test_interrupted_restore_adds_no_rows_or_log_entry(spark, history_dir, tmp_path):
    with stopped_at_commit(2):
        queries.restore_snapshot(spark, history_dir, str(tmp_path), seconds_back=1200)
    log, rows = restore.read_stored_history(TableStore(spark, str(tmp_path)))
    assert (log.count(), values(rows, "version_id")) == (3, {1: 2, 3: 1})
