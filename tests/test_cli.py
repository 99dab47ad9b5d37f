"""Tests for CLI commands and the exit codes that signal data quality failures to a scheduler."""

import pytest

from pennyproof.cli import STREAMS, main
from pennyproof.sources.store import TableStore
from tests.landed import BROKEN_FILES, CLEAN_FILES
from tests.support import (
    account,
    bank,
    card,
    collect_by_key,
    make_settlement,
    values,
    write_files,
)


@pytest.fixture
def run(spark):
    return lambda *argv: main([str(arg) for arg in argv], spark)


@pytest.mark.parametrize("command", ["build", "check"])
def test_command_fails_on_errors_but_not_warnings(run, tables, tmp_path, command):
    assert run(command, tables(banks=[bank(pence=None)]), tmp_path) == 0
    assert run(command, tables(cards=[card(None)]), tmp_path) == 1


def test_malformed_records_fail_load_only_with_stop_on_error(run, tmp_path):
    clean_dir = write_files(tmp_path / "clean", CLEAN_FILES)
    broken_dir = write_files(tmp_path / "broken", BROKEN_FILES)
    assert run("load", clean_dir, tmp_path / "raw", "--stop-on-error") == 0
    assert run("load", broken_dir, tmp_path / "raw", "--stop-on-error") == 1
    assert run("load", broken_dir, tmp_path / "raw") == 0


def test_failed_run_still_prints_worklist(run, tmp_path, capsys):
    assert (
        run(
            "run",
            write_files(tmp_path / "landing", CLEAN_FILES | BROKEN_FILES),
            tmp_path / "out",
        )
        == 1
    )
    assert "1000.00" in capsys.readouterr().out


def test_loaded_tables_support_copy_delete_restore_merge_and_report(
    spark, run, tmp_path, capsys
):
    landing = write_files(tmp_path / "landing", CLEAN_FILES)
    raw = tmp_path / "raw"
    out = tmp_path / "out"
    commands = [
        ("list", landing),
        ("load", landing, raw),
        ("copy", raw, out),
        ("delete", out, "raw_accounts", "region = 'Wales'"),
        ("restore", out, "raw_accounts", 1),
        ("merge", raw, out, "--until", "2999-01-01"),
        ("report", "currency_profile", raw, "--save", out),
        ("show", out, "merged_settlements", "--version", 5),
    ]
    assert [run(*command) for command in commands] == [0] * len(commands)
    assert "restore version 1" in capsys.readouterr().out
    store = TableStore(spark, str(out))
    assert [store.read("raw_accounts", version).count() for version in (1, 2, 3)] == [
        1,
        0,
        1,
    ]
    assert values(store.read("merged_payments"), "txn_id") == {
        "T1": 1,
        "B1": 1,
        "B2": 1,
    }
    assert values(store.read("currency_profile")) == {("gbp", 1): 1}


@pytest.mark.parametrize("job", STREAMS)
def test_streams_read_directly_from_landing_files(spark, run, tables, tmp_path, job):
    files = CLEAN_FILES | {
        "settlements_2.json": [make_settlement("S3", codes=["OK"])["payload"]]
    }
    landing = write_files(tmp_path / "landing", files)
    store = TableStore(spark, str(tmp_path / "out"))
    assert (
        run(
            "stream",
            job,
            landing,
            store.root,
            "--accounts",
            tables(accounts=[account()]),
        )
        == 0
    )
    output_tables = [
        table for table in store.snapshot().tables if not table.startswith("rejected_")
    ]
    assert output_tables
    assert not any(store.read(table).isEmpty() for table in output_tables)


def test_period_end_and_expected_options_are_passed_to_jobs(
    spark, run, tables, tmp_path
):
    data_dir = tables(cards=[card()], accounts=[account()])
    store = TableStore(spark, str(tmp_path / "out"))
    period_args = ("--period-end", "2025-12-31")
    assert (
        run(
            "report",
            "dq_raw_report",
            data_dir,
            *period_args,
            "--expected",
            "card rows=7",
            "--save",
            store.root
        )
        == 0
    )
    check_results = collect_by_key(
        store.read("dq_raw_report"), "check_name", "actual", "expected"
    )
    assert (check_results["card rows"], check_results["out of range dates"]) == (
        ("1", "7"),
        ("1", None),
    )

    landing = write_files(tmp_path / "landing", CLEAN_FILES)
    assert (
        run(
            "stream",
            "quality-counters",
            landing,
            store.root,
            "--accounts",
            data_dir,
            *period_args
        )
        == 0
    )
    assert values(store.read("card_quality_counters"), "after_period") == {1: 1}


@pytest.mark.parametrize(
    "argv",
    [
        ["report", "no_such_report", "data"],
        ["report", "currency_profile", "data", "--top", "3"],
        ["report", "dq_raw_report", "data", "--expected", "no such line=1"],
        ["stream", "card-staging", "in", "out"],
        [],
    ],
)
def test_rejects_invalid_arguments(run, argv):
    with pytest.raises(SystemExit, match="2"):
        run(*argv)
