"""Tests that landing files are parsed strictly and raw lines are preserved. Records are synthetic, many deliberately malformed."""

import csv
import io
import os
import random
from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal

from pennyproof.sources.feeds import ACCOUNTS, BANK, CARD, SETTLEMENTS
from pennyproof.sources.landing import (
    list_files,
    list_landing_files,
    parse_feed,
    read_lines,
)
from tests.landed import EDGE_CASE_FILE_NAMES
from tests.support import collect_by_key, settings, values, write_files


def parse_lines(spark, tmp_path, feed, lines):
    header = ["any header"] if feed.is_csv else []
    return parse_feed(
        list_files(spark, write_files(tmp_path, {feed.marker: header + list(lines)})),
        feed,
    )


def parse_column_values(spark, tmp_path, feed, template, column, raw_values):
    """Parse one templated record per raw value and map the value to its error, or to the parsed column if valid."""
    parsed = collect_by_key(
        parse_lines(spark, tmp_path, feed, map(template.format, raw_values)),
        "record",
        "error",
        column,
    )
    return {
        raw: parsed[template.format(raw)][0] or parsed[template.format(raw)][1]
        for raw in raw_values
    }


def test_csv_quoting_and_null_literals(spark, tmp_path):
    expected = {
        '"x, y"': "x, y",
        '"a ""b"" c"': 'a "b" c',
        '""""': '"',
        " padded\t": " padded\t",
        'in""side"': 'in""side"',
        ' "spaced"': ' "spaced"',
        '"back\\"': "back\\",
        "mid\rline": "mid\rline",
        "Null": "Null",
        " NULL": " NULL",
        **dict.fromkeys(["", '""', "NULL", '"NULL"', "null", '"null"']),
        **dict.fromkeys(
            ['"open', '"closed" early', '"a"b"', '"', "one,more"], "bad_layout"
        ),
    }
    assert (
        parse_column_values(
            spark,
            tmp_path,
            ACCOUNTS,
            "A1,{},Wales,1/1/2020,A",
            "account_name",
            expected,
        )
        == expected
    )


def test_dates_must_be_valid_and_match_feed_format(spark, tmp_path):
    invalid = [
        "31/02/2026",
        "29/2/2025",
        "2026-04-05",
        "5/4/26",
        "005/4/2026",
        " 5/4/2026",
        "1/1/0000",
        "5/4/2026 10:00",
    ]
    day_first = {
        "05/04/2026": date(2026, 4, 5),
        '"5/4/2026"': date(2026, 4, 5),
        "29/2/2024": date(2024, 2, 29),
    }
    day_first |= {"": None} | dict.fromkeys(invalid, "bad_date")
    assert (
        parse_column_values(
            spark,
            tmp_path,
            CARD,
            "T,{},A,M,1,GBP,chip,settled",
            "posted_date",
            day_first,
        )
        == day_first
    )

    year_first = {"2026-4-5": date(2026, 4, 5)} | dict.fromkeys(
        ["5/4/2026", "2026-04", "2026-04-05T00"], "bad_date"
    )
    assert (
        parse_column_values(
            spark,
            tmp_path,
            BANK,
            "B,{},A,M,1,GBP,CARD,SETTLED",
            "value_date",
            year_first,
        )
        == year_first
    )


def test_amounts_round_half_away_from_zero_and_must_fit_precision(spark, tmp_path):
    invalid = [
        "abc",
        '"1,200.50"',
        "£5",
        "1e3",
        " 5",
        "5.",
        ".5",
        "--5",
        "９",
        "9999999999.995",
        "1" * 60,
    ]
    pounds = {
        "+7": Decimal(7),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "0" * 50 + "2": Decimal(2),
    }
    pounds |= {"1.004" + "9" * 50: Decimal(1)} | dict.fromkeys(invalid, "bad_amount")
    assert (
        parse_column_values(
            spark,
            tmp_path,
            CARD,
            "T,1/1/2026,A,M,{},GBP,chip,settled",
            "gross_amount",
            pounds,
        )
        == pounds
    )

    pence = {"-2.5": Decimal(-3), "9" * 18: Decimal("9" * 18), "9" * 19: "bad_amount"}
    assert (
        parse_column_values(
            spark,
            tmp_path,
            BANK,
            "B,2026-1-1,A,M,{},GBP,CARD,SETTLED",
            "amount_minor_units",
            pence,
        )
        == pence
    )


def test_reports_first_validation_error(spark, tmp_path):
    expected = {
        "T,bad,A,M,bad,GBP,chip": "bad_layout",
        "T,bad,A,M,bad,GBP,chip,ok": "bad_date",
        " ": "bad_layout",
    }
    assert (
        parse_column_values(spark, tmp_path, CARD, "{}", "txn_id", expected) == expected
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices('a ,,""\\\t\xa0é商🛒', k=rng.randint(1, 9)))
        for _ in range(400)
    ] + ['",' * 100_000]
    rows = [
        (
            rng.choice(texts[:-1]),
            text,
            rng.choice(texts[:-1]),
            None,
            rng.choice(texts[:-1]),
        )
        for text in texts
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    parsed_df = parse_lines(spark, tmp_path, ACCOUNTS, buffer.getvalue().split("\n"))
    assert values(parsed_df, *ACCOUNTS.columns.names, "error") == Counter(
        (*row, None) for row in rows
    )


def test_settlement_line_must_be_exactly_one_json_value(spark, tmp_path):
    valid = [
        '{"new": {"a": 1}, "other": {"a": 2}}',
        ' {"settlement_id": 5} ',
        "[]",
        "null",
        "12",
        '"text"',
    ]
    deeply_nested = "[" * 20_000 + "]" * 20_000
    valid += [
        deeply_nested,
        "9" * 5000,
        f'{{"a": {deeply_nested}, "{"n" * 60_000}": 1.{"5" * 1100}}}',
    ]
    invalid = [
        '{"a": 1',
        "{'a': 1}",
        "plain text",
        " ",
        '{"a": 1, "a": 2}',
        '{"b": [{"a": 1, "a": 1}]}',
        '{"a": NaN}',
    ]
    invalid += [deeply_nested[1:], f'{{"a": {deeply_nested}, "\\u0061": 1}}']
    trailing_content = [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '"quoted","csv"',
        '{"a": 1}]',
        "1],[2",
        "1,2",
        '{"a": 1},',
    ]
    expected = {line: line for line in valid} | dict.fromkeys(
        invalid + trailing_content, "bad_json"
    )
    assert (
        parse_column_values(spark, tmp_path, SETTLEMENTS, "{}", "payload", expected)
        == expected
    )


def test_skips_only_first_line_and_strips_one_carriage_return(spark, tmp_path):
    files = {
        "accounts_without_header": ["lost,n,r,,A", "lost,n,r,,A"],
        "accounts_blank_first_line": ["", "second,n,r,,A\r", "\r", "third,n,r,,A\r\r"],
        "accounts_repeated_header": [
            "﻿id,name,region,opened,band",
            "id,name,region,opened,band",
        ],
        "accounts_only_header": ["id"],
        "ACCOUNTS_of_no_feed": ["id", "ignored,n,r,,A"],
    }
    parsed_df = parse_feed(list_files(spark, write_files(tmp_path, files)), ACCOUNTS)
    assert values(parsed_df, "account_id", "risk_band", "error") == Counter(
        [
            ("lost", "A", None),
            ("second", "A", None),
            ("third", "A\r", None),
            ("id", "band", "bad_date"),
        ]
    )


def test_header_is_skipped_once_per_file_across_splits(spark, tmp_path):
    files = {
        f"accounts_{size}": [f"{size}-{n},n,r,,A" for n in range(size)]
        for size in (1, 2, 7, 8, 150, 400)
    }
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, small_split_conf):
        actual = values(
            parse_feed(list_files(spark, write_files(tmp_path, files)), ACCOUNTS),
            "record",
        )
    assert actual == Counter(line for lines in files.values() for line in lines[1:])


def test_line_spanning_splits_and_unterminated_last_line_are_read_once(spark, tmp_path):
    lines = ["a" * 999, "b" * 50_000, "c" * 8998, "d"]
    (tmp_path / "file").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        lines_df = read_lines(list_files(spark, str(tmp_path)))
        assert values(lines_df, "record") == Counter(lines)
        assert lines_df.rdd.getNumPartitions() > 1


def test_edge_case_file_names_load_unless_explicitly_ignored(spark, tmp_path, caplog):
    landing_dir = write_files(
        tmp_path, dict.fromkeys(EDGE_CASE_FILE_NAMES, ["header", "A1,n,r,,A"])
    )
    assert values(
        parse_feed(list_files(spark, landing_dir), ACCOUNTS), "file_name"
    ) == Counter(EDGE_CASE_FILE_NAMES)
    assert (
        list_files(spark, landing_dir, ignore=r"^\.|_COPYING_$").count()
        == len(EDGE_CASE_FILE_NAMES) - 2
    )
    assert "Ignoring .accounts.csv" in caplog.text


def test_byte_order_mark_is_preserved(spark, tmp_path):
    assert values(
        parse_lines(spark, tmp_path, SETTLEMENTS, ["\ufeff{}"]), "record", "error"
    ) == {("\ufeff{}", "bad_json"): 1}


def test_delivery_date_is_file_modification_date_in_utc(spark, tmp_path):
    write_files(tmp_path, {"settlements": ["{}"]})
    mtime = datetime(2026, 3, 1, 23, 59, tzinfo=UTC).timestamp()
    os.utime(tmp_path / "settlements", (mtime, mtime))
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert values(read_lines(list_files(spark, str(tmp_path))), "delivered_on") == {
            date(2026, 3, 1): 1
        }


def test_listing_reports_size_and_matching_feeds_per_file(spark, tmp_path):
    files = {
        "settlements of payments_source_b.txt": ["﻿é\r", ""],
        "a+b 100%25 [accounts].csv": ["x"],
        "empty_accounts": [],
        "notes": ["x"],
        ".accounts.uploading": ["x"],
    }
    assert collect_by_key(
        list_landing_files(spark, write_files(tmp_path, files)),
        "file_name",
        "size_bytes",
        "feeds",
    ) == {
        "settlements of payments_source_b.txt": (8, "bank,settlements"),
        "a+b 100%25 [accounts].csv": (2, "accounts"),
        "empty_accounts": (0, "accounts"),
        "notes": (2, None),
        ".accounts.uploading": (2, "accounts"),
    }
