"""Tests that data quality checks fail on bad data and that profiles detect issues a successful load misses."""

import json
import random
from collections import Counter

import pytest

from pennyproof.functions.json_values import iter_json_values
from pennyproof.models import marts
from pennyproof.models.star import (
    MART_TABLES,
    STAGING_VIEWS,
    PaymentReconciliationError,
)
from pennyproof.operators.reshape import create_literal_df
from pennyproof.plans.build import nightly_build
from pennyproof.quality import checks, declared, queries
from pennyproof.sources.store import TableStore
from tests.support import (
    account,
    bank,
    card,
    day,
    collect_by_key,
    payload,
    make_settlement,
    stopped_at_commit,
    values,
)


def test_every_declared_check_can_fail(spark):
    models = {}
    for num_rows, model in enumerate(STAGING_VIEWS + MART_TABLES, start=10):
        columns = sorted(
            {check.column for check in declared.COLUMN_CHECKS if check.model == model}
        )
        rows = [["wrong"] * len(columns)] * num_rows + [[None] * len(columns)] * 2
        models[model] = create_literal_df(
            spark, ", ".join(f"{column} string" for column in columns), rows
        )
    check_results, _ = checks.evaluate_checks(
        models, declared.COLUMN_CHECKS, declared.ROW_COUNT_CHECKS
    )
    assert values(
        checks.build_check_report(spark, check_results),
        "check_name",
        "failures",
        "status",
    ) == {
        ("unique", 1, "error"): 8,
        ("not_null", 2, "error"): 21,
        ("not_null", 2, "warn"): 1,
        ("accepted_values", 1, "error"): 10,
        ("fact_matches_source", 1, "error"): 1,
        ("union_did_not_fan_out", 1, "error"): 1,
    }


def test_build_passes_with_warning_and_keeps_previous_marts_when_interrupted(
    spark, tables, tmp_path
):
    rows = {
        "banks": [bank(pence=None)],
        "accounts": [account()],
        "settlements": [make_settlement()],
    }
    summary_df = nightly_build(spark, tables(cards=[card()], **rows), str(tmp_path))
    assert values(summary_df, "warnings", "errors", "build_ok") == {
        (0, 0, True): 10,
        (1, 0, True): 1,
    }
    assert [spark.table(view).count() for view in STAGING_VIEWS] == [1, 1, 1, 1, 2]

    with stopped_at_commit():
        nightly_build(spark, tables(cards=[card(), card("T2")], **rows), str(tmp_path))
    snapshot = TableStore(spark, str(tmp_path)).snapshot()
    assert snapshot.tables.keys() >= {*MART_TABLES, checks.REPORT_TABLE}
    assert values(snapshot.read("fct_payments"), "txn_id") == {"T1": 1, "B1": 1}


def test_unit_shift_check_flags_only_delivery_in_pounds_instead_of_pence(spark, tables):
    banks = [
        bank(pence=pence, delivered_on=day(n))
        for n in (2, 3)
        for pence in (1000, -2000, 3000, 0, None)
    ]
    banks += [bank(pence=pounds, delivered_on=day(4)) for pounds in (10, 20, 30)]
    actual = collect_by_key(
        queries.unit_shift_check(spark, tables(banks=banks)),
        "delivered_on",
        "amounts",
        "is_suspect",
    )
    assert actual == {day(2): (3, False), day(3): (3, False), day(4): (3, True)}


def test_preview_returns_ten_documents_and_preserves_whitespace(spark, tables):
    settlements = [make_settlement(f"S{n}", account_id=" A1") for n in range(15)]
    preview_rows = queries.preview_settlements(
        spark, tables(settlements=settlements)
    ).collect()
    assert len({row.payload for row in preview_rows}) == len(preview_rows) == 10
    assert all(
        json.loads(row.payload)["settlement_id"] == row.settlement_id
        for row in preview_rows
    )
    assert {row.account_id for row in preview_rows} == {" A1"}


def extract_schema_brute_force(text):
    def visit(value, path):
        json_types = {
            dict: "object",
            list: "array",
            str: "string",
            bool: "boolean",
            type(None): "null",
        }
        yield path, json_types.get(type(value), "number")
        if isinstance(value, dict):
            for name, member in value.items():
                yield from visit(member, f"{path}.{name}")
        if isinstance(value, list):
            for element in value:
                yield from visit(element, f"{path}[]")

    try:
        return set(visit(json.loads(text), "$"))
    except ValueError:
        return {("$", "invalid")}


def test_shape_profile_matches_brute_force_on_random_and_corrupted_json(spark, tables):
    rng = random.Random(5)

    def generate_value(depth):
        kind = rng.randrange(3) if depth else 0
        if kind == 1:
            return [generate_value(depth - 1) for _ in range(rng.randrange(4))]
        if kind == 2:
            return {
                name: generate_value(depth - 1)
                for name in rng.sample(["a", "b1", "-2.5", 'q":', "\\\\\\\\", "é.x"], 3)
            }
        return rng.choice(
            [None, True, 0, -12.5, 1e-30, 10**40, "", "7", '":', "\\", "{[1]}", "\n"]
        )

    def corrupt(text):
        position = rng.randrange(len(text))
        inserted = rng.choice(["", '"', "\\", ".5", "0", "-", "e", ":", "\t"])
        return text[:position] + inserted + text[position + rng.randrange(2) :]

    # Generate synthetic documents, half of them deliberately corrupted.
    texts = [
        json.dumps(
            generate_value(4), separators=rng.choice([(",", ":"), (" , ", " : ")])
        )
        for _ in range(1500)
    ]
    texts += [corrupt(text) for text in texts]
    texts += [
        "[" * 200 + "]" * 200,
        json.dumps({"notes": '"\\' * 100_000, "many": [1.5, "x", None] * 20_000}),
    ]
    profile_df = queries.payload_shape_profile(
        spark, tables(settlements=map(payload, texts))
    )
    expected = Counter(
        shape for text in texts for shape in extract_schema_brute_force(text)
    )
    assert {
        (row.json_path, row.json_type): row.payloads for row in profile_df.collect()
    } == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            '{"a": 1, "a": [true]}',
            {
                ("$", "object"),
                ("$.a", "number"),
                ("$.a", "array"),
                ("$.a[]", "boolean"),
            },
        ),
        ('{"a": NaN}', {("$", "invalid")}),
        ('{"\\ud800": 1}', {("$", "object"), ("$.?", "number")}),
    ],
)
def test_shape_profile_handles_parser_dependent_json(spark, tables, text, expected):
    profile_df = queries.payload_shape_profile(
        spark, tables(settlements=[payload(text)])
    )
    assert values(profile_df, "json_path", "json_type") == Counter(expected)


def test_shape_profile_handles_deeply_nested_json(spark, tables):
    assert sum(1 for _ in iter_json_values("[" * 100_000 + "]" * 100_000)) == 100_000
    profile_df = queries.payload_shape_profile(
        spark, tables(settlements=[payload("[" * 3000 + "0" + "]" * 3000)])
    )
    assert values(profile_df, "json_type") == {"array": 3000, "number": 1}


def test_detects_card_payment_missing_from_fact_table(
    spark, tables, tmp_path, monkeypatch
):
    data_dir = tables(
        cards=[card("kept", "1.00"), card("lost", "2.00", account_id="unlucky")]
    )
    original_traced_payments = marts.traced_payments

    def faulty_traced_payments(cards_df, *args, **kwargs):
        return original_traced_payments(
            cards_df.filter("account_id != 'unlucky'"), *args, **kwargs
        )

    monkeypatch.setattr(marts, "traced_payments", faulty_traced_payments)
    counts = collect_by_key(
        queries.check_row_counts(spark, data_dir),
        "check_name",
        "model_rows",
        "source_rows",
        "passed",
    )
    assert counts == {
        "fact_matches_source": (1, 2, False),
        "union_did_not_fan_out": (2, 2, True),
    }
    for job in (queries.check_report, nightly_build):
        with pytest.raises(PaymentReconciliationError):
            job(spark, data_dir, str(tmp_path))
    assert TableStore(spark, str(tmp_path)).latest_version() == 0
