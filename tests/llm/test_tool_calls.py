"""Tests for tool call linking, ordering, validation and canonical serialization, using synthetic chat turns."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from pennyproof.llm.json_schema import conforms_to_schema
from pennyproof.llm.tool_calls import link_tool_calls, build_transcripts
from pennyproof.operators.reshape import create_literal_df
from tests.support import NO_BROADCAST_SETTINGS, collect_by_key, settings, values

LOG_SCHEMA = "conv_id bigint, turn bigint, role string, text string, tool_calls string, tool_call_id string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer"}},
        "required": ["n"],
    },
    "any": {},
}


def make_tool_call(call_id, *depends_on, name="any", **extra_fields):
    return {"id": call_id, "name": name, "depends_on": depends_on} | extra_fields


def make_assistant_turn(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, json.dumps(calls), None


def make_tool_turn(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


def render_transcripts(spark, rows, **options):
    return build_transcripts(
        link_tool_calls(create_literal_df(spark, LOG_SCHEMA, rows), TOOLS), **options
    )


def test_equivalent_call_formats_produce_same_transcript(spark):
    call_formats = [
        '[{"id": "c", "name": "any", "arguments": {"z": [1.50, {"b": null, "a": "\\u00e9"}], "a": true}}]',
        json.dumps(
            [
                {
                    "function": {
                        "arguments": '{"a":true, "z":[1.5,{"a":"é","b":null}]}',
                        "name": "any",
                    },
                    "id": "c",
                }
            ]
        ),
    ]
    rows = []
    for conv_id, calls in enumerate(call_formats):
        rows += [
            make_tool_turn(conv_id, 7, "c"),
            (conv_id, 5, "user", 'say "hi"\n', None, None),
        ]
        rows += [(conv_id, 1, "assistant", None, calls, None)]
    arguments = {"a": True, "z": [1.5, {"a": "é", "b": None}]}
    messages = [
        {"role": "assistant", "content": None},
        {
            "role": "tool_call",
            "id": "c",
            "name": "any",
            "depends_on": [],
            "arguments": arguments,
        },
        {"role": "tool", "call_id": "c", "name": "any", "content": "ok"},
        {"role": "user", "content": 'say "hi"\n'},
    ]
    canonical = json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert values(render_transcripts(spark, rows), "json", "n_calls", "problems") == {
        (canonical, 1, ()): 2
    }


def test_calls_are_ordered_after_their_dependency_results(spark):
    rng, rows = random.Random(0), []
    for conv_id in range(20):
        ids = [f"c{n}" for n in range(12)]
        calls = [
            make_tool_call(call_id, *rng.sample(ids[:n], min(n, rng.randrange(3))))
            for n, call_id in enumerate(ids)
        ]
        rows += [
            make_assistant_turn(conv_id, 0, *rng.sample(calls[:8], 8)),
            make_assistant_turn(conv_id, 1, *rng.sample(calls[8:], 4)),
        ]
        rows += [
            make_tool_turn(conv_id, turn, call_id)
            for turn, call_id in enumerate(rng.sample(ids, 12))
        ]
    for row in render_transcripts(spark, rows).collect():
        called_ids, answered_ids = set(), set()
        for message in json.loads(row.json)["messages"]:
            if message["role"] == "tool_call":
                assert answered_ids >= set(message["depends_on"])
                called_ids.add(message["id"])
            elif message["role"] == "tool":
                assert message["call_id"] in called_ids
                answered_ids.add(message["call_id"])
        assert (len(answered_ids), row.problems) == (12, [])


def test_reports_each_problem_without_dropping_events(spark):
    cases = {
        "unknown_tool": ([make_tool_call("a", name="other")], "a"),
        "invalid_arguments": ([make_tool_call("a", name="add", arguments="{cut")], "a"),
        "duplicate_call": ([make_tool_call("a"), make_tool_call("a")], "a"),
        "unanswered": ([make_tool_call("a"), make_tool_call(None)], ""),
        "cyclic_dependency": (
            [
                make_tool_call("a", "b"),
                make_tool_call("b", "a"),
                make_tool_call("c", "c"),
            ],
            "abc",
        ),
        "unknown_dependency": ([make_tool_call("a", "elsewhere")], "a"),
        "orphan_result": ([], "a"),
        "duplicate_result": ([make_tool_call("a")], "aa"),
    }
    rows = [(-1, 0, "assistant", "", "[{cut", None), (-2, 0, None, None, None, None)]
    expected = {-1: (["malformed_calls"], 1), -2: (["missing_field"], 1)}
    for conv_id, (problem, (calls, results)) in enumerate(cases.items()):
        rows += [
            make_assistant_turn(conv_id, 0, *calls),
            *(
                make_tool_turn(conv_id, n + 1, call_id, str(n))
                for n, call_id in enumerate(results)
            ),
        ]
        expected[conv_id] = ([problem], 1 + len(calls) + len(results))
    assert (
        collect_by_key(
            render_transcripts(spark, rows), "conv_id", "problems", "n_events"
        )
        == expected
    )


def test_splits_long_conversation_into_parts_without_duplicate_fan_out(spark):
    rows = [
        make_assistant_turn(1, turn, make_tool_call(f"c{turn}")) for turn in range(30)
    ] + [make_tool_turn(1, 99, f"c{turn}") for turn in range(30)]
    assert (
        link_tool_calls(create_literal_df(spark, LOG_SCHEMA, rows * 5), TOOLS).count()
        == 5 * 90
    )
    assert collect_by_key(
        render_transcripts(spark, rows * 5, turns_per_part=20), "part", "n_events"
    ) == {0: 60, 1: 30}


@pytest.mark.parametrize(
    "session", [{}, NO_BROADCAST_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_paginates_oversized_turn_preserving_event_order(spark, session):
    rows = [(1, 0, "user", f"tie {n % 25}", None, None) for n in range(50)] + [
        (2, 0, "user", "alone", None, None)
    ]
    rows += [
        make_assistant_turn(3, 0, make_tool_call("c")),
        *(make_tool_turn(3, 1000 * n, "c", str(n)) for n in range(11)),
    ]
    unpaginated = collect_by_key(render_transcripts(spark, rows), "conv_id", "json")
    with settings(spark, session):
        pages = sorted(render_transcripts(spark, rows, events_per_page=10).collect())
    expected_sizes = [
        (1, 0, 10),
        (1, 1, 10),
        (1, 2, 5),
        (2, 0, 1),
        (3, 0, 10),
        (3, 1, 3),
    ]
    assert [(row.conv_id, row.page, row.n_events) for row in pages] == expected_sizes
    for conv_id, text in unpaginated.items():
        reassembled = [
            message
            for row in pages
            if row.conv_id == conv_id
            for message in json.loads(row.json)["messages"]
        ]
        assert reassembled == json.loads(text)["messages"]


@pytest.mark.parametrize("events_per_page", [3, 100], ids=["crowded", "roomy"])
def test_duplicate_events_are_counted_and_flagged(spark, events_per_page):
    rows = [
        make_assistant_turn(1, 0, make_tool_call("c")),
        make_tool_turn(1, 1, "c"),
    ] * 3 + [
        make_assistant_turn(2, 0, make_tool_call("c")),
        *[make_tool_turn(2, 1, "c")] * 2,
    ]
    rows += [
        (3, 0, "user", "once", None, None),
        *[(None, 0, "user", "twice", None, None)] * 2,
    ]
    result = render_transcripts(spark, rows, events_per_page=events_per_page)
    assert collect_by_key(result, "conv_id", "n_events", "n_repeats", "problems") == {
        1: (3, 6, ["repeated_event"]),
        2: (3, 1, ["repeated_event"]),
        3: (1, 0, []),
        None: (1, 1, ["missing_field", "repeated_event"]),
    }


def test_handles_minimal_and_edge_case_logs_without_python_udfs(spark):
    rows = [
        (None, 0, "user", "a"),
        (None, 0, "user", "b"),
        (1, None, "user", ""),
        (1, 0, "user", "x" * 2_000_000),
    ]
    log_df = create_literal_df(
        spark,
        "conv_id bigint, turn int, role string, text string",
        [*rows, (1, 0, "tool", None)],
    )
    log_df = log_df.withColumns(
        {name: F.lit(1) for name in ("step", "json", "call_id", "rank", "kind")}
    )
    result = build_transcripts(link_tool_calls(log_df, {}))
    assert values(result, "conv_id", "n_events", "problems") == {
        (None, 1, ("missing_field",)): 2,
        (1, 1, ("missing_field",)): 1,
        (1, 2, ("orphan_result",)): 1,
    }
    assert not re.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )
    assert render_transcripts(spark, []).isEmpty()


def test_validates_nested_json_schemas(spark):
    point_schema = {
        "type": "object",
        "properties": {"x": {"type": "number", "minimum": 0, "maximum": 9}},
        "required": ["x"],
    }
    schema = {
        "type": "object",
        "description": "ignored",
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"]},
            "unit": {"enum": ["m", 2]},
            "name": {"type": "string", "minLength": 2, "maxLength": 3, "pattern": "^a"},
            "path": {
                "type": "array",
                "items": point_schema,
                "minItems": 1,
                "maxItems": 2,
            },
        },
    }
    valid = [
        {},
        {"n": 2.0},
        {"n": None},
        {"unit": 2},
        {"name": "aé"},
        {"path": [{"x": 0}, {"x": 9, "y": 1}]},
    ]
    invalid = [
        [],
        {"n": 2.5},
        {"n": "2"},
        {"n": True},
        {"unit": "2"},
        {"more": 1},
        {"name": None},
    ]
    invalid += [{"name": name} for name in ("a", "aaaa", "ba")]
    invalid += [
        {"path": path}
        for path in ([], [{}], [None], [{"x": -1}], [{"x": 10}], [{"x": 1}] * 3)
    ]
    json_df = create_literal_df(
        spark, "text string", [(json.dumps(value),) for value in valid + invalid]
    )
    actual = collect_by_key(
        json_df.withColumn("ok", conforms_to_schema(F.parse_json("text"), schema)),
        "text",
        "ok",
    )
    assert actual == {
        json.dumps(value): n < len(valid) for n, value in enumerate(valid + invalid)
    }
    with pytest.raises(ValueError, match="oneOf"):
        conforms_to_schema(F.col("value"), {"oneOf": []})
