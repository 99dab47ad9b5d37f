"""Turning chat logs with tool use into canonical JSON transcripts. Only built-in functions are used.

A log has one row per message: `conv_id`, `turn`, `role` and `text`, and optionally

- `tool_calls`, a JSON list of the calls that the message makes. Each has an `id`, a `name` and `arguments` (the
  last two possibly under `function`), and may list the ids whose results it needs in `depends_on`.
- `tool_call_id`, the call that a message of role `tool` answers.

Canonical JSON has its members sorted at every depth, no spacing, and one spelling for each string and decimal.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennyproof.functions.evaluation import evaluate_once
from pennyproof.llm.json_schema import Schema, conforms_to_schema, has_type
from pennyproof.operators.execution import materialize_as_parquet
from pennyproof.operators.joins import lookup
from pennyproof.operators.ranking import number_rows

TURNS_PER_PART = 256
EVENTS_PER_PAGE = 4096
_CALL_KEYS = ["conv_id", "call_id"]
_PART_KEYS = ["conv_id", "part"]
_EVENT_COLUMNS = ["turn", "step", "problems", "json", "kind"]


def link_tool_calls(log: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """One row per message, call and result: `conv_id`, `turn`, `step`, `kind`, `call_id`, `problems` and `json`.

    Sorting by turn and step gives a topological order. A message is followed by its calls in waves, each wave by
    its results wherever they were logged, and a call comes after the results that it depends on. `tools` gives
    the JSON Schema of each tool's arguments.

    Nothing is dropped; what is wrong is named in `problems`:

    - a message: `missing_field` (a null id, turn or role), `malformed_calls`
    - a call: `unknown_tool`, `invalid_arguments`, `duplicate_call` (an earlier one has its id), `unanswered`,
      `cyclic_dependency` (it goes last), `unknown_dependency` (on no call of this message or an earlier turn)
    - a result: `orphan_result` (it stays where it was logged), `duplicate_result`

    Null ids link to nothing, and null texts are JSON nulls. Ties are decided by content, so repeated rows give
    repeated rows. Other columns are ignored, and no rows give no rows. Calls and results are reduced to one row
    per id before they are joined, so a repeated id multiplies nothing, and no conversation is ever gathered.
    """
    optional = (
        F.col(name) if name in log.columns else F.lit(None)
        for name in ("tool_calls", "tool_call_id")
    )
    texts = (
        column.cast("string") for column in (F.col("role"), F.col("text"), *optional)
    )
    log = log.select("conv_id", F.col("turn").cast("bigint"), *texts)
    log = log.toDF("conv_id", "turn", "role", "text", "listed", "call_id")
    spoken = log.filter(~F.col("role").eqNullSafe("tool"))
    results = log.filter("role = 'tool'").withColumn(
        "rank", _dedup_sort_key(F.lit(0), "text")
    )
    calls = materialize_as_parquet(_read_calls(spoken, tools))
    links = materialize_as_parquet(_link_calls_to_results(calls, results)).hint(
        "shuffle_hash"
    )

    messages = _to_events(
        spoken.withColumns(
            {
                "step": F.lit(0),
                "call_id": F.lit(None),
                "json": _to_json_object(content="text", role="role"),
            }
        ),
        "message",
        missing_field=F.col("conv_id").isNull()
        | F.col("turn").isNull()
        | F.col("role").isNull(),
        malformed_calls=~F.trim("listed").isin("", "null") & _parse_calls().isNull(),
    )
    linked_calls = _to_events(
        calls.join(links, _CALL_KEYS, "left"),
        "call",
        unknown_tool=F.col("is_valid").isNull(),
        invalid_arguments=~F.col("is_valid"),
        duplicate_call=F.col("rank") != F.col("call.rank"),
        unanswered=F.col("result").isNull(),
        cyclic_dependency=F.col("is_cyclic"),
        unknown_dependency=F.col("lacks_dependency")
        & (F.col("rank") == F.col("call.rank")),
    )
    moved = {
        "turn": F.when(F.col("call").isNull(), F.col("turn")).otherwise(
            F.col("call.rank.turn")
        ),
        "step": F.coalesce("call.result_step", F.lit(0)),
        "json": _to_json_object(
            call_id="call_id", content="text", name="call.name", role="role"
        ),
    }
    linked_results = _to_events(
        results.join(links, _CALL_KEYS, "left").withColumns(moved),
        "result",
        orphan_result=F.col("call").isNull(),
        duplicate_result=F.col("rank") != F.col("result"),
    )
    return messages.union(linked_calls).union(linked_results)


def build_transcripts(
    events: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    events_per_page: int = EVENTS_PER_PAGE,
) -> DataFrame:
    """The result of `link_tool_calls` as `conv_id`, `part`, `page`, three counts, `problems` and `json`.

    `json` is an object whose `messages` are in order. A conversation is cut into parts by turn number, so that a
    very long one is never held whole; a call and its result are always in the same part. A part with more than
    `events_per_page`, as when very many messages share a turn, goes on in further pages, counted from 0. An event
    without a conversation or turn is a transcript of its own.

    Equal events are written once, and `n_events` and `n_calls` count what is written. `n_repeats` counts the further
    copies, which are the problem `repeated_event`, so that with `n_events` it adds up to all events given.
    """
    if min(turns_per_part, events_per_page) < 1:
        raise ValueError("turns_per_part and events_per_page must be positive.")
    parts = events.select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_part).alias("part"),
        *_EVENT_COLUMNS,
    )
    stray = F.when(
        F.col("conv_id").isNull() | F.col("turn").isNull(),
        F.xxhash64("turn", "step", "json"),
    )
    in_order = F.sort_array(F.collect_set(F.struct(*_EVENT_COLUMNS))).alias("events")
    paged = _with_pages(parts, events_per_page)
    pages = paged.groupBy(*_PART_KEYS, "page", stray).agg(
        in_order, F.sum("copies").alias("copies")
    )
    repeats = F.col("copies") - F.size("events")
    problems = F.array_compact(
        F.array_append(
            F.flatten("events.problems"), F.when(repeats > 0, "repeated_event")
        )
    )
    return pages.select(
        *_PART_KEYS,
        "page",
        F.size("events").alias("n_events"),
        F.size(F.filter("events.kind", lambda kind: kind == "call")).alias("n_calls"),
        repeats.alias("n_repeats"),
        F.sort_array(F.array_distinct(problems)).alias("problems"),
        F.concat(
            F.lit('{"messages":['), F.array_join("events.json", ","), F.lit("]}")
        ).alias("json"),
    )


def _with_pages(events: DataFrame, size: int) -> DataFrame:
    """The events with their `page`, and the number of `copies` that each row stands for.

    Only parts that need several pages are numbered, in slices that many tasks share.
    """
    crowded = materialize_as_parquet(
        events.dropna(subset=_PART_KEYS)
        .groupBy(*_PART_KEYS)
        .count()
        .filter(F.col("count") > size)
    )
    on_first_page = events.withColumns(
        {"page": F.lit(0).cast("bigint"), "copies": F.lit(1).cast("bigint")}
    )
    if crowded.isEmpty():
        return on_first_page
    inside = lookup(events, crowded, _PART_KEYS, "left_semi", weight="count")
    counted = inside.groupBy(*events.columns).agg(F.count("*").alias("copies"))
    numbered = number_rows(counted, [*_PART_KEYS, *_EVENT_COLUMNS], "place")
    starts = materialize_as_parquet(
        numbered.groupBy(*_PART_KEYS).agg(
            F.min("place").alias("start"), F.count("*").alias("count")
        )
    )
    paged = lookup(numbered, starts, _PART_KEYS, "inner", weight="count")
    paged = paged.select(
        *events.columns, "copies", F.expr(f"(place - start) div {size}").alias("page")
    )
    return lookup(
        on_first_page, crowded, _PART_KEYS, "left_anti", weight="count"
    ).unionByName(paged)


def _to_json_object(**members: Column | str) -> Column:
    fields = (
        part for name, value in sorted(members.items()) for part in (F.lit(name), value)
    )
    return F.to_json(F.named_struct(*fields), {"ignoreNullFields": "false"})


def _dedup_sort_key(step: Column, content: str) -> Column:
    """Orders the rows that claim the same id: by turn with nulls last, then by step, then by content."""
    return F.struct(
        F.isnull("turn").alias("last"),
        "turn",
        step.alias("step"),
        F.xxhash64(content).alias("content"),
    )


def _to_events(rows: DataFrame, kind: str, **problems: Column) -> DataFrame:
    found = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in problems.items()))
    )
    return rows.select(
        "conv_id",
        "turn",
        "step",
        F.lit(kind).alias("kind"),
        "call_id",
        found.alias("problems"),
        "json",
    )


def _parse_calls() -> Column:
    return F.try_parse_json("listed").try_cast("array<variant>")


def _dependency_depths(needs: Column) -> Column:
    """For each call of a message, given the places of those that it needs, the length of its longest chain of needs.

    Each pass settles the calls whose needs are settled. Those on or behind a cycle never are, and stay null.
    """

    def wave(places: Column, settled: Column) -> Column:
        earlier = F.transform(places, lambda place: F.element_at(settled, place))
        return F.when(
            F.forall(earlier, lambda one: one.isNotNull()),
            F.coalesce(F.array_max(earlier) + 1, F.lit(0)),
        )

    def settle(settled: Column, _: Column) -> Column:
        is_open = F.exists(settled, lambda one: one.isNull())
        return F.when(
            is_open, F.transform(needs, lambda places: wave(places, settled))
        ).otherwise(settled)

    return F.aggregate(
        needs, F.transform(needs, lambda _: F.lit(None).cast("int")), settle
    )


def _read_calls(spoken: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """One row per call, ordered within its message, validated and serialised."""

    def fields(call: Column) -> Column:
        def member(name: str, kind: str) -> Column:
            return F.coalesce(
                *(
                    F.try_variant_get(call, f"{parent}.{name}", kind)
                    for parent in ("$", "$.function")
                )
            )

        return F.struct(
            member("id", "string").alias("call_id"),
            member("name", "string").alias("name"),
            member("arguments", "variant").alias("arguments"),
            F.array_compact(
                F.coalesce(member("depends_on", "array<string>"), F.array())
            ).alias("depends_on"),
        )

    def places(ids: Column) -> Column:
        return F.array_remove(
            F.transform(ids, lambda one: F.array_position("ids", one).cast("int")), 0
        )

    calls = (
        spoken.filter(F.col("listed").isNotNull())
        .select(
            "conv_id",
            "turn",
            evaluate_once(F.transform(_parse_calls(), fields)).alias("calls"),
        )
        .withColumn("ids", F.col("calls.call_id"))
        .withColumn("needs", evaluate_once(F.transform("calls.depends_on", places)))
        .withColumn("waves", _dependency_depths(F.col("needs")))
        .select(
            "conv_id",
            "turn",
            "ids",
            F.posexplode(F.arrays_zip("calls", "waves")).alias("place", "call"),
        )
        .select(
            "conv_id",
            "turn",
            "ids",
            "place",
            "call.calls.*",
            F.col("call.waves").alias("wave"),
        )
    )
    # Arguments may come as JSON inside a string, and a call without any has an empty object.
    sent = F.coalesce("arguments", F.parse_json(F.lit("{}")))
    unwrapped = F.when(has_type(sent, "string"), F.try_parse_json(sent.cast("string")))
    calls = calls.withColumn("arguments", evaluate_once(F.coalesce(unwrapped, sent)))

    verdicts = (
        F.when(F.col("name") == name, conforms_to_schema(F.col("arguments"), schema))
        for name, schema in tools.items()
    )
    count = F.size("ids").cast("bigint")
    step = 1 + 2 * count * F.coalesce("wave", count) + F.col("place")
    depends_on = F.sort_array(F.array_distinct("depends_on"))
    json = _to_json_object(
        arguments="arguments",
        depends_on=depends_on,
        id="call_id",
        name="name",
        role=F.lit("tool_call"),
    )
    return calls.select(
        *_CALL_KEYS,
        "turn",
        "name",
        step.alias("step"),
        (step + count).alias("result_step"),
        F.col("wave").isNull().alias("is_cyclic"),
        F.coalesce(*verdicts, F.lit(None).cast("boolean")).alias("is_valid"),
        F.array_except("depends_on", "ids").alias("needs_earlier"),
        json.alias("json"),
    ).withColumn("rank", _dedup_sort_key(F.col("step"), "json"))


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """For each id that is called, the first `call`, the first `result`, and whether the call `lacks_dependency`."""
    first = F.min(F.struct("rank", "result_step", "name", "needs_earlier"))
    first_calls = (
        calls.dropna(subset=_CALL_KEYS).groupBy(*_CALL_KEYS).agg(first.alias("call"))
    )
    first_results = results.groupBy(*_CALL_KEYS).agg(F.min("rank").alias("result"))

    needs = first_calls.select(
        *_CALL_KEYS, "call.rank.turn", F.explode("call.needs_earlier").alias("needed")
    )
    made = first_calls.select(
        "conv_id",
        F.col("call_id").alias("needed"),
        F.col("call.rank.turn").alias("made_in"),
    )
    is_met = F.coalesce(F.col("made_in") < F.col("turn"), F.lit(False))
    lacking = needs.join(made, ["conv_id", "needed"], "left").filter(~is_met)
    lacking = lacking.select(
        *_CALL_KEYS, F.lit(True).alias("lacks_dependency")
    ).distinct()
    return first_calls.join(
        first_results.hint("shuffle_hash"), _CALL_KEYS, "left"
    ).join(lacking, _CALL_KEYS, "left")
