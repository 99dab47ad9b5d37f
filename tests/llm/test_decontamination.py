"""Tests that synthetic benchmark items injected into documents are detected at the target recall, with no false positives."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from pennyproof.llm import queries
from pennyproof.llm.cgk import WalkHash
from pennyproof.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from pennyproof.operators.reshape import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    make_edge_case_documents_df,
    prose,
    make_unspaced_text,
)
from tests.support import collect_by_key, values


def make_benchmark_df(spark, rows):
    return create_literal_df(spark, "item_id bigint, text string", rows)


def min_passage_edit_distance(item, text):
    """Return the minimum word-level edit distance between the item and any passage of the text."""
    text = text.split()
    row = [0] * (len(text) + 1)
    for item_word in item.split():
        prev_row, row = row, [row[0] + 1]
        for j, word in enumerate(text):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return min(row)


def test_cgk_embedding_matches_reference_random_walk():
    walk_hash = WalkHash.draw(np.random.default_rng(0), 6, 3)
    window = [11, 13, 11, 17, 19, 23]
    for multipliers, embedding in zip(
        walk_hash.coins.tolist(),
        walk_hash.embed(np.array([window], np.uint32))[:, :, 0].T,
    ):
        pointer, expected = 0, []
        for multiplier in multipliers:
            expected.append([*window, 0][pointer])
            pointer += expected[-1] * multiplier % 2**32 >> 31
        assert embedding.tolist() == expected


def test_detects_items_at_max_edits_and_reports_exact_distance(spark):
    rng = random.Random(2)
    items = [prose(f"item {size}", size) for size in (5, 8, 15, 30, 64, 65, 200)]
    injected_ids = [item_id for item_id in range(len(items)) for _ in range(60)]
    passages = (
        apply_random_edits(rng, items[item_id], len(items[item_id].split()) // 5)
        for item_id in injected_ids
    )
    texts = [
        f"{prose(n, n % 30)} {passage} {prose(-n - 0.5, n % 7)}"
        for n, passage in enumerate(passages)
    ]
    matches = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, enumerate(items))
    )
    matches = set(values(matches, "doc_id", "item_id", "edits"))
    assert matches <= {
        (doc_id, item_id, min_passage_edit_distance(items[item_id], texts[doc_id]))
        for doc_id, item_id in enumerate(injected_ids)
    }
    assert len(matches) >= 0.98 * len(injected_ids)


@pytest.mark.parametrize("adjacent", [False, True], ids=["scattered", "adjacent"])
@pytest.mark.parametrize(
    "kinds", ["delete", "insert", "substitute", "delete insert substitute"]
)
def test_meets_target_recall_for_each_edit_pattern(spark, kinds, adjacent):
    rng = random.Random(4)
    sizes = (10, 20, 30, 40, 55)
    items_per_size = 100
    items = [
        prose(f"item {size} {n}", size) for size in sizes for n in range(items_per_size)
    ]
    texts = []
    for n, item in enumerate(items):
        passage = item.split()
        num_edits = len(passage) // 5
        start = rng.randrange(1, len(passage) - num_edits)
        adjacent_positions = (
            [start] * num_edits
            if kinds == "insert"
            else range(start, start + num_edits)
        )
        for step, pos in enumerate(
            sorted(
                adjacent_positions
                if adjacent
                else rng.sample(range(len(passage)), num_edits)
            )[::-1]
        ):
            replacements = {
                "delete": [],
                "insert": [passage[pos], f"new{step}"],
                "substitute": [f"new{step}"],
            }
            passage[pos : pos + 1] = replacements[rng.choice(kinds.split())]
        texts.append(f"{prose(n, 15)} {' '.join(passage)} {prose(-n - 0.5, n % 7)}")
    expected = {
        (n, n, min_passage_edit_distance(item, texts[n]))
        for n, item in enumerate(items)
    }
    matches = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, enumerate(items))
    )
    matches = set(values(matches, "doc_id", "item_id", "edits"))
    assert matches <= expected
    assert len(matches) >= MatchConfig().recall * len(expected)


def test_detects_item_missing_leading_words_at_document_start(spark):
    items = [
        prose(f"item {size} {n}", size)
        for size in (5, 10, 20, 40, 55)
        for n in range(100)
    ]
    truncated_items = (item.split()[len(item.split()) // 5 :] for item in items)
    texts = [
        f"{' '.join(passage)} {prose(n, n % 7)}"
        for n, passage in enumerate(truncated_items)
    ]
    matches = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, enumerate(items))
    )
    expected = {
        (n, n, min_passage_edit_distance(item, texts[n]), 0)
        for n, item in enumerate(items)
    }
    assert (
        set(
            values(
                matches.filter("doc_id = item_id"),
                "doc_id",
                "item_id",
                "edits",
                "start_byte",
            )
        )
        == expected
    )


def test_matching_ignores_case_and_punctuation_but_enforces_edit_limit(spark):
    item = "one two three four five six seven eight nine ten"
    reformatted = "é ONE, two; three|four\nfive six seven eight nine TEN!! tail"
    texts = [
        reformatted,
        "one x three four x six seven x nine ten",
        "one two three four five",
        "six seven eight nine ten",
    ]
    matches = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, [(9, item), (10, "one two three")]),
    )
    assert values(matches) == {
        (0, 9, 0, 10, 3, len(reformatted.encode()) - len("!! tail")): 1
    }


def test_detects_unspaced_items_and_logs_skipped_short_items(spark, caplog):
    item = make_unspaced_text("item", 30)
    prefix = f"{make_unspaced_text(0)}café"
    texts = [
        f"{prefix}{item}tail",
        f"{prefix}{item[:10]}{item[12:]}{make_unspaced_text(1)}",
        make_unspaced_text(2),
    ]
    matches = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, [(7, item), (8, "too short")]),
    )
    assert values(matches, "doc_id", "item_id", "edits", "item_words") == {
        (0, 7, 0, 30): 1,
        (1, 7, 2, 30): 1,
    }
    assert collect_by_key(matches, "doc_id", "start_byte", "end_byte")[0] == (
        len(prefix.encode()),
        len((prefix + item).encode()),
    )
    assert "Leaving out 1 of 2 benchmark items" in caplog.text


def test_splitting_benchmark_into_blocks_does_not_change_results(spark):
    items = [prose(f"item {n}", 12) for n in range(3)]
    docs = make_documents_df(
        spark, [" ".join(items), f"{prose(0)} {items[2]} {items[2]}", prose(1)]
    )
    args = (
        docs,
        make_benchmark_df(spark, enumerate(items)),
        MatchConfig(block_chars=1),
    )
    assert sorted(
        values(find_contamination(*args), "doc_id", "item_id").elements()
    ) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 2),
    ]
    assert values(drop_contaminated(*args), "doc_id") == {2: 1}


def test_query_plan_contains_at_most_one_block_index(spark):
    items = [prose(f"item {n}", 12) for n in range(3)]
    args = (
        make_documents_df(spark, [*items, prose(0)]),
        make_benchmark_df(spark, enumerate(items)),
        MatchConfig(block_chars=1),
    )
    for result in (find_contamination(*args), drop_contaminated(*args)):
        assert (
            result._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")
            <= 1
        )


def test_benchmark_leaks_match_substring_search_on_sample_data(spark, medium_dir):
    docs, items = (
        pq.read_table(f"{medium_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    expected = {
        (doc["doc_id"], item["item_id"])
        for doc in docs
        for item in items
        if item["text"].lower() in doc["text"].lower()
    }
    assert expected
    assert (
        set(values(queries.benchmark_leaks(spark, medium_dir), "doc_id", "item_id"))
        == expected
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    prefix = " ".join(prose(1).split()[:20])
    suffix = " ".join(EDGE_CASE_ROWS[6][1].split()[-20:])
    items = make_benchmark_df(
        spark, [(1, prefix), (1, prefix), (None, suffix), (2, None), (3, ""), (4, "?!")]
    )
    matches = find_contamination(make_edge_case_documents_df(spark), items)
    assert values(matches, "doc_id", "item_id") == {(1, 1): 2, (2, 1): 1, (6, None): 1}
    assert collect_by_key(matches.filter("doc_id = 6"), "doc_id", "end_byte") == {
        6: len(EDGE_CASE_ROWS[6][1])
    }
    assert find_contamination(
        make_documents_df(spark, [None, "", "a"]), items
    ).isEmpty()
    assert find_contamination(make_documents_df(spark, []), items).isEmpty()
    assert find_contamination(
        make_edge_case_documents_df(spark), make_benchmark_df(spark, [])
    ).isEmpty()


def test_match_config_rejects_invalid_recall():
    with pytest.raises(ValueError, match="recall"):
        MatchConfig(recall=1.0)
