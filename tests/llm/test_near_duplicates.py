"""Tests that near-duplicate clusters match those from brute-force pairwise alignment."""

import random
from collections import Counter
from itertools import combinations

import pytest

from pennyproof.llm import near_duplicates
from pennyproof.llm.components import find_connected_components
from pennyproof.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from pennyproof.llm.order_minhash import OrderMinHash
from pennyproof.operators.reshape import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    make_edge_case_documents_df,
    prose,
    table,
    make_unspaced_text,
)
from tests.llm.test_texts import lcs_length
from tests.support import NO_BROADCAST_SETTINGS, collect_by_key, settings, values


def lowest_by_union_find(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        return node if parent[node] == node else find_root(parent[node])

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def cluster_brute_force(texts):
    words = [text.lower().split() for text in texts]
    shingles = [
        [hash(tuple(doc_words[n : n + 5])) for n in range(len(doc_words) - 4)]
        for doc_words in words
    ]
    shingle_counts = list(map(Counter, shingles))

    def is_near_duplicate(left, right):
        min_matches = max(4 * (len(shingles[left]) + len(shingles[right])) / 9, 1)
        is_candidate = (
            shingle_counts[left] & shingle_counts[right]
        ).total() >= min_matches
        return words[left] == words[right] or (
            is_candidate and lcs_length(shingles[left], shingles[right]) >= min_matches
        )

    pairs = combinations(range(len(texts)), 2)
    return lowest_by_union_find(
        range(len(texts)), (pair for pair in pairs if is_near_duplicate(*pair))
    )


def cluster_with_spark(spark, texts):
    return collect_by_key(
        cluster_near_duplicates(make_documents_df(spark, texts)), "doc_id", "class_id"
    )


def test_connected_components_match_union_find_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((150, n) for n in range(100, 200))]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    expected = {
        node: root
        for node, root in lowest_by_union_find(range(400), edges).items()
        if node != root
    }
    assert (
        collect_by_key(
            find_connected_components(
                create_literal_df(spark, "a bigint, b bigint", edges)
            ),
            "node",
            "root",
        )
        == expected
    )


def test_clusters_near_duplicates_without_spaces(spark):
    text = make_unspaced_text(0, 300)
    assert cluster_with_spark(
        spark, [text, f"{text[:100]}x{text[102:]}", make_unspaced_text(1, 300)]
    ) == {0: 0, 1: 0, 2: 2}


def test_signatures_are_sensitive_to_order_and_repetition(spark):
    first = prose("first", 300)
    second = prose("second", 300)
    original = f"{first} {second}"
    texts = [
        original,
        apply_random_edits(random.Random(0), original, 2),
        f"{second} {first}",
        f"{original} {original}",
    ]
    sketches = make_documents_df(spark, texts).withColumn(
        "sketch", OrderMinHash(signatures=200).sketch()
    )
    signatures = collect_by_key(sketches, "doc_id", "sketch.signatures")
    edited_overlap, swapped_overlap, doubled_overlap = (
        len(set(signatures[0]) & set(signatures[doc_id])) for doc_id in (1, 2, 3)
    )
    assert edited_overlap > 130
    assert max(swapped_overlap, doubled_overlap) < 20


def test_similarity_threshold_is_exact_and_swapped_halves_are_not_duplicates(spark):
    words = [f"w{n}" for n in range(105)]
    other_words = [f"v{n}" for n in range(105)]
    texts = [
        words[:84],
        words[:104],
        other_words[:84],
        other_words,
        words[42:84] + words[:42],
    ]
    texts += [words[:8], words[:9], ["Hi"], ["hI"]]
    clusters = cluster_with_spark(spark, map(" ".join, texts))
    assert [clusters[doc_id] for doc_id in range(len(texts))] == [
        0,
        0,
        2,
        3,
        4,
        5,
        5,
        7,
        7,
    ]


@pytest.mark.parametrize(
    "session", [{}, NO_BROADCAST_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_matches_brute_force_on_large_clusters_chains_and_shared_passages(
    spark, session
):
    rng = random.Random(5)
    large_cluster = [
        apply_random_edits(rng, prose("crowd"), rng.randint(0, 6)) for _ in range(170)
    ]
    small_clusters = [
        apply_random_edits(rng, prose(f"few {n // 9}"), rng.randint(0, 3))
        for n in range(45)
    ]
    chain = [prose("chain")]
    for _ in range(10):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    shared_prefix_texts = [
        f"{prose('passage', 100)} {prose(n, rng.randint(5, 25))}" for n in range(50)
    ]
    texts = [
        *large_cluster,
        *small_clusters,
        *chain,
        *shared_prefix_texts,
        *map(prose, range(100, 120)),
    ]
    rng.shuffle(texts)
    with settings(spark, session):
        assert cluster_with_spark(spark, texts) == cluster_brute_force(texts)


def test_large_cluster_with_outliers_needs_few_alignments_per_document(
    spark, monkeypatch
):
    rng = random.Random(6)
    original_aligned = near_duplicates._aligned
    pair_counts = []

    def aligned_spy(candidates, *args):
        pair_counts.append(candidates.count())
        return original_aligned(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_aligned", aligned_spy)
    clusters = cluster_with_spark(
        spark,
        [apply_random_edits(rng, prose("crowd", 200), n % 10) for n in range(2000)],
    )
    assert all(clusters[n] == 0 for n in range(2000) if n % 10 <= 3)
    assert sum(pair_counts) < 20 * 2000


def test_hot_bucket_uses_skew_join_without_forced_optimization(spark, tmp_path):
    skew_settings = NO_BROADCAST_SETTINGS | {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    }
    sketches = spark.range(0, 20_000, 1, 8).selectExpr(
        "id AS doc_id", "9 AS length", "array(0L, 0L) AS signatures"
    )
    with settings(spark, skew_settings):
        collisions = near_duplicates._find_bucket_collisions(sketches, str(tmp_path))
        assert len(collisions.collect()) == 20_000
    assert "skew=true" in collisions._jdf.queryExecution().executedPlan().toString()


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents_df(spark)
    expected = [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 3),
        (5, 3),
        (6, 6),
        (7, 7),
        (None, None),
        (None, None),
    ]
    assert values(cluster_near_duplicates(docs)) == Counter(
        (doc_id, class_id, doc_id != class_id) for doc_id, class_id in expected
    )
    assert values(drop_near_duplicates(docs), "doc_id") == {
        1: 1,
        3: 1,
        6: 1,
        7: 1,
        None: 2,
    }
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_doc_id_with_multiple_texts_merges_their_clusters(spark):
    texts = [
        (1, prose("a")),
        (5, prose("a")),
        (5, prose("b")),
        (7, apply_random_edits(random.Random(0), prose("b"), 1)),
    ]
    texts += [
        (2, prose("c")),
        (3, prose("d")),
        (9, prose("c")),
        (9, prose("d")),
        (9, prose("e")),
        (10, prose("e")),
    ]
    docs = table(
        spark,
        [
            (doc_id, text, None, None, None)
            for doc_id, text in [*texts, (4, prose("f"))]
        ],
    )
    clusters = values(cluster_near_duplicates(docs), "doc_id", "class_id")
    assert clusters == {
        (1, 1): 1,
        (5, 1): 2,
        (7, 1): 1,
        (2, 2): 1,
        (3, 2): 1,
        (9, 2): 3,
        (10, 2): 1,
        (4, 4): 1,
    }


def test_long_texts_are_compared_without_truncation(spark):
    long_text = EDGE_CASE_ROWS[6][1]
    different_ending = (
        f"{long_text[: len(long_text) * 3 // 4]} {prose('ending', 37_000)}"
    )
    assert cluster_with_spark(
        spark,
        [
            long_text,
            apply_random_edits(random.Random(0), long_text, 500),
            different_ending,
        ],
    ) == {0: 0, 1: 0, 2: 2}
