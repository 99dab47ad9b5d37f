"""Tests for text statistics, the quality rules' label model and the discriminant classifier. All junk text is synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pennyproof.llm import queries
from pennyproof.llm.quality_classifier import (
    NUM_FEATURES,
    fit_discriminant,
    score_quality,
)
from pennyproof.llm.quality_rules import (
    BAD,
    estimate_accuracies,
    apply_quality_rules,
    keep_good_documents,
)
from pennyproof.llm.statistics import BASE_STATISTICS_SQL, STATISTICS
from pennyproof.operators.reshape import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    prose,
)
from tests.support import to_multiset, collect_by_key, run_sql, values

BASE_STATISTICS = list(STATISTICS)[:5]
LABEL_SCHEMA = "doc_id bigint, quality int"


def junk(seed):
    words = prose(seed).split()
    return [" ".join(f"{word}###" for word in words), "!! ".join(words).upper()][
        seed % 2
    ]


def test_base_statistics_match_hand_computed_values(spark):
    expected = {
        "a b c a b c d": (7, 7, 0, 0, 6),
        "x x x x": (4, 4, 0, 0, 4),
        "x x x": (3, 3, 0, 0, 0),
        "a b c A b c": (6, 6, 0, 0, 0),
        "é🙂\xa0z\x0b<#>|": (2, 8, 4, 0, 0),
        "one\none\n\n \n \none \none\r\none": (5, 15, 0, 2, 5),
        "": (0, 0, 0, 0, 0),
        None: (0, 0, 0, 0, 0),
    }
    assert collect_by_key(
        apply_quality_rules(make_documents_df(spark, expected)),
        "doc_id",
        *BASE_STATISTICS,
    ) == dict(enumerate(expected.values()))


def test_base_rule_thresholds_are_exact(spark):
    def make_repetitive_text(num_unique_words):
        return " ".join(
            [f"r{n}" for n in range(15)] * 2
            + [f"f{n}" for n in range(num_unique_words)]
        )

    results = apply_quality_rules(
        make_documents_df(
            spark,
            [
                prose(0, 49),
                prose(0, 50),
                make_repetitive_text(29),
                make_repetitive_text(30),
            ],
        )
    )
    assert collect_by_key(results, "doc_id", "base_failed") == {
        0: True,
        1: False,
        2: True,
        3: False,
    }


def test_statistics_match_sql_and_rule_results_match_unseen_labels(spark, medium_dir):
    results = queries.quality_verdicts(spark, medium_dir)
    assert values(results, "doc_id", *BASE_STATISTICS) == to_multiset(
        run_sql(medium_dir, BASE_STATISTICS_SQL)[1]
    )
    labels = queries.read_table(spark, medium_dir, "labels").select(
        "doc_id", (F.col("quality") == 1).alias("good")
    )
    confusion_matrix = values(
        results.filter("NOT base_failed").join(labels, "doc_id"), "good", "kept"
    )
    assert confusion_matrix[True, False] <= 0.01 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.05 * confusion_matrix[False, False]


def test_expectation_maximisation_recovers_true_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.99, 0.7])
    accuracy_on_bad = np.array([0.9, 0.6, 0.85, 0.5, 0.75])
    true_labels = np.where(rng.random((100_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((len(true_labels), 5)) < np.where(
        true_labels == 1, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.015)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.015)


def test_one_unreliable_rule_is_outvoted(spark):
    texts_with_footers = [f"{prose(seed)}\nend\nend\nend" for seed in range(100, 120)]
    docs = make_documents_df(
        spark, [*texts_with_footers, *map(prose, range(60)), *map(junk, range(20))]
    )
    results = collect_by_key(apply_quality_rules(docs), "doc_id", "votes", "kept")
    assert all(results[doc_id][0].count(BAD) == 1 for doc_id in range(20))
    assert [results[doc_id][1] for doc_id in range(100)] == [True] * 80 + [False] * 20
    assert set(values(keep_good_documents(docs), "doc_id")) == set(range(80))


@pytest.mark.parametrize(("make", "kept"), [(prose, True), (junk, False)])
def test_single_class_corpus_gets_a_single_label(spark, make, kept):
    assert values(
        apply_quality_rules(make_documents_df(spark, map(make, range(50)))), "kept"
    ) == {kept: 50}


def test_quality_rules_handle_edge_case_rows(spark):
    results = apply_quality_rules(make_edge_case_documents_df(spark))
    assert results.count() == len(EDGE_CASE_ROWS)
    assert values(results.filter("kept"), "doc_id") == {1: 2, 2: 1, 6: 1, None: 1}
    assert apply_quality_rules(make_documents_df(spark, [])).isEmpty()


def test_discriminant_matches_reference_formula(spark):
    rng = np.random.default_rng(1)
    class_features = [
        rng.normal(0.3, 1.5, (40, NUM_FEATURES)),
        rng.normal(0, 1, (60, NUM_FEATURES)),
    ]
    rows = [
        (100 * label + n, list(point), label)
        for label, points in enumerate(class_features)
        for n, point in enumerate(points)
    ]
    examples = create_literal_df(
        spark, "id int, features array<double>, quality int", rows
    )
    scores = collect_by_key(
        examples.withColumn("score", fit_discriminant(examples, 0.2, 0.3).score()),
        "id",
        "score",
    )

    covariances = [np.cov(points.T, bias=True) for points in class_features]
    pooled = 0.4 * covariances[0] + 0.6 * covariances[1]

    def log_density(label, point):
        covariance = 0.7 * (0.8 * covariances[label] + 0.2 * pooled) + 0.3 * np.diag(
            pooled.diagonal()
        )
        centered = point - class_features[label].mean(axis=0)
        deviance = (
            centered @ np.linalg.solve(covariance, centered)
            + np.linalg.slogdet(covariance)[1]
        )
        return np.log(len(class_features[label]) + 1) - deviance / 2

    for row_id, point, _ in rows:
        scaled_log_odds = (log_density(1, point) - log_density(0, point)) / NUM_FEATURES
        assert scores[row_id] == pytest.approx(1 / (1 + np.exp(-scaled_log_odds)))


def test_discriminant_predicts_held_out_labels(spark, medium_dir):
    scores = queries.quality_scores(spark, medium_dir).filter("held_out")
    confusion_matrix = values(
        scores.join(queries.read_table(spark, medium_dir, "labels"), "doc_id"),
        "quality",
        "predicted",
    )
    assert confusion_matrix[1, 0] <= 0.05 * confusion_matrix[1, 1]
    assert confusion_matrix[0, 1] <= 0.1 * confusion_matrix[0, 0]


def test_discriminant_handles_edge_case_rows_and_labels(spark):
    labels = create_literal_df(
        spark,
        LABEL_SCHEMA,
        [(1, 1), (1, 1), (3, 0), (4, None), (None, 1), (5, 7), (99, 0)],
    )
    scores = score_quality(make_edge_case_documents_df(spark), labels).collect()
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    assert {(row.doc_id, row.predicted) for row in scores} >= {(2, 1), (4, 0)}
    assert score_quality(make_documents_df(spark, []), labels).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(0, 1), (1, 1)], 1 / (1 + 3 ** (-1 / NUM_FEATURES)))],
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    scores = score_quality(
        make_documents_df(spark, [prose(0), junk(1), None]),
        create_literal_df(spark, LABEL_SCHEMA, labels),
    )
    assert [row.score for row in scores.collect()] == pytest.approx([score] * 3)
