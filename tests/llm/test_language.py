"""Tests for cross-parsing phrase counts and language identification on unseen text."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pennyproof.llm import queries
from pennyproof.llm.language import (
    CrossParser,
    SuffixAutomaton,
    identify_language,
    train_language_models,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents_df,
    prose,
    table,
)
from tests.support import collect_by_key, values


def count_phrases_brute_force(text, sample):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.text("ab ", max_size=40).map(str.encode),
    st.text("abc ", max_size=40).map(str.encode),
)
def test_phrase_counts_match_substring_search(sample, text):
    automaton = SuffixAutomaton.of(sample)
    assert len(automaton.edges) <= 3 * len(sample)
    padded = np.frombuffer(text + bytes(3), np.uint8)[:, None]
    assert CrossParser(automaton).phrases(padded).tolist() == [
        count_phrases_brute_force(text, sample)
    ]


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    predictions = queries.languages(spark, medium_dir).join(
        queries.read_table(spark, medium_dir), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        > 0.98
    )


def test_prediction_uses_full_text_and_breaks_ties_by_language_name(spark):
    greek = "αβγ δεζ ηθι " * 30
    samples = {"en": prose(0), "twin": prose(0), "el": greek}
    automata = train_language_models(
        table(spark, [(None, text, lang, None, None) for lang, text in samples.items()])
    )
    predictions = identify_language(
        make_documents_df(
            spark, [greek + prose(0) * 20, prose(0) + greek.upper() * 20]
        ),
        automata,
    )
    assert collect_by_key(predictions, "doc_id", "lang_pred", "score") == {
        0: ("en", 0.5),
        1: ("el", 1.0),
    }


def test_training_sample_is_bounded_and_independent_of_ids_order_and_duplicates(spark):
    docs = make_documents_df(spark, [prose(seed) for seed in range(30)])
    shuffled = docs.union(docs).withColumn("doc_id", F.lit(0)).repartition(5)
    model, shuffled_model = (
        train_language_models(df, sample_chars=1024)["en"] for df in (docs, shuffled)
    )
    assert 0 < model.sample_bytes <= 1024 + 4
    assert np.array_equal(model.edges, shuffled_model.edges)
    with pytest.raises(ValueError, match="sample_chars"):
        train_language_models(
            docs.withColumn("lang", F.col("doc_id")), sample_chars=1024
        )


def test_handles_edge_case_rows_and_texts_without_letters(spark):
    docs = make_edge_case_documents_df(spark)
    automata = train_language_models(docs)
    assert sorted(automata) == ["en", "zh"]
    assert values(identify_language(docs, automata), "lang_pred") == {
        "en": 5,
        "zh": 1,
        "und": 4,
    }
    non_alpha_predictions = identify_language(
        make_documents_df(spark, ["12 + 34", "€ — 🙂 ٣"]), automata
    )
    assert values(non_alpha_predictions, "lang_pred", "score") == {("und", 0): 2}


def test_handles_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert train_language_models(empty_df) == {}
    assert values(
        identify_language(make_documents_df(spark, ["text"]), {}), "lang_pred"
    ) == {"und": 1}
    assert identify_language(empty_df, {}).isEmpty()
