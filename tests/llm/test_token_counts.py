"""Tests that the automaton's token counts match greedy longest-match-first tokenization."""

import os

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from pennyproof.llm import queries
from pennyproof.llm.token_counts import (
    WORD_START,
    PieceAutomaton,
    count_tokens,
    read_vocabulary,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
)
from tests.support import to_multiset, collect_by_key, values

token_strategy = st.text("abc", min_size=1, max_size=4).map(str.encode)


def count_tokens_greedy(word, vocab, max_token_bytes=130):
    remaining, count = WORD_START + word, 0
    while remaining:
        size = next(
            (
                size
                for size in range(min(len(remaining), max_token_bytes), 0, -1)
                if remaining[:size] in vocab
            ),
            None,
        )
        if size is None:
            return 0
        remaining, count = remaining[size:], count + 1
    return count


def compute_greedy_token_totals(text, vocab):
    counts = [
        count_tokens_greedy(word, vocab) for word in (text or "").encode().split()
    ]
    return len(counts), sum(max(count, 1) for count in counts), counts.count(0)


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.sets(token_strategy),
    st.sets(token_strategy),
    st.lists(st.text("abc", min_size=1, max_size=12), max_size=20),
)
def test_automaton_matches_greedy_tokenizer_for_any_vocabulary(
    start_tokens, continuation_tokens, words
):
    vocab = {WORD_START + token for token in start_tokens} | continuation_tokens
    automaton = PieceAutomaton(vocab)
    assert all(
        automaton.count(word) == count_tokens_greedy(word, vocab)
        for word in map(str.encode, words)
    )


def test_wordpiece_counts_untokenizable_word_as_one_unknown_token(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    vocab = read_vocabulary(str(tmp_path / "vocab.txt"))
    counts = count_tokens(
        make_documents_df(spark, ["abcdz", "abcdx  abcdy\n", "abcd b abcz"]), vocab
    )
    assert collect_by_key(counts, "doc_id", "n_words", "n_tokens", "n_unknown") == {
        0: (1, 4, 0),
        1: (2, 4, 0),
        2: (3, 3, 3),
    }


def test_token_counts_match_greedy_tokenizer_on_sample_data(spark, small_dir):
    vocab = set(
        read_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
        )
    )
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    expected = to_multiset(
        (row["doc_id"], *compute_greedy_token_totals(row["text"], vocab))
        for row in rows
    )
    assert values(queries.token_counts(spark, small_dir)) == expected


def test_handles_edge_case_rows(spark):
    vocab = {
        WORD_START,
        b" the",
        *(bytes([byte]) for byte in range(ord("a"), ord("z"))),
    }
    expected = to_multiset(
        (doc_id, *compute_greedy_token_totals(text, vocab))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert values(count_tokens(make_edge_case_documents_df(spark), vocab)) == expected
    assert values(
        count_tokens(make_documents_df(spark, [None, ""]), vocab), "n_tokens"
    ) == {0: 2}
    assert count_tokens(make_documents_df(spark, []), vocab).isEmpty()
