"""Tests for content-defined chunking and passage deduplication, which keeps a passage only in its first document."""

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np

from pennyproof.llm.repeated_passages import (
    GEAR_TABLE,
    MIN_PASSAGE_BYTES,
    content_defined_chunks,
    gear_hashes,
)
from pennyproof.llm.repeated_passages import remove_repeated_passages as remove
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    make_edge_case_documents_df,
    prose,
)
from tests.support import NO_BROADCAST_SETTINGS, collect_by_key, settings, values


def chunk_texts(spark, texts):
    chunks_by_doc = collect_by_key(
        make_documents_df(spark, texts).withColumn("chunks", content_defined_chunks()),
        "doc_id",
        "chunks",
    )
    return [
        [text.encode()[start : start + size] for _, start, size in chunks_by_doc[n]]
        for n, text in enumerate(texts)
    ]


def test_vectorized_gear_hashes_match_sequential_rolling_hash():
    data = random.Random(0).randbytes(100)
    state = 0
    expected = []
    for byte in data:
        state = (2 * state + int(GEAR_TABLE[byte])) % 2**16
        expected.append(state)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_chunks_split_text_at_character_boundaries_independently_of_adjacent_rows(
    spark,
):
    unspaced = "".join(map(chr, random.Random(1).choices(range(0x4E00, 0x4F00), k=500)))
    texts = [prose(0), "", " ", "x", unspaced, "la " * 500, prose(0), unspaced]
    chunks = chunk_texts(spark, texts)
    assert [
        "".join(chunk.decode() for chunk in doc_chunks) for doc_chunks in chunks
    ] == texts
    assert max(len(chunk) for doc_chunks in chunks for chunk in doc_chunks) < 200
    assert (chunks[0], chunks[4]) == (chunks[6], chunks[7])


def test_insertion_changes_only_nearby_chunks(spark):
    text = prose(0, 2000)
    before, after = chunk_texts(spark, [text, f"new {text[:5000]}?{text[5000:]}"])
    assert len(before) > 200
    assert len(set(before) - set(after)) <= 6


def test_removes_shared_passages_from_later_documents_only(spark):
    passages = [prose(f"passage {n}", 51) for n in range(100)]
    texts = [
        f"{prose(n, n % 40)}\n{passages[n % 100]} {prose(n + 0.5, 30)}\nAll rights reserved."
        for n in range(200)
    ]
    result = collect_by_key(
        remove(make_documents_df(spark, texts)), "doc_id", "text", "removed_spans"
    )
    assert [result[n][0] for n in range(100)] == texts[:100]
    for n in range(100, 200):
        ((start, end),) = result[n][1]
        before, _, after = zip(
            *(text.partition(passages[n % 100]) for text in (texts[n], texts[n - 100]))
        )
        shared_before = commonprefix([text.split()[::-1] for text in before])[::-1]
        shared_after = commonprefix([text.split() for text in after])
        assert texts[n][start:end].split() == [
            *shared_before,
            *passages[n % 100].split(),
            *shared_after,
        ]
        assert result[n][0] == texts[n][:start] + texts[n][end:]


def test_removes_entire_passage_without_splitting_words_or_characters(spark):
    passage = prose("passage", 60)
    cjk_text = "".join(map(chr, random.Random(2).choices(range(0x4E00, 0x4F00), k=200)))
    texts = [
        f"first sofa {passage} inside",
        f"then a {passage} in here",
        f"alfa {passage} insist",
        passage,
    ]
    texts += [f"{cjk_text[::-1]}字{cjk_text}字", f"存{cjk_text}存"]
    expected = [texts[0], "then a in here", "alfa insist", "", texts[4], "存存"]
    assert collect_by_key(
        remove(make_documents_df(spark, texts)), "doc_id", "text"
    ) == dict(enumerate(expected))


def test_removal_matches_sequential_reference_implementation(spark):
    rng = random.Random(3)
    texts = [
        " é ".join(
            apply_random_edits(rng, prose(rng.randrange(12), 60), rng.randrange(3))
            for _ in "abc"
        )
        for _ in range(40)
    ]
    seen, expected = {}, {}
    for n, chunks in enumerate(chunk_texts(spark, texts)):
        text, removed_offsets, end = texts[n].encode(), set(), 0
        space_offsets = [
            pos for pos, byte in enumerate(b" " + text + b" ", -1) if byte == ord(" ")
        ]
        for is_duplicate, run in (
            (is_duplicate, list(run))
            for is_duplicate, run in groupby(chunks, seen.__contains__)
        ):
            start, end = end, end + sum(map(len, run))
            if is_duplicate and end - start >= MIN_PASSAGE_BYTES:
                first, last = run[0], run[-1]
                starts = [
                    pos + 1
                    for pos in space_offsets
                    if pos < start
                    and b" " + text[pos + 1 : start] + first in seen[first]
                ]
                ends = [
                    pos
                    for pos in space_offsets
                    if pos > end and last + text[end:pos] + b" " in seen[last] + b" "
                ]
                ends += [
                    pos + 1 for pos in ends if last + text[end:pos] + b" " in seen[last]
                ]
                removed_offsets.update(range(min([start, *starts]), max([end, *ends])))
        remaining = bytes(
            byte for pos, byte in enumerate(text) if pos not in removed_offsets
        )
        expected[n] = (remaining.decode(), len(text) - len(remaining))
        seen = dict.fromkeys(chunks, b" " + text) | seen
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert (
            collect_by_key(
                remove(make_documents_df(spark, texts)),
                "doc_id",
                "text",
                "removed_bytes",
            )
            == expected
        )


def test_handles_edge_case_rows(spark):
    expected = Counter(
        (doc_id, "" if doc_id == 2 else text) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    docs = make_edge_case_documents_df(spark)
    assert values(remove(docs.union(docs)), "doc_id", "text") == expected + expected
    assert remove(make_documents_df(spark, [])).isEmpty()
