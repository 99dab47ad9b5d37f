"""Tests that the mixing exponent meets the target entropy and each source is sampled to its token quota."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pennyproof.llm.mixing import MixtureConfig, mix_sources
from tests.llm.corpus import make_documents_df, make_edge_case_documents_df, table
from tests.support import NO_BROADCAST_SETTINGS, settings, values

TOTALS = np.array([8100.0, 900.0, 100.0])
ONE_EACH = np.ones(3)
SOURCES = ["hot"] * 900 + ["mid"] * 200 + [None] * 60
ROWS = [(n, "word " * (1 + n % 9), "en", source, 0) for n, source in enumerate(SOURCES)]


def entropy(weights):
    probabilities = np.array(weights) / sum(weights)
    return -probabilities @ np.log2(probabilities)


@pytest.mark.parametrize(
    ("mixture", "exponent", "budget"),
    [
        (MixtureConfig(target_entropy=entropy([9, 3, 1]), max_epochs=99), 0.5, 9100),
        (MixtureConfig(target_entropy=0.1), 1, 9100),
        (MixtureConfig(target_entropy=9, max_epochs=99), 0, 9100),
        (MixtureConfig(target_entropy=9, max_epochs=7), 0.5, 9100),
        (MixtureConfig(budget=10**9, max_epochs=2), 1, 18200),
    ],
)
def test_bisection_stops_at_target_entropy_or_max_epochs(mixture, exponent, budget):
    assert mixture.solve(TOTALS, ONE_EACH) == pytest.approx(
        (exponent, budget), abs=1e-6
    )


@pytest.mark.parametrize(
    "session", [{}, NO_BROADCAST_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_block_sampling_fills_each_source_quota(spark, session):
    with settings(spark, session):
        sampled_rows = mix_sources(
            table(spark, ROWS), MixtureConfig(budget=6000, target_entropy=1.35)
        ).collect()
    rows_by_source = defaultdict(list)
    for row in sampled_rows:
        rows_by_source[row.source].append(row)
    assert entropy(
        [source_rows[0].weight for source_rows in rows_by_source.values()]
    ) == pytest.approx(1.35)

    for source, source_rows in rows_by_source.items():
        assert (
            0
            <= sum(row.n_tokens for row in source_rows)
            - round(6000 * source_rows[0].weight)
            < 9
        )
        counts_by_doc = Counter(row.doc_id for row in source_rows)
        sample_counts = [
            counts_by_doc[doc_id]
            for doc_id, doc_source in enumerate(SOURCES)
            if doc_source == source
        ]
        assert max(sample_counts) - min(sample_counts) <= 1
        assert max(sample_counts) <= 4
        assert len({(row.epoch, row.block) for row in source_rows}) == len(
            {row.position for row in source_rows}
        )
    block_sizes = Counter((row.epoch, row.block) for row in rows_by_source[None])
    assert (
        sum(size != block_sizes[0, block] for (_, block), size in block_sizes.items())
        <= 1
    )
    first_half_tokens = sum(
        row.n_tokens for row in rows_by_source["hot"] if row.position < 0.5
    )
    assert first_half_tokens == pytest.approx(
        3000 * rows_by_source["hot"][0].weight, rel=0.2
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = table(spark, ROWS)
    baseline = values(mix_sources(docs))
    assert values(mix_sources(docs.repartition(7))) == baseline
    assert values(mix_sources(docs, MixtureConfig(seed=1))) != baseline


def test_proportional_weights_sample_each_row_once_with_custom_token_counts(spark):
    docs = table(spark, ROWS)
    mixed = mix_sources(
        docs, MixtureConfig(target_entropy=0), F.length("text"), annotate=False
    )
    assert values(mixed) == values(docs)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents_df(spark)
    mixed = mix_sources(docs, MixtureConfig(target_entropy=0))
    assert values(mixed, "doc_id", "source", "key") == values(
        docs, "doc_id", "source", "key"
    )
    assert values(mixed, "epoch") == {0: docs.count()}
    assert mix_sources(make_documents_df(spark, [None, ""])).isEmpty()
    assert mix_sources(make_documents_df(spark, []), MixtureConfig(budget=10)).isEmpty()
