"""Tests that every pipeline stage is applied to the output and handles edge-case and empty input."""

from pathlib import Path

import pytest

import corpus_pipeline
from pennyproof.llm import queries
from pennyproof.session import get_checkpoint_dir
from tests.llm.corpus import make_documents_df, make_edge_case_documents_df
from tests.llm.test_sharding import assert_gapless
from tests.support import values

STAGES = dict(corpus_pipeline.STAGES)


def test_output_shards_are_quality_filtered_deduplicated_and_decontaminated(
    spark, medium_dir
):
    rows = corpus_pipeline.run(spark, medium_dir).collect()
    output_ids = {row.doc_id for row in rows}
    high_quality_ids = set(
        values(queries.quality_verdicts(spark, medium_dir).filter("kept"), "doc_id")
    )
    assert output_ids <= high_quality_ids - set(
        values(queries.benchmark_leaks(spark, medium_dir), "doc_id")
    )
    assert (
        len({row.text for row in rows}) == len(output_ids) > 0.8 * len(high_quality_ids)
    )
    assert len(rows) > len(output_ids)
    assert {row.shard for row in rows} == set(range(8))
    assert_gapless(rows)


def test_checkpoint_is_deleted_after_next_stage_is_written(
    spark, small_dir, monkeypatch
):
    checkpoint_snapshots = []

    def list_checkpoints():
        return [
            folder.name.split("-")[0]
            for folder in Path(get_checkpoint_dir(spark)).glob("step_*")
        ]

    def stub_stage(spark, docs, data_dir):
        checkpoint_snapshots.append(list_checkpoints())
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(f"step_{n}", stub_stage) for n in range(4)]
    )
    assert (
        corpus_pipeline.run(spark, small_dir).count()
        == queries.read_table(spark, small_dir).count()
    )
    assert [*checkpoint_snapshots, list_checkpoints()] == [
        [],
        ["step_0"],
        ["step_1"],
        ["step_2"],
        [],
    ]


@pytest.mark.parametrize("name", STAGES)
def test_stage_leaves_retained_edge_case_rows_unchanged_and_handles_empty_input(
    spark, small_dir, name
):
    docs = make_edge_case_documents_df(spark)
    result = STAGES[name](spark, docs, small_dir)
    if name == "sharding":
        docs = docs.drop("shard", "slot")
        result = result.drop("shard", "slot")
    assert result.dtypes == docs.dtypes
    assert set() < set(values(result)) <= set(values(docs))
    assert STAGES[name](spark, make_documents_df(spark, []), small_dir).isEmpty()
