"""Tests for sharding, where each shard is a leaf of a k-d tree split at exact weighted medians."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from pennyproof.llm import queries, sharding
from pennyproof.llm.sharding import assign_shards, write_shards
from pennyproof.operators.reshape import create_literal_df
from tests.llm.corpus import make_documents_df, make_edge_case_documents_df
from tests.support import collect_by_key, values


def assert_gapless(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def build_reference_leaves(points, num_leaves, root_widths=None):
    """Return the leaves of a reference k-d tree built by sorting (id, size, x, y) points."""
    if num_leaves == 1:
        return [points]
    widths = [
        max(point[axis] for point in points) - min(point[axis] for point in points)
        for axis in (2, 3)
    ]
    root_widths = root_widths or widths
    axis = 2 if widths[0] / root_widths[0] >= widths[1] / root_widths[1] else 3
    points = sorted(points, key=lambda point: point[axis])
    cumulative_sizes = [0, *accumulate(point[1] for point in points)]
    target_size = -(-cumulative_sizes[-1] * (num_leaves // 2) // num_leaves)
    split = min(
        range(len(cumulative_sizes)),
        key=lambda i: abs(cumulative_sizes[i] - target_size),
    )
    return build_reference_leaves(
        points[:split], num_leaves // 2, root_widths
    ) + build_reference_leaves(
        points[split:], num_leaves - num_leaves // 2, root_widths
    )


def test_shards_match_reference_kd_tree(spark):
    rng = random.Random(0)
    points = [
        (n, rng.randint(1, 50), rng.gauss(0, 1), rng.expovariate(0.01))
        for n in range(400)
    ]
    points_df = create_literal_df(
        spark, "doc_id bigint, size bigint, x double, y double", points
    )
    target_bytes = sum(point[1] for point in points) // 5 + 1
    sharded = assign_shards(
        points_df, target_bytes=target_bytes, dimensions=["x", "y"], size=F.col("size")
    )
    expected = {
        point[0]: shard
        for shard, leaf in enumerate(build_reference_leaves(points, 5))
        for point in leaf
    }
    assert collect_by_key(sharded, "doc_id", "shard") == expected
    assert_gapless(sharded.collect())


def test_manifest_is_balanced_and_colocates_identical_texts(spark, medium_dir):
    manifest = queries.shard_manifest(spark, medium_dir)
    rows = manifest.join(queries.read_table(spark, medium_dir), "doc_id").collect()
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        assert (row.size, row.text_crc32) == (
            len(row.text.encode()) + 1,
            zlib.crc32(row.text.encode()),
        )
        shard_sizes[row.shard] += row.size
        shards_by_text[row.text].add(row.shard)
    assert sorted(shard_sizes) == list(range(8))
    assert max(shard_sizes.values()) < 1.1 * min(shard_sizes.values())
    assert len(shards_by_text) < len(rows)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert_gapless(rows)


def test_identical_rows_in_one_group_are_split_evenly_across_shards(spark, tmp_path):
    sharded = assign_shards(
        make_documents_df(spark, ["same"] * 400), shards=4, group=F.col("text")
    )
    write_shards(sharded, str(tmp_path / "shards"))
    assert values(
        spark.read.parquet(str(tmp_path / "shards")), "shard"
    ) == dict.fromkeys(range(4), 100)


@pytest.mark.parametrize("grouped", [False, True])
def test_edge_case_rows_keep_their_columns_and_get_unique_slots(spark, grouped):
    docs = make_edge_case_documents_df(spark)
    sharded = assign_shards(docs, shards=3, group=F.md5("text") if grouped else None)
    assert values(sharded.drop("shard", "slot")) == values(docs.drop("shard", "slot"))
    assert set(values(sharded, "shard")) <= {0, 1, 2}
    assert_gapless(sharded.collect())


def test_handles_empty_input_and_rejects_conflicting_arguments(spark):
    empty_df = make_documents_df(spark, [])
    assert assign_shards(empty_df, target_bytes=10).isEmpty()
    with pytest.raises(ValueError, match="either"):
        assign_shards(empty_df, shards=2, target_bytes=10)


def test_split_lookup_uses_broadcast_hash_join_at_every_tree_level(spark, monkeypatch):
    original_number_rows = sharding.number_rows
    plans = []

    def number_rows_spy(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_number_rows(df, *args, **kwargs)

    monkeypatch.setattr(sharding, "number_rows", number_rows_spy)
    assert values(
        assign_shards(make_documents_df(spark, ["text"] * 8), shards=4), "shard"
    ) == dict.fromkeys(range(4), 2)
    (plan,) = plans
    assert "NestedLoop" not in plan
    assert plan.count("BroadcastHashJoin") == 2
