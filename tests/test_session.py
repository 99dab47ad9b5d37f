"""Tests that intermediate data on a cluster goes to the configured checkpoint directory, never to local disk."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from pennyproof.operators.execution import materialize, materialize_as_parquet
from pennyproof.session import (
    new_scratch_dir,
    get_checkpoint_dir,
    map_concurrently,
    working_folder,
)


def make_session_without_checkpoint_dir(master):
    spark = Mock()
    spark.conf.get.return_value = None
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.master = master
    return spark


def test_checkpoints_and_scratch_dirs_use_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3
    assert Path(new_scratch_dir(spark, "work")).parent == checkpoint_dir
    assert new_scratch_dir(spark, "work") != new_scratch_dir(spark, "work")


def test_working_folder_deletes_only_its_own_data_on_exit(spark):
    unrelated_df = materialize_as_parquet(spark.range(3))
    with working_folder(spark, "work") as work_dir:
        assert materialize_as_parquet(spark.range(2), work_dir).count() == 2
    assert not Path(work_dir).exists()
    assert unrelated_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session_without_checkpoint_dir("yarn"))


def test_local_mode_falls_back_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = make_session_without_checkpoint_dir("local[2]")
    checkpoint_dir = get_checkpoint_dir(spark)
    assert Path(checkpoint_dir).parent == tmp_path
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])
