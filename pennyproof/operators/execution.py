"""Materialize DataFrames so that repeated reads do not recompute them."""

import uuid

from pyspark.sql import DataFrame

from pennyproof.session import get_checkpoint_dir

# Codec for stored and materialized tables. IDs make up most of their size, and Snappy compresses those poorly.
PARQUET_CODEC = "zstd"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Like `materialize`, but as Parquet: slower to write, but allows column pruning and size estimates for joins.

    If `parent_dir` is a `working_folder`, the data is deleted along with that folder.
    """
    path = (
        f"{parent_dir or get_checkpoint_dir(df.sparkSession)}/pinned-{uuid.uuid4().hex}"
    )
    df.write.parquet(path, compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, based on file sizes, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
