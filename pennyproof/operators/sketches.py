"""Fixed-size, mergeable sketches for approximate aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8%, so an error of 5% is six standard errors away.
_DISTINCT_PRECISION = 14
_MAX_MERGE_TASKS = 256


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of the non-null values in a column of any type."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _DISTINCT_PRECISION
    )


def estimate_distinct_count(sketches: Column | str) -> Column:
    """Merge a group's sketches and return the approximate distinct count, or 0 if there are no values."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def build_partial_sketches(
    df: DataFrame, keys: Sequence[str], *sketches: Column
) -> DataFrame:
    """Pre-aggregate each group into at most `_MAX_MERGE_TASKS` rows of sketches for the caller to merge.

    Without this step a single task would merge a sketch from every input task, of which there can be
    hundreds of thousands.
    """
    salted = df.withColumn("_merger", F.spark_partition_id() % _MAX_MERGE_TASKS)
    return salted.groupBy(*keys, "_merger").agg(*sketches).drop("_merger")
