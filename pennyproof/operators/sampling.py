"""Reproducible random sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennyproof.operators.joins import equi_join

_MANTISSA_BITS = 52


def _hash_to_exponential(*columns: Column) -> Column:
    """Hash the given columns to a deterministic draw from the standard exponential distribution."""
    bits = F.shiftrightunsigned(F.xxhash64(*columns), 64 - _MANTISSA_BITS)
    return -F.ln((bits + 0.5) / (1 << _MANTISSA_BITS))


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample `size` rows per stratum, or all rows if it has fewer, and add its row count as `stratum_rows`.

    Each row gets a random score derived from its values and the seed, and the lowest scores are selected, so the
    sample is independent of row order and partitioning. Duplicate rows are counted rather than numbered: the k-th
    smallest of n exponential scores exceeds the previous one by an exponential draw divided by n - k + 1. Only the
    lowest `size` scores per distinct row are generated, and each duplicate is as likely to be selected as any other row.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    fingerprint = F.xxhash64(
        F.lit(seed), *(field for name in df.columns for field in (F.isnull(name), name))
    )
    score = F.aggregate(
        F.sequence(F.lit(1), "_copy"),
        F.lit(0.0),
        lambda acc, k: acc
        + _hash_to_exponential(F.col("_fingerprint"), k) / (F.col("_copies") - k + 1),
    )
    sampled = (
        distinct_rows.withColumn("_fingerprint", fingerprint)
        .withColumn(
            "_copy", F.explode(F.sequence(F.lit(1), F.least("_copies", F.lit(size))))
        )
        .withColumn("_ticket", score)
        .withColumn(
            "_place",
            F.row_number().over(
                Window.partitionBy(*strata).orderBy("_ticket", *df.columns)
            ),
        )
        .filter(F.col("_place") <= size)
        .select(*df.columns)
    )
    stratum_sizes = distinct_rows.groupBy(*strata).agg(
        F.sum("_copies").alias("stratum_rows")
    )
    return equi_join(sampled, stratum_sizes, strata, nulls_match=True)
