"""Deterministic deduplication by key, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennyproof.operators.joins import BITMAP_WORDS

# Keys are counted by a 40-bit hash. A collision only costs an unnecessary comparison of the full keys.
_HASH_MASK = (1 << 40) - 1


def deduplicate(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per key, sorted ascending by `order_by` with nulls last. Null keys form one group.

    Spark applies the one-row limit on both sides of the shuffle, so even a heavily duplicated key
    shuffles only one row per input task.
    """
    window = Window.partitionBy(key).orderBy(
        *(F.asc_nulls_last(column) for column in order_by)
    )
    return (
        df.withColumn("_copy", F.row_number().over(window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def sort_key(order_by: Sequence[str]) -> Column:
    """Return a struct of the `order_by` columns that matches the sort order of `deduplicate`, for `min` and `<`."""
    return F.struct(
        *(
            field
            for name in order_by
            for field in (F.isnull(name).alias(f"no_{name}"), name)
        )
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicated values of `key`, including null, with their row counts as `copies`."""
    return df.groupBy(key).agg(F.count("*").alias("copies")).filter("copies > 1")


def split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split a table into rows whose key (including null) may be duplicated and rows whose key is definitely unique.

    Only a short hash of each key is shuffled. Duplicate hashes go into a fixed-size bitmap, with a false positive
    rate of about 1.5% per million duplicated keys. Each returned DataFrame scans the table separately.
    """
    duplicate_hashes = find_duplicate_keys(
        df.selectExpr(f"{_short_hash_sql(key)} AS _hash"), "_hash"
    )
    bitmap = duplicate_hashes.groupBy(
        F.expr(f"{_word_index_sql('_hash')} AS _word")
    ).agg(F.expr(f"bit_or({_bit_mask_sql('_hash')}) AS _bits"))
    in_bitmap = F.expr(_bitmap_contains_sql(key))
    return df.join(F.broadcast(bitmap), in_bitmap, "left_semi"), df.join(
        F.broadcast(bitmap), in_bitmap, "left_anti"
    )


def build_dedup_sql(table: str, key: str, order_by: Sequence[str]) -> str:
    """Build SQL equivalent to `deduplicate` that sorts only possible duplicates (see `split_duplicate_candidates`)."""
    order_by_sql = ", ".join(f"{column} NULLS LAST" for column in order_by)
    return f"""
        WITH given AS (SELECT * FROM {table}),
        hashes AS (SELECT {_short_hash_sql(key)} AS _hash FROM given),
        repeated AS (SELECT _hash FROM hashes GROUP BY _hash HAVING count(*) > 1),
        bitmap AS (SELECT {_word_index_sql("_hash")} AS _word, bit_or({_bit_mask_sql("_hash")}) AS _bits FROM repeated GROUP BY ALL),
        numbered AS (
            SELECT /*+ BROADCAST(bitmap) */ *, row_number() OVER (PARTITION BY {key} ORDER BY {order_by_sql}) AS _copy
            FROM given LEFT SEMI JOIN bitmap ON {_bitmap_contains_sql(key)})
        SELECT /*+ BROADCAST(bitmap) */ * FROM given LEFT ANTI JOIN bitmap ON {_bitmap_contains_sql(key)}
        UNION ALL
        SELECT * EXCEPT (_copy) FROM numbered WHERE _copy = 1"""


def _short_hash_sql(key: str) -> str:
    return f"(xxhash64({key}) & {_HASH_MASK})"


def _word_index_sql(hash_expr: str) -> str:
    return f"(shiftright({hash_expr}, 6) & {BITMAP_WORDS - 1})"


def _bit_mask_sql(hash_expr: str) -> str:
    return f"shiftleft(1L, CAST({hash_expr} & 63 AS INT))"


def _bitmap_contains_sql(key: str) -> str:
    return f"_word = {_word_index_sql(_short_hash_sql(key))} AND (_bits & {_bit_mask_sql(_short_hash_sql(key))}) != 0"
