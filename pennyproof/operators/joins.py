"""Join strategies for a large, skewed table and a smaller one."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennyproof.operators.execution import estimate_size_bytes, materialize_as_parquet

# `lookup` salts up to MAX_HOT_KEYS keys, allocating the salts among them in proportion to their row counts.
MAX_HOT_KEYS = 200
SALTS_PER_PARTITION = 4

# `lookup_in_place` broadcasts at most this many rows of a large dimension.
BROADCAST_ROWS = 250_000

# Number of 64-bit words in a key bitmap. Its broadcast has at most one row per word, about 64 MB as a hash table.
BITMAP_WORDS = 1 << 20


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a DataFrame is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def exceeds_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and the DataFrame exceeds the threshold."""
    return 0 < _get_broadcast_threshold(df) < estimate_size_bytes(df)


def should_use_shuffle_hash_join(df: DataFrame) -> bool:
    """Return whether a DataFrame exceeds the broadcast threshold but its average shuffle partition does not."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        exceeds_broadcast_threshold(df)
        and estimate_size_bytes(df) <= _get_broadcast_threshold(df) * num_partitions
    )


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on `keys`, keeping the left side's key columns. Set `nulls_match` for null-safe equality."""
    right_aliases = {key: f"_matched_{key}" for key in keys}
    condition = [
        F.equal_null(key, alias) if nulls_match else F.col(key) == F.col(alias)
        for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    weight: str | None = None,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension without sending all rows of a hot key to one task.

    A small dimension is broadcast. Otherwise hot keys are salted: their dimension rows are replicated, and each
    fact partition joins one replica. Salting by partition ID spreads even identical fact rows, and a retried
    task gets the same salt. Both sides then come directly from a shuffle, the only plan shape in which adaptive
    query execution splits any remaining skewed partitions.

    Hot keys are found by counting the facts. If that is expensive, pass rows with a similar key distribution as
    `traffic`, or set `weight` to a column of precomputed counts in a dimension with one row per key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the dimension's copies.")
    if fits_broadcast(dimension):
        return equi_join(
            facts, F.broadcast(dimension), keys, how, nulls_match=nulls_match
        )

    key_counts = (
        dimension
        if weight
        else (facts if traffic is None else traffic).groupBy(*keys).count()
    )
    salt_counts = _compute_hot_key_salts(
        key_counts.select(*keys, F.col(weight or "count").alias("_rows")), keys
    )

    def add_salt_count(df: DataFrame) -> DataFrame:
        return equi_join(df, F.broadcast(salt_counts), keys, nulls_match=True).fillna(
            {"_salt": 1}
        )

    salted_facts = add_salt_count(facts).withColumn(
        "_salt", F.spark_partition_id() % F.col("_salt")
    )
    replicated_dim = add_salt_count(dimension).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salt") - 1))
    )
    return equi_join(
        salted_facts, replicated_dim, [*keys, "_salt"], how, nulls_match=nulls_match
    ).drop("_salt")


def _compute_hot_key_salts(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    total_salts = SALTS_PER_PARTITION * int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = key_counts.orderBy(F.desc("_rows"), *keys).limit(MAX_HOT_KEYS)
    with_total = hot_keys.agg(
        F.collect_list(F.struct(*key_counts.columns)).alias("_each"),
        F.sum("_rows").alias("_all"),
    )
    num_salts = F.greatest(
        F.ceil(F.try_divide("_rows", "_all") * total_salts), F.lit(1)
    )
    return with_total.select(F.inline("_each"), "_all").select(
        *keys, num_salts.cast("int").alias("_salt")
    )


def lookup_in_place(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
    weight: str | None = None,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Perform a left `lookup` for facts that are cheaper to scan twice than to shuffle.

    If the dimension is too large to broadcast in full, only its hot keys are broadcast, up to the broadcast
    threshold and `BROADCAST_ROWS`. Facts with those keys are joined without a shuffle. Only the remaining facts,
    which have no hot keys, are shuffled. Key counts are computed eagerly.
    """
    if not exceeds_broadcast_threshold(dimension):
        return lookup(
            facts,
            dimension,
            keys,
            nulls_match=nulls_match,
            weight=weight,
            traffic=traffic,
        )

    joinable_dim = dimension if nulls_match else dimension.dropna(subset=list(keys))
    if weight:
        weighted_dim = joinable_dim.withColumn("_rows", F.zeroifnull(weight))
    else:
        # The full join adds a row of nulls for each key missing from the dimension, so it can also be a hot key.
        key_counts = (
            (facts if traffic is None else traffic)
            .groupBy(*keys)
            .agg(F.count("*").alias("_rows"))
        )
        weighted_dim = materialize_as_parquet(
            joinable_dim.join(key_counts, list(keys), "full").fillna({"_rows": 0})
        )
    is_hot = F.col("_rows") > _compute_hot_key_threshold(weighted_dim)
    hot_dim = weighted_dim.filter(is_hot).drop("_rows")
    cold_dim = weighted_dim.filter(~is_hot).drop("_rows")
    hot_joined = equi_join(facts, F.broadcast(hot_dim), keys, "inner", nulls_match=True)
    cold_facts = equi_join(
        facts, F.broadcast(hot_dim), keys, "left_anti", nulls_match=True
    )
    return hot_joined.unionByName(
        equi_join(cold_facts, cold_dim, keys, nulls_match=True)
    )


def _compute_hot_key_threshold(weighted_dim: DataFrame) -> int:
    """Return the row count above which a key is broadcast, or -1 if all keys fit.

    Collects one row per distinct count, which is at most about sqrt(2n) rows for n facts.
    """
    histogram = sorted(weighted_dim.groupBy("_rows").count().collect(), reverse=True)
    bin_sizes = [size for _, size in histogram]
    broadcast_capacity = (
        sum(bin_sizes)
        * _get_broadcast_threshold(weighted_dim)
        // max(estimate_size_bytes(weighted_dim), 1)
    )
    row_limit = min(max(broadcast_capacity, MAX_HOT_KEYS), BROADCAST_ROWS)
    return next(
        (
            count
            for (count, _), cumulative in zip(
                histogram, accumulate(bin_sizes), strict=True
            )
            if cumulative > row_limit
        ),
        -1,
    )


def split_by_key_bitmap(
    table: DataFrame, batch: DataFrame, key: str, *, nulls_match: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split a large table, without shuffling it, into rows whose key may be in `batch` and rows whose key is not.

    The batch's keys are hashed into a fixed-size bitmap. An exact join is still required, but it shuffles only the
    true matches and the false positives, about 1.5% of the table per million batch keys.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), BITMAP_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64(key), 64).cast("int")
    )
    bitmap = batch.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    in_bitmap = (word_index == bitmap["word"]) & (
        bitmap["bits"].bitwiseAND(bit_mask) != 0
    )
    if not nulls_match:
        in_bitmap &= F.col(key).isNotNull()
    return table.join(F.broadcast(bitmap), in_bitmap, "left_semi"), table.join(
        F.broadcast(bitmap), in_bitmap, "left_anti"
    )


def prefilter_by_key_bitmap(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Drop most rows of a large table whose key is not in `batch`. Null-safe, with no false negatives."""
    return (
        table
        if fits_broadcast(table)
        else split_by_key_bitmap(table, batch, key, nulls_match=True)[0]
    )


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large table with a null-safe semi-join to a single-column DataFrame of distinct keys."""
    (key,) = keys.columns
    return lookup(
        prefilter_by_key_bitmap(table, keys, key),
        keys,
        [key],
        "left_semi",
        nulls_match=True,
    )
