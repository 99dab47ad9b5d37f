"""Tests that the generic operators match naive reference implementations and distribute hot keys across partitions."""

import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from pennyproof.functions.money import percent
from pennyproof.operators.dedup import deduplicate, find_duplicate_keys, sort_key
from pennyproof.operators.joins import (
    fits_broadcast,
    equi_join,
    lookup,
    prefilter_by_key_bitmap,
    split_by_key_bitmap,
)
from pennyproof.operators.ranking import compute_lower_medians, number_rows
from pennyproof.operators.reshape import create_literal_df, build_date_spine
from pennyproof.operators.sampling import stratified_sample
from tests.support import NO_BROADCAST_SETTINGS, day, collect_by_key, settings, values


@pytest.fixture
def large(spark):
    with settings(spark, NO_BROADCAST_SETTINGS):
        yield spark


def nulls_last_key(*parts):
    return [(part is None, part) for part in parts]


def test_percent_rounds_half_away_from_zero_exactly_once(spark):
    just_below_half = (5 * 10**11 - 1, 10**15)
    pairs = [
        (part, whole) for whole in (3, 16, 400, 2000, -2000) for part in range(-40, 41)
    ] + [just_below_half]
    with localcontext(prec=50):
        expected = Counter(
            (Decimal(100 * a) / b).quantize(Decimal("0.1"), ROUND_HALF_UP)
            for a, b in pairs
        )
    df = create_literal_df(
        spark, "part bigint, whole bigint", [*pairs, (1, 0), (None, 1)]
    )
    assert values(
        df.select(percent("part", "whole", 20).alias("pct")), "pct"
    ) == expected + Counter({None: 2})


def test_deduplicate_and_sort_key_select_lowest_row_with_nulls_last(large):
    rng = random.Random(1)
    keys = [None, *range(40)]
    rows = [
        (key, rng.choice([None, 1, 2]), rng.choice([None, "a", "B"]))
        for key in keys * 4
    ]
    expected = Counter(
        min(
            (row for row in rows if row[0] == key), key=lambda row: nulls_last_key(*row)
        )
        for key in keys
    )
    df = create_literal_df(large, "key int, a int, b string", rows)
    assert values(deduplicate(df, "key", ["a", "b"])) == expected
    min_rows_df = df.groupBy("key").agg(F.min(sort_key(["a", "b"])).alias("row"))
    assert values(min_rows_df, "key", "row.a", "row.b") == expected


def test_find_duplicate_keys_counts_duplicates_including_null_keys(spark):
    df = create_literal_df(spark, "key string", [("a",)] * 3 + [("b",)] + [(None,)] * 2)
    assert collect_by_key(find_duplicate_keys(df, "key"), "key", "copies") == {
        "a": 3,
        None: 2,
    }


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(large, how, nulls_match):
    keys = ["hot", "hot", None, "x", "y"] * 9
    fact_df = create_literal_df(
        large, "key string, n int", [(key, n % 3) for n, key in enumerate(keys)]
    )
    dim_df = create_literal_df(
        large,
        "key string, label int",
        [("hot", 1), ("hot", 2), (None, 3), ("x", 4), ("z", 5)],
    )
    join_condition = (
        fact_df.key.eqNullSafe(dim_df.key) if nulls_match else fact_df.key == dim_df.key
    )
    assert not fits_broadcast(dim_df)
    expected_df = fact_df.join(dim_df, join_condition, how).drop(dim_df.key)
    assert values(
        lookup(fact_df, dim_df, ["key"], how, nulls_match=nulls_match)
    ) == values(expected_df)


@pytest.mark.parametrize("nulls_match", [False, True])
def test_salting_only_hot_keys_matches_unsalted_join(large, nulls_match):
    fact_df = large.range(3000, numPartitions=7).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 700), 0) AS key"
    )
    counts_df = fact_df.groupBy("key").count()
    salted_df = lookup(
        fact_df, counts_df, ["key"], nulls_match=nulls_match, weight="count"
    )
    assert values(salted_df) == values(
        equi_join(fact_df, counts_df, ["key"], nulls_match=nulls_match)
    )


@pytest.mark.parametrize("weight", [None, "label"])
def test_salted_lookup_distributes_identical_rows_across_partitions(large, weight):
    fact_df = large.range(3200, numPartitions=32).select(
        F.col("id").cast("string").substr(9, 1).alias("key")
    )
    joined_df = lookup(
        fact_df,
        create_literal_df(large, "key string, label int", [("", 1)]),
        ["key"],
        weight=weight,
    )
    rows_per_partition = values(
        joined_df.select("*", F.spark_partition_id().alias("task"))
    )
    assert rows_per_partition.total() == 3200
    assert max(rows_per_partition.values()) <= 3200 / 3


def test_salted_lookup_does_not_drop_or_duplicate_rows_when_shuffle_output_is_lost(
    large,
):
    fact_df = (
        large.range(3000, numPartitions=4)
        .repartition(12, "id")
        .selectExpr("id", "id % 2 AS key")
    )
    row_iter = lookup(
        fact_df, large.range(2).toDF("key"), ["key"], "inner"
    ).toLocalIterator()
    rows_before_failure = [next(row_iter) for _ in range(1000)]
    spark_env = large._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(row.id for row in [*rows_before_failure, *row_iter]) == list(
        range(3000)
    )


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives(large):
    df = large.range(50_000).select(
        F.nullif(F.col("id").cast("string"), F.lit("0")).alias("key")
    )
    batch_df = df.filter("key IS NULL OR key LIKE '%7'")
    candidates = values(prefilter_by_key_bitmap(df, batch_df, "key"))
    matches = values(batch_df)
    assert matches <= candidates
    assert candidates.total() < 1.01 * matches.total()


def test_bitmap_split_preserves_all_rows_and_never_matches_null_keys(spark):
    df = spark.range(1000).selectExpr("nullif(id, 0) AS key", "id AS word")
    candidates_df, unmatched_df = split_by_key_bitmap(df, df.filter("word < 10"), "key")
    assert values(candidates_df, "key") == Counter(range(1, 10))
    assert values(candidates_df) + values(unmatched_df) == values(df)


def test_lookup_rejects_join_types_that_expose_salt_replicas(spark):
    with pytest.raises(ValueError, match="full"):
        lookup(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("restart_on", [None, "label"])
def test_number_rows_is_consecutive_across_partitions(large, restart_on):
    rng = random.Random(2)
    rows = [
        (rng.choice(["a", "a", "b", None]), rng.choice([None, 7, rng.randrange(1000)]))
        for _ in range(600)
    ]
    group_counts = Counter()
    expected = Counter()
    for label, value in sorted(rows, key=lambda row: nulls_last_key(row[1], row[0])):
        group = label if restart_on else "all"
        group_counts[group] += 1
        expected[label, value, group_counts[group]] += 1
    df = create_literal_df(large, "label string, value int", rows)
    order_by = [F.asc_nulls_last("value"), F.asc_nulls_last("label")]
    assert values(number_rows(df, order_by, "place", restart_on)) == expected


def test_number_rows_distributes_identical_rows_across_partitions(large):
    duplicates_df = large.range(3200, numPartitions=32).select(
        (F.col("id") < 0).alias("same")
    )
    numbered_rows = (
        number_rows(duplicates_df, ["same"], "place")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row.place for row in numbered_rows) == list(range(1, 3201))
    assert max(Counter(row.task for row in numbered_rows).values()) <= 3200 / 3


def test_lower_medians_are_exact(large):
    rng = random.Random(3)
    samples = {
        "single": [5],
        "even": [1, 2, 3, 4],
        "one common value": [9] * 300 + list(range(100, 400)),
        "wide": [rng.randrange(10**15) for _ in range(999)],
        None: [rng.randrange(20) for _ in range(500)],
    }
    rows = [
        (group, value, n)
        for group, sample in samples.items()
        for value, n in Counter(sample).items()
    ]
    medians_df = compute_lower_medians(
        create_literal_df(large, "name string, value bigint, n bigint", rows),
        ["name"],
        "value",
        "n",
    )
    expected = {
        group: (len(sample), sorted(sample)[(len(sample) - 1) // 2])
        for group, sample in samples.items()
    }
    assert collect_by_key(medians_df, "name", "n", "median") == expected


@pytest.mark.parametrize(
    ("dates", "days"), [([None], 0), ([day(1)], 1), ([day(1200), None, day(1)], 1200)]
)
def test_date_spine_covers_full_date_range(spark, dates, days):
    spine_df = build_date_spine(
        create_literal_df(spark, "d date", [(d,) for d in dates]), "d", "day"
    )
    assert values(spine_df, "day") == Counter(day(n + 1) for n in range(days))


def test_stratified_sample_fills_each_quota_regardless_of_partitioning(spark):
    rows = (
        [("big", n) for n in range(200)]
        + [("small", 1), ("small", 1), ("small", None)]
        + [(None, 4)] * 50
    )
    df = create_literal_df(spark, "stratum string, n int", rows)
    sample_df = stratified_sample(df, ["stratum"], size=10, seed=1)
    assert values(sample_df, "stratum", "stratum_rows") == {
        ("big", 200): 10,
        ("small", 3): 3,
        (None, 50): 10,
    }
    assert values(sample_df, "stratum", "n") <= Counter(rows)
    assert values(
        stratified_sample(df.repartition(5), ["stratum"], 10, seed=1)
    ) == values(sample_df)
    assert values(stratified_sample(df, ["stratum"], 10, seed=2)) != values(sample_df)


def test_stratified_sample_selects_each_duplicate_row_with_equal_probability(spark):
    # In each of 600 strata, 20 of the 60 rows are duplicates. Their count in a sample of 6 should be hypergeometric.
    df = spark.range(600 * 60).selectExpr(
        "id div 60 AS stratum", "greatest(id % 60 - 19, 0) AS n"
    )
    duplicates_by_stratum = values(
        stratified_sample(df, ["stratum"], size=6, seed=1).filter("n = 0"), "stratum"
    )
    sampled_counts = [duplicates_by_stratum[stratum] for stratum in range(600)]
    assert sum(sampled_counts) / 600 == pytest.approx(2, abs=0.15)
    assert sum((n - 2) ** 2 for n in sampled_counts) / 600 == pytest.approx(
        6 * (1 / 3) * (2 / 3) * 54 / 59, abs=0.25
    )
