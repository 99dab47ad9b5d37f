"""Row numbers and exact medians over groups too large for one task.

A window function would sort each group in a single task. These operators instead split the rows into evenly
sized range partitions and run the window only over the partition sizes. The range boundaries are sampled,
so the partitioned rows are materialized before anything depends on them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennyproof.operators.execution import materialize, materialize_as_parquet
from pennyproof.operators.joins import lookup


def _slice_offset(*group_columns: str) -> Column:
    return F.sum("_size").over(
        Window.partitionBy(*group_columns).orderBy("_slice")
    ) - F.col("_size")


def number_rows(
    frame: DataFrame,
    order: Sequence[Column | str],
    name: str,
    restart_on: str | None = None,
) -> DataFrame:
    """Add a column of unique, consecutive row numbers in the given order, starting at 1.

    `restart_on` names a column with a fixed set of values, each of which is numbered separately. Only one
    offset per shuffle partition and one per value is broadcast. Ties are broken by input partition ID,
    so a long run of equal rows is also split across partitions.
    """
    group_key = F.struct(restart_on) if restart_on else F.lit(0)
    sorted_df = materialize(
        frame.withColumns({"_group": group_key, "_origin": F.spark_partition_id()})
        .orderBy(*([restart_on] if restart_on else []), *order, "_origin")
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    offsets = (
        sorted_df.groupBy("_group", "_slice")
        .agg(F.count("*").alias("_size"), F.min("_place").alias("_first"))
        .select(
            "_group",
            "_slice",
            (_slice_offset("_group") - F.col("_first")).alias("_offset"),
        )
    )
    row_number = F.col("_place") + F.col("_offset") + 1
    return sorted_df.join(F.broadcast(offsets), ["_group", "_slice"]).select(
        *frame.columns, row_number.alias(name)
    )


def compute_lower_medians(
    histogram: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    weight_column: str,
) -> DataFrame:
    """Return each group's total weight and lower weighted `median`: the value at rank ceil(total weight / 2).

    `histogram` has one row per group and distinct value, so even a very frequent value is a single row. Only the
    range partition containing a group's median is sorted.
    """
    partitioned_df = materialize(
        histogram.repartitionByRange(value_column).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    median_partitions = materialize_as_parquet(
        partitioned_df.groupBy(*group_columns, "_slice")
        .agg(F.sum(weight_column).alias("_size"))
        .withColumn("_total", F.sum("_size").over(Window.partitionBy(*group_columns)))
        .withColumn(
            "_wanted", F.expr("(_total + 1) div 2") - _slice_offset(*group_columns)
        )
        .filter("_wanted BETWEEN 1 AND _size")
    )
    return (
        lookup(
            partitioned_df,
            median_partitions,
            [*group_columns, "_slice"],
            "inner",
            nulls_match=True,
        )
        .withColumn(
            "_reached",
            F.sum(weight_column).over(
                Window.partitionBy(*group_columns, "_slice").orderBy(value_column)
            ),
        )
        .filter(
            F.col("_wanted").between(
                F.col("_reached") - F.col(weight_column) + 1, F.col("_reached")
            )
        )
        .select(
            *group_columns,
            F.col("_total").alias(weight_column),
            F.col(value_column).alias("median")
        )
    )
