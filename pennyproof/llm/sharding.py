"""Partition rows into size-balanced shards clustered by metadata, using a k-d tree and only built-in functions.

Each node is split along its widest dimension at the byte-weighted median, so a reader filtering by language,
source or length range opens few shards. The tree is built level by level on a narrow projection of the rows,
and every broadcast table has at most one row per shard or per shuffle partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pennyproof.operators.execution import materialize_as_parquet
from pennyproof.operators.ranking import number_rows
from pennyproof.session import working_folder

DIMENSIONS = ("lang", "source", "n_chars")
MAX_SHARDS = 1 << 20
# Groups larger than this fraction of a shard would cause skew, so their rows are assigned individually.
MAX_GROUP_SHARE = 0.25


def stored_size(text: Column | str = "text") -> Column:
    """Return a text's size in UTF-8 bytes (zero if null), plus one for the separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def assign_shards(
    docs: DataFrame,
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Assign each row of `docs` a `shard` and a consecutive `slot` within it, both zero-based.

    Nodes are split until they reach `target_bytes`, or the total size divided by `shards`. A node that needs an
    odd number of shards is split proportionally instead of in half. Each split is within half a row or group of
    its target; with few or very large rows a shard may be empty. `size` is a row's positive weight and defaults
    to `stored_size`. Rows with the same non-null `group` are co-located with the one that sorts first.

    Dimension width is the range for numeric columns and the distinct count otherwise, relative to the full dataset.
    Ties go to the earlier dimension. Nulls sort first. Rows with equal values are ordered by a hash of ID and size,
    so hot sources are split too. Only duplicate rows cannot be separated; each still gets its own slot. Existing
    `shard` or `slot` columns are replaced. Empty input produces empty output.
    """
    if (target_bytes is None) == (shards is None) or (
        shards if target_bytes is None else target_bytes
    ) < 1:
        raise ValueError(
            "Give either a positive target_bytes or a positive number of shards."
        )
    size = stored_size() if size is None else size
    is_numeric = [
        isinstance(field.dataType, NumericType)
        for field in docs.select(*dimensions).schema
    ]
    coordinates = F.array(*map(_coordinate, dimensions, is_numeric))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.struct(
            coordinates.alias("at"), F.xxhash64("doc_id", size).alias("tie")
        ).alias("point"),
        size.alias("bytes"),
        (F.lit(0) if group is None else group).alias("group"),
    )
    with working_folder(docs.sparkSession, "sharding") as work_dir:
        projected = materialize_as_parquet(rows.drop("row"), work_dir)
        total_bytes, *global_widths = projected.agg(
            F.coalesce(F.sum("bytes"), F.lit(0)), *_dimension_widths(is_numeric)
        ).first()
        shards = shards or max(-(-total_bytes // target_bytes), 1)
        if shards > MAX_SHARDS:
            raise ValueError(
                f"{shards} shards are more than the {MAX_SHARDS} that the tree may have."
            )
        if group is not None:
            anchors = materialize_as_parquet(
                _get_group_anchors(projected, MAX_GROUP_SHARE * total_bytes / shards),
                work_dir,
            )
            anchored = rows.join(anchors, "group", "left").select(
                "row", F.coalesce("home", "point").alias("point"), "bytes"
            )
            rows = projected = materialize_as_parquet(anchored, work_dir)

        # A node covers `span` shards starting at `shard`. The root's 0 is computed per row because Spark would
        # constant-fold a literal out of the join with the splits and plan a nested loop join.
        root = {"shard": F.pmod("point.tie", 1).cast("int"), "span": F.lit(shards)}
        points = (
            projected.groupBy("point")
            .agg(F.sum("bytes").alias("bytes"))
            .withColumns(root)
        )
        rows = rows.withColumns(root)
        for _ in range((shards - 1).bit_length()):
            points = materialize_as_parquet(
                _partition_by_widest_axis(
                    points.filter("span > 1"), is_numeric, global_widths
                ),
                work_dir,
            )
            splits = materialize_as_parquet(_compute_weighted_medians(points), work_dir)
            points, rows = _assign_child_nodes(
                points.drop("axis", "slice"), splits
            ), _assign_child_nodes(rows, splits)
        numbered = number_rows(
            rows.select("row", "shard", "point.tie"),
            ["tie"],
            "slot",
            restart_on="shard",
        )

    input_cols = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    )
    return numbered.select(*input_cols, "shard", (F.col("slot") - 1).alias("slot"))


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _coordinate(dimension: str, is_numeric: bool) -> Column:
    """Encode a value in the struct type shared by all dimensions, preserving its sort order."""
    number, label = (
        (F.col(dimension), F.lit(None))
        if is_numeric
        else (F.lit(None), F.col(dimension))
    )
    return F.struct(
        number.cast("double").alias("number"), label.cast("string").alias("label")
    )


def _dimension_widths(is_numeric: Sequence[bool]) -> list[Column]:
    values = [F.col("point.at")[axis] for axis in range(len(is_numeric))]
    return [
        (
            F.max(value["number"]) - F.min(value["number"])
            if numeric
            else F.approx_count_distinct(F.xxhash64(value)) - 1
        )
        for value, numeric in zip(values, is_numeric)
    ]


def _axis_sort_key() -> Column:
    return F.struct(
        F.get("point.at", "axis").alias("value"), F.col("point.tie").alias("tie")
    )


def _get_group_anchors(rows: DataFrame, max_bytes: float) -> DataFrame:
    should_colocate = (F.count("*") > 1) & (F.sum("bytes") <= max_bytes)
    groups = rows.groupBy("group").agg(
        F.min("point").alias("home"), should_colocate.alias("is_tied")
    )
    return groups.filter("is_tied").select("group", "home")


def _partition_by_widest_axis(
    points: DataFrame, is_numeric: Sequence[bool], global_widths: Sequence
) -> DataFrame:
    """Range-partition points by node and along its widest `axis`, recording the partition ID as `slice`."""
    relative_widths = (
        F.try_divide(width, F.lit(global_width or 0))
        for width, global_width in zip(_dimension_widths(is_numeric), global_widths)
    )
    nodes = points.groupBy("shard").agg(
        F.array(*(F.coalesce(width, F.lit(0.0)) for width in relative_widths)).alias(
            "widths"
        )
    )
    axes = nodes.select(
        "shard",
        (F.array_position("widths", F.array_max("widths")) - 1)
        .cast("int")
        .alias("axis"),
    )
    partitioned = points.join(F.broadcast(axes), "shard").repartitionByRange(
        "shard", _axis_sort_key()
    )
    return partitioned.withColumn("slice", F.spark_partition_id())


def _compute_weighted_medians(points: DataFrame) -> DataFrame:
    """Return each node's `axis`, weighted `median` and whether it `goes_left`. Sorts only the median's partition."""

    def find_row_at_target(df: DataFrame, sort_key: Column) -> DataFrame:
        preceding_bytes = F.sum("bytes").over(
            Window.partitionBy("shard").orderBy(sort_key)
        ) - F.col("bytes")
        return df.withColumn("mark", F.col("mark") - preceding_bytes).filter(
            "mark BETWEEN 1 AND bytes"
        )

    weight = F.sum("bytes").alias("bytes")
    target_offset = F.ceil(
        F.sum("bytes").over(Window.partitionBy("shard"))
        * (F.expr("span div 2") / F.col("span"))
    )
    partition_sizes = (
        points.groupBy("shard", "span", "slice")
        .agg(weight)
        .withColumn("mark", target_offset)
    )
    median_partitions = find_row_at_target(partition_sizes, F.col("slice")).select(
        "shard", "slice", "mark"
    )
    candidates = points.join(F.broadcast(median_partitions), ["shard", "slice"])
    candidate_weights = candidates.groupBy(
        "shard", "axis", "mark", _axis_sort_key().alias("median")
    ).agg(weight)
    goes_left = (2 * F.col("mark") > F.col("bytes")).alias("goes_left")
    return find_row_at_target(candidate_weights, F.col("median")).select(
        "shard", "axis", "median", goes_left
    )


def _assign_child_nodes(rows: DataFrame, splits: DataFrame) -> DataFrame:
    """Assign each row to a child of its node. A leaf has no split and an empty left half, so its rows are unchanged."""
    is_left = (_axis_sort_key() < F.col("median")) | (
        F.col("goes_left") & (_axis_sort_key() == F.col("median"))
    )
    left_span = F.shiftright("span", 1)
    child = {
        "shard": F.when(is_left, F.col("shard")).otherwise(F.col("shard") + left_span),
        "span": F.when(is_left, left_span).otherwise(F.col("span") - left_span),
    }
    return (
        rows.join(F.broadcast(splits), "shard", "left")
        .withColumns(child)
        .select(rows.columns)
    )
