"""Report-building helpers: literal DataFrames, unpivoted measures and date spines."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame whose values are embedded in the plan, so reading it starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_measures(*summaries: DataFrame) -> DataFrame:
    """Unpivot single-row summaries into rows of `measure` (the column name) and `value`."""
    return union_by_name(
        summary.unpivot([], summary.columns, "measure", "value")
        for summary in summaries
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of all tables in one job, returning a single row with a column named after each table."""
    tagged = union_by_name(
        table.select(F.lit(index).alias("place"))
        for index, table in enumerate(tables.values())
    )
    return tagged.agg(
        *(
            F.count_if(F.col("place") == index).alias(name)
            for index, name in enumerate(tables)
        )
    )


def build_date_spine(df: DataFrame, date_column: str, output_column: str) -> DataFrame:
    """Return one row per day from the minimum to the maximum of `date_column`, or no rows if it has no dates."""
    date_range = df.agg(
        F.sequence(F.min(date_column), F.max(date_column)).alias("days")
    )
    return date_range.select(F.explode("days").alias(output_column))
