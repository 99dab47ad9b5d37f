"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the full output of the previous one. All but the last preserve the input schema, including extra
columns, and empty input produces empty output. See each operator's documentation for edge-case handling.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA TARGET
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from pennyproof.llm.decontamination import drop_contaminated
from pennyproof.llm.mixing import mix_sources
from pennyproof.llm.near_duplicates import drop_near_duplicates
from pennyproof.llm.quality_rules import keep_good_documents
from pennyproof.llm.queries import SHARDS, read_table
from pennyproof.llm.sharding import assign_shards, write_shards
from pennyproof.operators.execution import materialize_as_parquet
from pennyproof.session import build_session, working_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Rules use only the row's text."""
    return keep_good_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of exact and near duplicates. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the token count. Null counts as a source."""
    return mix_sources(docs, annotate=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including duplicates, a `shard` and its own `slot`, overwriting those columns if present."""
    return assign_shards(docs, shards=SHARDS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized in the shared directory and deleted once the next has been written,
    so at most two outputs exist at a time and only the final one remains.
    """
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir)
    with ExitStack() as previous_stack:
        for name, stage in upstream_stages:
            with ExitStack() as current_stack:
                docs = materialize_as_parquet(
                    stage(spark, docs, sf_dir),
                    current_stack.enter_context(working_folder(spark, name)),
                )
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
        return materialize_as_parquet(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline and write its shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data), args.target)


if __name__ == "__main__":
    main()
