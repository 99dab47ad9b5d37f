"""Spark session defaults and helpers for the shared checkpoint and scratch directories."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings affect performance and housekeeping only, not results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from `settings` or from spark-submit."""
    return (
        SparkSession.builder.appName("pennyproof")
        .config(map=SETTINGS | dict(settings or {}))
        .getOrCreate()
    )


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session tuned for small to medium inputs."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "1m",
        # Lets tasks reuse the code generated and compiled during query planning.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(local_settings | dict(settings or {}))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, made ready for checkpoints.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pennyproof-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no target directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch directory under the checkpoint directory and delete it recursively on exit."""
    scratch_dir = new_scratch_dir(spark, purpose)
    file_system, path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    try:
        yield scratch_dir
    finally:
        file_system.delete(path, True)


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and fully qualified Path for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so straggler tasks in one job do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run the given Spark jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
