"""Helpers for creating a Spark session and sharing it between concurrent jobs."""

import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Skew detection uses compressed size, and rows with the same key compress unusually well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    # Above 2,000 partitions Spark reports only average block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Bucketed tables are written with one sorted file per bucket, so joins can skip the sort.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.session.timeZone": "UTC",
    # A long training run needs only its latest checkpoint.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs and micro-batches reuse more stages than fit in the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each job uses one session. With a per-session class loader, tasks would recompile each stage
    # and query the driver for every class name that the compiler tries to resolve.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "leadwise", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, extended or overridden by `settings`."""
    config = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    A single action rarely keeps every executor busy, so overlapping them improves utilization.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
        return [future.result() for future in futures]


def trigger_shuffle_cleanup(spark: SparkSession) -> None:
    """Trigger driver garbage collection so Spark deletes the shuffle files of completed writes.

    Spark deletes them only after their plans are garbage collected, which may take many steps.
    """
    # Run a trivial job first, because the most recent plan survives a GC that directly follows it.
    spark.range(1, numPartitions=1).collect()
    spark._jvm.java.lang.System.gc()
    time.sleep(0.2)
    spark._jvm.java.lang.System.gc()


def counted(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return `df` and a function that gets its row count after a write, without an extra job."""
    observation = Observation()
    return (
        df.observe(observation, count("*").alias("rows")),
        lambda: observation.get["rows"],
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as fitted parameters, without running a job."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
