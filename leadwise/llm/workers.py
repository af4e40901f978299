"""Helpers for running Arrow code in Spark tasks without memory growth across jobs.

Spark reuses Python workers, and their allocators retain freed pages. Unless that memory is
released explicitly, each worker stays at its peak memory usage. The same applies to Spark's JVMs.
"""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import java_method, lit

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def get_overhead_bytes_per_core(conf: SparkConf) -> int:
    """Return the non-heap memory per executor core in bytes, or 0 if it is not configured."""
    config_keys = "spark.executor.pyspark.memory", "spark.executor.memoryOverhead"
    pyspark_bytes, overhead_bytes = (
        conf._jconf.getSizeAsMb(key, "0") << 20 for key in config_keys
    )
    cores = int(conf.get("spark.executor.cores", "0"))
    return cores and (pyspark_bytes or overhead_bytes) // cores


def release_memory() -> None:
    """Release unused memory held by the Arrow and libc allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def release_driver_memory(spark: SparkSession) -> None:
    """Release unused memory in the driver's Python process and, if supported, in its JVM.

    Compiling generated code for many query plans leaves the JVM holding hundreds of megabytes of
    freed native memory.
    """
    gc.collect()
    release_memory()
    jvm = spark._jvm
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    mbean_name = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    # The MBean server's class is internal to the JVM, so call it through its public interface.
    interface = jvm.java.lang.Class.forName("javax.management.MBeanServerConnection")
    methods = {method.getName(): method for method in interface.getMethods()}

    def call_mbean_server(method_name: str, *args: object) -> object:
        return methods[method_name].invoke(
            mbean_server, jvm.java.util.ArrayList([mbean_name, *args]).toArray()
        )

    operations = (
        call_mbean_server("getMBeanInfo").getOperations()
        if call_mbean_server("isRegistered")
        else []
    )
    if any(operation.getName() == "systemTrimNativeHeap" for operation in operations):
        call_mbean_server("invoke", "systemTrimNativeHeap", None, None)


def shrink_executor_heaps(spark: SparkSession) -> None:
    """Shrink executor heaps by triggering a full GC from a job with one task per core.

    A JVM rarely returns memory to the operating system outside a full GC. Without one, a heap that
    grew during one step's sorts stays at that size and competes with the next step's Python workers.
    """
    cores = spark.sparkContext.defaultParallelism
    collect_garbage = java_method(lit("java.lang.System"), lit("gc"))
    spark.range(cores, numPartitions=cores).select(collect_garbage).collect()


def release_memory_and_return(result: pa.Table) -> pa.Table:
    """Release the memory used to compute a group's result, then return the result unchanged."""
    release_memory()
    return result


def map_text_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` over rows containing full texts, releasing memory at the end of each task.

    Several copies of each batch are held off-heap and in Python, so `BATCH_BYTES_CONFIG_KEY` is set
    to `BATCH_BYTES` unless the session already configures it. Texts over the limit are not split.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)
