"""Test that text batches are limited by byte size without splitting individual texts."""

import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from leadwise.llm.workers import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    map_text_batches,
    release_driver_memory,
    shrink_executor_heaps,
)


@pytest.fixture(autouse=True)
def no_chosen_size(spark):
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    yield
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)


def batch_sizes(spark, count: int, text_length: int) -> list[int]:
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"size": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    texts_df = spark.range(count, numPartitions=1).selectExpr(
        f"rpad(id, {text_length}, 'x') AS text"
    )
    return [
        row.size
        for row in map_text_batches(texts_df, measure_batches, "size long").collect()
    ]


def test_batches_are_limited_by_byte_size(spark):
    sizes = batch_sizes(spark, 300, 100_000)
    assert sum(sizes) == 300 * 100_000 and max(sizes) <= BATCH_BYTES + 100_000


def test_text_larger_than_batch_limit_is_not_split(spark):
    assert batch_sizes(spark, 2, 2 * BATCH_BYTES) == [2 * BATCH_BYTES] * 2
    assert batch_sizes(spark, 0, 10) == []


def test_respects_batch_size_from_session_config(spark):
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, "64m")
    assert batch_sizes(spark, 100, 100_000) == [100 * 100_000]


def test_shrink_executor_heaps_triggers_full_gc(spark):
    collectors = (
        spark._jvm.java.lang.management.ManagementFactory.getGarbageCollectorMXBeans()
    )

    def count_full_gcs() -> int:
        old_gen_beans = (
            bean for bean in collectors if re.search("Old|MarkSweep", bean.getName())
        )
        return sum(bean.getCollectionCount() for bean in old_gen_beans)

    count_before = count_full_gcs()
    shrink_executor_heaps(spark)
    assert count_full_gcs() > count_before


def test_session_is_usable_after_releasing_driver_memory(spark):
    release_driver_memory(spark)
    assert spark.range(3).count() == 3
