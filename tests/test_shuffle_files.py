"""Tests that shuffle files from completed steps are removed from executor disks."""

import time
from pathlib import Path

from leadwise.session import trigger_shuffle_cleanup
from leadwise.sources.scratch import materialize


def test_shuffle_files_are_cleaned_up_after_write(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in disk_manager.localDirsString()
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    files_before = list_shuffle_files()
    materialized_df = materialize(spark.range(1000).repartition(3), "shuffled")
    trigger_shuffle_cleanup(spark)
    deadline = time.monotonic() + 60
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not list_shuffle_files() - files_before and materialized_df.count() == 1000
