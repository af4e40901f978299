"""Tests for compression of stored tables."""

from pathlib import Path

import pyarrow.parquet as pq


def test_stored_tables_are_compressed_with_zstandard(spark, store):
    store.write(
        "orders", spark.range(100, numPartitions=1).selectExpr("string(id) AS po_no")
    )
    (file,) = Path(store.current("orders").path).glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
