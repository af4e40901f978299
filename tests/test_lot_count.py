"""Test bucket count estimation, which scales with table size so each bucket fits in memory."""

import re
from leadwise.sources import sampling


def test_bucket_count_defaults_to_shuffle_partitions_when_size_is_unknown(
    spark, with_settings
):
    df = spark.createDataFrame(spark.sparkContext.parallelize([(1,)], 1), "row_id long")
    with with_settings({"spark.sql.shuffle.partitions": "5"}):
        assert sampling.estimate_bucket_count(df) == 5
