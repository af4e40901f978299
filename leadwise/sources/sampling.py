"""Detect a stored table's hot (skewed) values using a sample of bounded cost."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadwise.operators.joins import with_hot_values
from leadwise.session import shuffle_partitions

# Approximate on-disk budgets: the total size of the files to scan, and the size of the rows to
# sample from them per potential hot value.
SCANNED_BYTES = 16 * 2**30
_SAMPLED_BYTES = 5 * 2**10

# During sorts and joins, rows take up many times their compressed on-disk size.
STORED_BYTES_PER_BUCKET = 6 * 2**20


def hot_threshold_divisor(spark: SparkSession) -> int:
    """Return N such that a value is hot above 1/N of all rows: 2%, or two partitions if smaller."""
    return max(50, shuffle_partitions(spark) // 2)


def _estimate_size_bytes(scan_df: DataFrame) -> int:
    return int(scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def is_large(scan_df: DataFrame) -> bool:
    """Return whether a table read directly from files exceeds Spark's broadcast threshold."""
    sql_conf = scan_df.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(scan_df) > max(sql_conf.autoBroadcastJoinThreshold(), 0)


def estimate_bucket_count(*dfs: DataFrame) -> int:
    """Estimate, from source file sizes, how many buckets a join needs for each to fit in memory.

    Adaptive query execution cannot split a bucket, so the count must scale with table size.
    """
    spark = dfs[0].sparkSession
    default_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    leaves = [df._jdf.queryExecution().analyzed().collectLeaves() for df in dfs]
    sizes = [
        nodes.apply(i).stats().sizeInBytes()
        for nodes in leaves
        for i in range(nodes.size())
    ]
    total_bytes = sum(size for size in map(int, sizes) if size < default_size)
    return max(
        math.ceil(total_bytes / STORED_BYTES_PER_BUCKET), shuffle_partitions(spark)
    )


def sample_if_large(scan_df: DataFrame) -> DataFrame | None:
    """Sample rows from evenly spaced files (at least one) of a table read directly from files.

    Return None if the table is small enough to broadcast, since its joins cannot be skewed.
    """
    if not is_large(scan_df):
        return None
    spark = scan_df.sparkSession
    size_bytes = _estimate_size_bytes(scan_df)
    file_names = sorted(path.rpartition("/")[2] for path in scan_df.inputFiles())
    # Step backwards to avoid starting at the first file, which Spark writes even when it is empty.
    selected_files = file_names[:: -math.ceil(size_bytes / SCANNED_BYTES)]
    if len(selected_files) < len(file_names):
        scan_df = scan_df.filter(col("_metadata.file_name").isin(selected_files))
    scan_bytes = size_bytes * len(selected_files) / len(file_names)
    return scan_df.sample(
        min(_SAMPLED_BYTES * hot_threshold_divisor(spark) / scan_bytes, 1.0), seed=0
    )


def find_hot_values(
    sample_df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str | None]]:
    """Return each column's hot values from a top-k sketch, most frequent first; may include null."""
    divisor = hot_threshold_divisor(sample_df.sparkSession)
    top_k_exprs = [
        f"approx_top_k({name}, {divisor}, {max(10_000, 8 * divisor)}) AS {name}"
        for name in columns
    ]
    stats = sample_df.selectExpr("count(*) AS row_count", *top_k_exprs).first()
    return {
        name: [
            value for value, count in stats[name] if count * divisor > stats.row_count
        ]
        for name in columns
    }


def with_sampled_hot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Annotate a newly written table with its hot values, if it is large enough for skew to matter."""
    sample_df = sample_if_large(df) if columns else None
    return (
        df
        if sample_df is None
        else with_hot_values(df, find_hot_values(sample_df, columns))
    )
