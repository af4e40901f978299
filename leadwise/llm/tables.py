"""Helpers for reading corpus tables and joining on skewed keys."""

import math
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    shiftrightunsigned,
    translate,
    xxhash64,
)

from leadwise.session import shuffle_partitions
from leadwise.sources.files import Location
from leadwise.sources.scratch import materialize

BROADCAST_BYTES = 32 << 20
ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`.

    A single file too small to split is repartitioned across all cores.
    """
    location = Location(spark, folder) / f"{name}.parquet"
    df = spark.read.parquet(location.path)
    size_bytes = location.file_size()
    if size_bytes is not None and size_bytes <= ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def num_partitions(total: int | None, per_partition: int) -> int:
    """Return the number of partitions needed for `total` units, with a minimum of one."""
    return max(1, math.ceil((total or 0) / per_partition))


def hash_partition_id(partition_count: int | Column, *keys: str | Column) -> Column:
    """Hash the keys to an id in [0, `partition_count`) that is stable across task retries."""
    return pmod(xxhash64(*keys), lit(partition_count)).cast("int")


def hash_fraction(*keys: str | Column) -> Column:
    """Hash the keys to a deterministic value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2**53


def sample_by_hash(rows: DataFrame, count: int, *keys: str | Column) -> DataFrame:
    """Return a deterministic sample of up to `count` rows, ordered by the hash of their keys.

    Rows are prefiltered by hash, or every task would send its top `count` rows to a single node.
    """
    candidates = rows.filter(hash_fraction(*keys) * rows.count() < 2 * count + 30)
    return candidates.orderBy(hash_fraction(*keys)).limit(count)


def text_or_empty(column: str) -> Column:
    """Cast a column to string, with null as "" and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def bytes_or_empty(column: str) -> Column:
    """Return a text column as UTF-8 bytes, with null as empty bytes."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _estimate_size_bytes(df: DataFrame) -> Column | None:
    """Build an aggregate that estimates in-memory size, or return None if any column is nested."""
    row_bytes = lit(16 * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype.startswith(("array", "map", "struct")):
            return None
        if dtype in ("string", "binary"):
            row_bytes += coalesce(octet_length(name), lit(0))
    return coalesce(F.sum(row_bytes), lit(0))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized table fits in `BROADCAST_BYTES`. False for nested schemas."""
    size_expr = _estimate_size_bytes(df)
    return size_expr is not None and df.agg(size_expr).first()[0] <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if fits_broadcast(df) else df


class MaterializedTable(NamedTuple):
    """A scratch table and the metrics collected while writing it."""

    rows: DataFrame
    count: int
    is_small: bool
    figures: list

    def for_join(self, derived_df: DataFrame | None = None) -> DataFrame:
        """Return the table, or `derived_df` if given, with a broadcast hint if the table is small.

        `derived_df` must be no larger than the table.
        """
        df = self.rows if derived_df is None else derived_df
        return broadcast(df) if self.is_small else df


def materialize_with_metrics(
    rows: DataFrame, label: str, *metrics: Column
) -> MaterializedTable:
    """Materialize `rows`, collecting the row count, size and aggregate `metrics` in the same job."""
    size_expr = _estimate_size_bytes(rows)
    observation = Observation()
    all_metrics = [
        F.count("*"),
        lit(False) if size_expr is None else size_expr <= BROADCAST_BYTES,
        *metrics,
    ]
    aliased_metrics = [
        metric.alias(f"figure{i}") for i, metric in enumerate(all_metrics)
    ]
    materialized_df = materialize(rows.observe(observation, *aliased_metrics), label)
    count, is_small, *metric_values = observation.get.values()
    return MaterializedTable(materialized_df, count, is_small, metric_values)


def skew_safe_left_join(
    rows: DataFrame, lookup: DataFrame | MaterializedTable, key: str, salt_column: str
) -> DataFrame:
    """Left join `rows`, which may be skewed, to a materialized lookup table with one row per key.

    A table too large to broadcast is joined on the key and a salt hashed from `salt_column`. Its
    rows are replicated only for the salts that occur with their key, so hot keys needn't be known
    in advance.
    """
    is_small = (
        lookup.is_small
        if isinstance(lookup, MaterializedTable)
        else fits_broadcast(lookup)
    )
    lookup = lookup.rows if isinstance(lookup, MaterializedTable) else lookup
    if is_small:
        return rows.join(broadcast(lookup), key, "left")
    salted_df = rows.withColumn(
        "_salt", hash_partition_id(shuffle_partitions(rows.sparkSession), salt_column)
    )
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup, key)
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def exclude_doc_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `ids`, preserving the input columns."""
    excluded_ids = materialize_with_metrics(
        ids.select("doc_id"), "unwanted-ids"
    ).for_join()
    return documents.join(excluded_ids, "doc_id", "left_anti").select(documents["*"])
