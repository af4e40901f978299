"""Equi-joins that stay parallel when join keys are skewed.

Skew is handled in two ways. Known hot keys are *salted*: their rows are spread across tasks, and
the matching rows from the other side are replicated to each. A column's hot values are recorded in
its metadata when a large export is read, and Spark preserves that metadata through projections,
joins and table writes. It is only a performance hint; wrong or missing values never change a
result. Any other skewed partition is left for adaptive query execution (AQE) to split.
"""

import json
import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from leadwise.operators.versions import key_not_null_sql, get_latest_per_key
from leadwise.session import shuffle_partitions
from leadwise.sources.scratch import materialize

PARTITION_ID = "_lot"

_HOT_VALUES_KEY = "hot_values"
_PARTITION_COUNT_KEY = "lot_count"
_JOIN_KEY_COLUMNS = ["_key_hash", "_key"]
_RIGHT_PREFIX = "_other_"
_TIER_RATIO = 4


def with_hot_values(
    rows: DataFrame, hot_values_by_column: Mapping[str, Sequence[str | None]]
) -> DataFrame:
    """Record each column's hot values, ordered most frequent first, in its metadata."""
    for name, values in hot_values_by_column.items():
        if values and name in rows.columns:
            rows = rows.withMetadata(name, {_HOT_VALUES_KEY: json.dumps(list(values))})
    return rows


def hot_values(rows: DataFrame, column: str) -> list[str | None]:
    """Return the hot values recorded in a column's metadata."""
    return json.loads(rows.schema[column].metadata.get(_HOT_VALUES_KEY, "[]"))


def _null_safe_isin(column: str, values: Sequence[str | None]) -> Column:
    return when(isnull(column), None in values).otherwise(col(column).isin(values))


def _salt_count(rows: DataFrame, key_cols: Sequence[str]) -> Column | None:
    """Return the number of salt values for each row's key, or None if no key is hot.

    A key is hot only if all its columns hold hot values. The nth most frequent value covers at most
    1/n of the rows, so it needs only 1/n of the tasks, which limits replication of the other side.
    """
    hot_values_by_column = {name: hot_values(rows, name) for name in key_cols}
    if not all(hot_values_by_column.values()):
        return None
    num_partitions = shuffle_partitions(rows.sparkSession)
    counts = []
    for name, values in hot_values_by_column.items():
        count, rank = lit(1), 1
        while tier := values[rank - 1 : _TIER_RATIO * rank - 1]:
            count = when(
                _null_safe_isin(name, tier), math.ceil(num_partitions / rank)
            ).otherwise(count)
            rank *= _TIER_RATIO
        counts.append(count)
    return least(lit(num_partitions), *counts)


def _join_key_exprs(
    key_cols: Sequence[str], is_salted: bool, prefix: str = ""
) -> list[Column]:
    """Return the join key expressions: a hash of the key columns and a struct of them.

    `prefix` is set for the right side of the join, whose key and salt columns are prefixed.
    """
    columns = [prefix + name for name in key_cols]
    key_hash = f"xxhash64({', '.join(columns)})"
    if is_salted:
        key_hash += f" ^ shiftleft({prefix}_salt, 1)"
    if prefix:
        # Structs with nulls in the same fields compare equal, so flip a hash bit to prevent a match.
        key_hash += f" ^ IF({key_not_null_sql(columns)}, 0, 1)"
    return [
        expr(key_hash),
        struct(*[col(prefix + name).alias(name) for name in key_cols]),
    ]


def _prefix_right_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.withColumnsRenamed({name: _RIGHT_PREFIX + name for name in columns})


def _equality_conditions(
    left: Sequence[Column], right: Sequence[Column]
) -> list[Column]:
    return [
        left_col == right_col for left_col, right_col in zip(left, right, strict=True)
    ]


def join_on(
    rows: DataFrame,
    other: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    hot_by: Sequence[str] = (),
) -> DataFrame:
    """Run a skew-aware `rows.join(other, key, how)` for an inner, left, semi or anti join.

    `rows` is the side that may be skewed. Its columns come first, then the non-key columns of
    `other`. Null keys never match. `hot_by` lists the key columns that cause the skew, if not all do.

    AQE splits a skewed join partition only if both sides come directly from a shuffle and no later
    stage relies on the join's partitioning. That rules out the most common case here: `other` was
    just aggregated by the key, or the result is about to be. Joining on a key hash and a key struct
    forces dedicated shuffles for the join. It also sorts by a single number rather than by
    near-identical document numbers, and stops the optimizer from inferring not-null filters that
    would evaluate key cleaning twice. Spark still broadcasts a side that it finds to be small.
    The hash and struct are computed inline, so they add no columns to any shuffle or sort.
    """
    key_cols = [key] if isinstance(key, str) else list(key)
    if (num_salts := _salt_count(rows, hot_by or key_cols)) is not None:
        # Derive the salt from ID columns, plus the partition ID in case there are none.
        # Unlike a random salt, both are deterministic across task retries.
        id_cols = [col(name) for name, dtype in rows.dtypes if dtype == "bigint"]
        rows = rows.withColumn(
            "_salt", pmod(xxhash64(spark_partition_id(), *id_cols), num_salts)
        )
        other = other.withColumn(
            f"{_RIGHT_PREFIX}_salt", explode(sequence(lit(0), num_salts - 1))
        )
    left_keys, right_keys = (
        _join_key_exprs(key_cols, num_salts is not None, prefix)
        for prefix in ("", _RIGHT_PREFIX)
    )
    joined = rows.join(
        _prefix_right_columns(other, key_cols),
        _equality_conditions(left_keys, right_keys),
        how,
    )
    return joined.drop(
        "_salt", *[_RIGHT_PREFIX + name for name in (*key_cols, "_salt")]
    )


def join_newest(
    rows: DataFrame, versions: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to the latest version of each key by `row_id`, omitting the version's `row_id`.

    If `rows` has no hot key to salt, deduplication and the join share one shuffle of `versions`.
    """
    if _salt_count(rows, key) is not None:
        return join_on(rows, get_latest_per_key(versions, key).drop("row_id"), key, how)
    right_keys = dict(
        zip(_JOIN_KEY_COLUMNS, _join_key_exprs(key, False, _RIGHT_PREFIX), strict=True)
    )
    right = _prefix_right_columns(versions, key).withColumns(right_keys)
    value_cols = versions.drop(*key, "row_id").columns
    latest = right.groupBy(_JOIN_KEY_COLUMNS).agg(
        *[max_by(name, "row_id").alias(name) for name in value_cols]
    )
    conditions = _equality_conditions(
        _join_key_exprs(key, False), [col(name) for name in _JOIN_KEY_COLUMNS]
    )
    return rows.join(latest, conditions, how).drop(*_JOIN_KEY_COLUMNS)


def has_hot_key(rows: DataFrame, key: Sequence[str]) -> bool:
    return all(hot_values(rows, name) for name in key)


def with_partition_id(
    rows: DataFrame, key: Sequence[str], num_partitions: int
) -> DataFrame:
    """Add `PARTITION_ID` by hashing each row's `key` into one of `num_partitions` partitions."""
    # Keep it non-nullable, or a join would push a null check down to the scan and clean every key again.
    partition_id = coalesce(pmod(xxhash64(*key), num_partitions).cast("int"), lit(0))
    return rows.withColumn(PARTITION_ID, partition_id).withMetadata(
        PARTITION_ID, {_PARTITION_COUNT_KEY: num_partitions}
    )


def lot_count(rows: DataFrame) -> int:
    """Return the partition count recorded by `with_partition_id`."""
    return rows.schema[PARTITION_ID].metadata[_PARTITION_COUNT_KEY]


def repartition_by_id(rows: DataFrame) -> DataFrame:
    """Repartition by `PARTITION_ID`, so joins and aggregations keyed on it need no further shuffle."""
    return rows.repartitionById(lot_count(rows), PARTITION_ID)


def join_copartitioned(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `join_on`, for co-partitioned inputs. Partitions can't be split, so no key may be hot."""
    left_keys, right_keys = (
        [*_join_key_exprs(key, False, prefix), col(prefix + PARTITION_ID)]
        for prefix in ("", _RIGHT_PREFIX)
    )
    joined = rows.join(
        _prefix_right_columns(other, [*key, PARTITION_ID]),
        _equality_conditions(left_keys, right_keys),
        how,
    )
    return joined.drop(*[_RIGHT_PREFIX + name for name in (*key, PARTITION_ID)])


def join_bucketed(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left `join_on` without shuffling the bucketed `table`.

    `table` must have one row per key, and `rows`, which may be a stream, must have a `row_id`. Keys
    must be trimmed strings. Buckets can't be split, so the few matches for hot keys are joined
    separately. Rows with a hot or null key then go through the bucketed join with a placeholder key
    that distributes them evenly and never matches.
    """
    value_cols = [name for name in table.columns if name not in (*key, "row_id")]
    lookup = table.select(*key, struct(*value_cols).alias("_found"))
    hot_values_by_column = {name: hot_values(rows, name) for name in key}
    left, skip_lookup, matched_values = (
        rows,
        ~expr(key_not_null_sql(key)),
        col("_found"),
    )
    if all(hot_values_by_column.values()):
        is_hot = reduce(
            and_,
            [col(name).isin(values) for name, values in hot_values_by_column.items()],
        )
        hot_lookup = materialize(
            lookup.filter(is_hot).toDF(*key, "_hot"), "hot-partners"
        )
        left = join_on(rows, hot_lookup, key, "left")
        skip_lookup, matched_values = skip_lookup | is_hot, coalesce(
            "_hot", matched_values
        )
    probe_keys = [when(skip_lookup, expr("concat(' ', row_id)")).otherwise(col(key[0]))]
    probe_keys += map(col, key[1:])
    table_key_cols = [f"_stored_{name}" for name in key]
    conditions = [
        probe_key == col(name)
        for probe_key, name in zip(probe_keys, table_key_cols, strict=True)
    ]
    joined = left.join(lookup.toDF(*table_key_cols, "_found"), conditions, "left")
    joined = joined.filter(matched_values.isNotNull()) if how == "inner" else joined
    return joined.select(
        *rows.columns, *[matched_values[name].alias(name) for name in value_cols]
    )


def join_many_to_many(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Inner join where either side may be skewed, swapping sides for keys hot only in `other`."""
    left_hot_values = set(hot_values(rows, key))
    right_hot_values = [
        value for value in hot_values(other, key) if value not in left_hot_values
    ]
    if not right_hot_values:
        return join_on(rows, other, key)
    is_right_hot = _null_safe_isin(key, right_hot_values)
    swapped = join_on(other.filter(is_right_hot), rows.filter(is_right_hot), key)
    return join_on(rows, other.filter(~is_right_hot), key).unionByName(swapped)


def left_join_details(
    headers: DataFrame, details: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join `headers` to `details`, with the header columns first.

    A left join can't split a key that is skewed on the right side. If `details` has hot keys, use an
    inner join and find the unmatched headers with an anti join on the distinct detail keys.
    """
    if _salt_count(details, key) is None:
        return join_on(headers, details, key, "left")
    unmatched_headers = join_on(headers, details.select(*key).distinct(), key, "anti")
    return unmatched_headers.unionByName(
        join_on(details, headers, key), allowMissingColumns=True
    )
