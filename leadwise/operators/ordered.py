"""Window operations over ordered groups that may be too large for a single task.

A standard window sends all rows of a key to one task. Here the rows are first range-partitioned on
the key *and* the sort order into evenly sized ranges, so that a hot key spans many of them. Windows
are evaluated within each range, and the state of each range's last row is then carried over to the
key's later ranges. Only keys that cross a range boundary have state to carry over, so there are
fewer carry-over rows than shuffle partitions and they can be broadcast.

`order_by` must define a total order within each key.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    flatten,
    greatest,
    last,
    lead,
    lit,
    row_number,
    size,
    spark_partition_id,
    when,
)

from leadwise.operators.joins import join_on
from leadwise.sources.scratch import materialize

SortOrder = Sequence[Column | str]

_RANGE_ID = "_slice"
_IS_LAST = "_is_last"


def _with_range_id(df: DataFrame, key: str, order_by: SortOrder) -> DataFrame:
    """Add each row's range ID. Range boundaries are sampled and may differ between evaluations."""
    return df.repartitionByRange(key, *order_by).withColumn(
        _RANGE_ID, spark_partition_id()
    )


def _repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Give each range its own partition, as a window would otherwise hash several to one task."""
    conf = df.sparkSession.conf
    default_partitions = conf.get("spark.sql.shuffle.partitions")
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", default_partitions
    )
    return df.repartitionById(
        max(int(default_partitions), int(initial_partitions)), _RANGE_ID
    )


def _apply_range_window(
    df: DataFrame,
    key: str,
    order_by: SortOrder,
    window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply `window_fn` within each key and range, and flag the last row of each window.

    The result is materialized so that all downstream steps see the same range boundaries.
    """
    partitioned = _repartition_by_range_id(_with_range_id(df, key, order_by))
    window = Window.partitionBy(key, _RANGE_ID).orderBy(*order_by)
    is_last = lead(lit(False), default=True).over(window)
    return materialize(
        window_fn(partitioned, window).withColumn(_IS_LAST, is_last), "slices"
    )


def _with_carry_over(
    partial_results: DataFrame,
    key: str,
    carry_over_fn: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add columns computed over the last rows of earlier ranges; null in a key's first range."""
    cross_range_window = Window.partitionBy(key).orderBy(_RANGE_ID)
    carry_over_cols = carry_over_fn(cross_range_window)
    carry_over_rows = (
        partial_results.filter(_IS_LAST)
        .withColumns(
            {**carry_over_cols, "_slice_no": row_number().over(cross_range_window)}
        )
        .filter("_slice_no > 1")
        .select(key, _RANGE_ID, *carry_over_cols)
    )
    return partial_results.join(
        broadcast(carry_over_rows), [key, _RANGE_ID], "left"
    ).drop(_RANGE_ID, _IS_LAST)


def running_total(
    df: DataFrame, key: str, order_by: SortOrder, amount: Column
) -> DataFrame:
    """Add the running sum of `amount`, which must not be null, within each key.

    `running_total` includes the current row. `earlier_peak` is the maximum running total over the
    preceding rows, and is null on a key's first row.
    """

    def compute_within_range(partitioned: DataFrame, window: WindowSpec) -> DataFrame:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        totals = partitioned.withColumn("_total", F.sum(amount).over(cumulative_window))
        return totals.withColumn("_peak", F.max("_total").over(preceding_window))

    def compute_carry_over(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        offset = coalesce(F.sum("_total").over(preceding_window), lit(0))
        running_max = F.max(offset + greatest("_peak", "_total")).over(preceding_window)
        return {"_offset": offset, "_carried_peak": running_max}

    combined = _with_carry_over(
        _apply_range_window(df, key, order_by, compute_within_range),
        key,
        compute_carry_over,
    )
    return combined.selectExpr(
        *df.columns,
        "coalesce(_offset, 0) + _total AS running_total",
        "greatest(_carried_peak, coalesce(_offset, 0) + _peak) AS earlier_peak",
    )


def with_row_number(
    df: DataFrame, key: str, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add `output_col`, the 1-based row number within each key."""
    numbered = running_total(df, key, order_by, lit(1))
    return numbered.withColumnRenamed("running_total", output_col).drop("earlier_peak")


def with_preceding_values(
    df: DataFrame, key: str, order_by: SortOrder, value_col: str, count: int
) -> DataFrame:
    """Add `preceding`, an array of `value_col` from up to `count` previous rows, oldest first.

    `value_col` must not contain nulls.
    """

    def take_last_n(values: Column) -> Column:
        return when(size(values) > count, F.slice(values, -count, count)).otherwise(
            values
        )

    def compute_within_range(partitioned: DataFrame, window: WindowSpec) -> DataFrame:
        recent_values = collect_list(value_col).over(window.rowsBetween(-count, -1))
        return partitioned.withColumn("_recent", recent_values)

    def compute_carry_over(window: WindowSpec) -> dict[str, Column]:
        tail = take_last_n(array_append("_recent", col(value_col)))
        return {
            "_carried": flatten(collect_list(tail).over(window.rowsBetween(-count, -1)))
        }

    combined = _with_carry_over(
        _apply_range_window(df, key, order_by, compute_within_range),
        key,
        compute_carry_over,
    )
    preceding = coalesce(take_last_n(concat("_carried", "_recent")), "_recent")
    return combined.select(*df.columns, preceding.alias("preceding"))


def forward_fill(
    df: DataFrame, key: str, order_by: SortOrder, value_cols: Sequence[str]
) -> DataFrame:
    """Fill nulls in `value_cols` with the last preceding non-null value for the key, if any."""

    def compute_within_range(partitioned: DataFrame, window: WindowSpec) -> DataFrame:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return partitioned.withColumns(
            {name: last(name, True).over(cumulative_window) for name in value_cols}
        )

    def compute_carry_over(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            f"_carried_{name}": last(name, True).over(preceding_window)
            for name in value_cols
        }

    combined = _with_carry_over(
        _apply_range_window(df, key, order_by, compute_within_range),
        key,
        compute_carry_over,
    )
    filled_cols = {name: coalesce(name, f"_carried_{name}") for name in value_cols}
    return combined.withColumns(filled_cols).select(df.columns)


def sort_and_join(
    df: DataFrame, key: str, order_by: Sequence[str], lookup: DataFrame
) -> DataFrame:
    """Sort `df` by `key` and `order_by`, and add the columns of `lookup`, which has one row per key.

    Intended for values too large to shuffle or sort with a copy on every row. Each value is sent
    once to each of its key's ranges and copied onto the rows only after they are sorted.
    """
    value_cols = [name for name in lookup.columns if name != key]
    partitioned = materialize(_with_range_id(df, key, order_by), "slices")
    lookup_per_range = join_on(
        partitioned.select(key, _RANGE_ID).distinct(), lookup, key
    )
    combined = partitioned.withColumn("_is_row", lit(True)).unionByName(
        lookup_per_range, allowMissingColumns=True
    )
    lookup_first_window = Window.partitionBy(key, _RANGE_ID).orderBy(
        asc_nulls_first("_is_row"), *order_by
    )
    return (
        _repartition_by_range_id(combined)
        .withColumns(
            {name: first(name).over(lookup_first_window) for name in value_cols}
        )
        .filter("_is_row")
        .select(*df.columns, *value_cols)
    )
