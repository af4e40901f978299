"""Deduplicate versioned tables, where an updated row is re-exported under the same key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def key_not_null_sql(key: Sequence[str]) -> str:
    """Return a SQL predicate that is true when all key columns are non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in key)


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], version_col: str = "row_id"
) -> DataFrame:
    """Return the entire row with the highest `version_col` for each key, including its nulls.

    Partial aggregation means each task shuffles one row per key, however many versions it has.
    Rows with a null key column are dropped only after aggregating, because a filter that Spark can
    push down to the scan would evaluate the key-cleaning expressions twice.
    """
    latest_exprs = [
        f"max_by({name}, {version_col}) AS {name}"
        for name in df.columns
        if name not in key
    ]
    grouped = df.groupBy(*key).agg(
        *map(expr, [*latest_exprs, f"any({key_not_null_sql(key)}) AS _keyed"])
    )
    return grouped.filter("_keyed").drop("_keyed")
