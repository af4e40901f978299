"""Test helpers for the corpus operators."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leadwise.session import create_local_df

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    "score row node root block size count digest start length ids path value vector payload "
    "sections verdict host _salt"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of (doc_id, text) pairs, plus extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


def generate_words(rng: random.Random, count: int) -> list[str]:
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def sample_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_sql(sql: str, folder: str, table: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
