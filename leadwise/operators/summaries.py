"""Aggregation helpers for the dashboards: top-N lists, category shares and summary rows."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    row_number,
    struct,
)

# Compare statistics at this precision so that floating-point summation order cannot break ties.
RANKING_DECIMALS = 6


def round_for_comparison(col_name: str) -> Column:
    """Round a statistic for ranking and threshold comparisons."""
    return F.round(col(col_name).cast("double"), RANKING_DECIMALS)


@dataclass(frozen=True, eq=False)
class TopNSpec:
    """A top-N list: the `length` rows matching `condition` with the highest or lowest `metric`."""

    name: str
    metric: str
    length: int
    condition: Column | None = None
    lowest_first: bool = False


def build_top_n_lists(
    stats: DataFrame, specs: Sequence[TopNSpec], tie_break: str
) -> DataFrame:
    """Build several top-N lists in one pass, adding `list_name`, `place` and `metric` columns.

    Null metrics sort last. Each task keeps only its local top rows per list before the shuffle.
    """
    entries = [
        struct(
            lit(spec.name).alias("list_name"),
            col(spec.metric).cast("double").alias("metric"),
            (
                round_for_comparison(spec.metric) * (1 if spec.lowest_first else -1)
            ).alias("_rank_by"),
            lit(spec.length).alias("_length"),
            lit(True if spec.condition is None else spec.condition).alias("_qualifies"),
        )
        for spec in specs
    ]
    rank_window = Window.partitionBy("list_name").orderBy(
        asc_nulls_last("_rank_by"), tie_break
    )
    max_length = max(spec.length for spec in specs)
    return (
        stats.select("*", inline(array(*entries)))
        .filter("_qualifies")
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {max_length} AND place <= _length")
        .drop("_rank_by", "_length", "_qualifies")
    )


def aggregate_summaries(
    df: DataFrame, summaries: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Aggregate `df` in a single pass into one row per summary, even if `df` is empty.

    Each summary maps the same column names to constants or aggregate expressions.
    """
    structs = [
        struct(*[lit(value).alias(name) for name, value in summary.items()])
        for summary in summaries
    ]
    return df.agg(array(*structs).alias("summaries")).select(inline("summaries"))


def shares(
    df: DataFrame, populations: Mapping[str, Column], category_col: str, count_col: str
) -> DataFrame:
    """Compute the count and share of each `category_col` value within each population.

    `populations` maps names to filter conditions, which may overlap. The category column must have
    low cardinality.
    """
    population_counts = array(*map(count_if, populations.values()))
    counts_by_population = map_from_arrays(lit(list(populations)), population_counts)
    total = F.sum(count_col).over(Window.partitionBy("population"))
    return (
        df.groupBy(category_col)
        .agg(counts_by_population.alias("counts"))
        .select(category_col, explode("counts").alias("population", count_col))
        .filter(col(count_col) > 0)
        .select(
            "population",
            category_col,
            count_col,
            (col(count_col) / total).alias("share"),
        )
    )
