"""Mix data sources with weights that vary over training, using only native column expressions.

Training runs from position 0 to position 1. The integral of a source's weight schedule determines
how much is sampled from it, and the integral up to a position is its cumulative demand. Each
document is placed where the cumulative demand reaches the document's midpoint, so sorting by
position yields the scheduled mixture at every point in training.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    sort_array,
    sqrt,
    transform,
    when,
    xxhash64,
)

from leadwise.llm.tables import skew_safe_left_join, text_or_empty
from leadwise.operators.ordered import with_row_number, running_total
from leadwise.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class MixPlan(NamedTuple):
    """The `documents` with per-source statistics, and the `placements` of their sampled copies."""

    documents: DataFrame
    placements: DataFrame


def measure_documents(documents: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize each document's `doc_id`, `source` and `size`, so the text is scanned only once.

    `size` defaults to the word count of the full `text`; pass a column, such as a token count, to
    override it. Null text and null or negative sizes count as 0. Duplicate rows are treated as
    separate documents, distinguished by `row_key`. Other columns are ignored.
    """
    size = (
        regexp_count(text_or_empty("text"), lit(WORD_PATTERN)) if size is None else size
    )
    sizes = documents.select(
        monotonically_increasing_id().alias("row_key"),
        col("doc_id").cast("long"),
        col("source").cast("string"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    return materialize(sizes, "document-sizes")


def build_ramp_schedule(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Build a linear ramp schedule, assigning `weights` round-robin as the sources' mean weights.

    Sources are ordered by code point, nulls last. All start at the minimum weight and ramp up.
    """
    sources = sizes.select("source", lit(0).alias("corpus")).distinct()
    ranked = with_row_number(sources, "corpus", [asc_nulls_last("source")], "place")
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    start_weight = lit(float(min(weights)))
    mean_weight = get(lit(list(map(float, weights))), weight_index)
    return ranked.select(
        "source", array(start_weight, 2 * mean_weight - start_weight).alias("weights")
    )


def mix_sources(
    sizes: DataFrame,
    schedule: DataFrame,
    budget_ratio: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a training run of `budget_ratio` times the total of `sizes` (see `measure_documents`).

    `schedule` has a `source` and its `weights` at evenly spaced positions from 0 to 1, linearly
    interpolated. A source's `target` is proportional to its mean weight, capped at `max_repeats`
    times its `source_size`; any excess is redistributed by weight. Each source is reshuffled every
    `epoch` and sampled up to the document boundary nearest its target.

    Each placement has the `position` of one document copy and its word `offset` within the run.
    Ties in position are broken by a hash of the id, so reruns are deterministic. A null source is
    treated like any other. Documents of size 0 and sources without weights are never sampled. Null,
    negative and non-finite weights count as 0. If a source has duplicate schedule rows, the maximum
    is used. Empty input yields empty output.
    """
    if not budget_ratio >= 0 or max_repeats < 1:
        raise ValueError(
            "share must not be negative, and max_repeats must be at least 1"
        )
    keyed_sizes = sizes.withColumn("source_key", _source_join_key())
    source_totals = keyed_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize(
        source_totals.join(_integrate_schedule(schedule), "source_key", "left"),
        "sources",
    )
    source_targets = sources.withColumn(
        "target", _target_size(sources, budget_ratio, max_repeats)
    )
    documents = skew_safe_left_join(
        keyed_sizes, source_targets, "source_key", "row_key"
    )

    num_epochs = least(ceil(col("target") / col("source_size")), lit(max_repeats)).cast(
        "int"
    )
    copies = (
        documents.filter("size > 0 AND target > 0")
        .withColumn("epoch", explode(sequence(lit(1), num_epochs)))
        .withColumn("lot", xxhash64("doc_id", "epoch", lit(seed)))
        .select(*keyed_sizes.columns, "epoch", "lot")
    )
    tie_breakers = ["lot", "doc_id", "size", "row_key"]
    cumulative_sizes = running_total(
        copies, "source_key", ["epoch", *tie_breakers], col("size")
    )
    midpoint = col("running_total") - col("size") / 2
    placements = (
        skew_safe_left_join(cumulative_sizes, source_targets, "source_key", "row_key")
        .filter(midpoint <= col("target"))
        .withColumns(
            {"position": _schedule_position(midpoint / col("target")), "run": lit(0)}
        )
        .select(*sizes.columns, "epoch", "position", "lot", "run")
    )
    ordered_placements = running_total(
        placements, "run", ["position", *tie_breakers], col("size")
    )
    return MixPlan(
        documents.select(*sizes.columns, "source_size", "target"),
        ordered_placements.selectExpr(
            *sizes.columns, "epoch", "position", "running_total - size AS offset"
        ),
    )


def summarize_document_usage(mix: MixPlan) -> DataFrame:
    """Return each document's words `taken`, including repeats, and its `positions` and `offsets`."""
    usage = mix.placements.groupBy("row_key").agg(
        F.sum("size").alias("taken"),
        sort_array(collect_list("position")).alias("positions"),
        sort_array(collect_list("offset")).alias("offsets"),
    )
    return mix.documents.join(usage, "row_key", "left").selectExpr(
        *(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        ),
        *(f"coalesce({name}, array()) AS {name}" for name in ("positions", "offsets")),
    )


def build_training_stream(documents: DataFrame, mix: MixPlan) -> DataFrame:
    """Join placements to their `text` and sort globally so output files are in training order.

    The join key is `doc_id`. A duplicate id gets its maximum text, and a null id gets null text.
    """
    texts = documents.groupBy("doc_id").agg(F.max("text").alias("text"))
    return (
        mix.placements.drop("row_key").join(texts, "doc_id", "left").orderBy("offset")
    )


def _source_join_key() -> Column:
    """Return a null-safe join key, so that a null source joins like any other."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Return each source's `weights` (at least two), cumulative `areas` and mean `weight`."""
    sanitized_weights = transform(
        col("weights").cast("array<double>"),
        lambda weight: when((weight > 0) & (weight < float("inf")), weight).otherwise(
            0.0
        ),
    )
    weights = col("weights")
    knots = when(F.size(weights) == 1, concat(weights, weights)).otherwise(weights)
    areas = aggregate(
        sequence(lit(1), F.size(weights) - 1),
        array(lit(0.0)),
        lambda acc, i: array_append(
            acc, acc[i - 1] + (weights[i - 1] + weights[i]) / 2
        ),
    )
    return (
        schedule.filter(F.size(weights) > 0)
        .groupBy(_source_join_key().alias("source_key"))
        .agg(F.max(sanitized_weights).alias("weights"))
        .withColumn("weights", knots)
        .withColumn("areas", areas)
        .withColumn("weight", element_at("areas", -1) / (F.size(weights) - 1))
    )


def _target_size(sources: DataFrame, budget_ratio: float, max_repeats: int) -> Column:
    """Compute targets by water-filling: scale up until uncapped sources use the remaining budget."""
    weight = coalesce("weight", lit(0.0))
    cap = col("source_size") * max_repeats
    scale, previous_capped_count = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        total_size, capped_count, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            # Sum as decimals so that the result doesn't depend on row order.
            F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        if capped_count == previous_capped_count or not uncapped_weight:
            return least(weight * scale, cap.cast("double"))
        scale = max(
            scale, (budget_ratio * total_size - capped_size) / float(uncapped_weight)
        )
        previous_capped_count = capped_count


def _schedule_position(target_fraction: Column) -> Column:
    """Solve a quadratic for the position where demand reaches `target_fraction` of the target."""
    weights, areas = col("weights"), col("areas")
    demand = target_fraction * element_at(areas, -1)
    segment = F.size(F.filter(areas, lambda area: area < demand)) - 1
    remaining_area = demand - areas[segment]
    start_weight = weights[segment]
    end_weight = weights[segment + 1]
    weight_at_position = sqrt(
        greatest(
            start_weight * start_weight
            + 2 * (end_weight - start_weight) * remaining_area,
            lit(0.0),
        )
    )
    return (
        segment
        + least(2 * remaining_area / (start_weight + weight_at_position), lit(1.0))
    ) / (F.size(weights) - 1)
