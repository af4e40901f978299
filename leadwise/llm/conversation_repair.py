"""Minimum-cost structural repair of chat transcripts, with an audit trail of every edit.

Spark sorts the turns, detects faults and applies the edits, so the text stays in the JVM. Python
receives only one symbol per turn (see `role_edits`).

A conversation too large for one task is split into *parts*. Each part computes its repair cost
between every pair of states, a single pass over those costs selects the boundary states, and the
parts are then repaired independently. The result does not depend on the split points.
"""

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    lag,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_count,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    unhex,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from leadwise.llm.role_edits import (
    CLOSED,
    START,
    STATES,
    UNUSABLE,
    EditPlanner,
    to_audit_string,
)
from leadwise.llm.tables import (
    broadcast_if_small,
    skew_safe_left_join,
    num_partitions,
    text_or_empty,
)
from leadwise.sources.scratch import materialize

PART_BYTES = 8 << 20
TURN_OVERHEAD_BYTES = 128
WHITE_SPACE = " \t\n\x0b\x0c\r"
FAULT_TYPES = ("blank", "duplicate", "truncated")
VALID_TRANSITION_PATTERN = "s(?=u)|u(?=a)|a(?=u)"

_EDIT_PLAN_TYPE = pa.list_(
    pa.struct(
        {
            "edit": pa.string(),
            "role": pa.string(),
            "cost": pa.int64(),
            "place": pa.int32(),
        }
    )
)
_ROUTES_TYPE = pa.list_(
    pa.struct(
        {
            "first": pa.int64(),
            "last": pa.int64(),
            "cost": pa.int64(),
            "turns": pa.int64(),
        }
    )
)
_SPLITS_SCHEMA = "cut_id long, cut_part long, first long, last long, first_turn long"


def repair_conversations(turns: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Return the ordered `edits` per conversation in `turns` (`conv_id`, `turn`, `role`, `text`).

    A turn's `fault` is the first that applies: blank, duplicate (an earlier turn has the same role
    and text) or truncated (it doesn't end in one of `.!?`). Keeping a turn costs 0, changing its
    role 1, deleting it 2 and inserting an empty turn 5. Blank and duplicate turns must be deleted;
    retaining a truncated turn costs an extra 5. Ties between minimum-cost repairs are broken by
    the lexicographic order of their edit codes.

    Each edit has a one-letter code in `edit`, its `cost`, and the resulting `role` and `text`. All
    but inserts also have `turn`, `old_role` and `fault`. A conversation larger than `part_bytes`
    spans several rows, ordered by `part`; any other has a single row with `is_whole` set.

    Turns are sorted by `turn` (nulls first), then by role and text, so a repeated row is a
    duplicate. Null text is treated as blank and a null role as invalid. Rows with a null `conv_id`
    form one conversation. Text is never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    normalized = turns.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    size = F.sum(octet_length("text") + TURN_OVERHEAD_BYTES).alias("size")
    sizes = normalized.groupBy(col("conv_id").alias("long_id")).agg(size)
    oversized = materialize(sizes.where(col("size") > part_bytes), "long-conversations")
    [oversized_bytes] = oversized.agg(F.sum("size")).first()
    if oversized_bytes is None:
        return _with_edits(_build_single_parts(normalized))
    oversized_ids = broadcast_if_small(oversized.select("long_id"))
    join_condition = expr("conv_id <=> long_id")
    single_parts = _build_single_parts(
        normalized.join(oversized_ids, join_condition, "left_anti")
    )
    split_parts = _split_into_parts(
        normalized.join(oversized_ids, join_condition, "left_semi"),
        num_partitions(oversized_bytes, part_bytes),
    )
    return _with_edits(single_parts).union(_with_edits(split_parts))


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return one row per repaired turn (`conv_id`, `turn`, `role`, `text`), renumbered from 0."""
    position = col("place")
    exploded_edits = posexplode(_retained_edits()).alias("place", "kept")
    return repairs.select("conv_id", "first_turn", exploded_edits).select(
        "conv_id",
        (col("first_turn") + position).alias("turn"),
        "kept.role",
        "kept.text",
    )


def build_audit_report(repairs: DataFrame) -> DataFrame:
    """Return one row per conversation summarizing the faults found and the edits applied.

    `gaps` counts missing turn numbers, each fault column counts the turns with that fault, and
    `illegal` counts invalid role transitions between adjacent turns. `audit` concatenates the edit
    codes, and `repaired_sha256` is the digest of the repaired turns as `role:text` lines.
    """
    original_turns = F.filter("edits", lambda edit: edit["edit"] != "I")
    part_stats = repairs.select(
        "conv_id",
        "part",
        array_min("edits.turn").alias("low"),
        array_max("edits.turn").alias("high"),
        F.size(array_distinct(array_compact("edits.turn"))).alias("numbers"),
        *(
            expr(f"size(filter(edits.fault, f -> f = '{fault}')) AS {fault}")
            for fault in FAULT_TYPES
        ),
        array_join(transform(original_turns["old_role"], _role_code), "").alias(
            "initials"
        ),
        aggregate("edits.cost", expr("0L"), lambda total, cost: total + cost).alias(
            "cost"
        ),
        array_join("edits.edit", "").alias("audit"),
        when(col("is_whole"), sha2(_transcript(), 256)).alias("digest"),
    )
    part_window = Window.partitionBy("conv_id").orderBy("part")
    roles_with_previous = concat_ws(
        "", lag(right("initials", lit(1))).over(part_window), "initials"
    )
    overlaps_previous = coalesce(
        col("low") == lag("high").over(part_window), lit(False)
    )
    boundary_adjusted = part_stats.withColumns(
        {
            "initials": roles_with_previous,
            "numbers": col("numbers") - overlaps_previous.cast("int"),
        }
    )
    invalid_transitions = (
        length("initials") - 1 - regexp_count("initials", lit(VALID_TRANSITION_PATTERN))
    )
    audits = sort_array(collect_list(struct("part", "audit")))
    report = boundary_adjusted.groupBy("conv_id").agg(
        expr("coalesce(max(high) - min(low) + 1 - sum(numbers), 0) AS gaps"),
        *(F.sum(fault).alias(fault) for fault in FAULT_TYPES),
        F.sum(invalid_transitions).alias("illegal"),
        F.sum("cost").alias("cost"),
        array_join(audits["audit"], "").alias("audit"),
        F.max("digest").alias("digest"),
    )
    streamed_digests = _compute_streaming_digests(repairs.where("NOT is_whole"))
    return report.join(streamed_digests, expr("conv_id <=> long_id"), "left").select(
        *report.columns[:-1], coalesce("digest", "long_digest").alias("repaired_sha256")
    )


def _role_code(role: Column) -> Column:
    letter = left(role, lit(1))
    return when(letter.isin("s", "u", "a"), letter).otherwise("o")


def _turn_symbol(turn: Column) -> Column:
    role_code = _role_code(turn["role"])
    fault = turn["fault"]
    symbol = when(fault.isNull(), role_code).when(
        fault == "truncated", upper(role_code)
    )
    return symbol.otherwise(UNUSABLE)


def _retained_edits() -> Column:
    return F.filter("edits", lambda edit: edit["edit"] != "D")


def _transcript() -> Column:
    lines = transform(
        _retained_edits(), lambda edit: concat_ws(":", edit["role"], edit["text"])
    )
    return array_join(lines, "\n").cast("binary")


def _diagnose_turns(
    df: DataFrame, group_keys: list[str], seen_in_earlier_part: Column
) -> DataFrame:
    """Detect faults and return one row per group with its sorted `turns` and their `symbols`.

    Each group is collected into a single row, so its size must be bounded.
    """
    occurrence_no = row_number().over(
        Window.partitionBy(*group_keys, "role", "text").orderBy("turn")
    )
    last_char = right(rtrim("text", lit(WHITE_SPACE)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(seen_in_earlier_part | (col("copy_no") > 1), "duplicate")
        .when(~last_char.isin(".", "!", "?"), "truncated")
    )
    turn = struct("turn", "role", "text", "copy_no", fault.alias("fault"))
    return (
        df.repartition(*group_keys)
        .withColumn("copy_no", occurrence_no)
        .groupBy(*group_keys)
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .withColumn("symbols", array_join(transform("turns", _turn_symbol), ""))
    )


def _build_single_parts(df: DataFrame) -> DataFrame:
    return _diagnose_turns(df, ["conv_id"], lit(False)).selectExpr(
        *("*", "0L AS part", "true AS is_whole", "0L AS first_turn"),
        *(f"{START} AS first", f"{CLOSED} AS last"),
    )


def _split_into_parts(df: DataFrame, count: int) -> DataFrame:
    """Split conversations into about `count` parts, each with its `first` and `last` state."""
    # The row number allows identical rows to go to different partitions. Range boundaries are
    # sampled, so the partitioned rows are materialized to keep them stable.
    numbered = materialize(
        df.withColumn("row_no", monotonically_increasing_id()), "long-turns"
    )
    content_hash = unhex(sha2(to_json(struct("conv_id", "role", "text")), 256))
    partitioned = numbered.repartitionByRange(count, *numbered.columns).withColumns(
        {"part": spark_partition_id().cast("long"), "content": content_hash}
    )
    partitioned = materialize(partitioned, "cut-turns")
    part_ranges = partitioned.groupBy("content").agg(
        F.min("part").alias("since"), F.max("part").alias("until")
    )
    cross_part_duplicates = materialize(
        part_ranges.where("since < until").drop("until"), "recurring-turns"
    )
    flagged = skew_safe_left_join(
        partitioned, cross_part_duplicates, "content", "row_no"
    )
    parts = materialize(
        _diagnose_turns(flagged, ["conv_id", "part"], expr("since < part")), "parts"
    )

    routes = arrow_udf(_compute_routes, from_arrow_type(_ROUTES_TYPE))("symbols").alias(
        "routes"
    )
    splits = (
        parts.select("conv_id", "part", routes)
        .groupBy("conv_id")
        .applyInArrow(_select_routes, _SPLITS_SCHEMA)
    )
    joined = parts.join(splits, expr("conv_id <=> cut_id AND part = cut_part"))
    return joined.withColumn("is_whole", lit(False))


def _with_edits(parts: DataFrame) -> DataFrame:
    def apply_edit(planned_edit: Column) -> Column:
        turn = get("turns", planned_edit["place"])
        return struct(
            planned_edit["edit"].alias("edit"),
            planned_edit["cost"].alias("cost"),
            coalesce(planned_edit["role"], turn["role"]).alias("role"),
            coalesce(turn["text"], lit("")).alias("text"),
            turn["turn"].alias("turn"),
            turn["role"].alias("old_role"),
            turn["fault"].alias("fault"),
        )

    plan = arrow_udf(_plan_edits, from_arrow_type(_EDIT_PLAN_TYPE))(
        "symbols", "first", "last"
    )
    return parts.withColumn("plan", plan).select(
        "conv_id",
        "part",
        "is_whole",
        "first_turn",
        transform("plan", apply_edit).alias("edits"),
    )


def _plan_edits(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Plan each part's edits, recording the index of the edited turn in `place`.

    Identical inputs within a batch are planned only once.
    """
    planner = EditPlanner()
    for columns in batches:
        index_by_input: dict[tuple, int] = {}
        inputs = zip(*(column.to_pylist() for column in columns), strict=True)
        plan_indices = [
            index_by_input.setdefault(key, len(index_by_input)) for key in inputs
        ]
        plans = []
        for symbols, first_state, last_state in index_by_input:
            positions = iter(range(len(symbols)))
            edits = planner.plan(symbols, first_state, last_state)
            plans.append(
                [
                    (*edit, None if edit.edit == "I" else next(positions))
                    for edit in edits
                ]
            )
        yield pa.array(plans, _EDIT_PLAN_TYPE).take(pa.array(plan_indices, pa.int64()))


def _compute_routes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Compute each part's cost and turn count per pair of states, sorted by audit string."""
    planner = EditPlanner()

    def compute_part_routes(symbols: str) -> list[tuple]:
        routes = []
        for first_state, last_state in product(STATES, (*STATES, CLOSED)):
            if edits := planner.plan(symbols, first_state, last_state):
                audit = to_audit_string(edits)
                cost = sum(edit.cost for edit in edits)
                routes.append(
                    (
                        audit,
                        first_state,
                        last_state,
                        cost,
                        len(audit) - audit.count("D"),
                    )
                )
        return [route[1:] for route in sorted(routes)]

    for batch in batches:
        yield pa.array(list(map(compute_part_routes, batch.to_pylist())), _ROUTES_TYPE)


def _select_routes(parts: pa.Table) -> pa.Table:
    """Select a route per part to minimize a conversation's total cost, using only `routes`."""
    parts = parts.sort_by("part")
    cost_to_go, choices_by_part = {CLOSED: 0}, []
    for part_index in reversed(range(len(parts))):
        next_cost_to_go = cost_to_go
        cost_to_go = {}
        choices = {}
        for route in parts["routes"][part_index].as_py():
            cost = route["cost"] + next_cost_to_go.get(route["last"], math.inf)
            if cost < cost_to_go.get(route["first"], math.inf):
                cost_to_go[route["first"]] = cost
                choices[route["first"]] = route["last"], route["turns"]
        choices_by_part.append(choices)
    states, turn_offsets = [START], [0]
    for choices in reversed(choices_by_part):
        last_state, turn_count = choices[states[-1]]
        states.append(last_state)
        turn_offsets.append(turn_offsets[-1] + turn_count)
    return pa.table(
        {
            "cut_id": parts["conv_id"],
            "cut_part": parts["part"],
            "first": states[:-1],
            "last": states[1:],
            "first_turn": turn_offsets[:-1],
        }
    )


def _compute_streaming_digests(parts: DataFrame) -> DataFrame:
    """Hash each conversation by streaming its parts in order, as SHA-256 is sequential."""

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
            hasher, separator = hashlib.sha256(), b""
            for lines in filter(None, map(itemgetter("lines"), conv_rows)):
                hasher.update(separator + lines)
                separator = b"\n"
            yield pa.record_batch(
                {
                    "long_id": pa.array([conv_id], pa.int64()),
                    "long_digest": [hasher.hexdigest()],
                }
            )

    transcripts = parts.select("conv_id", "part", _transcript().alias("lines"))
    sorted_parts = transcripts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.mapInArrow(
        hash_conversations, "long_id long, long_digest string"
    )
