"""Tests for source mixing against hand-computed targets and a numerically inverted schedule."""

import random
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leadwise.llm import mixing, queries
from leadwise.session import create_local_df
from tests.llm.support import physical_plan, with_conflicting_columns
from tests.support import collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
SCHEDULE_SCHEMA = "source string, weights array<double>"


def build_mix(spark, rows, schedule, partitions=3, **options) -> mixing.MixPlan:
    docs_df = create_local_df(spark, rows, "doc_id long, source string, tokens long")
    sizes_df = mixing.measure_documents(docs_df.repartition(partitions), col("tokens"))
    return mixing.mix_sources(
        sizes_df, create_local_df(spark, schedule, SCHEDULE_SCHEMA), **options
    )


def test_positions_invert_cumulative_demand_and_are_deterministic(spark, many_slices):
    rng = random.Random(1)
    schedule = {"web": [4.0, 0.0], "code": [0.0, 0.0, 1.0, 6.0], None: [1.0]}
    rows = [
        (doc_id, rng.choice(["web", *schedule]), rng.randint(1, 40))
        for doc_id in range(900)
    ]
    placements = collect_sorted_tuples(
        build_mix(spark, rows, schedule.items()).placements.drop("row_key")
    )
    rerun = build_mix(spark, rows[::-1], schedule.items(), partitions=7)
    assert placements == collect_sorted_tuples(rerun.placements.drop("row_key"))

    _, sources, sizes, _, positions, offsets = zip(
        *sorted(placements, key=lambda row: row[-1])
    )
    assert list(positions) == sorted(positions)
    assert list(offsets) == [0, *accumulate(sizes)][:-1]
    grid = np.linspace(0, 1, 60_001)
    total_tokens = sum(size for *_, size in rows)
    demand = {}
    for source, weights in schedule.items():
        rate = np.interp(
            (grid[1:] + grid[:-1]) / 2, np.linspace(0, 1, len(weights)), weights
        )
        demand[source] = np.append(0, np.cumsum(rate))
    scale = total_tokens / sum(curve[-1] for curve in demand.values())
    emitted_tokens = Counter()
    for source, size, position in zip(sources, sizes, positions, strict=True):
        target_tokens = scale * np.interp(position, grid, demand[source])
        assert target_tokens == pytest.approx(
            emitted_tokens[source] + size / 2, abs=1e-3
        )
        emitted_tokens[source] += size
    assert all(
        abs(emitted_tokens[source] - scale * demand[source][-1]) <= 20
        for source in schedule
    )


def test_redistributes_excess_from_capped_sources(spark):
    doc_counts = {"a": 1, "b": 9, "c": 60, "d": 20, "unlisted": 5, "broken": 5}
    rows = [
        (doc_id, source, 10)
        for doc_id, source in enumerate(Counter(doc_counts).elements())
    ]
    schedule = [(source, [1.0]) for source in "abcdd"] + [
        ("broken", [None, -1.0]),
        ("a", None),
    ]
    usage_df = mixing.summarize_document_usage(build_mix(spark, rows, schedule))
    per_source_df = usage_df.groupBy("source", "target").agg(
        F.sum("taken"), F.max("taken")
    )
    # Equal weights give each source 250 tokens. Capping a at 30 pushes b over its cap of 270,
    # so c and d split the remaining 700.
    assert collect_sorted_tuples(per_source_df) == [
        ("a", 30, 30, 30),
        ("b", 270, 270, 30),
        ("broken", 0, 0, 0),
        ("c", 350, 350, 10),
        ("d", 350, 350, 20),
        ("unlisted", 0, 0, 0),
    ]


def test_handles_edge_case_documents(spark, tmp_path):
    rows = [(1, "b", None), (2, "b", " \t"), (3, "Z", "a b c"), (3, "Z", "a b c")]
    rows += [(None, None, "one"), (4, "é", "word " * 99_995)]
    docs_df = with_conflicting_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.source_mix(spark, str(tmp_path))
    assert collect_sorted_tuples(
        result_df, "doc_id", "size", "source_size", "target", "taken"
    ) == [
        (1, 0, 0, 0, 0),
        (2, 0, 0, 0, 0),
        (3, 2, 4, 12, 6),
        (3, 2, 4, 12, 6),
        (4, 99_995, 99_995, pytest.approx(99_985), 99_995),
        (None, 1, 1, 3, 3),
    ]
    assert not re.search("Python|Arrow|Pandas|UDF|RDD", physical_plan(result_df))


def test_weights_are_assigned_in_code_point_order_and_stream_is_sorted(spark):
    sources = ["src10", "src2", "Src3", None, "é"]
    rows = [(doc_id, sources[doc_id % 5], f"text {doc_id}") for doc_id in range(40)]
    docs_df = create_local_df(spark, rows, DOCUMENTS_SCHEMA)
    sizes_df = mixing.measure_documents(docs_df)
    schedule_df = mixing.build_ramp_schedule(sizes_df, (1, 2, 3))
    assert collect_sorted_tuples(schedule_df) == [
        ("Src3", [1, 1]),
        ("src10", [1, 3]),
        ("src2", [1, 5]),
        ("é", [1, 1]),
        (None, [1, 3]),
    ]
    stream = mixing.build_training_stream(
        docs_df, mixing.mix_sources(sizes_df, schedule_df)
    ).collect()
    assert [row.offset for row in stream] == list(range(0, 78, 2))
    assert all(row.text == f"text {row.doc_id}" for row in stream)


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_local_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert queries.source_mix(spark, str(tmp_path)).isEmpty()
