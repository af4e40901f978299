"""Test conversation repair against a reference search over edit scripts.

All chat turns in these tests are synthetic.
"""

import random
from collections import defaultdict
from itertools import product

import pytest

from leadwise.llm.conversation_repair import (
    build_audit_report,
    repair_conversations,
    explode_repaired_turns,
)
from leadwise.llm.role_edits import EditPlanner, to_audit_string
from leadwise.session import create_local_df
from leadwise.sources.scratch import materialize
from tests.llm.plain_repair import (
    find_min_cost_repair,
    sort_turns,
    compute_audit_report,
)
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}


def make_turns(symbols: str) -> list[tuple[str, str]]:
    return [
        (
            ROLES[symbol.lower()],
            "" if symbol == "x" else str(index) + "." * symbol.islower(),
        )
        for index, symbol in enumerate(symbols)
    ]


def test_planner_minimizes_cost_and_breaks_ties_lexicographically():
    planner, rng = EditPlanner(), random.Random(1)
    short_cases = [
        "".join(symbols) for n in range(5) for symbols in product("suaoUAx", repeat=n)
    ]
    repeated_run_cases = [
        "".join(
            rng.choice("suaoSUAOx") * rng.choice([1, 2, 3, 16, 37]) for _ in range(5)
        )
        for _ in range(60)
    ]
    for symbols in short_cases + repeated_run_cases:
        edits = planner.plan(symbols)
        actual = sum(edit.cost for edit in edits), to_audit_string(edits)
        assert actual == find_min_cost_repair(make_turns(symbols))[:2], symbols


def test_long_run_uses_logarithmic_number_of_matrix_products():
    planner = EditPlanner()
    assert to_audit_string(planner.plan("u" * 5001)) == "D" + "KR" * 2500
    assert planner.power.cache_info().currsize == (5001).bit_length()


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hello?"),
        (7, 1, "user", "Hello?"),
        (7, 2, "user", "Hi! \n"),
        (7, 5, "assistant", " "),
        (7, 6, "user", "And then"),
    ]
    repairs_df = repair_conversations(create_local_df(spark, rows, TURNS_SCHEMA))
    assert collect_sorted_tuples(build_audit_report(repairs_df))[0][:-1] == (
        7,
        2,
        1,
        1,
        1,
        2,
        7,
        "KKDRDD",
    )
    assert collect_sorted_tuples(explode_repaired_turns(repairs_df)) == [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hello?"),
        (7, 2, "assistant", "Hi! \n"),
    ]


@pytest.mark.parametrize("part_bytes", [1 << 23, 3000])
def test_edge_cases_match_reference_regardless_of_partitioning(spark, part_bytes):
    rng = random.Random(2)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    rows = [(3, 0, "user", "é" * 100_000 + "."), (3, 1, "assistant", "Yes.")]
    rows += [(4, 1, "user", "Again.")] * 90
    for conv_id in [0] * 250 + [None] * 60 + list(range(10, 70)) * 5:
        text = rng.choice(
            [None, "", "\t", *[f"{rng.randrange(99)}{c}" for c in ".?!.. x"]]
        )
        turn = rng.choice([None, *range(6 if conv_id else 150)])
        rows.append((conv_id, turn, rng.choice(roles), text))
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(tuple(turn))

    turns_df = with_conflicting_columns(create_local_df(spark, rows, TURNS_SCHEMA))
    repairs_df = materialize(repair_conversations(turns_df, part_bytes), "repairs")
    assert (repairs_df.filter("conv_id = 4").count() > 1) == (part_bytes == 3000)
    assert {
        conv_id: tuple(rest)
        for conv_id, *rest in build_audit_report(repairs_df).collect()
    } == {
        conv_id: compute_audit_report(turns) for conv_id, turns in conversations.items()
    }
    assert set(collect_sorted_tuples(explode_repaired_turns(repairs_df))) == {
        (conv_id, turn_number, *turn)
        for conv_id, turns in conversations.items()
        for turn_number, turn in enumerate(find_min_cost_repair(sort_turns(turns))[2])
    }


def test_empty_input_returns_no_rows(spark):
    repairs_df = repair_conversations(create_local_df(spark, [], TURNS_SCHEMA))
    assert (
        build_audit_report(repairs_df).isEmpty()
        and explode_repaired_turns(repairs_df).isEmpty()
    )
