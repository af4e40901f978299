"""Find the minimum-cost edits that give chat turns a valid role order, using min-plus algebra.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs. A
four-state automaton accepts these sequences. Each turn is encoded as a *symbol*: `s`, `u`, `a` or
`o` for its role (system, user, assistant, other), uppercase if it is truncated, or `x` if it must
be deleted. Each symbol maps to a matrix of minimum transition costs between states, and a run of n
identical symbols maps to that matrix's nth min-plus power.
"""

import math
from collections.abc import Sequence
from functools import cache, lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# Sentinel end state meaning that the conversation must be complete.
CLOSED = -1
# Indexed by state: the next expected role, and the turns needed to complete the conversation.
EXPECTED_ROLE = ("user", "user", "assistant", "user")
MISSING_TURNS = (0, 2, 1, 0)

EDIT_COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5
UNUSABLE = "x"
RUN_CACHE_SIZE = 1 << 14

Costs = tuple[float, ...]


class Edit(NamedTuple):
    """An edit code (K: keep, R: reassign role, D: delete, I: insert) and its new `role`, if any."""

    edit: str
    role: str | None
    cost: int


class Transition(NamedTuple):
    """The edits that consume one turn, and the resulting state."""

    edits: tuple[Edit, ...]
    state: int

    @property
    def cost(self) -> int:
        return sum(edit.cost for edit in self.edits)


def _expected_role_transition(
    edit_code: str, state: int, penalty: int = 0
) -> Transition:
    """Return a single-edit transition that produces a turn with the expected role."""
    edit = Edit(
        edit_code,
        None if edit_code == "K" else EXPECTED_ROLE[state],
        EDIT_COSTS[edit_code] + penalty,
    )
    return Transition((edit,), AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER)


def _retaining_transitions(state: int, symbol: str) -> list[Transition]:
    penalty = TRUNCATED_COST * symbol.isupper()
    role_code = symbol.lower()
    transitions = [_expected_role_transition("R", state, penalty)]
    if role_code == EXPECTED_ROLE[state][0]:
        transitions.append(_expected_role_transition("K", state, penalty))
    if (role_code, state) == ("s", START):
        transitions.append(Transition((Edit("K", None, penalty),), AFTER_SYSTEM))
    return transitions


def _candidate_transitions(state: int, symbol: str) -> list[Transition]:
    """Return a turn's transitions, sorted by edit codes. A second insert never lowers the cost."""
    transitions = [Transition((Edit("D", None, EDIT_COSTS["D"]),), state)]
    if symbol != UNUSABLE:
        insert = _expected_role_transition("I", state)
        transitions += _retaining_transitions(state, symbol)
        transitions += [
            Transition(insert.edits + t.edits, t.state)
            for t in _retaining_transitions(insert.state, symbol)
        ]
    return sorted(transitions, key=lambda t: to_audit_string(t.edits))


def to_audit_string(edits: Sequence[Edit]) -> str:
    return "".join(edit.edit for edit in edits)


class EditPlanner:
    """Plans edits per run of identical symbols, caching matrix powers and intermediate results."""

    def __init__(self):
        self.power = cache(self._power)
        self.advance = lru_cache(RUN_CACHE_SIZE)(self._advance)
        self.choose = cache(self._choose)

    def plan(
        self, symbols: str, start_state: int = START, end_state: int = CLOSED
    ) -> list[Edit] | None:
        """Return the minimum-cost edits from `start_state` to `end_state`, or None if unreachable.

        Ties are broken by the lexicographic order of the edit codes.
        """
        if end_state == CLOSED:
            cost_to_go = tuple(EDIT_COSTS["I"] * count for count in MISSING_TURNS)
        else:
            cost_to_go = tuple(
                0 if state == end_state else math.inf for state in STATES
            )
        runs = []
        for symbol, run in groupby(reversed(symbols)):
            runs.append((symbol, len(list(run)), cost_to_go))
            cost_to_go = self.advance(*runs[-1])
        if cost_to_go[start_state] == math.inf:
            return None

        edits, state = [], start_state
        for symbol, count, cost_after_run in reversed(runs):
            for remaining in reversed(range(count)):
                turn_edits, state = self.choose(
                    state, symbol, self.advance(symbol, remaining, cost_after_run)
                )
                edits += turn_edits
        while end_state == CLOSED and MISSING_TURNS[state]:
            turn_edits, state = _expected_role_transition("I", state)
            edits += turn_edits
        return edits

    def _power(self, symbol: str, exponent: int) -> np.ndarray:
        """Return the minimum transition cost matrix for 2 ** `exponent` turns of one symbol."""
        if exponent:
            half = self.power(symbol, exponent - 1)
            return (half[:, :, None] + half).min(axis=1)
        matrix = np.full((len(STATES), len(STATES)), math.inf)
        for state in STATES:
            for transition in _candidate_transitions(state, symbol):
                matrix[state, transition.state] = min(
                    matrix[state, transition.state], transition.cost
                )
        return matrix

    def _advance(self, symbol: str, count: int, cost_to_go: Costs) -> Costs:
        """Propagate each state's cost-to-go backward through a run. Only relative costs matter."""
        costs = np.array(cost_to_go, float)
        for exponent in range(count.bit_length()):
            if count >> exponent & 1:
                costs = (self.power(symbol, exponent) + costs).min(axis=1)
        return tuple((costs - costs.min()).tolist())

    def _choose(self, state: int, symbol: str, cost_to_go: Costs) -> Transition:
        return min(
            _candidate_transitions(state, symbol),
            key=lambda t: t.cost + cost_to_go[t.state],
        )
