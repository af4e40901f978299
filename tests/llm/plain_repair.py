"""Conversation repair done the obvious way, for the tests to compare the operator with."""

import hashlib
import heapq
import re
from itertools import pairwise

DIALOGUE_ROLES = ("user", "assistant")
VALID_SEQUENCE_PATTERN = re.compile("(s?(ua)+)?")
VALID_PREFIX_PATTERN = re.compile("s?(ua)*u?")


def find_violations(turns: list[tuple[str, str]]) -> list[str | None]:
    faults, seen = [], set()
    for role, text in turns:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        if not visible:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def find_min_cost_repair(turns: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Cost, audit and repaired turns, by trying edit scripts in order of cost and then of audit."""
    faults = find_violations(turns)
    queue = [(0, "", 0, (), "")]
    done = set()
    while True:
        cost, audit, place, repaired, initials = heapq.heappop(queue)
        if (
            not VALID_PREFIX_PATTERN.fullmatch(initials)
            or (place, initials[-1:]) in done
        ):
            continue
        done.add((place, initials[-1:]))
        if place == len(turns) and VALID_SEQUENCE_PATTERN.fullmatch(initials):
            return cost, audit, repaired
        edits = [(5, "I", (role, "")) for role in DIALOGUE_ROLES]
        if place < len(turns):
            edits.append((2, "D", None))
            if faults[place] in (None, "truncated"):
                extra = 5 if faults[place] else 0
                edits.append((extra, "K", turns[place]))
                edits += [
                    (extra + 1, "R", (role, turns[place][1])) for role in DIALOGUE_ROLES
                ]
        for price, letter, turn in edits:
            grown = (
                ((*repaired, turn), initials + (turn[0] or "?")[0]) if turn else None
            )
            step = (cost + price, audit + letter, place + (letter != "I"))
            heapq.heappush(queue, step + (grown or (repaired, initials)))


def sort_turns(rows: list[tuple]) -> list[tuple[str, str]]:
    """The roles and texts of one conversation's (turn, role, text) rows."""
    filled = [
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    ]
    return [row[2:] for row in sorted(filled)]


def compute_audit_report(rows: list[tuple]) -> tuple:
    """The figures of `audit_report` for one conversation."""
    turns = sort_turns(rows)
    numbers = {turn for turn, *_ in rows} - {None}
    cost, audit, repaired = find_min_cost_repair(turns)
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *map(find_violations(turns).count, ("blank", "duplicate", "truncated")),
        sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
