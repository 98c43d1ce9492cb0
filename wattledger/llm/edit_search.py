"""Depth-first branch-and-bound search for the minimum-cost edits that make conversation roles alternate.

A well-formed conversation is either empty or has an optional system turn followed by user/assistant pairs. This is
modeled as a state machine whose state determines which role may come next. A step lists, for each state, the
transitions (moves) that can handle one turn, and a repair picks one transition per step. Each transition has an
``audit`` string of edit codes: D (delete), I (insert), K (keep) and R (reassign role).

Each turn is encoded as one symbol: ``s``, ``u``, ``a`` or ``o`` (other) for its role, uppercase if its text is
truncated, or ``UNUSABLE``. Consecutive steps can be composed into one, which bounds the search depth and lets the
segments of a long conversation be solved independently.
"""

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

OPENING, INSTRUCTED, ASKED, ANSWERED, CLOSED = range(5)
UNUSABLE, END = "-", "."

_SEARCH_DEPTH = 8
_NO_SOLUTION = (math.inf, "")


class EditCosts(NamedTuple):
    """The cost of each edit, plus the penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Transition(NamedTuple):
    """A sequence of edits with its total cost and resulting state."""

    audit: str
    cost: int
    state: int


# Transitions indexed by source state, each sorted by audit.
Step = tuple[tuple[Transition, ...], ...]


def next_turn(state: int) -> tuple[str, int]:
    """Return the role expected in ``state`` and the state that follows its turn."""
    return ("assistant", ANSWERED) if state == ASKED else ("user", ASKED)


def build_steps_by_symbol(costs: EditCosts) -> dict[str, Step]:
    """Build the step for each turn symbol, and for the ``END`` symbol that closes a conversation."""
    symbols = [*"suaoSUAO", UNUSABLE, END]
    return {
        symbol: tuple(
            _best_transitions(symbol, state, costs) for state in range(CLOSED)
        )
        for symbol in symbols
    }


def find_min_cost_path(
    steps: Sequence[Step], entry_state: int, goal_state: int
) -> Transition | None:
    """Return the minimum-cost path between two states, or None if there is none. Ties go to the smallest audit.

    A prefix is pruned if it cannot beat the incumbent even at the lower bound of the remaining steps, or if a better
    prefix has reached the same state at the same depth. Once the stack is empty, the incumbent is optimal.
    """
    steps = _compact_steps(steps)
    min_step_costs = [
        min(move.cost for moves in step for move in moves) for step in steps
    ]
    suffix_bounds = [*accumulate(reversed(min_step_costs), initial=0)][::-1]
    incumbent = _NO_SOLUTION
    best_prefixes = {}
    stack = [(0, entry_state, 0, "")]
    while stack:
        depth, state, cost, audit = stack.pop()
        is_dominated = (cost, audit) >= best_prefixes.get((depth, state), _NO_SOLUTION)
        if is_dominated or (cost + suffix_bounds[depth], audit) >= incumbent:
            continue
        best_prefixes[depth, state] = cost, audit
        if depth < len(steps):
            stack += [
                (depth + 1, move.state, cost + move.cost, audit + move.audit)
                for move in steps[depth][state][::-1]
            ]
        elif state == goal_state:
            incumbent = cost, audit
    return (
        None
        if incumbent == _NO_SOLUTION
        else Transition(incumbent[1], incumbent[0], goal_state)
    )


def compose_steps(steps: Sequence[Step]) -> Step:
    """Compose several steps into one that holds the minimum-cost path between each pair of states."""
    steps = _compact_steps(steps)
    paths = (
        [find_min_cost_path(steps, entry, goal) for goal in range(CLOSED + 1)]
        for entry in range(CLOSED)
    )
    return tuple(tuple(sorted(filter(None, moves))) for moves in paths)


def replay_edits(
    symbols: str, entry_state: int, audit: str
) -> list[tuple[str, int | None, str | None]]:
    """Replay an audit, returning (edit, index in ``symbols``, new role) for each output turn.

    The index is None for inserted turns, and the role is None for kept turns.
    """
    turns, state, index = [], entry_state, 0
    for edit in audit:
        if edit != "D":
            role, state = (
                (None, INSTRUCTED)
                if edit == "K" and symbols[index] in "sS"
                else next_turn(state)
            )
            turns.append(
                (edit, None if edit == "I" else index, None if edit == "K" else role)
            )
        index += edit != "I"
    return turns


def _compact_steps(steps: Sequence[Step]) -> Sequence[Step]:
    while len(steps) > 2 * _SEARCH_DEPTH:
        steps = [
            compose_steps(steps[start : start + _SEARCH_DEPTH])
            for start in range(0, len(steps), _SEARCH_DEPTH)
        ]
    return steps


def _best_transitions(
    symbol: str, state: int, costs: EditCosts
) -> tuple[Transition, ...]:
    """Return the minimum-cost transition to each reachable state.

    Inserts precede the turn. At most two are tried, since a third would reach the same state as the first.
    """
    candidates, penalty = [], costs.truncated * symbol.isupper()
    for num_inserts in range(3):
        role, next_state = next_turn(state)
        if symbol == END:
            edits = [Transition("", 0, CLOSED)] if state in (OPENING, ANSWERED) else []
        else:
            edits = [Transition("D", costs.delete, state)]
        if symbol.isalpha():
            edits.append(Transition("R", costs.rerole + penalty, next_state))
        if symbol.lower() == role[0]:
            edits.append(Transition("K", penalty, next_state))
        if symbol.lower() == "s" and state == OPENING:
            edits.append(Transition("K", penalty, INSTRUCTED))
        candidates += [
            Transition(
                "I" * num_inserts + edit.audit,
                num_inserts * costs.insert + edit.cost,
                edit.state,
            )
            for edit in edits
        ]
        state = next_state
    best_by_state = {
        move.state: move
        for move in sorted(
            candidates, key=lambda move: (move.cost, move.audit), reverse=True
        )
    }
    return tuple(sorted(best_by_state.values()))
