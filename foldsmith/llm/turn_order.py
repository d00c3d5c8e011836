"""Find the minimum-cost edits that repair the turn order in one chunk of a conversation. A valid conversation is an
optional system turn followed by user/assistant pairs. An empty conversation is also valid.

A chunk is encoded as two strings with one character per turn: `role_codes` (the first letter of each role) and
`defect_codes`. A cost vector holds the minimum cost of repairing the rest of the conversation from each state.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"
# Cost of an infeasible repair. The sum of two such costs still fits in 64 bits.
INFINITE_COST = 1 << 60

# Indexed by state: the expected role and the state it transitions to.
_EXPECTED_ROLES = ("user", "user", "assistant", "user")
_NEXT_STATES = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_CLOSING_INSERTS = (0, 2, 1, 0)


@dataclass(frozen=True)
class EditCosts:
    """Positive cost of each edit; keeping a turn is free. Retaining a truncated turn adds the `truncated` penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    @property
    def closing(self) -> list[int]:
        """The cost vector at the end of a conversation."""
        return [num_inserts * self.insert for num_inserts in _CLOSING_INSERTS]


class Transition(NamedTuple):
    """The edits that consume one turn: any inserts, then the turn's own edit. The `letters` codes are prefix-free, so
    breaking cost ties lexicographically at each turn yields the lexicographically smallest optimal edit script.
    """

    letters: str
    cost: int
    target: int


class Trellis:
    """Viterbi solver that runs backward from the end of a chunk.

    Cost vectors are normalized to a minimum of 0, so vectors that differ only by a constant are equal. Few distinct
    vectors occur, which makes each step worth memoizing.
    """

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._step = lru_cache(maxsize=1 << 14)(self._step_back)

    def solve(
        self, role_codes: str, defect_codes: str, exit_costs: Sequence[int]
    ) -> tuple[Sequence[int], list[int]]:
        """Return the chunk's entry cost vector and the optimal exit state for each entry state."""
        entry_costs, _, best_transitions = self._sweep(
            role_codes, defect_codes, exit_costs
        )
        states = list(STATES)
        for transitions in best_transitions:
            states = [transitions[state].target for state in states]
        return entry_costs, states

    def transfer(self, role_codes: str, defect_codes: str) -> list[int]:
        """Return the chunk's row-major matrix of minimum costs from each entry state to each exit state."""
        sweeps = [
            self._sweep(
                role_codes,
                defect_codes,
                [INFINITE_COST * (state != end) for state in STATES],
            )
            for end in STATES
        ]
        return [
            min(costs[state] + offset, INFINITE_COST)
            for state in STATES
            for costs, offset, _ in sweeps
        ]

    def trace(
        self,
        role_codes: str,
        defect_codes: str,
        exit_costs: Sequence[int],
        state: int,
        is_last: bool,
    ) -> tuple[str, int, list[tuple[int | None, str | None]]]:
        """Return the edit script from `state`, its cost, and each repaired turn's index in the chunk and new role.

        The index is None for an inserted turn, and the new role is None for an unchanged turn.
        """
        edit_script, cost, plan = [], 0, []
        closing = [
            Transition("I" * n, insert_cost, START)
            for n, insert_cost in zip(_CLOSING_INSERTS, self._costs.closing)
        ]
        for index, transitions in enumerate(
            self._sweep(role_codes, defect_codes, exit_costs)[2] + [closing] * is_last
        ):
            transition = transitions[state]
            for op in transition.letters.removesuffix("D"):
                plan.append(
                    (
                        None if op == "I" else index,
                        None if op == "K" else _EXPECTED_ROLES[state],
                    )
                )
                state = _NEXT_STATES[state]
            edit_script.append(transition.letters)
            cost = cost + transition.cost
            state = transition.target
        return "".join(edit_script), cost, plan

    def _sweep(
        self, role_codes: str, defect_codes: str, exit_costs: Sequence[int]
    ) -> tuple[tuple, int, list[Sequence[Transition]]]:
        """Return the entry cost vector, the offset subtracted from it, and each turn's best transition per state."""
        costs = tuple(exit_costs)
        offset = 0
        best_transitions = []
        for role_code, defect_code in zip(
            role_codes[::-1], defect_codes[::-1], strict=True
        ):
            costs, min_cost, transitions = self._step(role_code, defect_code, costs)
            offset += min_cost
            best_transitions.append(transitions)
        return costs, offset, best_transitions[::-1]

    def _step_back(
        self, role_code: str, defect_code: str, next_costs: tuple[int, ...]
    ) -> tuple[tuple, int, Sequence[Transition]]:
        totals, transitions = zip(
            *(
                min(
                    (edge.cost + next_costs[edge.target], edge)
                    for edge in self._moves(state, role_code, defect_code)
                )
                for state in STATES
            )
        )
        min_cost = min(totals)
        return tuple(total - min_cost for total in totals), min_cost, transitions

    def _moves(
        self, state: int, role_code: str, defect_code: str
    ) -> Iterator[Transition]:
        """Yield a turn's transitions with up to two inserts; a third would reach the same state as the first."""
        costs = self._costs
        penalty = costs.truncated * (defect_code == TRUNCATED)
        for inserts in ("", "I", "II"):
            insert_cost = len(inserts) * costs.insert
            next_state = _NEXT_STATES[state]
            yield Transition(f"{inserts}D", insert_cost + costs.delete, state)
            if defect_code not in (BLANK, DUPLICATE):
                yield Transition(
                    f"{inserts}R", insert_cost + penalty + costs.rerole, next_state
                )
                if role_code == _EXPECTED_ROLES[state][0]:
                    yield Transition(f"{inserts}K", insert_cost + penalty, next_state)
                elif (role_code, state) == ("s", START):
                    yield Transition("K", penalty, AFTER_SYSTEM)
            state = next_state
