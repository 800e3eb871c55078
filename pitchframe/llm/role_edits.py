"""Minimum-cost edits that make conversation roles alternate, via checkpointed dynamic programming.

A valid conversation is either empty, or an optional system turn followed by one or more
user/assistant pairs. With roles written as initials, this is the regular language ``(s?(ua)+)?``.

A backward pass computes the minimum cost of the remaining rows for each automaton state. For n
rows, this cost vector is checkpointed only every sqrt(n) rows. The forward pass then recomputes one
block of vectors at a time and always picks the first optimal ("tight") edit in ASCII order. An edit
is optimal if its cost plus the remaining cost after it equals the remaining cost before it.

Each row is encoded as one character: its role initial (``o`` for any other role), in upper case if
the row is truncated, or ``x`` if it must be deleted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate, product
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
OTHER_ROLE, MUST_GO = "o", "x"
# Sentinel code for the position after the last row, where only an insertion is possible.
_END_MARKER = "$"
_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_ACCEPTING_STATES = (START, AFTER_ASSISTANT)

# Minimum remaining cost, indexed by state.
Costs = Sequence[float]


class Edit(NamedTuple):
    """A Delete, Insert, Keep or Rerole, identified by ``letter``, with the ``role`` it assigns."""

    letter: str
    role: str | None
    price: int
    next_state: int


@dataclass(frozen=True)
class RoleEditor:
    """Solver with per-edit costs. Keeping is free, but retaining a truncated row adds a penalty."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert <= 0:
            raise ValueError(
                "no price may be negative, and an insertion must cost something"
            )

    def edits(
        self, codes: str, state: int = START, costs_after: Costs | None = None
    ) -> list[Edit]:
        """Return the minimum-cost edit sequence, breaking ties lexicographically by edit letter.

        For a section of a longer conversation, pass its entry ``state`` and the remaining costs as
        ``costs_after``. If ``costs_after`` is None, the conversation ends with these rows.
        """
        block_size = math.isqrt(len(codes)) + 1
        blocks = [
            codes[start : start + block_size]
            for start in range(0, len(codes), block_size)
        ]
        end_costs = self.final_costs if costs_after is None else costs_after
        checkpoints = list(
            accumulate(blocks[:0:-1], self._before_block, initial=end_costs)
        )
        edits = []
        for block in blocks:
            costs = list(
                accumulate(reversed(block), self._before_row, initial=checkpoints.pop())
            )
            for code in block:
                edits += self._tight_edits(code, state, costs.pop(), costs[-1])
                state = edits[-1].next_state
        while costs_after is None and state not in _ACCEPTING_STATES:
            edits += self._choices[_END_MARKER, state]
            state = edits[-1].next_state
        return edits

    def transfer(self, codes: str) -> list[Costs]:
        """Return the minimum-cost matrix for these rows, indexed by exit then entry state."""
        end_costs = (
            [0 if state == end else math.inf for state in STATES] for end in STATES
        )
        return [self._before_block(costs, codes) for costs in end_costs]

    @cached_property
    def final_costs(self) -> Costs:
        """The cost of ending in each state, i.e. of inserting any missing turns."""
        return self._with_insertions(
            [0 if state in _ACCEPTING_STATES else math.inf for state in STATES]
        )

    def _before_block(self, costs_after: Costs, codes: str) -> Costs:
        return reduce(self._before_row, reversed(codes), costs_after)

    def _before_row(self, costs_after: Costs, code: str) -> Costs:
        def min_cost(state: int) -> float:
            row_edits = (
                edit for edit in self._choices[code, state] if edit.letter != "I"
            )
            return min(edit.price + costs_after[edit.next_state] for edit in row_edits)

        return self._with_insertions([min_cost(state) for state in STATES])

    def _with_insertions(self, costs: list[float]) -> Costs:
        # Insertions alternate between the last two states, so finalize their costs first.
        for state in reversed(STATES):
            (insertion,) = self._choices[_END_MARKER, state]
            costs[state] = min(
                costs[state], insertion.price + costs[insertion.next_state]
            )
        return costs

    def _tight_edits(
        self, code: str, state: int, costs_before: Costs, costs_after: Costs
    ) -> Iterator[Edit]:
        """Yield the optimal edits for a row: any insertions before it, then the row's own edit."""
        for edit in self._choices[code, state]:
            remaining_costs = costs_before if edit.letter == "I" else costs_after
            if edit.price + remaining_costs[edit.next_state] == costs_before[state]:
                yield edit
                if edit.letter == "I":
                    yield from self._tight_edits(
                        code, edit.next_state, costs_before, costs_after
                    )
                return

    @cached_property
    def _choices(self) -> dict[tuple[str, int], list[Edit]]:
        roles = f"sua{OTHER_ROLE}"
        codes = roles + roles.upper() + MUST_GO + _END_MARKER
        return {key: list(self._allowed(*key)) for key in product(codes, STATES)}

    def _allowed(self, code: str, state: int) -> Iterator[Edit]:
        """Yield the edits allowed for a row code in the given state, in ASCII order."""
        expected_role = "assistant" if state == AFTER_USER else "user"
        penalty = self.truncated * code.isupper()
        if code != _END_MARKER:
            yield Edit("D", None, self.delete, state)
        yield Edit(
            "I", expected_role, self.insert, _TRANSITIONS[state, expected_role[0]]
        )
        if (state, code.lower()) in _TRANSITIONS:
            yield Edit("K", None, penalty, _TRANSITIONS[state, code.lower()])
        if code not in (MUST_GO, _END_MARKER):
            yield Edit(
                "R",
                expected_role,
                self.rerole + penalty,
                _TRANSITIONS[state, expected_role[0]],
            )
