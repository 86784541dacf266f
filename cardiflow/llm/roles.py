"""State machine for valid chat role transitions, with minimum-cost repair of role sequences."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# Each state is the role of the previous message and maps to the roles allowed next.
START = "start"
ALLOWED_TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user",),
}
STATES = tuple(ALLOWED_TRANSITIONS)
ROLES = STATES[1:]

# Common aliases for the canonical roles.
_ROLE_ALIASES = {
    "human": "user",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
}


class RepairStep(NamedTuple):
    """The repair for one turn: its role, whether it is merged, and any role inserted before it."""

    role: str
    merged: bool = False
    inserted: str | None = None


def known_role(label: str | None) -> str | None:
    """Return the canonical role for a label, ignoring case and padding, or None if unknown."""
    name = (label or "").strip().lower()
    return name if name in ROLES else _ROLE_ALIASES.get(name)


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each edit operation. `assign` applies to turns whose role is unknown."""

    merge: float = 4.0
    insert: float = 5.0
    relabel: float = 7.0
    assign: float = 1.0

    def transfers(self, roles: Sequence[str | None]) -> list[list[float]]:
        """Return the matrix of minimum repair costs for `roles`, by start and end state."""
        costs_by_start = (self._search(roles, state)[0] for state in STATES)
        return [
            [costs.get(state, math.inf) for state in STATES] for costs in costs_by_start
        ]

    def repair(
        self,
        roles: Sequence[str | None],
        start_state: str = START,
        end_state: str | None = None,
    ) -> tuple[float, list[RepairStep]]:
        """Return the minimum cost and its steps from `start_state` to `end_state` (any if None)."""
        costs, backpointers = self._search(roles, start_state)
        state = end_state or min(costs, key=costs.get)
        cost, steps = costs[state], []
        for pointers in reversed(backpointers):
            state, step = pointers[state]
            steps.append(step)
        return cost, steps[::-1]

    def _search(
        self, roles: Sequence[str | None], start_state: str
    ) -> tuple[dict, list[dict]]:
        """Run Viterbi search, returning each end state's minimum cost and per-turn backpointers."""
        costs, backpointers = {start_state: 0.0}, []
        for role in roles:
            next_costs, pointers = {}, {}
            for state, path_cost in costs.items():
                for step, cost in self._options(state, role):
                    if path_cost + cost < next_costs.get(step.role, math.inf):
                        next_costs[step.role], pointers[step.role] = path_cost + cost, (
                            state,
                            step,
                        )
            costs = next_costs
            backpointers.append(pointers)
        return costs, backpointers

    def _options(
        self, state: str, input_role: str | None
    ) -> Iterator[tuple[RepairStep, float]]:
        def label_cost(role: str) -> float:
            return (
                0.0
                if role == input_role
                else self.assign if input_role is None else self.relabel
            )

        for role in ALLOWED_TRANSITIONS[state]:
            yield RepairStep(role), label_cost(role)
        if state != START:
            yield RepairStep(state, merged=True), self.merge + label_cost(state)
        for inserted_role in ALLOWED_TRANSITIONS[state]:
            for role in ALLOWED_TRANSITIONS[inserted_role]:
                yield RepairStep(
                    role, inserted=inserted_role
                ), self.insert + label_cost(role)
