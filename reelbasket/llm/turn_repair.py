"""Minimum-cost repair of chat turn sequences.

Valid conversations are defined by a state machine whose state is the role of the last turn. Each
input turn either starts a new turn, preceded by any empty turns the state machine requires, or is
merged into the previous turn. In both cases its role may be relabelled. The Viterbi algorithm finds
the sequence of repairs with the lowest total cost.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

START_STATE = ""

# Minimum cost for each (source, target) state pair. Unreachable pairs are omitted.
TransitionCosts = Mapping[tuple[str, str], float]

_ROLE_TRANSITIONS = {
    START_STATE: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}
# Maps role names used by other datasets to the canonical names.
_ROLE_ALIASES = {
    **dict.fromkeys(("human", "prompter"), "user"),
    **dict.fromkeys(("gpt", "bot"), "assistant"),
    **dict.fromkeys(("function", "ipython", "observation"), "tool"),
}


class RepairStep(NamedTuple):
    """The repair for one input turn, including the roles of any empty turns inserted before it."""

    cost: float
    role: str
    inserted: tuple[str, ...]
    merged: bool
    relabelled: bool


@dataclass(frozen=True)
class TurnRules:
    """Allowed role transitions and repair costs.

    By default, a conversation starts with an optional system turn followed by a user turn. Every
    user or tool turn is followed by an assistant turn, and the final turn must be the assistant's.
    Relabelling a known role costs more than any repair that preserves it, while labelling a null
    or unknown role is cheap.
    """

    successors: Mapping[str, Sequence[str]] = field(
        default_factory=_ROLE_TRANSITIONS.copy
    )
    final_roles: Collection[str] = ("assistant",)
    aliases: Mapping[str, str] = field(default_factory=_ROLE_ALIASES.copy)
    merge_cost: float = 1.0
    insert_cost: float = 2.0
    relabel_cost: float = 4.0
    label_unknown_cost: float = 0.5

    def repair(
        self,
        roles: Iterable[str | None],
        start: str = START_STATE,
        end: str | None = None,
    ) -> list[RepairStep]:
        """Return minimum-cost steps from state ``start`` to ``end`` (default: any valid ending)."""
        turn_steps = [self._steps_for(role) for role in roles]
        states = self.cheapest_states(map(_get_step_costs, turn_steps), start, end)
        return [
            steps[transition]
            for steps, transition in zip(turn_steps, zip(states, states[1:]))
        ]

    def closing_turns(self, state: str) -> tuple[str, ...] | None:
        """Return the roles of the empty turns needed for a valid ending, or None if unreachable."""
        paths = (
            path
            for end, path in self._paths_from(state).items()
            if end in self.final_roles
        )
        return min(paths, key=len, default=None)

    def crossing_costs(self, roles: Sequence[str | None]) -> TransitionCosts:
        """Return the minimum cost of repairing these turns for each (start, end) state pair."""
        return self.chained_costs(
            [_get_step_costs(self._steps_for(role)) for role in roles]
        )

    def chained_costs(self, stages: Sequence[TransitionCosts]) -> TransitionCosts:
        """Compose the transition costs of consecutive stages into a single equivalent stage."""
        return {
            (start, end): cost
            for start in self.successors
            for end, cost in _run_viterbi_forward(stages, start)[0].items()
        }

    def cheapest_states(
        self,
        stages: Iterable[TransitionCosts],
        start: str = START_STATE,
        end: str | None = None,
    ) -> list[str]:
        """Return the states on a minimum-cost path through the stages, including both endpoints."""
        totals, backpointers = _run_viterbi_forward(stages, start)

        def get_final_cost(state: str) -> float:
            closing = self.closing_turns(state)
            return (
                math.inf
                if closing is None
                else totals[state] + self.insert_cost * len(closing)
            )

        states = [min(totals, key=get_final_cost) if end is None else end]
        for predecessors in reversed(backpointers):
            states.append(predecessors[states[-1]])
        return states[::-1]

    def _steps_for(self, role: str | None) -> Mapping[tuple[str, str], RepairStep]:
        name = (role or "").strip().lower()
        return self._steps.get(self.aliases.get(name, name), self._steps[None])

    @cached_property
    def _steps(self) -> dict[str | None, dict[tuple[str, str], RepairStep]]:
        """Lookup table of the minimum-cost repair step by input role and state transition."""
        roles = [role for role in self.successors if role != START_STATE]
        return {
            input_role: {
                (state, role): min(
                    candidates, key=lambda step: (step.cost, len(step.inserted))
                )
                for state in self.successors
                for role in roles
                if (candidates := self._options(input_role, state, role))
            }
            for input_role in [*roles, None]
        }

    def _options(
        self, input_role: str | None, state: str, role: str
    ) -> list[RepairStep]:
        relabelled = role != input_role
        cost = relabelled * (
            self.label_unknown_cost if input_role is None else self.relabel_cost
        )
        candidates = [
            RepairStep(
                cost + self.insert_cost * len(path), role, path, False, relabelled
            )
            for last_state, path in self._paths_from(state).items()
            if role in self.successors[last_state]
        ]
        if role == state:
            candidates.append(
                RepairStep(cost + self.merge_cost, role, (), True, relabelled)
            )
        return candidates

    def _paths_from(self, state: str) -> dict[str, tuple[str, ...]]:
        """Find the shortest turn sequence to each reachable state by breadth-first search."""
        paths, queue = {state: ()}, deque([state])
        while queue:
            current = queue.popleft()
            for role in self.successors[current]:
                if role not in paths:
                    paths[role] = (*paths[current], role)
                    queue.append(role)
        return paths


def _get_step_costs(steps: Mapping[tuple[str, str], RepairStep]) -> TransitionCosts:
    return {transition: step.cost for transition, step in steps.items()}


def _run_viterbi_forward(
    stages: Iterable[TransitionCosts], start: str
) -> tuple[dict[str, float], list[dict[str, str]]]:
    """Return the minimum cost of ending in each state and the backpointers for each stage."""
    totals, backpointers = {start: 0.0}, []
    for costs in stages:
        next_totals, predecessors = {}, {}
        for (source, target), cost in costs.items():
            if totals.get(source, math.inf) + cost < next_totals.get(target, math.inf):
                next_totals[target], predecessors[target] = (
                    totals[source] + cost,
                    source,
                )
        totals = next_totals
        backpointers.append(predecessors)
    return totals, backpointers
