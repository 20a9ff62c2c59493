"""Find the minimum-cost repair of a chat role sequence using dynamic programming over a state machine.

The state is the role of the previous message. Each turn either starts a new message, preceded by any required empty
filler messages, or is merged into the previous message. In both cases it may be relabelled first. Turns are never
dropped or reordered.
"""

import math
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT, TOOL = STATES = (
    "start",
    "system",
    "user",
    "assistant",
    "tool",
)

# Valid next roles for each state. A conversation must end with an assistant message.
ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT,),
}


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each repair operation."""

    merge: float = 3
    insert: float = 4
    relabel: float = 5


class RepairStep(NamedTuple):
    """The repair for one turn: filler roles inserted before it, its role, and whether it merges into the last message."""

    inserted: tuple[str, ...]
    role: str
    merged: bool


def _find_filler_roles(state: str, role: str) -> tuple[str, ...] | None:
    """Return the shortest sequence of roles to insert between ``state`` and ``role``, or None if it is unreachable."""
    queue, visited = deque([(state,)]), {state}
    while queue:
        path = queue.popleft()
        if role in ALLOWED_TRANSITIONS[path[-1]]:
            return path[1:]
        queue.extend(
            (*path, next_role)
            for next_role in ALLOWED_TRANSITIONS[path[-1]]
            if next_role not in visited
        )
        visited.update(ALLOWED_TRANSITIONS[path[-1]])
    return None


def closing_roles(state: str) -> tuple[str, ...]:
    """Return the roles of the empty messages to append so that the conversation ends in a valid state."""
    return (
        () if state == ASSISTANT else (*_find_filler_roles(state, ASSISTANT), ASSISTANT)
    )


def find_min_cost_path(
    stages: Sequence[dict], initial_state: str, final_costs: dict[str, float]
) -> tuple[float, list[str]]:
    """Return the minimum total cost and the state after each stage, using the Viterbi algorithm.

    Each stage maps its allowed ``(from, to)`` transitions to their costs. Ties are broken by the order of the stages'
    entries. If no path exists, the cost is infinite.
    """
    path_costs, backpointers = {initial_state: 0.0}, []
    for stage in stages:
        next_costs, predecessors = {}, {}
        for (state, next_state), cost in stage.items():
            if (total := path_costs.get(state, math.inf) + cost) < next_costs.get(
                next_state, math.inf
            ):
                next_costs[next_state], predecessors[next_state] = total, state
        path_costs = next_costs
        backpointers.append(predecessors)
    total_costs = {
        state: path_costs[state] + cost
        for state, cost in final_costs.items()
        if state in path_costs
    }
    if not total_costs:
        return math.inf, []
    path = [min(total_costs, key=total_costs.get)]
    for predecessors in reversed(backpointers):
        path.append(predecessors[path[-1]])
    return total_costs[path[0]], path[-2::-1]


class RoleRepairer:
    """Repairs role sequences using the given costs. An unknown (None) role is relabelled to minimise the total cost."""

    def __init__(self, costs: RepairCosts):
        self._closing_costs = {
            state: costs.insert * len(closing_roles(state)) for state in STATES
        }
        self._steps, self._stages = {}, {}
        for input_role in (None, *STATES[1:]):
            self._stages[input_role] = {}
            # Never relabel a turn as a tool result, since those must come from an actual tool.
            for role in (
                role for role in STATES[1:] if role != TOOL or input_role == TOOL
            ):
                for state in STATES:
                    options = (
                        [(costs.merge, RepairStep((), role, True))]
                        if state == role
                        else []
                    )
                    if (inserted := _find_filler_roles(state, role)) is not None:
                        options.append(
                            (
                                costs.insert * len(inserted),
                                RepairStep(inserted, role, False),
                            )
                        )
                    if options:
                        cost, self._steps[state, role] = min(options)
                        self._stages[input_role][state, role] = cost + costs.relabel * (
                            role != input_role
                        )

    def repair(self, roles: Sequence[str | None]) -> tuple[float, list[RepairStep]]:
        """Return the minimum cost of making ``roles`` a valid conversation, and the repair step for each turn."""
        cost, path = find_min_cost_path(
            [self._stages[role] for role in roles], START, self._closing_costs
        )
        return cost, [
            self._steps[transition] for transition in zip([START, *path], path)
        ]
