"""Weighted finite-state transducers. Weights are multiplied along a path and summed across paths."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition on one input symbol: its output symbol, target state and weight."""

    output: Hashable
    state: Hashable
    weight: float = 1.0


class Transducer(NamedTuple):
    """A transducer with integer states and start state 0. ``arcs[state][symbol]`` lists transitions."""

    arcs: list[dict[Hashable, list[Arc]]]
    final_weights: list[float]

    @classmethod
    def explore(
        cls,
        alphabet: Iterable[Hashable],
        start_state: Hashable,
        transition: Callable[[Hashable, Hashable], Iterable[Arc]],
        final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> "Transducer":
        """Build a transducer by breadth-first search of ``transition(state, symbol)`` from ``start_state``."""
        states = [start_state]
        state_ids = {start_state: 0}
        arcs = []

        def assign_state_id(arc: Arc) -> Arc:
            if arc.state not in state_ids:
                state_ids[arc.state] = len(states)
                states.append(arc.state)
            return arc._replace(state=state_ids[arc.state])

        for state in states:
            arcs.append(
                {
                    symbol: list(map(assign_state_id, transition(state, symbol)))
                    for symbol in alphabet
                }
            )
        return cls(arcs, [float(final_weight(state)) for state in states])

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(state_pair: tuple[int, int], symbol: Hashable) -> Iterable[Arc]:
            for first in self.arcs[state_pair[0]][symbol]:
                for second in other.arcs[state_pair[1]][first.output]:
                    yield Arc(
                        second.output,
                        (first.state, second.state),
                        first.weight * second.weight,
                    )

        def final_weight(state_pair: tuple[int, int]) -> float:
            return (
                self.final_weights[state_pair[0]] * other.final_weights[state_pair[1]]
            )

        return Transducer.explore(list(self.arcs[0]), (0, 0), transition, final_weight)

    def weigh(self, symbols: Sequence[Hashable]) -> float:
        """Return the total weight of all paths that consume ``symbols`` (the forward algorithm)."""
        state_weights = {0: 1.0}
        for symbol in symbols:
            prev_weights, state_weights = state_weights, defaultdict(float)
            for state, weight in prev_weights.items():
                for _, next_state, arc_weight in self.arcs[state][symbol]:
                    state_weights[next_state] += weight * arc_weight
        return sum(
            weight * self.final_weights[state]
            for state, weight in state_weights.items()
        )
