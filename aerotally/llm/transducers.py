"""Deterministic weighted finite-state transducers and their composition (Mohri, CL 1997)."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass

# The transition for one input symbol: (next state, output symbol, weight).
Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """Emits one output symbol per input symbol, following ``arcs[state][symbol]`` from state 0."""

    arcs: list[list[Arc]]

    @classmethod
    def from_rule(
        cls, rule: Callable[..., Arc], start_state: Hashable, n_symbols: int
    ) -> Transducer:
        """Tabulate ``rule(state, symbol)`` for every state reachable from ``start_state``."""
        states = [start_state]
        state_ids = {start_state: 0}
        arcs = []
        for state in states:
            arcs.append([])
            for symbol in range(n_symbols):
                next_state, output, weight = rule(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1].append((state_ids[next_state], int(output), weight))
        return cls(arcs)

    def compose(self, second: Transducer) -> Transducer:
        """Return a transducer that feeds this one's output to ``second``, multiplying weights."""

        def transition(states: tuple[int, int], symbol: int) -> Arc:
            first_state, intermediate, first_weight = self.arcs[states[0]][symbol]
            second_state, output, second_weight = second.arcs[states[1]][intermediate]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer.from_rule(transition, (0, 0), len(self.arcs[0]))

    def run(self, symbols: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield the output symbol and arc weight for each input symbol."""
        state, arcs = 0, self.arcs
        for symbol in symbols:
            state, output, weight = arcs[state][symbol]
            yield output, weight
