"""Deterministic weighted finite-state transducers."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition on one input symbol: the next state, the output symbol and a weight."""

    state: Hashable
    output: str
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    start: Hashable
    arcs: dict[Hashable, dict[str, Arc]]

    @classmethod
    def from_rule(
        cls,
        start: Hashable,
        alphabet: Iterable[str],
        rule: Callable[[Hashable, str], Arc],
    ) -> "Transducer":
        """Build the transition table from ``rule(state, symbol)``. The set of reachable states must be finite."""
        arcs, pending = {}, [start]
        while pending:
            if (state := pending.pop()) not in arcs:
                arcs[state] = {symbol: rule(state, symbol) for symbol in alphabet}
                pending.extend(arc.state for arc in arcs[state].values())
        return cls(start, arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``. Weights are multiplied."""

        def compose_arcs(states: tuple[Hashable, Hashable], symbol: str) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        return Transducer.from_rule(
            (self.start, other.start), list(self.arcs[self.start]), compose_arcs
        )

    def path(self, symbols: Iterable[str]) -> Iterator[Arc]:
        """Yield the arc taken for each input symbol."""
        state = self.start
        for symbol in symbols:
            arc = self.arcs[state][symbol]
            state = arc.state
            yield arc
