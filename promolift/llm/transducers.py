"""Weighted finite-state transducers that read and write one symbol per step.

Weights are summed along a path, and the accepting path with the maximum weight is used.
"""

from collections.abc import Callable, Hashable, Iterable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    state: Hashable
    output: str
    weight: float = 0.0


class Transducer(NamedTuple):
    start: Hashable
    arcs: Callable[[Hashable, str], Iterable[Arc]]
    accepts: Callable[[Hashable], bool] = lambda state: True


class CompiledTransducer(NamedTuple):
    """A transducer stored as lookup tables indexed by state id. State 0 is the start state."""

    arcs: list[dict[str, list[tuple[int, str, float]]]]
    accepts: list[bool]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second``."""

    def arcs(state: tuple, symbol: str) -> Iterable[Arc]:
        for first_arc in first.arcs(state[0], symbol):
            for second_arc in second.arcs(state[1], first_arc.output):
                yield Arc(
                    (first_arc.state, second_arc.state),
                    second_arc.output,
                    first_arc.weight + second_arc.weight,
                )

    def accepts(state: tuple) -> bool:
        return first.accepts(state[0]) and second.accepts(state[1])

    return Transducer((first.start, second.start), arcs, accepts)


def compile_transducer(
    transducer: Transducer, alphabet: Sequence[str]
) -> CompiledTransducer:
    """Assign ids to the reachable states and build their transition table."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    transitions = []

    def encode_arc(arc: Arc) -> tuple[int, str, float]:
        if arc.state not in state_ids:
            state_ids[arc.state] = len(states)
            states.append(arc.state)
        return state_ids[arc.state], arc.output, arc.weight

    while len(transitions) < len(states):
        state = states[len(transitions)]
        transitions.append(
            {
                symbol: [encode_arc(arc) for arc in transducer.arcs(state, symbol)]
                for symbol in alphabet
            }
        )
    return CompiledTransducer(
        transitions, [transducer.accepts(state) for state in states]
    )
