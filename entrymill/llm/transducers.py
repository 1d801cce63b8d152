"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are probabilities: they are multiplied along a path, and the highest-weight path is used.
"""

from __future__ import annotations

from collections.abc import Callable, Container, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

# (output symbol, weight, next state)
Arc = tuple[int, float, Hashable]


@dataclass(frozen=True)
class Transducer:
    """A transducer defined by its start states, transition function and final-weight function."""

    starts: Sequence[Hashable]
    arcs: Callable[[Hashable, int], Iterable[Arc]]
    final: Callable[[Hashable], float]


def union(*transducers: Transducer) -> Transducer:
    """Return a transducer that contains the paths of all the given transducers."""

    def arcs(state: tuple, symbol: int) -> Iterator[Arc]:
        index, inner_state = state
        for output, weight, next_state in transducers[index].arcs(inner_state, symbol):
            yield output, weight, (index, next_state)

    starts = [
        (index, start) for index, fst in enumerate(transducers) for start in fst.starts
    ]
    return Transducer(starts, arcs, lambda state: transducers[state[0]].final(state[1]))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of `first` into `second`."""

    def arcs(state: tuple, symbol: int) -> Iterator[Arc]:
        for intermediate, first_weight, first_next in first.arcs(state[0], symbol):
            for output, second_weight, second_next in second.arcs(
                state[1], intermediate
            ):
                yield output, first_weight * second_weight, (first_next, second_next)

    starts = [
        (first_start, second_start)
        for first_start in first.starts
        for second_start in second.starts
    ]
    return Transducer(
        starts, arcs, lambda state: first.final(state[0]) * second.final(state[1])
    )


class CompiledTransducer:
    """Transition tables for a transducer's reachable states, over symbols in `range(n_symbols)`."""

    def __init__(self, transducer: Transducer, n_symbols: int):
        states = list(transducer.starts)
        state_ids = {state: state_id for state_id, state in enumerate(states)}

        def encode_arc(arc: Arc) -> Arc:
            output, weight, state = arc
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return output, weight, state_ids[state]

        self._n_starts = len(states)
        self._arcs = []
        while len(self._arcs) < len(states):
            state = states[len(self._arcs)]
            self._arcs.append(
                [
                    list(map(encode_arc, transducer.arcs(state, symbol)))
                    for symbol in range(n_symbols)
                ]
            )
        self._final = [transducer.final(state) for state in states]

    def best_path(
        self,
        symbols: Iterable[int],
        confidences: Iterable[float],
        scaled_outputs: Container[int],
    ) -> float:
        """Return the weight of the best path using the Viterbi algorithm, or 0 if no path exists.

        Arcs that emit one of `scaled_outputs` are also weighted by their input symbol's confidence.
        """
        scores = dict.fromkeys(range(self._n_starts), 1.0)
        for symbol, confidence in zip(symbols, confidences):
            next_scores: dict[int, float] = {}
            for state, score in scores.items():
                for output, weight, next_state in self._arcs[state][symbol]:
                    new_score = (
                        score * weight * confidence
                        if output in scaled_outputs
                        else score * weight
                    )
                    if new_score > next_scores.get(next_state, 0.0):
                        next_scores[next_state] = new_score
            scores = next_scores
        return max(
            (weight * self._final[state] for state, weight in scores.items()),
            default=0.0,
        )
