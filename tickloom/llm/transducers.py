"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from collections.abc import Callable, Hashable
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# Maps (state, input symbol) to (next state, output symbol, arc weight).
TransitionFn = Callable[[Hashable, int], tuple[Hashable, int, float]]


class Transducer(NamedTuple):
    """Next-state, output and weight tables indexed by state and input symbol. State 0 is the start state."""

    targets: np.ndarray
    outputs: np.ndarray
    weights: np.ndarray

    def run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the output symbol and weight of each arc traversed while reading `symbols`."""
        targets = self.targets.tolist()
        path = accumulate(
            symbols.tolist(), lambda state, symbol: targets[state][symbol], initial=0
        )
        states = np.fromiter(path, np.int64, len(symbols))
        return self.outputs[states, symbols], self.weights[states, symbols]


def build_transducer(
    start_state: Hashable, transition: TransitionFn, n_symbols: int
) -> Transducer:
    """Build a transducer over all states reachable from `start_state` through `transition`."""
    states = [start_state]
    state_ids = {start_state: 0}
    arcs = []
    for state in states:
        for symbol in range(n_symbols):
            target, output, weight = transition(state, symbol)
            if target not in state_ids:
                state_ids[target] = len(states)
                states.append(target)
            arcs.append((state_ids[target], int(output), float(weight)))
    return Transducer(
        *(
            np.reshape(table, (len(states), n_symbols))
            for table in zip(*arcs, strict=True)
        )
    )


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of `first` into `second` and multiplying their arc weights."""

    def transition(
        state_pair: tuple[int, int], symbol: int
    ) -> tuple[tuple[int, int], int, float]:
        first_arc = state_pair[0], symbol
        second_arc = state_pair[1], first.outputs[first_arc]
        target = int(first.targets[first_arc]), int(second.targets[second_arc])
        return (
            target,
            second.outputs[second_arc],
            first.weights[first_arc] * second.weights[second_arc],
        )

    return build_transducer((0, 0), transition, first.targets.shape[1])
