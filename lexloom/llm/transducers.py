"""Weighted finite-state transducers with one input and one output symbol per word.

Uses the Viterbi semiring: weights multiply along a path and the highest-weight path is selected (see Mohri 2009).
"""

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass

# (output symbol, weight, target state)
Arc = tuple[str, float, Hashable]


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer with start state 0. ``arcs[state][symbol]`` lists the outgoing arcs for an input symbol."""

    arcs: list[dict[str, list[Arc]]]
    final_weights: list[float]

    @classmethod
    def from_rules(
        cls,
        alphabet: Iterable[str],
        start: Hashable,
        transition: Callable[[Hashable, str], Iterable[Arc]],
        final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> "Transducer":
        """Build a transducer from the states reachable from ``start`` via ``transition``. This set must be finite."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append({symbol: [] for symbol in alphabet})
            for symbol, outgoing_arcs in arcs[-1].items():
                for output, weight, target in transition(state, symbol):
                    if target not in state_ids:
                        state_ids[target] = len(states)
                        states.append(target)
                    outgoing_arcs.append((output, weight, state_ids[target]))
        return cls(arcs, list(map(final_weight, states)))

    def then(self, other: "Transducer") -> "Transducer":
        """Compose this transducer with ``other``, which takes this one's output as its input."""

        def transition(pair: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for intermediate, self_weight, self_target in self.arcs[pair[0]][symbol]:
                for output, other_weight, other_target in other.arcs[pair[1]][
                    intermediate
                ]:
                    yield output, self_weight * other_weight, (
                        self_target,
                        other_target,
                    )

        return self.from_rules(
            list(self.arcs[0]),
            (0, 0),
            transition,
            lambda pair: self.final_weights[pair[0]] * other.final_weights[pair[1]],
        )

    def best_path(
        self, lattice: Iterable[Sequence[tuple[str, float]]]
    ) -> tuple[float, list[str]]:
        """Return the weight and output of the Viterbi path, given (symbol, weight) candidates for each word.

        If no path is accepted, the weight is 0.
        """
        paths = {0: (1.0, None)}
        for candidates in lattice:
            next_paths = {}
            for state, (path_weight, backpointer) in paths.items():
                for symbol, symbol_weight in candidates:
                    for output, arc_weight, target in self.arcs[state][symbol]:
                        weight = path_weight * symbol_weight * arc_weight
                        if target not in next_paths or weight > next_paths[target][0]:
                            next_paths[target] = weight, (output, backpointer)
            paths = next_paths
        final_paths = (
            (weight * self.final_weights[state], backpointer)
            for state, (weight, backpointer) in paths.items()
        )
        weight, backpointer = max(
            final_paths, key=lambda path: path[0], default=(0.0, None)
        )
        outputs = []
        while backpointer:
            output, backpointer = backpointer
            outputs.append(output)
        return weight, outputs[::-1]
