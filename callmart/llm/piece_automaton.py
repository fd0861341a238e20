"""An array-backed Aho-Corasick automaton over a vocabulary, for vectorized matching of many texts."""

import numpy as np

from callmart.llm.hashing import KeyIndex

NO_PIECE = -1
_CODE_POINT_BITS = 21


class PieceAutomaton:
    """An automaton with one state per piece prefix. State 0 is the empty prefix.

    To list the pieces that end at a state, start from ``longest[state]`` and follow ``shorter[piece]`` until ``NO_PIECE``.
    """

    def __init__(self, ids: dict[str, int], vocab_size: int) -> None:
        prefixes = sorted(
            {piece[:end] for piece in ids for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}

        def find_longest_suffix(text: str, lookup: dict[str, int]) -> int:
            return next(
                (
                    lookup[text[start:]]
                    for start in range(len(text) + 1)
                    if text[start:] in lookup
                ),
                NO_PIECE,
            )

        self._edges = KeyIndex(
            np.array(
                [
                    states[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1])
                    for prefix in prefixes[1:]
                ]
            )
        )
        self._fallbacks = np.array(
            [find_longest_suffix(prefix[1:], states) for prefix in prefixes]
        )
        self.longest = np.array(
            [find_longest_suffix(prefix, ids) for prefix in prefixes]
        )
        self.shorter = np.full(vocab_size, NO_PIECE)
        self.shorter[list(ids.values())] = [
            find_longest_suffix(piece[1:], ids) for piece in ids
        ]

    def step(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Return the next state of each text after consuming one code point."""
        next_states = np.zeros(len(states), np.int64)
        pending = np.arange(len(states))
        while len(pending):
            edges = self._edges.find(states << _CODE_POINT_BITS | code_points)
            has_edge = edges != self._edges.missing
            next_states[pending[has_edge]] = edges[has_edge] + 1
            retry_indices = np.flatnonzero(~has_edge & (states != 0))
            pending = pending[retry_indices]
            states = self._fallbacks[states[retry_indices]]
            code_points = code_points[retry_indices]
        return next_states
