"""Online detection of squares (tandem repeats) using a suffix automaton and a link-cut tree.

Each automaton state (Blumer et al., 1985) is coloured with the most recent end position of its
substrings. Appending a symbol assigns the new position to every state on the suffix-link path from
the newest state to the root. This is one *access* operation on a link-cut tree (Sleator and Tarjan,
1983) whose preferred paths are the single-colour segments. It visits amortized O(log n) segments.

The deepest state visited in a segment holds the longest common suffix of the old and new positions.
If that suffix is at least as long as the distance between them, a square ends at the new position.
"""

from __future__ import annotations

from array import array
from collections.abc import Hashable, Iterator, Sequence
from itertools import count

_NONE, _ROOT = 0, 1


def find_periodic_suffixes(
    symbols: Sequence[Hashable],
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, end, period)`` for each primitively rooted square, maximally extended left.

    Results are ordered by ``end``, which is exclusive. Since a colour records the *most recent*
    previous occurrence, ``period`` is the smallest period of the span.
    """
    n_states = 2 * len(symbols) + 2
    max_len, link = _zeros(n_states), _zeros(n_states)
    transitions = _TransitionTable(n_states)
    paths = _ColouredPaths(n_states)
    last_state, state_ids = _ROOT, count(_ROOT + 1)
    for end, symbol in enumerate(symbols, 1):
        state, last_state = last_state, next(state_ids)
        while state and not (parent := transitions.target(state, symbol)):
            transitions.point(state, symbol, last_state)
            state = link[state]
        if not state:
            parent = _ROOT
        elif max_len[parent] > max_len[state] + 1:
            split, parent = parent, next(state_ids)
            transitions.copy(split, parent)
            max_len[parent], link[parent], link[split] = (
                max_len[state] + 1,
                link[split],
                parent,
            )
            paths.insert_above(split, parent)
            while transitions.target(state, symbol) == split:
                transitions.point(state, symbol, parent)
                state = link[state]
        max_len[last_state], link[last_state] = end, parent
        for deepest_state, previous_end in paths.attach(last_state, parent, end):
            if end - previous_end <= max_len[deepest_state]:
                yield previous_end - max_len[deepest_state], end, end - previous_end


def _zeros(size: int) -> array[int]:
    return array("I", [_NONE]) * size


class _TransitionTable:
    """Automaton transitions. Most states have only one, so the first is stored in flat arrays."""

    def __init__(self, n_states: int) -> None:
        self._first_symbol: list[Hashable] = [None] * n_states
        self._first_target = _zeros(n_states)
        self._others: dict[int, dict[Hashable, int]] = {}

    def target(self, state: int, symbol: Hashable) -> int:
        if self._first_symbol[state] == symbol:
            return self._first_target[state]
        return (
            self._others[state].get(symbol, _NONE) if state in self._others else _NONE
        )

    def point(self, state: int, symbol: Hashable, target: int) -> None:
        """Add a transition or update its target."""
        if not self._first_target[state] or self._first_symbol[state] == symbol:
            self._first_symbol[state], self._first_target[state] = symbol, target
        else:
            self._others.setdefault(state, {})[symbol] = target

    def copy(self, state: int, clone: int) -> None:
        self.point(clone, self._first_symbol[state], self._first_target[state])
        if state in self._others:
            self._others[clone] = self._others[state].copy()


class _ColouredPaths:
    """A link-cut tree in which each preferred path has a single colour.

    Each path is a splay tree ordered by depth. The splay root stores the colour, and its ``_up``
    entry is the path-parent pointer.
    """

    def __init__(self, n_nodes: int) -> None:
        self._up, self._left, self._right, self._colour = (
            _zeros(n_nodes) for _ in range(4)
        )

    def insert_above(self, node: int, new_node: int) -> None:
        """Insert ``new_node`` between ``node`` and its parent, on the same path as ``node``."""
        up, left = self._up, self._left
        self._splay(node)
        left[new_node], left[node] = left[node], new_node
        up[left[new_node]], up[new_node] = new_node, node

    def attach(self, leaf: int, parent: int, colour: int) -> list[tuple[int, int]]:
        """Add a leaf and recolour its path to the root.

        Returns the deepest node and previous colour of each segment on that path.
        """
        up = self._up
        left = self._left
        right = self._right
        colours = self._colour
        up[leaf] = parent
        segments, child, node = [], leaf, parent
        while node:
            if node == left[up[node]] or node == right[up[node]]:
                self._splay(node)
            segments.append((node, colours[node]))
            colours[right[node]] = colours[node]
            right[node] = child
            child, node = node, up[node]
        colours[child] = colour
        return segments

    def _splay(self, node: int) -> None:
        up = self._up
        left = self._left
        right = self._right
        old_root = node
        while node == left[parent := up[node]] or node == right[parent]:
            old_root, grandparent = parent, up[parent]
            if parent == left[grandparent] or parent == right[grandparent]:
                old_root = grandparent
                is_zig_zig = (parent == left[grandparent]) == (node == left[parent])
                self._rotate(parent if is_zig_zig else node)
            self._rotate(node)
        self._colour[node] = self._colour[old_root]

    def _rotate(self, node: int) -> None:
        up = self._up
        left = self._left
        right = self._right
        parent = up[node]
        grandparent = up[parent]
        if left[grandparent] == parent:
            left[grandparent] = node
        elif right[grandparent] == parent:
            right[grandparent] = node
        same_side, opposite_side = (
            (left, right) if left[parent] == node else (right, left)
        )
        inner_child = same_side[parent] = opposite_side[node]
        opposite_side[node] = parent
        up[inner_child], up[parent], up[node] = parent, node, grandparent
