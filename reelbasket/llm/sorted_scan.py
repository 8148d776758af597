"""Find all string pairs at edit distance 1 in sorted lists, using dynamic programming.

Each string is compared with those after it. Row ``d`` of its edit distance matrix depends only on
the first ``d`` characters of the candidate, so rows are reused for the common prefix of adjacent
candidates. Only the three cells around the diagonal can be 1 or less (Ukkonen, 1985). Once all three
exceed 1, the whole range of strings with that prefix is pruned (Shang and Merrett, 1996).

The scan is vectorized across all strings, so each step takes a few NumPy operations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from reelbasket.llm.workers import lengths_to_offsets, positions_in_runs

# Pad each string with sentinels that match no character, as far as the diagonal band can reach.
_PADDING, _BLANK = 3, -1


def find_pairs_one_edit_apart(
    strings: Sequence[str], is_list_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs at edit distance 1 within a list, smaller index first.

    ``strings`` holds one or more concatenated lists, each deduplicated and sorted in ascending code
    point order. ``is_list_start`` marks the first string of each list.
    """
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    offsets = lengths_to_offsets(lengths + _PADDING)[:-1]
    string_indices, positions = positions_in_runs(lengths + _PADDING)
    chars = np.full(len(string_indices), _BLANK, np.int32)
    chars[positions < lengths[string_indices]] = np.frombuffer(
        "".join(strings).encode("utf-32-le"), np.int32
    )

    # Longest common prefix (LCP) length with the previous string; -1 at list starts and at the end.
    previous_chars = chars[
        offsets[string_indices - 1] + np.minimum(positions, lengths[string_indices - 1])
    ]
    prefix_lengths = np.minimum.reduceat(
        np.where(chars != previous_chars, positions, lengths[string_indices]), offsets
    )
    lcp = np.append(np.where(is_list_start, -1, prefix_lengths), -1)
    range_ends = _find_prefix_range_ends(lcp, string_indices, positions)

    # Initialize each string's band by comparing it with itself. Row d is stored at its offset + d.
    left, diagonal, right = (
        np.full(len(string_indices), cost, np.int8) for cost in (1, 0, 1)
    )
    left[offsets] = 2
    query = np.flatnonzero(lcp[1:] >= 0)
    candidate, depth = query + 1, lcp[query + 1]
    pairs = [np.empty((2, 0), np.int64)]
    while len(query):
        row = offsets[query] + depth
        char_index = offsets[candidate] + depth
        char = chars[char_index]
        previous_diagonal = diagonal[row]
        previous_right = right[row]
        new_left = np.minimum(
            left[row] + (char != chars[row - 1]), previous_diagonal + 1
        )
        new_diagonal = np.minimum(
            previous_diagonal + (char != chars[row]),
            np.minimum(previous_right, new_left) + 1,
        )
        row += 1
        new_right = np.minimum(previous_right + (char != chars[row]), new_diagonal + 1)
        left[row], diagonal[row], right[row] = new_left, new_diagonal, new_right

        is_pruned = np.minimum(np.minimum(new_left, new_diagonal), new_right) > 1
        is_last_char = chars[char_index + 1] == _BLANK
        completed = np.flatnonzero(is_last_char & ~is_pruned)
        length_diff = lengths[query[completed]] - lengths[candidate[completed]]
        distance = np.choose(
            length_diff + 1,
            (new_left[completed], new_diagonal[completed], new_right[completed]),
            mode="clip",
        )
        matches = completed[(distance == 1) & (np.abs(length_diff) <= 1)]
        pairs.append(np.stack((query[matches], candidate[matches])))

        candidate = np.where(
            is_pruned, range_ends[char_index], candidate + is_last_char
        )
        depth = np.where(is_pruned | is_last_char, lcp[candidate], depth + 1)
        active = np.flatnonzero(depth >= 0)
        query = query[active]
        candidate = candidate[active]
        depth = depth[active]
    first, second = np.concatenate(pairs, axis=1)
    return first, second


def _find_prefix_range_ends(
    lcp: np.ndarray, string_indices: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """For the prefix ending at each position, return the index of the next string without it."""
    prefix_lengths = lcp.tolist()
    next_smaller = np.zeros(len(lcp), np.int64)
    stack = []
    for index, length in enumerate(prefix_lengths):
        while stack and prefix_lengths[stack[-1]] > length:
            next_smaller[stack.pop()] = index
        stack.append(index)
    ends = string_indices + 1
    pending = np.arange(len(string_indices))
    while len(pending := pending[lcp[ends[pending]] > positions[pending]]):
        ends[pending] = next_smaller[ends[pending]]
    return ends
