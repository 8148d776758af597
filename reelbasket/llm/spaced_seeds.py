"""Lossless spaced seed masks for overlap detection.

A *spaced seed* hashes the tokens selected by a fixed mask and ignores the rest (Ma, Tromp and
Li, 2002). A set of masks is lossless if, for every combination of allowed substitutions in a
window, at least one mask placement avoids all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations


@dataclass(frozen=True)
class SpacedSeeds:
    """Masks that detect overlaps of ``window`` tokens with at most ``substitutions`` mismatches.

    In a mask, ``1`` marks a hashed token and ``0`` an ignored one. Raises ``ValueError`` if the
    masks could miss an overlap.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = ("101111", "110111", "111000000101")

    def __post_init__(self) -> None:
        if (
            _find_undetected_substitutions(self.masks, self.window, self.substitutions)
            is not None
        ):
            raise ValueError(
                f"These masks can miss {self.substitutions} substitutions in {self.window} tokens."
            )

    @property
    def weight(self) -> int:
        """The maximum number of tokens hashed by any seed."""
        return max(mask.count("1") for mask in self.masks)

    def tolerance(self, length: int) -> int:
        """Return the allowed substitutions, scaled from ``window`` to ``length`` and rounded down."""
        return length * self.substitutions // self.window

    def placements(self, length: int) -> list[tuple[str, int]]:
        """Return every ``(mask, offset)`` placement of a lossless mask set for ``length`` tokens.

        If the configured masks are too long to be lossless, extra masks cover the missed cases.
        """
        masks = list(self.masks)
        while (
            mismatches := _find_undetected_substitutions(
                masks, length, self.tolerance(length)
            )
        ) is not None:
            hashed_positions = [pos for pos in range(length) if pos not in mismatches][
                : self.weight
            ]
            masks.append(
                "".join(
                    str(int(pos in hashed_positions))
                    for pos in range(hashed_positions[0], hashed_positions[-1] + 1)
                )
            )
        return _list_mask_placements(masks, length)


def get_hashed_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _list_mask_placements(masks: Sequence[str], length: int) -> list[tuple[str, int]]:
    return [(mask, start) for mask in masks for start in range(length - len(mask) + 1)]


def _find_undetected_substitutions(
    masks: Sequence[str], length: int, substitutions: int
) -> tuple[int, ...] | None:
    """Return substitution positions that intersect every seed, or None if the masks are lossless."""
    seeds = [
        {start + offset for offset in get_hashed_offsets(mask)}
        for mask, start in _list_mask_placements(masks, length)
    ]
    mismatch_patterns = combinations(range(length), substitutions)
    return next(
        (
            positions
            for positions in mismatch_patterns
            if not any(seed.isdisjoint(positions) for seed in seeds)
        ),
        None,
    )
