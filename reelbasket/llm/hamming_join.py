"""Linking all 64-bit fingerprints within a Hamming distance, by a grid join on segment popcounts.

A fingerprint is cut into 32 segments of two bits, and the bit count of each is one coordinate of
its *point*. A flipped bit changes one count by one, so the Manhattan distance of two points is a
lower bound on the Hamming distance of their fingerprints.

A grid over all 32 axes would give each cell too many neighbours, so the axes are dealt out to a few
grids. With three grids, points at most 4 apart are at most 1 apart in one of the first two, or
share their cell in the third. Each point therefore lives in one cell per grid and visits the cells
one step above it. Points that meet are tested by their Manhattan distance, then by their bits.

A crowded cell is divided along the axes that its grid leaves free: before the shuffle if it is far
too large for one task, and again inside the task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbasket.llm.workers import Batches, map_batches
from reelbasket.operators.frames import literal_frame, union_all
from reelbasket.runtime.staging import StagedFrame, stage_table

_N_AXES = 32
_LOW_BITS = 0x5555_5555_5555_5555
_ROWS_PER_SWEEP = 1 << 18
# Below this many comparisons per row, sorting into finer cells costs more than it saves.
_REFINE_PAIR_THRESHOLD = 100
_PROBES_PER_ROW = 32

_Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class _Grid:
    axes: tuple[int, ...]
    has_visitors: bool

    @property
    def free_axes(self) -> np.ndarray:
        return np.setdiff1d(np.arange(_N_AXES), self.axes)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Rows of ``group`` and ``member`` that connect exactly the linked values of ``fingerprint``.

    Each task reports a spanning forest of the links it finds, so the result stays linear in the
    input even where thousands of fingerprints are all near each other. A cell that cannot be
    divided down to ``block_size`` points is compared block against block, in different tasks. The
    fingerprints must be distinct, and are read several times.
    """
    if not 0 <= max_distance < _N_AXES:
        raise ValueError(
            f"The distance must be from 0 to {_N_AXES - 1} bits, got {max_distance}."
        )
    grids = [
        _Grid(tuple(axes.tolist()), has_visitors=2 * number < max_distance)
        for number, axes in enumerate(
            np.array_split(np.arange(_N_AXES), max_distance // 2 + 1)
        )
    ]
    tiles, grids = _assign_tiles(
        _assign_grid_cells(fingerprints, grids), grids, max_distance + 1, block_size
    )
    return map_batches(
        tiles.repartition("tile").sortWithinPartitions("tile"),
        partial(_link_tiles, grids, max_distance),
        "group long, member long",
    )


def embed(fingerprints: np.ndarray) -> np.ndarray:
    """Each segment's bit count in unary, so that Manhattan distance is the popcount of an XOR."""
    low = fingerprints & _LOW_BITS
    high = (fingerprints >> 1) & _LOW_BITS
    return low | high | ((low & high) << 1)


def _embed_fingerprint_col() -> Column:
    """:func:`embed` for the column ``fingerprint``."""
    low = F.col("fingerprint").bitwiseAND(_LOW_BITS)
    high = F.shiftrightunsigned("fingerprint", 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _assign_grid_cells(fingerprints: DataFrame, grids: list[_Grid]) -> DataFrame:
    """Every ``cell`` of every ``grid`` in which a fingerprint lives or is a ``visitor``."""
    point = _embed_fingerprint_col()
    one_higher = F.shiftleft(point.bitwiseAND(_LOW_BITS), 1).bitwiseOR(_LOW_BITS)
    steps = ", ".join(
        f"struct({number}, {_axes_to_mask(grid.axes).view(np.int64)}L, {_axes_to_mask(step).view(np.int64)}L)"
        for number, grid in enumerate(grids)
        for step in [(), *((axis,) for axis in grid.axes if grid.has_visitors)]
    )
    home = point.bitwiseAND(F.col("axes"))
    return (
        fingerprints.selectExpr(
            "fingerprint", f"inline(array({steps})) AS (grid, axes, step)"
        )
        .withColumn("cell", home.bitwiseOR(one_higher.bitwiseAND(F.col("step"))))
        .withColumn("visitor", F.col("step") != 0)
        .filter(~F.col("visitor") | (F.col("cell") != home))
        .drop("axes", "step")
    )


def _assign_tiles(
    cells: DataFrame, grids: list[_Grid], n_parts: int, block_size: int
) -> tuple[DataFrame, list[_Grid]]:
    """The rows with the ``tile`` in which they are compared, and the grids, finer ones included.

    Close points agree in one of ``n_parts`` parts of the free axes, so a cell can be replaced by
    its finer cells in as many grids. That is done wherever fewer rows are then shuffled.
    """
    key = ["grid", "cell"]
    n_blocks = F.ceil(F.col("count") / block_size)
    n_shuffled = F.col("count") * F.greatest(n_blocks - 1, F.lit(1))
    grids, settled = list(grids), []
    while True:
        crowded = stage_table(
            cells.groupBy(key)
            .count()
            .filter(n_blocks > 1)
            .withColumn("n_blocks", n_blocks),
            too_coarse=F.collect_set(F.when(n_blocks - 1 > n_parts, F.col("grid"))),
        )
        parts = []
        for number in sorted(crowded.metrics["too_coarse"]):
            grid = grids[number]
            if len(grid.free_axes) >= n_parts:
                for axes in np.array_split(grid.free_axes, n_parts):
                    mask = int(_axes_to_mask(axes).view(np.int64))
                    parts.append(
                        {"grid": number, "finer_grid": len(grids), "mask": mask}
                    )
                    grids.append(replace(grid, axes=(*grid.axes, *axes.tolist())))
        if not parts:
            break
        masks = literal_frame(
            cells.sparkSession, parts, "grid int, finer_grid int, mask long"
        )
        large = crowded.lookup.filter(n_blocks - 1 > n_parts).select(
            *key, n_shuffled.alias("whole")
        )
        finer = (
            cells.join(large, key)
            .join(F.broadcast(masks), "grid")
            .withColumn(
                "finer_cell",
                F.col("cell").bitwiseOR(
                    _embed_fingerprint_col().bitwiseAND(F.col("mask"))
                ),
            )
        )
        sizes = finer.groupBy(*key, "whole", "finer_grid", "finer_cell").count()
        costs = sizes.groupBy(*key, "whole").agg(F.sum(n_shuffled).alias("divided"))
        worthwhile = stage_table(costs.filter("divided < whole").select(key))
        if not worthwhile.rows:
            break
        settled.append(
            _split_skewed_cells(
                cells.join(worthwhile.lookup, key, "left_anti"), crowded
            )
        )
        divided = finer.join(worthwhile.lookup, key, "left_semi").selectExpr(
            "finer_grid AS grid", "finer_cell AS cell", "visitor", "fingerprint"
        )
        cells = stage_table(divided).frame
    return union_all([*settled, _split_skewed_cells(cells, crowded)]), grids


def _split_skewed_cells(cells: DataFrame, crowded: StagedFrame) -> DataFrame:
    """Name the ``tile`` in which rows are compared: a cell, or two blocks of a crowded one."""
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    block = F.pmod(F.xxhash64("fingerprint"), n_blocks)
    other = (block + F.col("ahead")) % n_blocks
    tile = F.xxhash64("grid", "cell", F.least(block, other), F.greatest(block, other))
    return (
        cells.join(crowded.lookup, ["grid", "cell"], "left")
        .withColumn(
            "ahead", F.explode(F.sequence(F.lit(1), F.greatest(n_blocks - 1, F.lit(1))))
        )
        .select(tile.alias("tile"), "grid", "visitor", "fingerprint")
    )


def _link_tiles(grids: list[_Grid], max_distance: int, batches: Batches) -> Batches:
    for rows in _rebatch_by_tile(batches):
        tile, grid_number, visitor, fingerprint = (
            column.to_numpy() for column in rows.columns
        )
        bits, vertex = np.unique(fingerprint.view(np.uint64), return_inverse=True)
        points = embed(bits)
        forest = _UnionFind(len(bits))
        for number in np.unique(grid_number):
            chosen = grid_number == number
            sweep = _Sweep(
                tile[chosen].view(np.uint64), visitor[chosen], vertex[chosen]
            )
            free_axes = grids[number].free_axes
            for left, right in _iter_candidate_pairs(
                sweep, points, free_axes, max_distance, forest
            ):
                close = np.bitwise_count(points[left] ^ points[right]) <= max_distance
                left, right = left[close], right[close]
                linked = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
                forest.join(left[linked], right[linked])
        roots = forest.roots(np.arange(len(bits)))
        in_tree = np.bincount(roots)[roots] > 1
        signed = bits.view(np.int64)
        yield pa.record_batch(
            {"group": signed[roots[in_tree]], "member": signed[in_tree]}
        )


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``tile`` into tables that split no tile."""
    held, n_held = [], 0
    for batch in batches:
        if n_held >= _ROWS_PER_SWEEP:
            tiles = batch["tile"].to_numpy()
            if cut := np.searchsorted(tiles, tiles[-1]):
                yield pa.Table.from_batches([*held, batch[:cut]])
                held, n_held, batch = [], 0, batch[cut:]
        held.append(batch)
        n_held += batch.num_rows
    if n_held:
        yield pa.Table.from_batches(held)


class _Sweep:
    """Rows sorted by cell with visitors last. A resident meets all later rows of its cell."""

    def __init__(
        self, cell: np.ndarray, visitor: np.ndarray, vertex: np.ndarray
    ) -> None:
        order = np.lexsort((visitor, cell))
        self._cell = cell[order]
        self._visitor = visitor[order]
        self.vertex = vertex[order]
        self._ends = np.searchsorted(self._cell, self._cell, side="right")
        self._residents = np.flatnonzero(~self._visitor)
        self.n_pairs = int((self._ends[self._residents] - self._residents - 1).sum())

    def divided_by(self, coordinates: np.ndarray) -> _Sweep:
        return _Sweep(self._cell ^ coordinates, self._visitor, self.vertex)

    def pairs(self) -> _Pairs:
        rows = self._residents
        return _iter_range_pairs(
            self.vertex[rows], self.vertex, rows + 1, self._ends[rows]
        )

    def nearby_pairs(self, n_neighbours: int) -> _Pairs:
        """Each row with the next few of its cell, in the order of their fingerprints."""
        ascending = self.vertex[np.lexsort((self.vertex, self._cell))]
        following = np.arange(len(ascending)) + 1
        ends = np.minimum(self._ends, following + n_neighbours)
        return _iter_range_pairs(ascending, ascending, following, ends)

    def pairs_across(self, trees: np.ndarray) -> _Pairs:
        """Only the pairs whose rows lie in different ``trees``."""
        cell = self._ends << 32
        place = cell | trees
        hosts = self._residents[np.argsort(place[self._residents])]
        edges = (cell, place, place + 1, cell + (1 << 32))
        first, own, after_own, end = (
            np.searchsorted(place[hosts], edge) for edge in edges
        )
        yield from _iter_range_pairs(self.vertex, self.vertex[hosts], after_own, end)
        yield from _iter_range_pairs(
            self.vertex, self.vertex[hosts], first, own * self._visitor
        )


def _iter_range_pairs(
    left: np.ndarray, right: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> _Pairs:
    """Each of ``left`` with its own range of ``right``, a step through all ranges at a time."""
    while (is_open := starts < ends).any():
        if not is_open.all():
            left = left[is_open]
            starts = starts[is_open]
            ends = ends[is_open]
        yield left, right[starts]
        starts = starts + 1


def _iter_candidate_pairs(
    sweep: _Sweep,
    points: np.ndarray,
    free_axes: np.ndarray,
    max_distance: int,
    forest: _UnionFind,
) -> _Pairs:
    """The pairs of a sweep that may be close, from finer cells where that saves comparisons.

    Close points agree in one of any ``max_distance + 1`` disjoint sets of axes. A dense cluster
    cannot be divided like that, but a few comparisons per point link most of it in ``forest``, and
    points of one tree need not meet again.
    """
    if (
        sweep.n_pairs > _REFINE_PAIR_THRESHOLD * len(sweep.vertex)
        and len(free_axes) > max_distance
    ):
        parts = np.array_split(free_axes, max_distance + 1)
        finer = [
            sweep.divided_by(points[sweep.vertex] & _axes_to_mask(part))
            for part in parts
        ]
        if 2 * sum(cells.n_pairs for cells in finer) < sweep.n_pairs:
            for cells, part in zip(finer, parts):
                still_free = np.setdiff1d(free_axes, part)
                yield from _iter_candidate_pairs(
                    cells, points, still_free, max_distance, forest
                )
            return
    if sweep.n_pairs > 4 * _PROBES_PER_ROW * len(sweep.vertex):
        yield from sweep.nearby_pairs(_PROBES_PER_ROW)
        yield from sweep.pairs_across(forest.roots(sweep.vertex))
    else:
        yield from sweep.pairs()


class _UnionFind:
    """Disjoint sets of vertices, joined and looked up an array at a time."""

    def __init__(self, n_vertices: int) -> None:
        self._parent = np.arange(n_vertices)

    def roots(self, vertices: np.ndarray) -> np.ndarray:
        parents = self._parent[vertices]
        while ((higher := self._parent[parents]) != parents).any():
            self._parent[vertices] = parents = higher
        return parents

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            apart = left != right
            left, right = left[apart], right[apart]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )


def _axes_to_mask(axes: Iterable[int]) -> np.uint64:
    return np.uint64(sum(0b11 << 2 * int(axis) for axis in axes))
