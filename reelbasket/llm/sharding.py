"""Partition documents into size-balanced shards that co-locate linked documents.

Uses balanced label propagation (Ugander and Backstrom, WSDM 2013). Linked documents start evenly
distributed, and each pass proposes moving each one to the shard with most of its neighbours. Moves
are approved within the shard quotas, accounting for capacity freed by outgoing documents. Unlinked
documents skip propagation and are assigned last to balance the shards.

A poor initial assignment is hard to fix once shards are full, because a group needs free capacity
in a single shard. The initial assignment therefore orders documents by the labels from an
unconstrained label propagation.

Shard assignment reads the texts once. They are only shuffled when the shards are written.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelbasket.llm.expressions import text_or_empty, hash_to_uniform
from reelbasket.llm.prefix_sums import with_exclusive_prefix_sum
from reelbasket.llm.selection import join_documents
from reelbasket.operators.frames import literal_frame
from reelbasket.operators.numbering import number_rows
from reelbasket.runtime.reporting import report
from reelbasket.runtime.staging import StagedFrame, stage_table

# Documents above this fraction of a shard are too large to balance in bulk and are assigned individually.
_LARGE_DOC_RATIO = 0.01
# Moves are approved in about this many buckets, with at least one per gain class and shard pair.
_N_MOVE_BUCKETS = 1 << 15
_GAIN_CLASSES = 4
# Unconstrained propagation only sets the initial order. More passes would merge weakly linked groups.
_FREE_PASSES = 3


@dataclass(frozen=True)
class _Quotas:
    """Minimum and maximum shard size in bytes, and the ``unlinked`` bytes available for balancing."""

    least: float
    most: float
    unlinked: int

    def shortfall(self, load: int) -> float:
        return max(math.ceil(self.least) - load, 0)


def assign_shards(
    docs: DataFrame, n_shards: int, links: DataFrame | None = None, slack: float = 0.01
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` in that shard.

    ``size`` is the text's length in UTF-8 bytes plus one for a separator. Documents with identical
    text are linked, as are the ``doc_id`` and ``linked_id`` pairs in ``links``. No move takes a shard
    further than ``slack`` from the mean size, so a group too large for one shard is split.
    Propagation runs while it reduces the edge cut, and reports why it stopped. Slots are consecutive
    and ordered by hash, which randomizes the row order within a shard.

    Null text is treated as empty, and a very long text is never split. Duplicate rows each get a
    slot, and linked rows with the same id move together. Self-links and links to null or unknown ids
    are ignored. Ties are broken by hash, so results are deterministic. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError(f"There must be at least one shard, got {n_shards}.")
    doc_stats = stage_table(
        docs.select(
            "doc_id",
            *_size_and_checksum(),
            F.xxhash64(text_or_empty()).alias("text_hash"),
            F.monotonically_increasing_id().alias("row"),
        ),
        total=F.zeroifnull(F.sum("size")),
    )
    mean_size = doc_stats.metrics["total"] / n_shards
    edges = stage_table(_build_edges(doc_stats.frame, links)).frame
    vertices = stage_table(
        _build_vertices(doc_stats.frame, edges), total=F.zeroifnull(F.sum("size"))
    )
    initial_capacities = [vertices.metrics["total"] / n_shards] * n_shards
    assignments = stage_table(
        _fill_shards(
            _order_by_label_propagation(vertices, edges), initial_capacities
        ).drop("order")
    )
    unlinked_bytes = doc_stats.metrics["total"] - vertices.metrics["total"]
    quotas = _Quotas((1 - slack) * mean_size, (1 + slack) * mean_size, unlinked_bytes)
    assignments, loads = _refine_shard_assignments(assignments, edges, n_shards, quotas)

    sort_key = F.struct(F.xxhash64("doc_id", "text_hash").alias("hash"), "row")
    doc_shards = stage_table(
        doc_stats.frame.join(assignments.lookup, "doc_id", "left").select(
            "doc_id",
            doc_stats.frame["size"],
            "text_crc32",
            sort_key.alias("order"),
            "shard",
        )
    ).frame
    doc_shards, loads = _assign_large_docs(
        doc_shards, loads, _LARGE_DOC_RATIO * mean_size
    )
    unlinked_docs = _fill_shards(
        doc_shards.filter(F.isnull("shard")),
        _compute_remaining_capacity(loads, doc_stats.metrics["total"]),
    )
    sharded = doc_shards.filter(F.isnotnull("shard")).unionByName(unlinked_docs)
    return number_rows(sharded, "order", "slot", within=["shard"]).drop("order")


def write_shards(docs: DataFrame, assignments: DataFrame, output_dir: str) -> None:
    """Write ``docs`` to a new Parquet directory, partitioned as given by :func:`assign_shards`.

    Reading the files of ``shard=<n>`` in name order yields its rows in ``slot`` order. Empty shards
    have no directory. Existing ``shard`` and ``slot`` columns are replaced, and all other columns are
    preserved, including nulls. If rows share an id and text, one of them is written to all their slots.
    """
    keyed_assignments = assignments.selectExpr(
        "struct(doc_id, size, text_crc32) AS key", "shard", "slot"
    )
    data_cols = (
        F.col("row")[c].alias(c)
        for c in docs.columns
        if c.lower() not in ("shard", "slot")
    )
    (
        join_documents(
            docs, F.struct("doc_id", *_size_and_checksum()), keyed_assignments
        )
        .select(*data_cols, "shard", "slot")
        .sort("shard", "slot")
        .write.parquet(output_dir, partitionBy="shard")
    )


def _size_and_checksum() -> list[Column]:
    text = text_or_empty().cast("binary")
    return [
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    ]


def _build_edges(doc_stats: DataFrame, links: DataFrame | None) -> DataFrame:
    """Build bidirectional edges from ``links`` and from each duplicate text to its smallest id."""
    text_key_cols = ["size", "text_crc32", "text_hash"]
    duplicate_groups = stage_table(
        doc_stats.groupBy(*text_key_cols)
        .agg(F.min("doc_id").alias("linked_id"), F.max("doc_id").alias("last_id"))
        .filter(F.col("linked_id") < F.col("last_id"))
    )
    pairs = doc_stats.join(duplicate_groups.lookup, text_key_cols).select(
        "doc_id", "linked_id"
    )
    if links is not None:
        pairs = pairs.unionByName(links.select("doc_id", "linked_id"))
    bidirectional_expr = (
        "stack(2, doc_id, linked_id, linked_id, doc_id) AS (doc_id, linked_id)"
    )
    return (
        pairs.filter(F.col("doc_id") != F.col("linked_id"))
        .selectExpr(bidirectional_expr)
        .distinct()
    )


def _build_vertices(doc_stats: DataFrame, edges: DataFrame) -> DataFrame:
    """Build one vertex per linked document. ``rank`` is its degree plus a hash-based tiebreaker."""
    endpoints = edges.select("doc_id", F.lit(1).alias("degree"))
    return (
        doc_stats.select("doc_id", "size")
        .unionByName(endpoints, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.sum("size").alias("size"), F.count("degree").alias("degree"))
        .filter(F.isnotnull("size") & (F.col("degree") > 0))
        .select(
            "doc_id",
            "size",
            (F.col("degree") + hash_to_uniform(F.lit("rank"), "doc_id")).alias("rank"),
            F.xxhash64("doc_id").alias("label"),
        )
    )


def _order_by_label_propagation(vertices: StagedFrame, edges: DataFrame) -> DataFrame:
    """Return the vertices with an ``order`` column that sorts them by propagated label.

    Each vertex takes the most frequent label among itself and its neighbours. Ties are broken by
    the highest vertex rank.
    """
    for _ in range(_FREE_PASSES):
        neighbour_labels = vertices.lookup.selectExpr(
            "doc_id AS linked_id", "label", "rank AS leader"
        )
        self_labels = vertices.frame.selectExpr(
            "doc_id", "label", "rank AS leader", "struct(size, rank, label) AS own"
        )
        vertices = stage_table(
            self_labels.unionByName(
                edges.join(neighbour_labels, "linked_id"), allowMissingColumns=True
            )
            .groupBy("doc_id", "label")
            .agg(
                F.count("*").alias("n"), *(F.max(c).alias(c) for c in ("leader", "own"))
            )
            .groupBy("doc_id")
            .agg(
                F.max("own").alias("own"),
                F.max(F.struct("n", "leader", "label")).alias("best"),
            )
            .filter(F.isnotnull("own"))
            .selectExpr(
                "doc_id", "own.size", "own.rank", "best.label", "own.label AS former"
            ),
            n_changed=F.count_if(F.col("label") != F.col("former")),
        )
        if not vertices.metrics["n_changed"]:
            break
    sort_key = F.struct("label", F.xxhash64("doc_id").alias("hash")).alias("order")
    return vertices.frame.select("doc_id", "size", "rank", sort_key)


def _fill_shards(df: DataFrame, capacities: Sequence[float]) -> DataFrame:
    """Assign a ``shard`` to each row by ``order``, filling the shards to capacity sequentially."""
    boundaries = F.lit([float(boundary) for boundary in accumulate(capacities)])
    midpoint = F.col("before") + F.col("size") / 2
    shard = F.least(
        F.size(F.filter(boundaries, lambda boundary: boundary <= midpoint)),
        F.lit(len(capacities) - 1),
    )
    with_offsets = with_exclusive_prefix_sum(df, "size", ["order"], "before")
    return with_offsets.withColumn("shard", shard).drop("before")


def _refine_shard_assignments(
    assignments: StagedFrame, edges: DataFrame, n_shards: int, quotas: _Quotas
) -> tuple[StagedFrame, list[int]]:
    """Move vertices to reduce the edge cut. Return the best assignments and shard loads in bytes."""
    sizes = dict(assignments.frame.groupBy("shard").sum("size").collect())
    loads = [sizes.get(shard, 0) for shard in range(n_shards)]
    best_cut = math.inf
    stop_reason = "no request can be granted"
    for iteration in count():
        proposals = stage_table(
            _propose_moves(assignments, edges, n_shards, seed=iteration),
            n_cut=F.zeroifnull(F.sum("n_away")),
        )
        n_cut = proposals.metrics["n_cut"] // 2
        report("assign_shards", {"pass": iteration, "n_cut_links": n_cut})
        if n_cut >= best_cut:
            stop_reason = "the last pass did not lower the cut"
            break
        best_cut = n_cut
        best_result = (assignments, loads)
        buckets = (
            proposals.frame.filter(F.isnotnull("lot"))
            .groupBy("lot", "follows", "shard", "target")
            .agg(F.sum("size").alias("size"), F.sum("gain").alias("gain"))
            .collect()
        )
        # Two neighbours that both move would just swap shards, so each pass applies either the moves
        # towards a higher-ranked neighbour or the remaining moves, never both.
        move_plans = (
            _approve_moves(
                [bucket for bucket in buckets if bucket.follows == follows_higher_rank],
                loads,
                quotas,
            )
            for follows_higher_rank in (True, False)
        )
        approved, loads = max(
            move_plans, key=lambda plan: sum(bucket.gain for bucket in plan[0])
        )
        if not approved:
            break
        moves = literal_frame(
            edges.sparkSession,
            ({"lot": bucket.lot, "to": bucket.target} for bucket in approved),
            "lot long, to int",
        )
        with_moves = proposals.frame.join(F.broadcast(moves), "lot", "left")
        assignments = stage_table(
            with_moves.select(
                "doc_id", "size", "rank", F.coalesce("to", "shard").alias("shard")
            )
        )
    report("assign_shards", {"n_cut_links": best_cut, "ended_because": stop_reason})
    return best_result


def _propose_moves(
    assignments: StagedFrame, edges: DataFrame, n_shards: int, seed: int
) -> DataFrame:
    """Return each vertex's best ``target`` shard and the edge cut reduction (``gain``) of moving.

    ``lot`` identifies the move's bucket, and is null unless the gain is positive.
    """
    neighbours = assignments.lookup.selectExpr(
        "doc_id AS linked_id", "shard", "rank AS leader"
    )
    votes = edges.join(neighbours, "linked_id").drop("linked_id")
    is_current_shard = F.isnotnull("size")
    best_targets = (
        votes.unionByName(assignments.frame, allowMissingColumns=True)
        .groupBy("doc_id", "shard")
        .agg(
            F.count("leader").alias("n"),
            *(F.max(c).alias(c) for c in ("leader", "size", "rank")),
        )
        .groupBy("doc_id")
        .agg(
            F.max(
                F.when(is_current_shard, F.struct("n", "shard", "size", "rank"))
            ).alias("home"),
            F.max(F.when(~is_current_shard, F.struct("n", "leader", "shard"))).alias(
                "best"
            ),
            F.sum(F.when(~is_current_shard, F.col("n"))).alias("n_away"),
        )
        .filter(F.isnotnull("home"))
    )
    gain = F.col("best.n") - F.col("home.n")
    follows_higher_rank = F.col("best.leader") > F.col("home.rank")
    salt = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id"),
        max(1, _N_MOVE_BUCKETS // _GAIN_CLASSES // n_shards**2),
    )
    bucket_id = F.xxhash64(
        "home.shard",
        "best.shard",
        follows_higher_rank,
        F.least(gain, F.lit(_GAIN_CLASSES)),
        salt,
    )
    return best_targets.select(
        "doc_id",
        "home.size",
        "home.rank",
        "home.shard",
        "n_away",
        F.col("best.shard").alias("target"),
        gain.alias("gain"),
        follows_higher_rank.alias("follows"),
        F.when(gain > 0, bucket_id).alias("lot"),
    )


def _approve_moves(
    buckets: list[Row], loads: list[int], quotas: _Quotas
) -> tuple[list[Row], list[int]]:
    """Return the approved move buckets and the resulting shard loads.

    All moves are applied tentatively, so full shards can still exchange documents. Moves are then
    rolled back, lowest gain per byte first, while they overfill the target shard or leave the
    source too small to rebalance with unlinked documents.
    """
    max_loads, loads = [max(quotas.most, load) for load in loads], list(loads)
    shortfall = sum(map(quotas.shortfall, loads))
    max_shortfall = max(shortfall, quotas.unlinked)

    def apply_move(bucket: Row, direction: int) -> None:
        nonlocal shortfall
        for shard, sign in ((bucket.target, direction), (bucket.shard, -direction)):
            shortfall -= quotas.shortfall(loads[shard])
            loads[shard] += sign * bucket.size
            shortfall += quotas.shortfall(loads[shard])

    def keep_or_roll_back(bucket: Row) -> bool:
        underfills_source = (
            shortfall > max_shortfall and quotas.shortfall(loads[bucket.shard]) > 0
        )
        if (
            violates_quota := underfills_source
            or loads[bucket.target] > max_loads[bucket.target]
        ):
            apply_move(bucket, -1)
        return not violates_quota

    sorted_buckets = sorted(
        buckets, key=lambda bucket: (bucket.gain / bucket.size, bucket.lot)
    )
    for bucket in sorted_buckets:
        apply_move(bucket, +1)
    approved, previous_count = sorted_buckets, None
    while len(approved) != previous_count:
        approved, previous_count = list(filter(keep_or_roll_back, approved)), len(
            approved
        )
    approved_ids = {bucket.lot for bucket in approved}
    for bucket in (
        bucket for bucket in reversed(sorted_buckets) if bucket.lot not in approved_ids
    ):
        apply_move(bucket, +1)
        if keep_or_roll_back(bucket):
            approved.append(bucket)
    return approved, loads


def _assign_large_docs(
    df: DataFrame, loads: list[int], size_threshold: float
) -> tuple[DataFrame, list[int]]:
    """Greedily assign large unassigned documents to the least loaded shard, largest first.

    The size threshold limits the rows collected to the driver to 100 per shard.
    """
    large_docs = df.filter(F.isnull("shard") & (F.col("size") > size_threshold)).select(
        "size", "order"
    )
    loads, assignments = list(loads), []
    for size, sort_key in sorted(large_docs.collect(), reverse=True):
        shard = loads.index(min(loads))
        loads[shard] += size
        assignments.append({"row": sort_key.row, "to": shard})
    moves = F.broadcast(literal_frame(df.sparkSession, assignments, "row long, to int"))
    with_moves = df.join(moves, F.col("order.row") == F.col("row"), "left")
    return (
        with_moves.withColumn("shard", F.coalesce("shard", "to")).drop("row", "to"),
        loads,
    )


def _compute_remaining_capacity(loads: Sequence[int], total_bytes: int) -> list[float]:
    """Return the bytes to add to each shard to balance them as far as their current loads allow."""
    eligible_loads = sorted(loads)
    while eligible_loads[-1] * len(eligible_loads) > total_bytes:
        total_bytes -= eligible_loads.pop()
    return [max(0.0, total_bytes / len(eligible_loads) - load) for load in loads]
