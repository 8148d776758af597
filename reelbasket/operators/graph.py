"""Graph algorithms over members that are connected by a shared group.

The input is rows of ``group`` and ``member``. Pairwise edges are never materialised, so the cost is
linear in the number of memberships regardless of group size.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelbasket.operators.frames import union_with_label, union_all
from reelbasket.runtime.staging import StagedFrame, stage, stage_table

# Passes that share a hash seed. Reseeding every pass only halves a star each time, whereas reusing
# the seed contracts it fully in two passes.
_PASSES_PER_ROUND = 3
# BFS compacts its completed layers once it has this many, which keeps query plans small.
_MAX_OPEN_LAYERS = 32


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return each ``member`` with its ``component`` (smallest member id) and ``component_size``.

    Each group becomes a star graph. Randomised contraction then takes a logarithmic expected number
    of passes, regardless of graph diameter (Bögeholz, Brand and Todor, ICDE 2020).
    """
    hubs = stage(memberships.groupBy("group").agg(F.min("member").alias("hub")))
    edges = _normalise_edges(memberships.join(hubs.lookup, "group"), "hub", "member")
    contractions = []
    while edges.rows:
        labels = _choose_labels(edges, seed=len(contractions) // _PASSES_PER_ROUND)
        contractions.append(labels)
        relabelled = _relabel(
            _relabel(edges.frame, "low", labels.lookup), "high", labels.lookup
        )
        edges = _normalise_edges(relabelled, "low", "high")

    members = (
        memberships.select("member").distinct().withColumn("label", F.col("member"))
    )
    if contractions:
        # Compose the label mappings in reverse order so that all but one of the joins are small.
        final_labels = contractions.pop().lookup
        for pass_labels in reversed(contractions):
            final_labels = pass_labels.derived_lookup(
                _relabel(pass_labels.frame, "label", final_labels)
            )
        members = _relabel(members, "label", final_labels)
    labelled = stage(members)
    components = labelled.frame.groupBy("label").agg(
        F.min("member").alias("component"), F.count("*").alias("component_size")
    )
    return labelled.frame.join(labelled.derived_lookup(components), "label").drop(
        "label"
    )


def _normalise_edges(links: DataFrame, endpoint: str, other: str) -> StagedFrame:
    edges = links.select(
        F.least(endpoint, other).alias("low"), F.greatest(endpoint, other).alias("high")
    )
    return stage(edges.filter(F.col("low") != F.col("high")).distinct())


def _choose_labels(edges: StagedFrame, seed: int) -> StagedFrame:
    """Assign each ``vertex`` a ``label`` by following parent pointers three times.

    A vertex's parent has the lowest seeded hash among the vertex itself and its neighbours.
    """
    low_has_min_hash = F.xxhash64(F.lit(seed), "low") < F.xxhash64(F.lit(seed), "high")
    candidates = edges.frame.select(
        F.explode(F.array("low", "high")).alias("vertex"),
        F.when(low_has_min_hash, F.col("low")).otherwise(F.col("high")).alias("label"),
    )
    min_hash_label = F.min_by("label", F.xxhash64(F.lit(seed), "label"))
    parents = stage(candidates.groupBy("vertex").agg(min_hash_label.alias("label")))
    # Stage the labels as a table so that Spark's size estimates do not compound across passes.
    return stage_table(
        _relabel(
            _relabel(parents.frame, "label", parents.lookup), "label", parents.lookup
        )
    )


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the vertices in ``column`` with their labels, leaving unlabelled ones unchanged."""
    joined = rows.join(
        labels.select("vertex", "label").toDF(column, "_new"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")


def shortest_hop_counts(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``member`` with its ``hops`` from the nearest source, or null if unreachable.

    Runs a breadth-first search (BFS) that visits each group once. The memberships are restaged
    without the visited groups only when those account for at least half of the remaining rows.
    """
    remaining = stage_table(memberships.select("group", "member"))
    frontier = stage(sources.select("member"))
    layers = [remaining.frame.select("member", F.lit(None).cast("int").alias("hops"))]
    last_groups = None
    visited_frames = []
    n_visited_rows = 0
    for hops in count():
        if not frontier.rows:
            break
        layers[1:] = _compact_frames(
            [*layers[1:], frontier.frame.withColumn("hops", F.lit(hops))]
        )
        last_groups, frontier, n_matched = _expand_frontier(
            remaining.frame, frontier, last_groups
        )
        visited_frames = _compact_frames([*visited_frames, last_groups.frame])
        n_visited_rows = n_visited_rows + n_matched
        if frontier.rows and 2 * n_visited_rows >= remaining.rows:
            visited_groups = stage(union_all(visited_frames))
            remaining = stage_table(
                remaining.frame.join(visited_groups.lookup, "group", "left_anti")
            )
            visited_frames, n_visited_rows = [], 0
    return union_all(layers).groupBy("member").agg(F.min("hops").alias("hops"))


def _expand_frontier(
    memberships: DataFrame, frontier: StagedFrame, previous_groups: StagedFrame | None
) -> tuple[StagedFrame, StagedFrame, int]:
    """Return the newly visited groups, the next frontier, and those groups' membership count.

    A member cannot belong to a group visited before the hop that reached it, so only the previous
    BFS step needs to be tracked.
    """
    adjacent_groups = memberships.join(frontier.lookup, "member", "left_semi").select(
        "group"
    )
    new_groups = stage(_new_values(adjacent_groups, previous_groups))
    if not new_groups.rows:
        return new_groups, stage(frontier.frame.limit(0)), 0
    matched = memberships.join(new_groups.lookup, "group", "left_semi")
    observation = Observation()
    matched = matched.select("member").observe(observation, F.count("*").alias("n_met"))
    return new_groups, stage(_new_values(matched, frontier)), observation.get["n_met"]


def _new_values(values: DataFrame, known: StagedFrame | None) -> DataFrame:
    """Return the distinct values that are not in ``known``, using a single shuffle."""
    inputs = {False: values} if known is None else {False: values, True: known.frame}
    flagged = (
        union_with_label(inputs, "known")
        .groupBy(*values.columns)
        .agg(F.bool_or("known").alias("known"))
    )
    return flagged.filter("NOT known").drop("known")


def _compact_frames(frames: list[DataFrame]) -> list[DataFrame]:
    return (
        frames if len(frames) < _MAX_OPEN_LAYERS else [stage(union_all(frames)).frame]
    )
