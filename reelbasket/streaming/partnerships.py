"""Streaming job that incrementally counts partnerships as a title's credits arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelbasket.model.catalog import CREDIT
from reelbasket.operators.frames import union_all
from reelbasket.operators.overlap import (
    LARGE_GROUP_THRESHOLD,
    count_small_group_pairs,
    pairs_with_large_groups,
)
from reelbasket.plans.collaboration import as_memberships
from reelbasket.runtime.staging import StagedFrame, stage
from reelbasket.sources.batch_log import BatchLog
from reelbasket.sources.journal import Journal
from reelbasket.streaming.job import StreamJob
from reelbasket.streaming.rosters import (
    CROWD,
    KNOWN,
    NEW,
    UNLISTED,
    classify_memberships,
    compute_pair_deltas,
    aggregate_group_members,
)

_PAIR_KIND = "pair"
_LOG_SCHEMA = (
    "kind string, group long, member long, first long, second long, shared long"
)


class PartnershipCountJob(StreamJob):
    """Maintain the number of titles shared by each pair of people in one credit table.

    Streaming state holds the people credited on each title. Each batch logs its credits and pair
    count deltas in a single commit, without reading the log. At read time, titles that have become
    large groups have their pair counts retracted and are counted without expanding all pairs (see
    :mod:`reelbasket.operators.crowds`). The stored data therefore depends on the large-group
    threshold ``crowd_size``, so the first run's value applies to all later runs in ``folder``.
    """

    input_schema = CREDIT.schema
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bridge: str = "directs",
        min_titles: int = 2,
        crowd_size: int = LARGE_GROUP_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder)
        settings_journal = Journal(spark, f"{folder}/_settings")
        if (settings := settings_journal.latest()) is None:
            settings_journal.append(
                settings := {
                    "bridge": bridge,
                    "crowd_size": crowd_size,
                    "rosters": True,
                }
            )
        if "rosters" not in settings:
            raise ValueError(
                f"{folder} holds no state per title. Replay into a new folder."
            )
        if settings["bridge"] != bridge:
            raise ValueError(
                f"{folder} counts partnerships in {settings['bridge']}, not {bridge}."
            )
        self._bridge = bridge
        self._min_titles = min_titles
        self._crowd_size = settings["crowd_size"]
        self._log = BatchLog(
            spark, f"{folder}/log", StructType.fromDDL(_LOG_SCHEMA), ("kind",)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        memberships_df = as_memberships(
            stream_df.filter(F.col("bridge") == self._bridge)
        )
        return aggregate_group_members(memberships_df, self._crowd_size)

    def store(self, batch: StagedFrame, batch_id: int) -> None:
        memberships_df = stage(classify_memberships(batch)).frame
        pair_deltas_df = compute_pair_deltas(memberships_df).withColumn(
            "kind", F.lit(_PAIR_KIND)
        )
        entries_df = union_all(
            [memberships_df.filter(F.col("kind") != KNOWN), pair_deltas_df],
            fill_missing=True,
        )
        self._log.append(batch_id, entries_df)

    def current(self) -> DataFrame:
        """Return the pairs of people who share at least ``min_titles`` titles."""
        log_df, kind = self._log.read(), F.col("kind")
        large_groups = stage(log_df.filter(kind == CROWD).select("group").distinct())
        large_group_members_df = stage(
            log_df.filter(kind.isin(NEW, UNLISTED))
            .join(large_groups.lookup, "group", "left_semi")
            .groupBy("group", "member")
            .agg(F.bool_or(kind == NEW).alias("was_paired"))
        ).frame
        pair_deltas_df = log_df.filter(kind == _PAIR_KIND).select(
            "first", "second", "shared"
        )
        retractions_df = count_small_group_pairs(
            large_group_members_df.filter("was_paired"), self._crowd_size
        )
        pairs_df = pairs_with_large_groups(
            pair_deltas_df.unionByName(
                retractions_df.withColumn("shared", -F.col("shared"))
            ),
            large_group_members_df.drop("was_paired"),
            self._min_titles,
            self._crowd_size,
        )
        return pairs_df.toDF("first_id", "second_id", "n_titles")
