"""Streaming job that updates genre association rules from title documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelbasket.model.documents import TITLES
from reelbasket.operators.baskets import collapse_duplicate_baskets
from reelbasket.operators.frames import empty_frame
from reelbasket.operators.itemsets import frequent_itemsets
from reelbasket.operators.rules import RULE_COLUMNS, association_rules
from reelbasket.plans.mining import GENRE_THRESHOLDS, RULE_SCHEMA, Thresholds
from reelbasket.plans.title_baskets import list_baskets
from reelbasket.runtime.staging import StagedFrame
from reelbasket.sources.releases import PublishedOutput, new_release
from reelbasket.sources.tables import read_parquet, write_parquet
from reelbasket.streaming.job import StreamJob


class GenreRulesJob(StreamJob):
    """After each batch, publish association rules mined from all documents seen so far.

    The state is one count per distinct genre set. This is sufficient for exact mining, and it grows
    with the cardinality of the genre sets rather than with the number of documents.
    """

    input_schema = StructType([TITLES.schema["tconst"], TITLES.schema["genres"]])
    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Thresholds = GENRE_THRESHOLDS,
    ) -> None:
        super().__init__(spark, folder)
        self._thresholds = thresholds
        self._releases = f"{folder}/published"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return collapse_duplicate_baskets(list_baskets(stream_df, "genres"))

    def store(self, batch: StagedFrame, batch_id: int) -> None:
        thresholds = self._thresholds
        itemsets = frequent_itemsets(
            batch.frame, thresholds.min_support, thresholds.min_freq
        )
        rules_df = association_rules(itemsets, thresholds.min_confidence).select(
            *RULE_COLUMNS
        )
        with new_release(self.spark, self._releases, "genre_rules") as release:
            n_rules = write_parquet(rules_df, release.path("rules"))
            release.report.update(
                batch=batch_id, n_baskets=itemsets.n_baskets, n_rules=n_rules
            )

    def current(self) -> DataFrame:
        release = PublishedOutput(self.spark, self._releases).current()
        if release is None:
            return empty_frame(self.spark, StructType.fromDDL(RULE_SCHEMA))
        return read_parquet(self.spark, release.path("rules"), RULE_SCHEMA)
