"""Association rule mining for genres, directors and producers.

Each of the three analyses can run on either the catalog tables or the document collections.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbasket.functions.ratios import Ratio
from reelbasket.operators.baskets import (
    Pruning,
    distinct_memberships,
    collapse_duplicate_baskets,
)
from reelbasket.operators.frames import union_with_label
from reelbasket.operators.itemset_views import most_frequent
from reelbasket.operators.itemsets import FrequentItemsets, frequent_itemsets
from reelbasket.operators.rules import RULE_COLUMNS, association_rules, strongest_rules
from reelbasket.plans.title_baskets import (
    credited_names,
    genre_baskets,
    list_baskets,
    listed_names,
)
from reelbasket.runtime.parallel import run_for_each_key, run_in_parallel
from reelbasket.runtime.reporting import report
from reelbasket.runtime.staging import StagedFrame, stage
from reelbasket.sources.releases import Release, new_release
from reelbasket.sources.tables import Tables, read_parquet

REPORT_TOP_K = 10
RULE_SCHEMA = (
    "antecedents array<string>, consequents array<string>, "
    "support double, confidence double, lift double"
)


@dataclass(frozen=True)
class Thresholds:
    """Inclusive thresholds for frequent itemsets and association rules.

    An itemset must meet both ``min_support`` (a fraction of the mined baskets) and ``min_freq`` (a
    basket count). Names in fewer than ``min_count`` baskets are pruned; genres are never pruned.
    """

    min_support: Ratio
    min_confidence: Ratio
    min_count: int = 1
    min_freq: int = 1


GENRE_THRESHOLDS = Thresholds(min_support=0.01, min_confidence=0.5)
PROLIFIC_TEAM_THRESHOLDS = Thresholds(
    min_support=0.001, min_confidence=0.3, min_count=500
)
ANY_TEAM_THRESHOLDS = Thresholds(min_support=0.001, min_confidence=0.3, min_freq=5)


@dataclass(frozen=True)
class MiningResult:
    """Frequent itemsets, their association rules, and counts from each preprocessing stage."""

    itemsets: FrequentItemsets
    rules: StagedFrame
    input_counts: Mapping[str, int]
    pruning: Pruning | None = None

    @property
    def result_counts(self) -> dict[str, int]:
        return {"n_itemsets": self.itemsets.sets.rows, "n_rules": self.rules.rows}

    def encoded_width(self) -> dict[str, int]:
        """Count the names remaining in the pruned baskets. This triggers a separate Spark job."""
        if self.pruning is None:
            return {}
        return {
            "n_encoded_names": self.pruning.n_remaining_items(
                self.itemsets.baskets.frame
            )
        }

    def rule_table(self) -> DataFrame:
        return self.rules.frame.select(*self.itemsets.by, *RULE_COLUMNS)

    def summary(self) -> dict[str, Any]:
        """Return the stage counts, most frequent itemsets and strongest rules for reporting."""
        width, top_itemsets, top_rules = run_in_parallel(
            self.rules.frame.sparkSession,
            self.encoded_width,
            most_frequent(self.itemsets, REPORT_TOP_K).collect,
            strongest_rules(self.rules.frame, REPORT_TOP_K).collect,
        )
        return {
            **self.input_counts,
            **width,
            **self.result_counts,
            "top_itemsets": [row.asDict() for row in top_itemsets],
            "top_rules": [row.asDict() for row in top_rules],
        }


def basket_itemsets(
    baskets: DataFrame, thresholds: Thresholds, by: Sequence[str] = ()
) -> FrequentItemsets:
    """Mine frequent itemsets from prebuilt baskets."""
    weighted_baskets = collapse_duplicate_baskets(baskets, by)
    return frequent_itemsets(
        weighted_baskets, thresholds.min_support, thresholds.min_freq, by
    )


def team_itemsets(pruning: Pruning, thresholds: Thresholds) -> FrequentItemsets:
    """Mine frequent itemsets from pruned baskets. Support is relative to the remaining baskets."""
    return basket_itemsets(pruning.baskets_to_mine(thresholds.min_support), thresholds)


def mine_baskets(baskets: DataFrame, thresholds: Thresholds) -> MiningResult:
    """Mine rules from prebuilt baskets."""
    itemsets = basket_itemsets(baskets, thresholds)
    rules = stage(association_rules(itemsets, thresholds.min_confidence))
    counts = {"n_fetched": itemsets.n_entries, "n_baskets": itemsets.n_baskets}
    return MiningResult(itemsets, rules, counts)


def mine_teams(
    names: DataFrame, thresholds: Thresholds, count_solo: bool = True
) -> MiningResult:
    """Mine rules among co-credited names, after pruning infrequent names and single-name titles."""
    pruning = Pruning(distinct_memberships(names), thresholds.min_count, count_solo)
    return mine_pruned(pruning, thresholds)


def mine_pruned(pruning: Pruning, thresholds: Thresholds) -> MiningResult:
    """Mine rules from the baskets that remain after pruning."""
    baskets = pruning.baskets_to_mine(thresholds.min_support)
    result, n_baskets = run_in_parallel(
        baskets.sparkSession,
        lambda: mine_baskets(baskets, thresholds),
        lambda: pruning.n_baskets,
    )
    counts = {
        "n_fetched": pruning.n_entries,
        "n_baskets": n_baskets,
        "n_names": pruning.n_items,
        "n_frequent_names": pruning.n_frequent_items,
        "n_pruned_baskets": pruning.n_pruned_baskets,
    }
    return replace(result, input_counts=counts, pruning=pruning)


@dataclass(frozen=True)
class RuleJob:
    """A predefined rule mining job and its default thresholds."""

    mine: Callable[[Tables, Thresholds], MiningResult]
    thresholds: Thresholds

    def run(self, tables: Tables, **overrides: Ratio) -> MiningResult:
        """Mine ``tables`` with optional threshold ``overrides``, such as ``min_count=100``."""
        return self.mine(tables, replace(self.thresholds, **overrides))


def _genres_in_tables(catalog: Tables, thresholds: Thresholds) -> MiningResult:
    return mine_baskets(genre_baskets(catalog), thresholds)


def _directors_in_tables(catalog: Tables, thresholds: Thresholds) -> MiningResult:
    return mine_teams(credited_names(catalog, "directs"), thresholds)


def _producers_in_tables(catalog: Tables, thresholds: Thresholds) -> MiningResult:
    return mine_teams(credited_names(catalog, "produces"), thresholds)


def _genres_in_documents(collections: Tables, thresholds: Thresholds) -> MiningResult:
    """Mine genre rules. Here ``n_fetched`` counts documents with a non-empty ``genres`` list."""
    titles = collections["titles"]
    result, n_fetched = run_in_parallel(
        titles.sparkSession,
        lambda: mine_baskets(list_baskets(titles, "genres"), thresholds),
        titles.filter(F.size("genres") > 0).count,
    )
    return replace(result, input_counts={**result.input_counts, "n_fetched": n_fetched})


def _directors_in_documents(
    collections: Tables, thresholds: Thresholds
) -> MiningResult:
    """Mine director rules. Only co-directed titles count towards a director's ``min_count``."""
    return mine_teams(
        listed_names(collections, "directors"), thresholds, count_solo=False
    )


def _producers_in_documents(
    collections: Tables, thresholds: Thresholds
) -> MiningResult:
    """Mine producer rules, excluding empty names."""
    return mine_teams(
        listed_names(collections, "producers").filter(F.col("item") != ""), thresholds
    )


RULE_JOBS = {
    "genre_rules_tables": RuleJob(_genres_in_tables, GENRE_THRESHOLDS),
    "director_rules_tables": RuleJob(_directors_in_tables, PROLIFIC_TEAM_THRESHOLDS),
    "producer_rules_tables": RuleJob(_producers_in_tables, PROLIFIC_TEAM_THRESHOLDS),
    "genre_rules_documents": RuleJob(_genres_in_documents, GENRE_THRESHOLDS),
    "director_rules_documents": RuleJob(
        _directors_in_documents, PROLIFIC_TEAM_THRESHOLDS
    ),
    "producer_rules_documents": RuleJob(
        _producers_in_documents, PROLIFIC_TEAM_THRESHOLDS
    ),
}


def mine_and_report(job: str, tables: Tables, **overrides: Ratio) -> DataFrame:
    """Run one rule job, log its summary and return all its rules."""
    result = RULE_JOBS[job].run(tables, **overrides)
    report(job, result.summary())
    return result.rule_table()


def publish_rules(
    spark: SparkSession,
    tables: Tables,
    output_dir: str,
    jobs: Iterable[str] = tuple(RULE_JOBS),
    source: str = "",
    **overrides: Ratio,
) -> Release:
    """Run rule jobs over a catalog, its collections or both, and publish one table per job."""
    with new_release(spark, output_dir, "publish_rules") as release:

        def run_job(job: str) -> dict[str, Any]:
            result = RULE_JOBS[job].run(tables, **overrides)
            result.rule_table().write.parquet(release.path(job))
            return result.summary()

        release.report.update(
            source=source, jobs=run_for_each_key(spark, run_job, jobs)
        )
    return release


def read_rules(spark: SparkSession, release: Release) -> DataFrame:
    """Read all rules in a release, labeled by ``job_name``."""
    jobs = release.report["jobs"]
    rules = {job: read_parquet(spark, release.path(job), RULE_SCHEMA) for job in jobs}
    return union_with_label(rules, "job_name")
