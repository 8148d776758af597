"""Streaming queries that replay a stored table, stopping and restarting the job between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelbasket.runtime.workspace import new_scratch_dir
from reelbasket.sources.catalog import open_catalog
from reelbasket.sources.collections import StoredCollection, open_collections, open_feed
from reelbasket.sources.dump import open_dump
from reelbasket.streaming.credits import CreditCleaningJob
from reelbasket.streaming.genre_rules import GenreRulesJob
from reelbasket.streaming.inbox import replay_table
from reelbasket.streaming.intake import DocumentIntakeJob
from reelbasket.streaming.partnerships import PartnershipCountJob
from reelbasket.streaming.ratings import RatingUpsertJob


def stream_document_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, invalid and late feed messages per collection and day."""
    job = DocumentIntakeJob(spark, new_scratch_dir(spark, "intake"))
    return replay_table(open_feed(spark, data_dir), job)


def stream_rating_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's rating documents and return the updated ratings collection."""
    ratings = StoredCollection.find(spark, data_dir, "ratings")
    job = RatingUpsertJob(spark, new_scratch_dir(spark, "ratings"), ratings)
    return replay_table(open_feed(spark, data_dir), job)


def stream_credit_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned credit tables from a stream of raw principal credits."""
    dump = open_dump(spark, data_dir)
    job = CreditCleaningJob(spark, new_scratch_dir(spark, "credits"), dump)
    return replay_table(dump["title_principals"], job)


def stream_genre_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre rules published after all title documents have been processed."""
    titles_df = open_collections(spark, data_dir)["titles"]
    return replay_table(
        titles_df, GenreRulesJob(spark, new_scratch_dir(spark, "genre-rules"))
    )


def stream_codirector_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of people who co-directed at least two titles."""
    job = PartnershipCountJob(spark, new_scratch_dir(spark, "codirectors"))
    return replay_table(open_catalog(spark, data_dir)["credit"], job)
