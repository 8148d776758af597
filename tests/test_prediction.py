"""Tests for rating and genre prediction on held-out titles."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelbasket.plans.prediction import predict_genres, predict_ratings
from reelbasket.sources.catalog import open_catalog
from tests.comparison import collect_sorted_rows
from tests.tables import title_row, write_tables


def with_test_rows_changed(catalog, table, column, value):
    updated_col = F.when(F.col("tconst") % 5 == 0, F.lit(value)).otherwise(
        F.col(column)
    )
    return {
        **catalog,
        table: catalog[table].withColumn(column, updated_col).repartition(3),
    }


def test_every_edge_case_title_gets_a_prediction(shuffling_spark, awkward_dir):
    catalog = open_catalog(shuffling_spark, awkward_dir)
    ids = [tconst for tconst, *_ in collect_sorted_rows(catalog["title"])]
    ratings = collect_sorted_rows(predict_ratings(catalog))
    genres = collect_sorted_rows(predict_genres(catalog))
    assert (
        [tconst for tconst, *_ in ratings] == [tconst for tconst, *_ in genres] == ids
    )
    assert all(0 <= rating <= 10 for *_, rating in ratings)
    assert all(genre is not None for *_, genre in genres)


@pytest.mark.parametrize(
    ("labelled", "split", "rating", "genre"),
    [(5, "test", 5.0, None), (6, "train", 8.0, "War")],
)
def test_prediction_handles_single_labelled_title(
    spark, tmp_path, labelled, split, rating, genre
):
    tables = {
        "cat_title": [title_row(1, title_type="short"), title_row(labelled)],
        "cat_rating": [(labelled, Decimal("8.0"), 3)],
        "cat_has_genre": [(labelled, "War")],
    }
    catalog = open_catalog(spark, write_tables(tmp_path, tables))
    assert collect_sorted_rows(predict_ratings(catalog)) == [
        (1, "unrated", None, rating),
        (labelled, split, 8.0, rating),
    ]
    assert collect_sorted_rows(predict_genres(catalog)) == [
        (1, "unlabelled", genre),
        (labelled, split, genre),
    ]
