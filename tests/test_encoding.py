"""Test sparse vector encoding with a vocabulary persisted across batches."""

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.ml.stat import Summarizer

from reelbasket.operators.encoding import UnseenItemPolicy, UnseenItemsError, Vocabulary
from reelbasket.plans.features import publish_vectors, publish_vocabulary
from tests.plans import executed_plans
from tests.tables import frame


def memberships(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return frame(spark, rows, "basket long, item string")


def make_binary_vector(size, *indices):
    return SparseVector(size, dict.fromkeys(indices, 1.0))


def collect_sorted_by_basket(vectors):
    return [row[1:] for row in sorted(vectors.collect(), key=lambda row: row[0])]


@pytest.fixture(scope="module")
def vocabulary(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("vocabulary") / "saved")
    Vocabulary.fit(memberships(spark, ["DB", "F", [None]])).save(path)
    return Vocabulary.load(spark, path)


def test_new_batch_reuses_indices_and_applies_unseen_item_policy(spark, vocabulary):
    batch = memberships(spark, ["FB", "ACD", "Z", [None]])
    expected_skip = [
        (make_binary_vector(3, 0, 2), 0),
        (make_binary_vector(3, 1), 2),
        (make_binary_vector(3), 1),
        (make_binary_vector(3), 0),
    ]
    expected_keep = [
        (make_binary_vector(4, 0, 2), 0),
        (make_binary_vector(4, 1, 3), 2),
        (make_binary_vector(4, 3), 1),
        (make_binary_vector(4), 0),
    ]
    assert collect_sorted_by_basket(vocabulary.vectors(batch)) == expected_skip
    assert (
        collect_sorted_by_basket(vocabulary.vectors(batch, UnseenItemPolicy.KEEP))
        == expected_keep
    )
    assert (
        collect_sorted_by_basket(vocabulary.vectors(batch.where("basket = 0"), "error"))
        == expected_skip[:1]
    )
    with pytest.raises(UnseenItemsError, match="3 items are unknown, such as 'A'"):
        vocabulary.vectors(batch, UnseenItemPolicy.ERROR)


def test_vectors_are_compatible_with_mllib(spark, vocabulary):
    vectors = vocabulary.vectors(memberships(spark, ["BD", "B"]))
    assert list(vectors.select(Summarizer.sum(vectors.features)).first()[0]) == [
        2,
        1,
        0,
    ]


def test_extending_published_vocabulary_preserves_existing_indices(
    spark, tmp_path, reports
):
    output_dir = str(tmp_path)
    for baskets in ([], ["DB"], ["ABC"], ["C"]):
        publish_vocabulary(spark, memberships(spark, baskets), output_dir)
    assert [report["n_added"] for report in reports("publish_vocabulary")] == [
        0,
        2,
        2,
        0,
    ]
    vectors = publish_vectors(
        spark, memberships(spark, ["BB", "D", "A", "CZ"]), output_dir, output_dir
    )
    assert collect_sorted_by_basket(vectors) == [
        (make_binary_vector(4, index), index == 3) for index in range(4)
    ]


def test_large_vocabulary_round_trips_without_collecting_to_driver(
    shuffling_spark, tmp_path, monkeypatch
):
    df = shuffling_spark.range(100_000).selectExpr(
        "id % 30000 AS basket", "hex(id) AS item"
    )
    path = str(tmp_path / "vocabulary")
    for collect_method in ("collect", "toLocalIterator", "toArrow", "toPandas"):
        monkeypatch.setattr(type(df), collect_method, None)
    with executed_plans(shuffling_spark) as plans:
        Vocabulary.fit(df).save(path)
        vocabulary = Vocabulary.load(shuffling_spark, path)
        decoded_df = vocabulary.decode(vocabulary.vectors(df)).checkpoint()
    assert not [plan for plan in plans if "Broadcast" in plan or "Python" in plan]
    assert (decoded_df.count(), df.exceptAll(decoded_df).count()) == (100_000, 0)


def test_load_rejects_vocabulary_with_index_gap(spark, tmp_path):
    frame(spark, [("A", 0), ("C", 2)], "item string, index long").write.parquet(
        f"{tmp_path}/v"
    )
    with pytest.raises(ValueError, match="incomplete"):
        Vocabulary.load(spark, f"{tmp_path}/v")
