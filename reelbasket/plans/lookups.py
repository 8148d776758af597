"""Store the collections sorted by id and serve batch lookups from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbasket.model.documents import COLLECTIONS
from reelbasket.operators.frames import empty_frame, union_all
from reelbasket.operators.key_filters import KeyFilter
from reelbasket.plans.feeds import validate_feed
from reelbasket.runtime.parallel import run_for_each_key
from reelbasket.runtime.reporting import report
from reelbasket.runtime.staging import stage
from reelbasket.sources.collections import StoredCollection, to_documents
from reelbasket.sources.id_order import ROWS_PER_FILE, write_sorted_by_id
from reelbasket.sources.releases import Release, new_release
from reelbasket.sources.tables import Tables

REQUEST_SCHEMA = "collection_name string, document_id long"

_REQUEST_COLUMNS = ["collection_name", "document_id"]


@dataclass(frozen=True)
class FetchResult:
    """The lookup result for each distinct request, with found and missing counts."""

    answers: DataFrame
    n_found: int
    n_missing: int


def store_by_id(
    spark: SparkSession,
    collections: Tables,
    output_dir: str,
    per_file: int = ROWS_PER_FILE,
) -> Release:
    """Publish the collections unchanged but sorted by id, in a format all other jobs can read."""
    with new_release(spark, output_dir, "store_by_id") as release:

        def write_documents(name: str) -> int:
            documents = to_documents(collections[name], COLLECTIONS[name])
            return write_sorted_by_id(documents, "_id", release.path(name), per_file)

        release.report["documents"] = run_for_each_key(
            spark, write_documents, collections
        )
    return release


def fetch_documents(
    spark: SparkSession, folder: str, requests: DataFrame
) -> FetchResult:
    """Look up a batch of (``collection_name``, ``document_id``) requests in ``folder``.

    Each result row has ``n_requests``, ``is_found`` and the columns of all collections, which are
    null where the document lacks them. A null id or an unknown collection never matches. Results
    include changes published since the collections were stored.
    """
    collection_column = F.col("collection_name")
    request_counts = stage(
        requests.groupBy(
            collection_column, F.col("document_id").cast("long").alias("document_id")
        ).agg(F.count("*").alias("n_requests")),
        **{name: F.count_if(collection_column == name) for name in COLLECTIONS},
    )

    def fetch_from(name: str) -> DataFrame:
        collection = COLLECTIONS[name]
        documents = empty_frame(spark, collection.schema)
        if request_counts.metrics[name]:
            ids = request_counts.frame.filter(collection_column == name).select(
                "document_id"
            )
            stored = StoredCollection.find(spark, folder, name)
            documents = stored.fetch(spark, KeyFilter(ids, "document_id"))
        return documents.select(
            F.lit(name).alias("collection_name"),
            F.col(collection.id_column).alias("document_id"),
            F.lit(True).alias("is_found"),
            *collection.columns[1:],
        )

    found = union_all(
        run_for_each_key(spark, fetch_from, COLLECTIONS).values(), fill_missing=True
    )
    results = stage(
        request_counts.frame.join(found, _REQUEST_COLUMNS, "left").fillna(
            {"is_found": False}
        ),
        n_found=F.count_if("is_found"),
    )
    n_found = results.metrics["n_found"]
    return FetchResult(results.frame, n_found, results.rows - n_found)


def fetch_offered(spark: SparkSession, folder: str, feed: DataFrame) -> DataFrame:
    """Fetch the stored document for each valid message, e.g. for review before an upsert."""
    validated = validate_feed(feed)
    result = fetch_documents(spark, folder, validated.filter("is_valid"))
    n_invalid = validated.filter("NOT is_valid").count()
    report(
        "fetch_offered",
        {"invalid": n_invalid, "found": result.n_found, "missing": result.n_missing},
    )
    return result.answers
