"""Pipeline that converts raw documents into packed training tokens.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch \\
        corpus_pipeline.py hdfs:///corpus hdfs:///prepared

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, regardless of column names. Long texts are
never truncated, and empty input produces empty output.

Results are published as releases under ``spark.reelbasket.corpus.dir``, or a scratch directory if
that is unset. Each stage has its own subdirectory, and token files are written to ``tokens``.
"""

from __future__ import annotations

import argparse
import hashlib
import logging
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelbasket.llm.decontamination import decontaminate
from reelbasket.llm.encoders import TokenizerFile
from reelbasket.llm.mixing import mix_documents
from reelbasket.llm.quality import drop_low_quality
from reelbasket.llm.queries import (
    EOS_TOKEN_ID,
    RECIPE,
    TOKENIZER,
    pack_and_list,
    read_table,
)
from reelbasket.llm.simhash import drop_near_duplicates
from reelbasket.llm.spaced_seeds import SpacedSeeds
from reelbasket.runtime.reporting import logger, report
from reelbasket.runtime.session import build_session
from reelbasket.runtime.staging import reclaiming_staged_tables
from reelbasket.runtime.workspace import new_scratch_dir
from reelbasket.sources import files
from reelbasket.sources.releases import PublishedOutput, new_release
from reelbasket.sources.tables import write_parquet

OUTPUT_DIR_CONF_KEY = "spark.reelbasket.corpus.dir"

QUALITY_PARAMS = {"fence": 18.0, "prior_peers": 100}
NEAR_DUPLICATE_PARAMS = {"shingle_words": 4, "max_distance": 4}
SEED_CONFIG = SpacedSeeds(window=13, substitutions=3)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or outliers for their language and source.

    A null language or source forms its own group. Duplicates and texts exactly on an outlier
    threshold are kept.
    """
    return drop_low_quality(docs, **QUALITY_PARAMS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate group.

    Null and empty texts are duplicates of each other. Null ids sort last, and ties are broken by
    text hash, then by the remaining columns.
    """
    return drop_near_duplicates(docs, **NEAR_DUPLICATE_PARAMS)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage or an entire short benchmark item.

    Matching uses only the text, so null and empty texts are kept, and duplicate rows are either
    all kept or all dropped.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), SEED_CONFIG)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target.

    Null is treated as a separate source, and texts with no words are dropped. Duplicate rows count
    separately, and sampling ties are broken by id.
    """
    return mix_documents(docs, RECIPE)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Publish the token files and return each row's location, length and checksum.

    Every document appears once before any is repeated. Each epoch is ordered by id (nulls first),
    then by text. A null or empty text produces only the EOS token.
    """
    n_epochs = max(math.ceil(RECIPE.max_epochs), 1)
    with (
        _resolve_output_dir(spark) as output_dir,
        new_release(spark, f"{output_dir}/tokens", "corpus_pipeline") as release,
    ):
        return pack_and_list(docs, release.folder, TOKENIZER, EOS_TOKEN_ID, n_epochs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result for the next to read.

    A rerun with the same output directory skips completed stages, up to the first one whose
    parameters or input files have changed.
    """
    docs = read_table(spark, sf_dir, "documents")
    input_version = files.version(spark, [f"{sf_dir}/documents.parquet"])
    stage_params = _get_stage_parameters(spark, sf_dir)
    with _resolve_output_dir(spark) as output_dir:
        for name, stage_fn in STAGES:
            lineage = {
                "source": input_version,
                "parameters": repr(stage_params.get(stage_fn)),
            }
            release = PublishedOutput(spark, f"{output_dir}/{name}").current()
            if release is not None and lineage.items() <= release.report.items():
                report("corpus_pipeline", {"skipped": name, "release": release.folder})
            else:
                with (
                    new_release(
                        spark, f"{output_dir}/{name}", "corpus_pipeline"
                    ) as release,
                    reclaiming_staged_tables(spark),
                ):
                    path = release.path("rows")
                    n_rows = write_parquet(stage_fn(spark, docs, sf_dir), path)
                    release.report.update(lineage, stage=name, n_rows=n_rows, path=path)
            docs, input_version = (
                spark.read.parquet(release.path("rows")),
                release.folder,
            )
    return docs


def _get_stage_parameters(spark: SparkSession, sf_dir: str) -> dict[Callable, object]:
    """Return the parameters and side inputs that each stage's output depends on."""
    tokenizer_hash = hashlib.sha256(TokenizerFile.read(TOKENIZER).contents).hexdigest()
    return {
        keep_good_quality: QUALITY_PARAMS,
        keep_one_of_each: NEAR_DUPLICATE_PARAMS,
        keep_uncontaminated: (
            SEED_CONFIG,
            files.version(spark, [f"{sf_dir}/benchmark.parquet"]),
        ),
        mix_sources: RECIPE,
        write_tokens: (tokenizer_hash, EOS_TOKEN_ID, RECIPE.max_epochs),
    }


@contextmanager
def _resolve_output_dir(spark: SparkSession) -> Iterator[str]:
    """Yield the configured output directory, temporarily setting a scratch directory if unset."""
    if configured_dir := spark.conf.get(OUTPUT_DIR_CONF_KEY, None):
        yield configured_dir
        return
    spark.conf.set(OUTPUT_DIR_CONF_KEY, scratch_dir := new_scratch_dir(spark, "corpus"))
    try:
        yield scratch_dir
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF_KEY)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training tokens."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the stages' results and the token files"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(
        "corpus-pipeline", settings={OUTPUT_DIR_CONF_KEY: args.output}
    )
    run(spark, args.tables)


if __name__ == "__main__":
    main()
