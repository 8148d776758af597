"""Test the queries on the shared tables and the pipeline on a synthetic corpus with known defects."""

import hashlib
import re
import zlib
from dataclasses import replace
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelbasket.llm import queries
from reelbasket.llm.token_files import read_token_files
from reelbasket.sources.releases import PublishedOutput
from tests.comparison import assert_same_rows, connect_duckdb, data_dir
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    reference_token_ids,
    library_tokenizer,
    generate_text,
)
from tests.llm.test_personal_data import PATTERNS, reference_pii_spans
from tests.llm.test_simhash import reference_fingerprint
from tests.plans import executed_plans
from tests.tables import frame


def fetch(scale, sql):
    with connect_duckdb(data_dir(scale)) as connection:
        return connection.sql(sql).fetchall()


@pytest.fixture(scope="module")
def texts():
    return fetch("sf0.001", "SELECT doc_id, text FROM documents ORDER BY doc_id")


def write_corpus(spark, corpus_dir, rows, benchmark_rows):
    make_documents_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    frame(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path, reports):
    benchmark_text = generate_text("item", 20)
    clean_rows = [(n, generate_text(n, 400)) for n in range(40)]
    bad_rows = [
        (100, generate_text(100, 400).replace(" ", "### ")),
        (101, generate_text(1, 400)),
        (102, generate_text(2, 400).capitalize() + " too"),
        (103, f"{generate_text(103, 400)} {benchmark_text}"),
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, clean_rows + bad_rows + EDGE_CASE_ROWS, [(1, benchmark_text)]
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staged_before = set(checkpoint_dir.glob("staged-*"))
    token_rows = corpus_pipeline.run(spark, corpus_dir).collect()

    stage_dfs = [
        spark.read.parquet(x["path"])
        for x in reports("corpus_pipeline")
        if "stage" in x
    ]
    assert all(
        docs.columns == make_documents_df(spark, []).columns for docs in stage_dfs[:-1]
    )
    filtered, deduplicated, decontaminated, mixed = (
        docs.collect() for docs in stage_dfs[:-1]
    )
    stage_ids = [
        {row.doc_id for row in rows}
        for rows in (filtered, deduplicated, decontaminated, mixed)
    ]
    assert stage_ids[0] == {*range(40), 101, 102, 103, -6, -8, -9, None, 2**63 - 1}
    assert (stage_ids[0] - stage_ids[1], len(filtered) - len(deduplicated)) == (
        {101, 102},
        5,
    )
    assert stage_ids[1] - stage_ids[2] == {103}
    assert set(mixed) <= set(decontaminated) and len(mixed) > len(decontaminated)
    assert_same_rows(
        [(row.doc_id, row.n_tokens) for row in token_rows],
        [(row.doc_id, len(reference_token_ids(row.text)) + 1) for row in mixed],
    )
    ids_in_file_order = [
        row.doc_id for row in sorted(token_rows, key=lambda row: row.start)
    ]
    clean_ids = [doc_id for doc_id in ids_in_file_order if doc_id in range(40)]
    assert (
        clean_ids[:40] == list(range(40))
        and clean_ids[40:] == sorted(set(clean_ids[40:])) != []
    )
    assert (
        len({Path(entry["release"]).parents[1] for entry in reports("corpus_pipeline")})
        == 1
    )
    assert set(checkpoint_dir.glob("staged-*")) == staged_before


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_restart_reruns_only_failed_or_stale_stages(spark, tmp_path, monkeypatch):
    input_counts = []

    def passthrough_stage(_spark, docs, _corpus_dir):
        input_counts.append(docs.count())
        return docs

    def crash_after_writing(*args):
        queries.pack_and_list(*args)
        raise ConnectionError

    session = spark.newSession()
    output_dir = str(tmp_path / "prepared")
    session.conf.set(corpus_pipeline.OUTPUT_DIR_CONF_KEY, output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("all", passthrough_stage), corpus_pipeline.STAGES[-1]],
    )
    corpus_dir = write_corpus(session, tmp_path, [(1, "One"), (2, "Two")], [])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(corpus_pipeline, "pack_and_list", crash_after_writing)
        corpus_pipeline.run(session, corpus_dir)
    assert PublishedOutput(session, f"{output_dir}/tokens").current() is None
    assert (corpus_pipeline.run(session, corpus_dir).count(), input_counts) == (2, [2])

    make_documents_df(session, [(3, "Three")]).write.parquet(
        f"{corpus_dir}/documents.parquet", mode="append"
    )
    corpus_pipeline.run(session, corpus_dir)
    tokens_dir = PublishedOutput(session, f"{output_dir}/tokens").current().folder
    assert (read_token_files(session, tokens_dir).count(), input_counts) == (3, [2, 3])


def test_parameter_change_reruns_affected_and_downstream_stages(
    spark, tmp_path, monkeypatch, reports
):
    session = spark.newSession()
    session.conf.set(corpus_pipeline.OUTPUT_DIR_CONF_KEY, str(tmp_path / "prepared"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    corpus_dir = write_corpus(session, tmp_path, [(1, "One"), (2, "Two")], [])
    corpus_pipeline.run(session, corpus_dir)
    monkeypatch.setattr(corpus_pipeline, "RECIPE", replace(queries.RECIPE, budget=2))
    assert corpus_pipeline.run(session, corpus_dir).count() == 4

    extended_tokenizer = Tokenizer.from_str(library_tokenizer().to_str())
    extended_tokenizer.add_tokens(["ne"])
    extended_tokenizer.save(str(tmp_path / "extended.json"))
    monkeypatch.setattr(corpus_pipeline, "TOKENIZER", str(tmp_path / "extended.json"))
    assert (
        sorted(
            row.n_tokens for row in corpus_pipeline.run(session, corpus_dir).collect()
        )[-1]
        == 3
    )
    executed_stages = [
        entry["stage"] for entry in reports("corpus_pipeline") if "stage" in entry
    ]
    assert executed_stages == ["source_mixing", "token_output"] * 2 + ["token_output"]


@pytest.mark.parametrize(
    "query",
    [queries.quality_verdicts, queries.source_mix, queries.benchmark_contamination],
)
def test_native_queries_avoid_python_udfs_and_cross_joins(spark, texts, query):
    with executed_plans(spark) as plans:
        assert len(query(spark, data_dir("sf0.001")).collect()) == len(texts)
    assert plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )


def test_toxicity_recall_and_precision_on_held_out_documents(spark):
    scored = queries.toxicity_scores(spark, data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )
    # Some low-quality documents are labelled toxic even though only one harmless word remains.
    for predicate, min_recall in (("true", 0.9), ("quality = 1 OR toxic = 0", 0.95)):
        labels = dict(
            fetch("sf0.1", f"SELECT doc_id, toxic FROM labels WHERE {predicate}")
        )
        held_out = [row for row in scored if row.held_out and row.doc_id in labels]
        true_positives = sum(row.predicted * labels[row.doc_id] for row in held_out)
        assert true_positives >= min_recall * sum(
            labels[row.doc_id] for row in held_out
        )
        assert true_positives >= 0.95 * sum(row.predicted for row in held_out)


def test_quality_verdicts_match_labels(spark):
    labels = dict(fetch("sf0.01", "SELECT doc_id, quality FROM labels"))
    evaluated = (
        queries.quality_verdicts(spark, data_dir("sf0.01"))
        .where("NOT base_failed")
        .collect()
    )
    matches = [
        row.kept == labels[row.doc_id] for row in evaluated if row.doc_id in labels
    ]
    assert sum(matches) >= 0.99 * len(matches) > 0


def test_pii_span_counts_and_digests_match_reference(spark, texts):
    def build_expected_row(doc_id, text):
        spans = reference_pii_spans(text)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()

    result_df = queries.personal_data_spans(spark, data_dir("sf0.001")).drop("spans")
    assert_same_rows(result_df.collect(), [build_expected_row(*row) for row in texts])


def test_fingerprints_are_hex_encoded(spark, texts):
    actual = (
        queries.near_duplicates(spark, data_dir("sf0.001"))
        .drop("component_id")
        .collect()
    )
    assert_same_rows(
        actual,
        [(doc_id, f"{reference_fingerprint(text):016x}") for doc_id, text in texts],
    )


def test_token_files_are_listed_with_checksums(spark, texts):
    expected, offset = [], 0
    for doc_id, text in texts:
        token_ids = [*reference_token_ids(text), 2]
        checksum = zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
        )
        expected.append((doc_id, offset, len(token_ids), checksum))
        offset += len(token_ids)
    assert_same_rows(
        queries.packed_tokens(spark, data_dir("sf0.001")).collect(), expected
    )
