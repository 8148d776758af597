"""Run the corpus CLI commands in the test session. Texts, addresses and chat turns are synthetic."""

import pyarrow.parquet as pq
import pytest

from reelbasket.llm.cli import main
from reelbasket.llm.token_files import read_token_files
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import BYTE_BPE, EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.tables import frame


@pytest.fixture
def at(tmp_path):
    return lambda name: str(tmp_path / name)


def test_filter_commands_can_be_chained(spark, at):
    rows = [
        (1, generate_text(1, 50)),
        (2, generate_text(1, 50)),
        (3, "Short"),
        (4, generate_text(4, 50)),
    ]
    make_documents_df(
        spark, [*rows, (5, generate_text(5, 50), "en", "books")]
    ).write.parquet(at("docs"))
    frame(
        spark, [(1, generate_text(4, 20))], "item_id long, text string"
    ).write.parquet(at("items"))
    main(["filter-quality", at("docs"), at("good")])
    main(["dedup", at("good"), at("distinct")])
    main(["decontaminate", at("distinct"), at("items"), at("clean")])
    main(["mix", at("clean"), at("mixed"), "web=1"])
    assert collect_sorted_rows(spark.read.parquet(at("mixed")).select("doc_id")) == [
        (1,),
        (1,),
    ]


def test_redacted_texts_are_counted_packed_and_scored(spark, at):
    make_documents_df(spark, [(1, "Write to kim@example.org")]).write.parquet(
        at("docs")
    )
    main(["redact", at("docs"), at("masked")])
    assert spark.read.parquet(at("masked")).first().text == "Write to [EMAIL]"

    main(["count-tokens", at("masked"), BYTE_BPE, at("counts")])
    main(["pack-tokens", at("masked"), BYTE_BPE, at("tokens"), "--end-id", "2"])
    n_tokens = spark.read.parquet(at("counts")).first().n_tokens
    assert read_token_files(spark, at("tokens")).first().n_tokens == n_tokens + 1

    frame(spark, [(1, 0)], "doc_id long, toxic int").write.parquet(at("labels"))
    main(["train-toxicity", at("masked"), at("labels"), at("model.json")])
    main(["score-toxicity", at("masked"), at("model.json"), at("scores")])
    assert spark.read.parquet(at("scores")).first().score == 0.25


def test_chats_are_formatted(spark, at):
    schema = "conv_id long, turn long, role string, text string"
    frame(spark, [(1, 0, "user", "Hi")], schema).write.parquet(at("turns"))
    main(["format-chats", at("turns"), at("chats")])
    assert spark.read.parquet(at("chats")).first().text == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )


def test_shard_files_contain_all_rows_in_slot_order(spark, at, tmp_path):
    docs = make_documents_df(
        spark, [(n, generate_text(n, 2_000)) for n in range(90)] + EDGE_CASE_ROWS
    )
    docs.write.parquet(at("docs"))
    main(["shard", at("docs"), at("shards"), "--shards", "3"])
    sharded_df = spark.read.parquet(at("shards"))
    assert_same_rows(
        sharded_df.drop("shard", "slot").collect(), docs.drop("shard", "slot").collect()
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))


def test_redacts_secrets_collapses_repeats_and_groups_spellings(spark, at):
    # The password is a dummy test value.
    text = f"passwd=swordfish {'and again ' * 30}" + " ".join(
        f"colours {n}" for n in range(20)
    )
    make_documents_df(spark, [(1, text), (2, "coloursz coloursz")]).write.parquet(
        at("docs")
    )
    main(["redact-secrets", at("docs"), at("masked")])
    main(["collapse-runs", at("masked"), at("cut")])
    collapsed_text = spark.read.parquet(at("cut")).filter("doc_id = 1").first().text
    assert collapsed_text.startswith("[ASSIGN] and again colours 0 ")
    main(["group-spellings", at("cut"), at("words")])
    assert (
        collect_sorted_rows(spark.read.parquet(at("words")).select("root"))
        == [("colours",)] * 2
    )
