"""Test chunked token counts and packed files against the tokenizer libraries, using synthetic text."""

import os
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from reelbasket.llm import encoders
from reelbasket.llm.encoders import TokenizerFile
from reelbasket.llm.token_counts import count_tokens, encode_in_chunks
from reelbasket.llm.token_files import (
    read_manifest,
    read_token_files,
    write_token_files,
)
from reelbasket.llm.token_format import (
    TokenFileBuilder,
    TokenFile,
    bits_needed,
    pack,
    unpack,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_ROWS,
    make_documents_df,
    reference_token_ids,
    generate_text,
)

PIECE_BPE = "piece_bpe_32k.model"
FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\u180e",
    ),
    *(
        "the",
        " The",
        "é",
        "e\u0301",
        "à",
        "字",
        "🎬",
        "12",
        "'",
        "'s",
        "'ll",
        "ll",
        ".",
        "!?",
    ),
    *(
        "<|endoftext|>",
        "<|end",
        "oftext|>",
        "<s>",
        "a" * 150,
        " " * 150,
        " one two three",
    ),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), min_size=20, max_size=150).map("".join)


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json", PIECE_BPE])
def test_chunked_and_batched_encoding_match_full_text_encoding(name):
    encoder = TokenizerFile.read(name).encoder()
    sp_processor = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], PIECE_BPE)
    )

    @settings(max_examples=200, deadline=None, database=None, derandomize=True)
    @given(TEXTS, st.integers(9, 300), st.integers(1, 8))
    def check_encoding(text, chunk_chars, overlap_chars):
        expected = (
            sp_processor.encode(text)
            if name == PIECE_BPE
            else reference_token_ids(text, name)
        )
        assert (
            list(chain(*encode_in_chunks(encoder, text, chunk_chars, overlap_chars)))
            == expected
        )
        ids, offsets = encoder.encode(pa.array(["skipped", "", text, text, ""])[1:])
        assert ids.tolist() == 2 * expected
        assert np.diff(offsets).tolist() == [0, len(expected), len(expected), 0]

    check_encoding()


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(encoders, "_MEMORY_BYTES", 10_000)
    encoder = TokenizerFile.read(BYTE_BPE).encoder()
    for seed in range(10):
        text = generate_text(seed % 4, 150)
        assert encoder.encode(pa.array([text]))[0].tolist() == reference_token_ids(text)


def test_token_counts_match_reference_tokenizer(spark):
    counts = count_tokens(make_documents_df(spark, EDGE_CASE_ROWS), BYTE_BPE).collect()
    expected = [
        (id_, len((t or "").encode()), len(reference_token_ids(t)))
        for id_, t, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows([row[:3] for row in counts], expected)
    chunk_counts = {row.doc_id: row.n_chunks for row in counts}
    assert chunk_counts[-6] > 20 and chunk_counts[-7] == 1
    assert count_tokens(make_documents_df(spark, []), BYTE_BPE).collect() == []


@pytest.mark.parametrize("texts", [[], [""], ["", ""]])
def test_batches_without_text_produce_no_token_ids(texts):
    ids, offsets = (
        TokenizerFile.read(BYTE_BPE).encoder().encode(pa.array(texts, pa.string()))
    )
    assert (ids.tolist(), offsets.tolist()) == ([], [0] * (len(texts) + 1))


@pytest.mark.parametrize("bits", range(1, 33))
def test_token_ids_are_bit_packed_contiguously(bits):
    for n_ids in (0, 1, 7, 8, 61):
        ids = np.random.default_rng(bits).integers(2**bits, size=n_ids, dtype=np.uint32)
        expected_int = sum(int(value) << bits * i for i, value in enumerate(ids))
        packed = pack(ids, bits)
        assert packed == expected_int.to_bytes((n_ids * bits + 7) // 8, "little")
        assert (
            unpack(np.frombuffer(packed, np.uint8), bits, n_ids).tolist()
            == ids.tolist()
        )
    assert (bits_needed(2**bits), bits_needed(2**bits + 1)) == (bits, bits + 1)


def test_read_accesses_only_required_blocks_and_detects_corruption():
    builder = TokenFileBuilder(bits=7, block_tokens=16)
    builder.add(None, np.arange(30))
    builder.add(5, np.arange(30, 100))
    corrupted = bytearray(builder.finish())
    corrupted[-1] ^= 1
    file = TokenFile(corrupted)
    assert (file.doc_ids.tolist(), file.document(0).tolist()) == (
        [None, 5],
        list(range(30)),
    )
    for start, end in [(0, 0), (15, 17), (16, 32), (50, 96)]:
        assert file.tokens(start, end).tolist() == list(range(start, end))
    with pytest.raises(ValueError, match="checksum"):
        file.document(1)
    with pytest.raises(IndexError):
        file.tokens(99, 101)


def test_token_files_contain_all_documents_in_order(shuffling_spark, tmp_path):
    rows = [(n, generate_text(n, n)) for n in range(60)] + EDGE_CASE_ROWS
    docs = make_documents_df(shuffling_spark, rows)
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        docs, output_dir, BYTE_BPE, end_id=2, file_tokens=500, block_tokens=64
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    ids = [[*reference_token_ids(row[1]), 2] for row in rows]
    starts = accumulate(map(len, ids), initial=0)
    stored = read_token_files(shuffling_spark, output_dir).orderBy("start").collect()
    assert [(*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in stored] == [
        (row[0], start, len(tokens), tokens)
        for row, start, tokens in zip(rows, starts, ids)
    ]

    manifest = read_manifest(shuffling_spark, output_dir).orderBy("sequence").collect()
    files = [TokenFile.open(f"{output_dir}/files/{entry.file}") for entry in manifest]
    assert len(files) > 8 and {file.bits for file in files} == {16}
    assert [*chain(*(file.tokens(0, file.n_tokens).tolist() for file in files))] == [
        *chain(*ids)
    ]


def test_rows_with_null_doc_ids_are_written_by_multiple_tasks(
    shuffling_spark, tmp_path
):
    texts = sorted(generate_text(n, 20) for n in range(200))
    output_dir = str(tmp_path)
    write_token_files(
        make_documents_df(shuffling_spark, [(None, t) for t in texts]),
        output_dir,
        BYTE_BPE,
        2,
    )
    assert (
        max(
            entry.n_docs
            for entry in read_manifest(shuffling_spark, output_dir).collect()
        )
        < 100
    )
    stored = read_token_files(shuffling_spark, output_dir).orderBy("start").collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored] == [
        [*reference_token_ids(text), 2] for text in texts
    ]


def test_smaller_vocabulary_uses_fewer_bits_per_token(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, [(1, generate_text(1, 5_000))]),
        str(tmp_path),
        PIECE_BPE,
        end_id=2,
    )
    (entry,) = read_manifest(spark, str(tmp_path)).collect()
    assert (
        15
        < 8 * (tmp_path / "files" / entry.file).stat().st_size / entry.n_tokens
        < 15.1
    )


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), BYTE_BPE, end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
