"""A common interface for pretrained tokenizers, loaded once per worker.

Token ids match those from the tokenizer's own library: no BOS or EOS token is added, nothing is
truncated or padded, and special tokens inside a text are handled as the library handles them.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import chain
from pathlib import Path
from string import ascii_letters
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from reelbasket.llm.workers import lengths_to_offsets, utf8_bytes, utf8_strings

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MEMORY_BYTES = 40 << 20
_MAX_CACHE_BATCHES = 1_000
_WORDS_PER_CALL = 200
_PUNCTUATION = ".,;:!?"
# Exceeds the lookahead, in characters, of any splitting pattern or normaliser.
_PATTERN_LOOKAHEAD = 16


class Encoder(Protocol):
    """Tokenizer interface. Text up to ``lookahead`` characters past a piece can affect its end."""

    n_ids: int
    lookahead: int

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""

    def encode_with_offsets(self, text: str) -> tuple[list[int], dict[int, int]]:
        """Return token ids and a map from each piece's character offset to its token offset."""


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a vocabulary file, serialised with the tasks and sent to the executors."""

    suffix: str
    contents: bytes

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Read a ``tokenizers`` JSON file or a SentencePiece BPE model.

        Relative paths are resolved against the ``TOKENIZER_DIR`` environment variable, if set.
        """
        file = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, "."), path)
        if file.suffix not in _ENCODERS:
            raise ValueError(
                f"Expected a file ending in {' or '.join(_ENCODERS)}, got {path}."
            )
        return cls(file.suffix, file.read_bytes())

    def encoder(self) -> Encoder:
        return _load_encoder(self)


class _JsonEncoder:
    """Hugging Face encoder. A piece is one pre-tokenizer pattern match, encoded independently."""

    def __init__(self, contents: bytes) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_buffer(contents)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.n_ids = max(tokenizer.get_vocab().values()) + 1
        self.lookahead = _PATTERN_LOOKAHEAD + max(
            (len(t.content) for t in added_tokens), default=0
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        self._words_are_independent = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                t.rstrip or re.search(rf"[\s{_PUNCTUATION}]", t.content)
                for t in added_tokens
            )
        )
        self._memory = _WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words_are_independent:
            return self._encode_word_by_word(texts)
        encodings = (
            self._tokenizer.encode(t.as_py(), add_special_tokens=False) for t in texts
        )
        return _flatten_id_lists([encoding.ids for encoding in encodings])

    def encode_with_offsets(self, text: str) -> tuple[list[int], dict[int, int]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        token_offsets = np.flatnonzero(np.diff(encoding.word_ids, prepend=-1)).tolist()
        return encoding.ids, {encoding.token_to_chars(i)[0]: i for i in token_offsets}

    def _encode_word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split texts at boundaries that preserve token ids, and encode each distinct word once."""
        data, text_offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _find_safe_split_points(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = utf8_strings(data, word_offsets).dictionary_encode()
        ids = self._memory.recall(words.dictionary.cast(pa.string())).take(
            words.indices
        )
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids, lengths = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths += np.bincount(encoding.word_ids, minlength=len(batch)).tolist()
        downcast_ids = np.array(ids, np.min_scalar_type(self.n_ids))
        return pa.ListArray.from_arrays(lengths_to_offsets(lengths), downcast_ids)


class _WordCache:
    """A size-bounded cache of token ids per word, backed by Arrow arrays."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode = encode
        empty = pa.array([], pa.string())
        self._known = pa.table({"word": empty, "ids": encode(empty)})

    def recall(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for ``words``, which must be distinct, encoding only cache misses."""
        word_indices = pc.index_in(self._known["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_entries = pa.table(
            {"word": words.take(misses), "ids": self._encode(words.take(misses))}
        )
        id_chunks = [
            *self._known["ids"].filter(word_indices.is_valid()).chunks,
            *new_entries["ids"].chunks,
        ]
        ids = pa.concat_arrays(id_chunks).take(
            np.argsort(np.concatenate((hits, misses)))
        )

        self._known = pa.concat_tables([self._known, new_entries])
        if (
            self._known.nbytes > _MEMORY_BYTES
            or self._known["word"].num_chunks > _MAX_CACHE_BATCHES
        ):
            self._known = pa.table({"word": words, "ids": ids})
        return ids


class _SentencePieceEncoder:
    """SentencePiece encoder. A piece is a token or an out-of-vocabulary character's byte tokens."""

    lookahead = 4 * _PATTERN_LOOKAHEAD

    def __init__(self, contents: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=contents)
        self.n_ids = self._model.get_piece_size()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_id_lists([self._model.encode(text.as_py()) for text in texts])

    def encode_with_offsets(self, text: str) -> tuple[list[int], dict[int, int]]:
        encoding = self._model.encode(text, out_type="offset_mapping")
        char_offsets, token_offsets = np.unique(
            [start for start, _ in encoding["offsets"]], return_index=True
        )
        return encoding["ids"], dict(zip(char_offsets.tolist(), token_offsets.tolist()))


_ENCODERS = {".json": _JsonEncoder, ".model": _SentencePieceEncoder}


@lru_cache(maxsize=1)
def _load_encoder(file: TokenizerFile) -> Encoder:
    return _ENCODERS[file.suffix](file.contents)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Flag each pair of adjacent bytes that is guaranteed to span a byte-level piece boundary.

    The pre-tokenizer pattern has no lookbehind, and no match continues from non-whitespace into
    whitespace, or from a letter into punctuation.
    """
    text = data.tobytes()

    def is_in(byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            text.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    is_space_boundary = ~is_in(_whitespace_last_bytes())[:-1] & is_in(b" \n")[1:]
    return (
        is_space_boundary
        | is_in(ascii_letters.encode())[:-1] & is_in(_PUNCTUATION.encode())[1:]
    )


@cache
def _whitespace_last_bytes() -> bytes:
    characters = map(chr, range(sys.maxunicode + 1))
    return bytes(space.encode()[-1] for space in filter(str.isspace, characters))


def _flatten_id_lists(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
    return ids, lengths_to_offsets([len(text_ids) for text_ids in id_lists])
