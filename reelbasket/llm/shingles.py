"""Hash the word shingles (n-grams) of a text."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from xxhash import xxh64_intdigest

_SEED = 42


def shingle_hashes(text: bytes, n_words: int) -> np.ndarray:
    """Return the XXH64 hash of each shingle of ``n_words`` consecutive, space-joined words.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``n_words``
    words yields one shingle, and a text with no words yields none.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(n_words, len(words))))
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
