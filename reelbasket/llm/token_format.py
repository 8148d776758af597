"""Binary file format for token ids, bit-packed at the minimum width for the vocabulary.

All integers are little-endian. The :data:`HEADER` is followed by:

- document ids, as ``n_docs`` signed 64-bit integers, of which the first ``n_unnamed`` are null;
- document token offsets, as ``n_docs + 1`` 64-bit integers;
- block byte offsets within the file, as ``n_blocks + 1`` 64-bit integers;
- the CRC-32 of each block;
- blocks of ``block_tokens`` ids (the last may be shorter), packed least significant bit first.

Bytes after the last block are ignored. The reader needs only NumPy and reads blocks on demand.
"""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = b"TOKPACK1"
HEADER = np.dtype(
    [
        ("magic", "S8"),
        ("bits", "<i4"),
        ("block_tokens", "<i4"),
        ("sequence", "<i8"),
        ("n_docs", "<i8"),
        ("n_unnamed", "<i8"),
        ("n_tokens", "<i8"),
    ]
)

# A group of eight ids is byte-aligned at any bit width.
_LANES = 8


def bits_needed(vocab_size: int) -> int:
    return max(1, (vocab_size - 1).bit_length())


def pack(token_ids: np.ndarray, bits: int) -> bytes:
    """Pack the low ``bits`` bits of each id contiguously, padding to a byte boundary."""
    groups = np.zeros((-(-len(token_ids) // _LANES), _LANES), np.uint64)
    groups.reshape(-1)[: len(token_ids)] = token_ids
    rows = np.zeros((len(groups), bits + 8), np.uint8)
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        _uint64_view_at(rows, byte_offset)[:] |= groups[:, lane] << shift
    return rows[:, :bits].tobytes()[: -(-len(token_ids) * bits // 8)]


def unpack(packed: np.ndarray, bits: int, n_ids: int) -> np.ndarray:
    """Unpack ``n_ids`` token ids from the output of :func:`pack`."""
    n_groups = -(-n_ids // _LANES)
    padded = np.zeros((n_groups, bits), np.uint8)
    padded.reshape(-1)[: len(packed)] = packed
    rows = np.hstack((padded, np.zeros((n_groups, 8), np.uint8)))
    groups = np.empty((n_groups, _LANES), "<u4")
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        groups[:, lane] = (_uint64_view_at(rows, byte_offset) >> shift) & (
            (1 << bits) - 1
        )
    return groups.reshape(-1)[:n_ids]


class TokenFileBuilder:
    """Incremental builder for a token file.

    Documents with null ids must be added first. ``sequence`` is the file's sort key in the corpus.
    """

    def __init__(self, bits: int, block_tokens: int, sequence: int = 0) -> None:
        self._bits = bits
        self._block_tokens = block_tokens
        self.sequence = sequence
        self._doc_ids: list[int | None] = []
        self._doc_bounds = [0]
        self._contents = bytearray()
        self._block_bounds = [0]
        self._checksums: list[int] = []
        self._unpacked = [np.empty(0, np.uint32)]

    @property
    def n_tokens(self) -> int:
        return self._doc_bounds[-1]

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        self._doc_ids.append(doc_id)
        self._doc_bounds.append(self.n_tokens + len(token_ids))
        self._unpacked.append(token_ids)
        self._pack_up_to(self.n_tokens // self._block_tokens)

    def finish(self) -> bytearray:
        """Finalize the file in place to avoid a second copy. The builder cannot be reused."""
        self._pack_up_to(-(-self.n_tokens // self._block_tokens))
        counts = (len(self._doc_ids), self._doc_ids.count(None), self.n_tokens)
        metadata = [
            np.array(
                (MAGIC, self._bits, self._block_tokens, self.sequence, *counts), HEADER
            ),
            np.array([doc_id or 0 for doc_id in self._doc_ids], "<i8"),
            np.array(self._doc_bounds, "<i8"),
            offsets := np.array(self._block_bounds, "<i8"),
            np.array(self._checksums, "<u4"),
        ]
        offsets += sum(section.nbytes for section in metadata)
        self._contents[:0] = b"".join(section.tobytes() for section in metadata)
        return self._contents

    def _pack_up_to(self, n_blocks: int) -> None:
        if n_new_blocks := n_blocks - len(self._checksums):
            block_ends = self._block_tokens * np.arange(1, n_new_blocks + 1)
            *new_blocks, remainder = np.split(
                np.concatenate(self._unpacked), block_ends
            )
            for block in (pack(token_ids, self._bits) for token_ids in new_blocks):
                self._contents += block
                self._block_bounds.append(len(self._contents))
                self._checksums.append(zlib.crc32(block))
            self._unpacked = [remainder]


def read_header(contents: bytes | np.ndarray) -> dict[str, int]:
    magic, *values = np.frombuffer(contents, HEADER, 1)[0].item()
    if magic != MAGIC:
        raise ValueError("This is not a file of packed token ids.")
    return dict(zip(HEADER.names[1:], values))


class TokenFile:
    """Random-access reader for the documents and tokens in one file."""

    def __init__(self, contents: bytes | np.ndarray) -> None:
        self._bytes = np.frombuffer(contents, np.uint8)
        header = read_header(self._bytes)
        self.bits = header["bits"]
        self._block_tokens = header["block_tokens"]
        self.sequence = header["sequence"]
        self.n_tokens = header["n_tokens"]
        n_docs = header["n_docs"]
        n_blocks = -(-self.n_tokens // self._block_tokens)
        index = np.frombuffer(
            self._bytes, "<i8", 2 * n_docs + n_blocks + 2, HEADER.itemsize
        )
        doc_ids, self.doc_bounds, self._offsets = np.split(
            index, [n_docs, 2 * n_docs + 1]
        )
        self.doc_ids = np.ma.array(
            doc_ids, mask=np.arange(n_docs) < header["n_unnamed"]
        )
        checksums_offset = HEADER.itemsize + index.nbytes
        self._checksums = np.frombuffer(self._bytes, "<u4", n_blocks, checksums_offset)

    @classmethod
    def open(cls, path: str) -> TokenFile:
        """Memory-map a local file."""
        return cls(np.memmap(path, np.uint8, mode="r"))

    def document(self, number: int) -> np.ndarray:
        """Return the token ids of the document at index ``number``, including the end token."""
        return self.tokens(self.doc_bounds[number], self.doc_bounds[number + 1])

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``. The range may span documents."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(
                f"Tokens {start} to {end} are not among the {self.n_tokens} here."
            )
        first_block, offset = divmod(start, self._block_tokens)
        blocks = map(self._block, range(first_block, -(-end // self._block_tokens)))
        return np.concatenate([np.empty(0, "<u4"), *blocks])[
            offset : offset + end - start
        ]

    def _block(self, number: int) -> np.ndarray:
        packed = self._bytes[self._offsets[number] : self._offsets[number + 1]]
        if zlib.crc32(packed) != self._checksums[number]:
            raise ValueError(f"Block {number} does not match its checksum.")
        n_ids = min(self._block_tokens, self.n_tokens - number * self._block_tokens)
        return unpack(packed, self.bits, n_ids)


def _uint64_view_at(rows: np.ndarray, byte_offset: int) -> np.ndarray:
    """Return a view of the 64-bit word at ``byte_offset`` in each row."""
    return rows[:, byte_offset : byte_offset + 8].view("<u8")[:, 0]
