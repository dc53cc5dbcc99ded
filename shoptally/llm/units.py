"""Batches of UTF-8 texts split into words or bytes and stored in flat arrays."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from shoptally.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

WHITE_SPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_BYTE_HASHES = mix64(np.arange(256))


def build_translation_table(
    separators: bytes = WHITE_SPACE, lower_case: bool = False
) -> bytes:
    """Build a ``bytes.translate`` table mapping separators to spaces, optionally lowercasing A-Z."""
    identity_table = bytes(range(256))
    table = identity_table.lower() if lower_case else identity_table
    return table.translate(bytes.maketrans(separators, b" " * len(separators)))


DEFAULT_TRANSLATION_TABLE = build_translation_table()


class WordBatch:
    """A batch of texts split into words. The words of text ``t`` start at index ``offsets[t]``."""

    def __init__(
        self,
        texts: Sequence[bytes],
        translation_table: bytes = DEFAULT_TRANSLATION_TABLE,
    ):
        # Trailing padding makes it safe to load eight bytes from any position in a word.
        self._joined = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self._joined, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self._starts = boundaries[::2] + 1
        self._lengths = boundaries[1::2] - boundaries[::2]
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.offsets)

    def byte_range(self, text_index: int, start: int, end: int) -> tuple[int, int]:
        """Convert the word range ``[start, end)`` to byte offsets within the given text."""
        first = self.offsets[text_index] + start
        last = self.offsets[text_index] + end - 1
        text_start = self._text_starts[text_index]
        return (
            self._starts[first] - text_start,
            self._starts[last] + self._lengths[last] - text_start,
        )

    def to_arrow(self) -> pa.Array:
        buffers = (
            lengths_to_offsets(self._lengths),
            self._joined.translate(None, b" "),
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self._lengths), [None, *map(pa.py_buffer, buffers)]
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its eight-byte chunks."""
        hashes = self._part_hashes(self._starts, self._lengths)
        long_words = np.flatnonzero(self._lengths > 8)
        extra_chunks = (self._lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, extra_chunks)
        chunk_hashes = self._part_hashes(
            self._starts[word_idx] + chunk_offsets,
            self._lengths[word_idx] - chunk_offsets,
        )
        np.add.at(hashes, word_idx, chunk_hashes)
        return hashes

    def _part_hashes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        uint64_view = np.ndarray(
            len(self._joined) - 7, "<u8", self._joined, strides=(1,)
        )
        chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(
            chunks + remaining_bytes.view(np.uint64) * np.uint64(GOLDEN_RATIO_64)
        )


class ByteBatch:
    """A batch of texts split into bytes, with the same interface as ``WordBatch``."""

    def __init__(self, texts: Sequence[bytes]):
        self._joined = b"".join(texts)
        self.offsets = lengths_to_offsets([len(text) for text in texts])
        self.counts = np.diff(self.offsets)

    def byte_range(self, text_index: int, start: int, end: int) -> tuple[int, int]:
        return start, end

    def hashes(self) -> np.ndarray:
        return _BYTE_HASHES.take(np.frombuffer(self._joined, np.uint8))
