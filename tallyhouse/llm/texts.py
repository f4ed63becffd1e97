"""Batches of texts stored in a contiguous buffer for vectorized processing with NumPy."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

ASCII_WHITESPACE = b" \t\n\v\f\r"

# UTF-8 continuation bytes, which never start a character.
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


@dataclass(frozen=True)
class TextBatch:
    """A batch of byte strings, where string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> Self:
        """Build a batch from an Arrow string or binary array, treating nulls as empty."""
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    @classmethod
    def joined(cls, batches: Iterable[Self]) -> Self:
        """Concatenate several batches into one."""
        arrays = [batch.to_arrow() for batch in batches]
        return cls.of(pa.chunked_array(arrays, pa.large_binary()).combine_chunks())

    def parts(self, target_bytes: int) -> Iterator[Self]:
        """Split at text boundaries into consecutive batches of about ``target_bytes`` each."""
        array = self.to_arrow()
        starts = run_starts(self.offsets[:-1] // target_bytes).tolist()
        return (
            self.of(array[start:stop]) for start, stop in pairwise([*starts, len(self)])
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def is_one_of(self, members: bytes) -> np.ndarray:
        """Return a boolean mask marking the bytes of ``data`` that are in ``members``."""
        return np.frombuffer(self.data.translate(_build_byte_mask(members)), bool)


@cache
def _build_byte_mask(members: bytes) -> bytes:
    return bytes(value in members for value in range(256))


@dataclass(frozen=True)
class WordBatch:
    """The words of a ``TextBatch``, with their start and end byte offsets.

    The words of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``.
    """

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(texts: TextBatch, separators: bytes) -> WordBatch:
    """Split texts into words on ASCII ``separators``, lowercasing ASCII letters only."""
    is_word_byte = ~texts.is_one_of(separators)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    words = TextBatch(
        texts.data.translate(None, separators).lower(), sizes_to_offsets(ends - starts)
    )
    return WordBatch(
        words.to_arrow(), starts, ends, np.searchsorted(starts, texts.offsets)
    )
