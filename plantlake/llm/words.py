"""Vectorized word tokenization of text batches within a task, avoiding a Python string per word."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Byte translation tables that define word boundaries by mapping every separator to a space.
CASE_PRESERVING_TABLE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
LOWERCASE_TABLE = CASE_PRESERVING_TABLE.lower()
ALPHANUMERIC_TABLE = bytes.maketrans(
    NOT_ALPHANUMERIC, b" " * len(NOT_ALPHANUMERIC)
).lower()


class Words:
    """A tokenized batch of UTF-8 texts, with words indexed consecutively across the batch.

    ``bounds``   text ``t`` spans word indices ``bounds[t]`` to ``bounds[t + 1]`` (exclusive)
    ``counts``   the number of words in each text
    ``spaced``   all normalized words, each followed by one space
    ``offsets``  the start offset of each word in ``spaced``, followed by the total length
    """

    def __init__(
        self, texts: Sequence[bytes], translation_table: bytes = CASE_PRESERVING_TABLE
    ) -> None:
        normalized = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(translation_table), np.uint8
        )
        in_word = normalized != ord(" ")
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2)
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        starts, ends = self._edges.T
        self.bounds = np.searchsorted(starts, self._text_starts)
        self.counts = np.diff(self.bounds)
        self.spaced = normalized[1:][in_word[1:] | in_word[:-1]].tobytes()
        self.offsets = lengths_to_offsets(ends - starts + 1)

    def __len__(self) -> int:
        return len(self._edges)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within one text."""
        ends = np.repeat(self.bounds[1:], self.counts)
        return np.flatnonzero(np.arange(len(self)) + length <= ends)

    def byte_ranges(self, text_index: int) -> np.ndarray:
        """Return the start and end byte offsets of each word in one of the original texts."""
        return (
            self._edges[self.bounds[text_index] : self.bounds[text_index + 1]]
            - self._text_starts[text_index]
        )

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integers or flags for each text."""
        return np.diff(lengths_to_offsets(word_values)[self.bounds])

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their vocabulary indices and the vocabulary."""
        buffers = pa.py_buffer(self.offsets), pa.py_buffer(self.spaced)
        encoded = pa.LargeStringArray.from_buffers(
            len(self), *buffers
        ).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), pc.ascii_rtrim(
            encoded.dictionary, " "
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        indices, vocabulary = self.numbered()
        return np.fromiter(map(xxh64_intdigest, as_bytes(vocabulary)), np.uint64)[
            indices
        ]


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each item's start offset, then the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def chunk_by_bytes(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a text array into slices of at most ``max_bytes``. A longer text gets its own slice."""
    return slice_by_size(pc.binary_length(values).fill_null(0).to_numpy(), max_bytes)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices whose sizes sum to at most ``max_size``. A larger item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        end = max(end_within_limit, start + 1)
        yield slice(start, end)
        start = end


def merge_spans(spans: Iterable[Sequence[int]]) -> list[list[int]]:
    """Sort half-open spans and merge those that overlap or are adjacent."""
    merged = []
    for start, end in sorted(map(tuple, spans)):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
