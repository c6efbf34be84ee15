"""Vectorized word tokenization and word n-gram hashing for batches of texts, without allocating per-word strings."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables for UTF-8 word bytes: all except ASCII whitespace, or all except non-alphanumeric ASCII.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """One variable-length list of numbers per text, where list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_field(cls, list_array: pa.ListArray, field_name: str) -> RaggedArray:
        """Extract one field from an Arrow list-of-structs array."""
        return cls(
            list_array.flatten().field(field_name).to_numpy(),
            sizes_to_offsets(list_array.value_lengths().to_numpy()),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def lists(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def distinct(self) -> RaggedArray:
        """Return a copy with each list deduplicated and sorted in ascending order."""
        sorted_array = RaggedArray(self.values.copy(), self.bounds)
        for values in sorted_array.lists():
            values.sort()
        is_first_occurrence = np.ones(len(self.values) + 1, bool)
        is_first_occurrence[1:-1] = sorted_array.values[1:] != sorted_array.values[:-1]
        is_first_occurrence[self.bounds] = True
        return sorted_array.where(is_first_occurrence[:-1])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    ends = sizes.cumsum()
    return np.arange(ends[-1] if len(ends) else 0) + (starts + sizes - ends).repeat(
        sizes
    )


def raw_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes of non-null string or binary values."""
    _, offsets_buffer, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, texts.offset + len(texts) + 1
    )[texts.offset :].astype(np.int64)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = sizes_to_offsets(chunk_counts)
    byte_offsets = 8 * (
        np.arange(chunk_offsets[-1]) - np.repeat(chunk_offsets[:-1], chunk_counts)
    )
    chunk_sizes = np.minimum(np.repeat(lengths, chunk_counts) - byte_offsets, 8)
    chunks = (
        uint64_view[np.repeat(starts, chunk_counts) + byte_offsets]
        & _LOW_BYTE_MASKS[chunk_sizes]
    )
    return mix64(
        np.add.reduceat(
            mix64(mix64(chunks) + (byte_offsets + chunk_sizes).view(np.uint64)),
            chunk_offsets[:-1],
        )
    )


def _find_word_spans(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of word bytes in `word_mask`, splitting runs at text boundaries."""
    is_continuation = np.zeros(len(word_mask) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    return starts, np.flatnonzero(word_mask & ~is_continuation[1:]) + 1 - starts


def hash_words(
    texts: pa.Array, is_word_byte: np.ndarray = NOT_SPACE
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's word hashes in order, and the length of every word in bytes."""
    data, offsets = raw_bytes(texts)
    starts, lengths = _find_word_spans(is_word_byte.take(data), offsets)
    return (
        RaggedArray(
            _hash_spans(data, starts, lengths), np.searchsorted(starts, offsets)
        ),
        lengths,
    )


def extract_terms(texts: pa.Array) -> tuple[np.ndarray, RaggedArray]:
    """Return the concatenated, ASCII-lowercased bytes of all `ALPHANUMERIC` words, and each text's word lengths."""
    data, offsets = raw_bytes(pc.ascii_lower(texts))
    word_mask = ALPHANUMERIC.take(data)
    starts, lengths = _find_word_spans(word_mask, offsets)
    return data[word_mask], RaggedArray(lengths, np.searchsorted(starts, offsets))


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each window of `width` consecutive words. Shorter texts produce one shingle, or none if they have no words."""
    # Zero-pad each text so that shingles never cross text boundaries.
    padding = (width - 1) * np.arange(len(words.bounds))
    padded = np.zeros(len(words.values) + padding[-1] + width, np.uint64)
    padded[np.arange(len(words.values)) + np.repeat(padding[:-1], words.sizes)] = (
        words.values
    )
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * 0x9E3779B97F4A7C15
            + padded[shift : shift + len(rolling_hashes)]
        )
    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    offsets = sizes_to_offsets(counts)
    starts = np.arange(offsets[-1]) + np.repeat(
        (words.bounds + padding - offsets)[:-1], counts
    )
    return RaggedArray(mix64(rolling_hashes[starts]), offsets)
