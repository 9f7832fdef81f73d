"""NumPy views over a batch of texts for vectorised byte and word operations and hashing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

# Lookup tables of word bytes. Every byte of a non-ASCII character counts as a word byte.
NOT_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORISED_SPAN = 32


@dataclass(frozen=True)
class Texts:
    """Texts in a contiguous UTF-8 buffer; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build a batch from an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    @property
    def values(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def flags(self, lookup_table: bytes) -> np.ndarray:
        """Map each byte to a boolean using a 256-entry lookup table."""
        return np.frombuffer(self.data.translate(lookup_table), np.bool_)

    def lower(self) -> Texts:
        """Lowercase ASCII letters, preserving byte offsets."""
        return Texts(self.data.lower(), self.offsets)

    def words(self, word_bytes: bytes) -> Words:
        """Split each text into words, defined as maximal runs of ``word_bytes``."""
        starts, ends = true_runs(self.flags(word_bytes), self.offsets)
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Remove sorted, disjoint byte ranges from ``data``. Each must lie within one text."""
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        remaining_bytes = self.values[~range_mask(starts, ends, len(self.data))]
        return Texts(remaining_bytes.tobytes(), self.offsets - removed_before)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


@dataclass(frozen=True)
class Words:
    """Byte ranges of words. Text ``i`` has the words from ``offsets[i]`` to ``offsets[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.texts.data, self.starts, self.ends)

    def to_arrow(self) -> pa.Array:
        word_data = self.texts.values[
            range_mask(self.starts, self.ends, len(self.texts.data))
        ]
        return Texts(
            word_data.tobytes(), lengths_to_offsets(self.ends - self.starts)
        ).to_arrow()

    def without(self, start_indices: np.ndarray, stop_indices: np.ndarray) -> Texts:
        """Return the texts with the given word ranges removed, preserving surrounding bytes."""
        return self.texts.without(
            self.starts[start_indices], self.ends[stop_indices - 1]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_segment_ids(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside the sorted, disjoint ranges."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    in_range = np.zeros(len(boundaries) - 1, np.bool_)
    in_range[1::2] = True
    return np.repeat(in_range, np.diff(boundaries))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first position and every position where any column changes value."""
    is_run_start = np.zeros(len(columns[0]), np.bool_)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def true_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, split at ``offsets``."""
    padded = np.pad(mask, 1)
    before, after = padded[:-1], padded[1:]
    is_boundary = before != after
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & after), np.flatnonzero(is_boundary & before)


def merge_ranges(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent non-empty ranges within each segment of ``offsets``."""
    order = np.argsort(starts)
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_run_start = run_starts(find_segment_ids(offsets, starts))
    is_run_start[1:] |= starts[1:] > running_max_end[:-1]
    return starts[is_run_start], running_max_end[np.roll(is_run_start, -1)]


def group_into_lists(
    values: pa.Array | np.ndarray, group_ids: np.ndarray, group_count: int
) -> pa.Array:
    """Group values into ``group_count`` lists. ``group_ids`` must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(group_count + 1)), values
    )


def span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, **extra_fields
) -> pa.Array:
    """Group sorted ranges into one ``(start, end, ...)`` list per text, relative to its start."""
    text_ids = find_segment_ids(offsets, starts)
    fields = {
        "start": starts - offsets[text_ids],
        "end": ends - offsets[text_ids],
        **extra_fields,
    }
    return group_into_lists(
        pa.record_batch(fields).to_struct_array(), text_ids, len(offsets) - 1
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def eight_byte_values(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit content hash of each non-empty byte range."""
    values = eight_byte_values(data)
    lengths = ends - starts
    hashes = mix(
        (values[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GOLDEN_GAMMA
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORISED_SPAN, 8):
        remaining = lengths[pending] - offset
        chunk = (
            values[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    spans = zip(starts[pending].tolist(), ends[pending].tolist())
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans), np.uint64
    )
    return hashes


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, size: int, seed: int = 0
) -> np.ndarray:
    """Hash the window of ``size`` word hashes at each start. Each seed gives different hashes."""
    multiplier = mix(np.array([seed + 1], np.uint64)) | 1
    combined = hashes[starts]
    for step in range(1, size):
        combined *= multiplier
        combined ^= hashes[step:][starts]
    return mix(combined)
