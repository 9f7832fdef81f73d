"""Compute a content-defined key for every fixed-length window of a text using minimizers."""

from __future__ import annotations

import numpy as np

from reelrank.llm.texts import (
    Texts,
    eight_byte_values,
    hash_spans,
    find_segment_ids,
    concat_ranges,
    run_starts,
)

_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_window_keys(
    texts: Texts, window_size: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    """Group window offsets in ``texts.data`` into ranges; return their starts, stops and keys.

    A window's key is the hash of its minimizer: the ``anchor_size``-byte substring with the lowest
    prefix hash. Identical windows have the same key, and adjacent windows usually do too. The
    ranges cover each ``window_size``-byte window once and hold at most ``window_size`` windows
    each. A fourth array flags ranges in periodic text, where one key occurs at several positions.
    """
    change_points, minimizers = _find_minimizers(texts.data, window_size, anchor_size)
    start_limits = np.maximum(texts.offsets[1:] - window_size + 1, texts.offsets[:-1])
    boundaries = np.sort(np.concatenate([change_points, texts.offsets, start_limits]))
    boundaries = boundaries[run_starts(boundaries)]
    text_ids = find_segment_ids(texts.offsets, boundaries[:-1])
    valid = boundaries[:-1] < start_limits[text_ids]
    starts = boundaries[:-1][valid]
    stops = boundaries[1:][valid]
    text_ids = text_ids[valid]
    positions = minimizers[find_segment_ids(change_points, starts)]
    keys = hash_spans(texts.data, positions, positions + anchor_size).view(np.int64)

    is_first = run_starts(keys, text_ids)
    is_last = np.roll(is_first, -1)
    merged = (
        starts[is_first],
        stops[is_last],
        keys[is_first],
        positions[is_first] != positions[is_last],
    )
    chunk_counts = -(-(stops[is_last] - starts[is_first]) // window_size)
    starts, stops, keys, is_periodic = (
        np.repeat(values, chunk_counts) for values in merged
    )
    starts += window_size * concat_ranges(0, chunk_counts)
    return starts, np.minimum(starts + window_size, stops), keys, is_periodic


def _find_minimizers(
    data: bytes, window_size: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the leftmost minimizer changes, and its new positions."""
    values = eight_byte_values(data)
    n_candidates = window_size - anchor_size + 1
    unused_bits = 8 * max(0, 8 - anchor_size)
    positions = np.arange(_WINDOWS_PER_BATCH + n_candidates, dtype=np.uint64)
    change_points = [np.zeros(0, np.int64)]
    minimizers = [np.zeros(0, np.int64)]
    for start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        minima = (
            values[start : start + _WINDOWS_PER_BATCH + n_candidates - 1] << unused_bits
        )
        minima *= _HASH_MULTIPLIER
        minima &= ~_POSITION_MASK
        minima |= positions[: len(minima)]
        n_covered = 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            minima = np.minimum(minima[:-step], minima[step:])
            n_covered = n_covered + step
        change_offsets = np.flatnonzero(run_starts(minima))
        change_points.append(start + change_offsets)
        minimizers.append(
            start + (minima[change_offsets] & _POSITION_MASK).astype(np.int64)
        )
    return np.concatenate(change_points), np.concatenate(minimizers)
