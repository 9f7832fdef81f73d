"""Deduplicate passages using difference-cover anchors, keeping the first occurrence of each.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
into the set by a common offset smaller than the period. Anchors are short word n-grams sampled at
those positions, so two copies of a window always share an aligned anchor, regardless of their
offsets. Only anchors are hashed and shuffled for the whole corpus: 4 of every 13 positions by
default. Each shared anchor is then expanded to every window that contains it, and those candidate
windows determine which words are removed.
"""

from __future__ import annotations

from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.corpus import (
    doc_key_columns,
    apply_text_udf,
    text_bytes,
    attach_texts,
    with_doc_results,
)
from reelrank.llm.occurrences import find_later_occurrences, find_shared_occurrences
from reelrank.llm.texts import (
    NOT_WHITESPACE,
    Texts,
    Words,
    hash_windows,
    merge_ranges,
    lengths_to_offsets,
    find_segment_ids,
    concat_ranges,
    span_lists,
)

_RESULT_SCHEMA = (
    "n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>, "
    "kept_text string"
)

# Used only to size buckets. A word takes at least two bytes, so words are undercounted by at most 3x.
_BYTES_PER_WORD = 6


def dedup_substrings(
    docs: DataFrame, window: int = 20, period: int | None = None
) -> DataFrame:
    """Deduplicate passages, adding ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text``.

    Words are split on ASCII whitespace and compared by hash, without normalisation. A word is
    removed if it is in a span of ``window`` consecutive words that also occurs earlier: in a
    document with a smaller id, or at a lower offset in the same document. Duplicates are detected
    on the original input. Spans are word offsets, and ``kept_text`` preserves the whitespace
    outside them. ``period`` affects only performance: a longer one gives fewer but shorter anchors.

    A null or empty text has no words and yields an empty ``kept_text``. Long texts are not
    truncated. Null ids sort last. Identical rows tie in the ordering, so they get the same result.
    An empty input returns no rows, and existing columns with the output names are overwritten.
    """
    period = max(1, 2 * window // 3) if period is None else period
    if not 1 <= period <= window:
        raise ValueError("the period must be from 1 to the window")
    anchor_size = window - period + 1
    cover_mask = np.isin(np.arange(period), difference_cover(period))

    def hash_anchors(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = Texts.of(batch["text"]).words(NOT_WHITESPACE)
        counts = np.maximum(words.counts - anchor_size + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)[
            cover_mask[concat_ranges(0, counts) % period]
        ]
        return _hash_occurrences(words, starts, anchor_size)

    def hash_candidates(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = Texts.of(batch["text"]).words(NOT_WHITESPACE)
        row_idx, anchor_starts = _to_batch_positions(words, batch["places"])
        starts = np.maximum(
            anchor_starts - (window - anchor_size), words.offsets[row_idx]
        )
        ends = np.minimum(anchor_starts, words.offsets[row_idx + 1] - window) + 1
        starts, ends = merge_ranges(
            starts[starts < ends], ends[starts < ends], words.offsets
        )
        return _hash_occurrences(words, concat_ranges(starts, ends - starts), window)

    def remove_duplicates(texts: Texts, duplicate_positions: pa.Array) -> dict:
        words = texts.words(NOT_WHITESPACE)
        _, window_starts = _to_batch_positions(words, duplicate_positions)
        starts, ends = merge_ranges(
            window_starts, window_starts + window, words.offsets
        )
        return {
            "n_words": words.counts,
            "n_removed": np.diff(
                lengths_to_offsets(ends - starts)[
                    np.searchsorted(starts, words.offsets)
                ]
            ),
            "removed_spans": span_lists(starts, ends, words.offsets),
            "kept_text": words.without(starts, ends).to_arrow(),
        }

    def build_result(matches: Column) -> Column:
        return apply_text_udf(remove_duplicates, _RESULT_SCHEMA, matches["places"])

    estimated_words = (
        docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    texts = docs.select(*doc_key_columns(), text_bytes())
    shared_anchors = find_shared_occurrences(
        texts, hash_anchors, int(estimated_words * cover_mask.mean())
    )
    return with_doc_results(
        docs,
        find_later_occurrences(
            attach_texts(docs, shared_anchors), hash_candidates, estimated_words
        ),
        build_result,
    )


def difference_cover(period: int) -> list[int]:
    """Return about ``sqrt(1.5 * period)`` residues whose pairwise differences cover all residues.

    They are the marks of a Wichmann ruler that measures every distance up to half the period
    (Colbourn and Ling, 2000).
    """
    r = next(r for r in count() if 24 * r * r + 36 * r + 13 >= period)
    gaps = [
        (1, r),
        (r + 1, 1),
        (2 * r + 1, r),
        (4 * r + 3, 2 * r + 1),
        (2 * r + 2, r + 1),
        (1, r),
    ]
    marks = accumulate(
        (gap for gap, repeats in gaps for _ in range(repeats)), initial=0
    )
    return sorted({mark % period for mark in marks})


def _hash_occurrences(
    words: Words, starts: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    word_hashes = words.hashes()
    row_idx = find_segment_ids(words.offsets, starts)
    window_hashes = (hash_windows(word_hashes, starts, size, seed) for seed in range(2))
    return row_idx, starts - words.offsets[row_idx], *window_hashes


def _to_batch_positions(
    words: Words, positions: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-text lists of word positions into row indices and batch-level positions."""
    row_idx = positions.value_parent_indices().to_numpy()
    return row_idx, words.offsets[row_idx] + positions.flatten().to_numpy()
