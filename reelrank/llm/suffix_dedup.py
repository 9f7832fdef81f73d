"""Remove every copy of long duplicated substrings, using suffix arrays sharded by content.

Identical windows have the same minimizer, so sharding by minimizer co-locates all copies and avoids
cross-shard comparisons. Text around a unique minimizer cannot be a duplicate and is not shuffled.
Byte-identical segments are aggregated into one row with a count. Each shard is then written to disk
and suffix-sorted by external induced sorting. A window is a duplicate if its suffix and an adjacent
one have a longest common prefix (LCP) of at least the window length. Hashes are used only for
partitioning; duplicates are confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.limits import Limits, get_shuffle_partitions
from reelrank.llm.corpus import (
    DOC_KEY,
    arrow_schema,
    doc_key_columns,
    apply_text_udf,
    slice_text_batch,
    attach_texts,
    with_doc_results,
)
from reelrank.llm.disk_queue import Spill, memory_map
from reelrank.llm.groups import GroupSizes
from reelrank.llm.induced_sort import descending_suffixes
from reelrank.llm.minimizers import compute_window_keys
from reelrank.llm.texts import (
    Texts,
    merge_ranges,
    find_segment_ids,
    range_mask,
    run_starts,
    span_lists,
    true_runs,
)
from reelrank.scratch import checkpoint

SHARD_BYTES = 4 * 1024 * 1024

# Minimizers with at most this many occurrences are co-located with their neighbours in the text.
_MAX_TRACKED_OCCURRENCES = 256
_NEIGHBOURHOOD_BYTES = 32 * 1024
_ROWS_PER_BATCH = 4096

_END, _SEPARATOR, _FIRST_BYTE = range(3)

_WINDOWS_SCHEMA = "windows array<struct<start: int, end: int, key: bigint>>"
_SEGMENTS_SCHEMA = (
    "group bigint, text binary, may_repeat_itself boolean, copies bigint, "
    "id bigint, variant int, start int"
)
_UNIQUE_WINDOWS_SCHEMA = "id bigint, variant int, start int, end int"
_RESULT_SCHEMA = (
    "n_bytes bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>, "
    "kept_bytes binary"
)


def dedup_by_suffix_array(
    docs: DataFrame,
    length: int = 400,
    shard_bytes: int = SHARD_BYTES,
    spill: Spill = Spill(),
) -> DataFrame:
    """Remove duplicates, adding ``n_bytes``, ``n_removed``, ``removed_spans`` and ``kept_bytes``.

    A UTF-8 byte is removed if it is in a window of ``length`` bytes that also occurs elsewhere, in
    the same document or another. All copies are removed, including overlapping ones, and duplicates
    are detected on the original input. Removed spans are maximal and may split a multi-byte
    character, so the output is binary. ``shard_bytes`` and the ``spill`` page size trade disk and
    memory for speed, and do not affect the result.

    A null or empty text has no bytes. Long texts are not truncated. Ids may be null, and duplicate
    rows count as ordinary copies. An empty input returns no rows, and existing columns with the
    output names are overwritten.
    """
    if length < 1:
        raise ValueError("the length must be positive")
    candidates, minimizer_counts = _find_candidates(docs, length)
    segments = _deduplicate_segments(
        _extract_segments(attach_texts(docs, candidates), length)
    )
    balanced_size = max(minimizer_counts.share, _MAX_TRACKED_OCCURRENCES)
    max_group_size = min(balanced_size, Limits.of(docs.sparkSession).hot_key_rows)
    if minimizer_counts.largest > max_group_size:
        segments = _split_hot_groups(segments, length, max_group_size)
    unique_windows = (
        _find_unique_windows(segments, length, shard_bytes, spill)
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("unique"))
    )

    def remove_duplicates(
        texts: Texts, candidate_spans: pa.Array, unique_spans: pa.Array
    ) -> dict:
        is_duplicate = range_mask(
            *_to_batch_positions(texts, candidate_spans), len(texts.data)
        )
        is_duplicate &= ~range_mask(
            *_to_batch_positions(texts, unique_spans), len(texts.data)
        )
        starts, ends = true_runs(is_duplicate, texts.offsets)
        starts, ends = merge_ranges(starts, ends + length - 1, texts.offsets)
        deduplicated = texts.without(starts, ends)
        return {
            "n_bytes": np.diff(texts.offsets),
            "n_removed": np.diff(texts.offsets - deduplicated.offsets),
            "removed_spans": span_lists(starts, ends, texts.offsets),
            "kept_bytes": deduplicated.to_arrow(),
        }

    def build_result(matches: Column) -> Column:
        return apply_text_udf(
            remove_duplicates, _RESULT_SCHEMA, matches["windows"], matches["unique"]
        )

    return with_doc_results(
        docs, candidates.join(unique_windows, list(DOC_KEY), "left"), build_result
    )


def _find_candidates(docs: DataFrame, length: int) -> tuple[DataFrame, GroupSizes]:
    """Return each document's ``windows`` whose minimizer may repeat, and those minimizers' counts.

    Each entry is a range of window starts with a ``group`` that depends only on the minimizer. A
    rare minimizer is assigned the group of one neighbourhood it occurs in, so a passage with few
    copies is not fragmented. A frequent minimizer gets its own group.
    """

    def compute_minimizers(texts: Texts) -> dict:
        *keyed_ranges, is_periodic = compute_window_keys(
            texts, length, max(1, length // 6)
        )
        # A range containing its minimizer more than once may have internal repeats, so count it twice.
        starts, ends, keys = (
            np.repeat(values, 1 + is_periodic) for values in keyed_ranges
        )
        return {"windows": span_lists(starts, ends, texts.offsets, key=keys)}

    windows = apply_text_udf(compute_minimizers, _WINDOWS_SCHEMA)["windows"]
    occurrences = checkpoint(
        docs.select(*doc_key_columns(), "text").select(*DOC_KEY, F.inline(windows))
    )
    neighbourhood = F.xxhash64(*DOC_KEY, F.floor(F.col("start") / _NEIGHBOURHOOD_BYTES))
    minimizer_counts = GroupSizes.of(
        occurrences, ["key"], F.min(neighbourhood).alias("home"), min_rows=2
    )
    is_rare = (F.col("n_rows") <= _MAX_TRACKED_OCCURRENCES).alias("is_rare")
    group = F.when(is_rare, F.col("home")).otherwise(F.col("key")).alias("group")
    candidates = checkpoint(
        minimizer_counts.join(occurrences, "id", "start")
        .groupBy(*DOC_KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end", group, is_rare))).alias(
                "windows"
            )
        )
    )
    return candidates, minimizer_counts


def _extract_segments(candidates: DataFrame, length: int) -> DataFrame:
    """Extract the candidate windows' bytes, merging overlapping rare windows in the same group."""
    schema = arrow_schema(_SEGMENTS_SCHEMA)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (rows for batch in batches for rows in slice_text_batch(batch)):
            texts = Texts.of(rows["text"])
            starts, ends = _to_batch_positions(texts, rows["windows"])
            *_, groups, is_rare = map(np.asarray, rows["windows"].flatten().flatten())
            is_start = (
                run_starts(groups, find_segment_ids(texts.offsets, starts)) | ~is_rare
            )
            is_start[1:] |= starts[1:] - ends[:-1] >= length
            merged = (
                starts[is_start],
                ends[np.roll(is_start, -1)] + length - 1,
                groups[is_start],
            )
            yield from _slice_segments(
                rows, texts, *merged, np.full(is_start.sum(), True), schema
            )

    full_texts = candidates.withColumns({"copies": F.lit(1), "start": F.lit(0)})
    return full_texts.mapInArrow(extract, _SEGMENTS_SCHEMA)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Merge identical segments into one row. Its location is only meaningful if ``copies`` is 1."""
    other_aggs = [
        F.max(name).alias(name) for name in ("may_repeat_itself", *DOC_KEY, "start")
    ]
    return segments.groupBy("group", "text").agg(
        F.sum("copies").alias("copies"), *other_aggs
    )


def _split_hot_groups(
    segments: DataFrame, length: int, max_group_size: int
) -> DataFrame:
    """Re-key groups of over ``max_group_size`` distinct segments by progressively longer minimizers.

    The final minimizer spans the whole window, so each of its groups holds one distinct string.
    """
    schema = arrow_schema(_SEGMENTS_SCHEMA)
    finished_parts = []

    def rekey(hot_segments: DataFrame, minimizer_length: int) -> DataFrame:
        def split_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in (rows for batch in batches for rows in slice_text_batch(batch)):
                texts = Texts.of(rows["text"])
                starts, ends, *key_info = compute_window_keys(
                    texts, length, minimizer_length
                )
                yield from _slice_segments(
                    rows, texts, starts, ends + length - 1, *key_info, schema
                )

        return _deduplicate_segments(
            hot_segments.mapInArrow(split_segments, _SEGMENTS_SCHEMA)
        )

    for minimizer_length in (length - length // 12, length):
        segments = checkpoint(segments)
        hot_groups = GroupSizes.of(segments, ["group"], min_rows=max_group_size + 1)
        if not hot_groups.largest:
            break
        flagged = checkpoint(hot_groups.join(segments, "text", how="left"))
        finished_parts.append(flagged.filter(F.col("n_rows").isNull()).drop("n_rows"))
        segments = rekey(flagged.filter(F.col("n_rows").isNotNull()), minimizer_length)
    for part in finished_parts:
        segments = segments.unionByName(part)
    return segments


def _find_unique_windows(
    segments: DataFrame, length: int, shard_bytes: int, spill: Spill
) -> DataFrame:
    """Return the ranges of start positions of the candidate windows that occur only once."""
    schema = arrow_schema(_UNIQUE_WINDOWS_SCHEMA)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in groupby(
            _assign_shards(batches, shard_bytes), key=lambda pair: pair[0]
        ):
            text, batch_metadata = _write_shard(
                (rows for _, rows in shard_batches), spill
            )
            is_duplicate = _flag_repeated_starts(text, length, spill)
            for rows, offsets in batch_metadata:
                is_single_copy = rows["copies"].to_numpy() == 1
                bounds = offsets - offsets[0]
                window_mask = range_mask(
                    bounds[:-1][is_single_copy],
                    bounds[1:][is_single_copy] - length,
                    bounds[-1],
                )
                starts, ends = true_runs(
                    window_mask & ~is_duplicate[offsets[0] : offsets[-1]], bounds
                )
                row_idx = find_segment_ids(bounds, starts)
                shift = rows["start"].to_numpy()[row_idx] - bounds[row_idx]
                columns = [
                    *rows.select(DOC_KEY).take(row_idx).columns,
                    starts + shift,
                    ends + shift,
                ]
                yield pa.record_batch(columns, schema=schema)

    group_window = Window.partitionBy("group")
    is_trivially_unique = (F.count("*").over(group_window) == 1) & ~F.col(
        "may_repeat_itself"
    )
    # Skip groups in which every segment has multiple copies: all their windows are duplicates.
    unresolved = (
        segments.repartition(get_shuffle_partitions(segments.sparkSession), "group")
        .withColumns(
            {
                "fewest_copies": F.min("copies").over(group_window),
                "is_alone": is_trivially_unique,
            }
        )
        .filter(F.col("fewest_copies") == 1)
    )
    end = F.col("start") + F.octet_length("text") - length + 1
    trivially_unique = unresolved.filter("is_alone").select(*DOC_KEY, "start", end)
    shards = unresolved.filter(~F.col("is_alone")).sortWithinPartitions("group")
    return shards.mapInArrow(search_shards, _UNIQUE_WINDOWS_SCHEMA).union(
        trivially_unique
    )


def _assign_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Assign shard ids to rows sorted by group, closing a full shard only at a group boundary."""
    shard_id = current_bytes = 0
    last_group = None
    for rows in (
        r
        for batch in batches
        for r in slice_text_batch(batch, max(1, shard_bytes // 16))
    ):
        groups = rows["group"].to_numpy()
        n_carryover = int(np.count_nonzero(groups == last_group))
        if current_bytes >= shard_bytes and n_carryover < len(rows):
            if n_carryover:
                yield shard_id, rows.slice(0, n_carryover)
            shard_id = shard_id + 1
            current_bytes = 0
            rows = rows.slice(n_carryover)
        yield shard_id, rows
        current_bytes = current_bytes + rows["text"].total_values_length
        last_group = groups[-1]


def _write_shard(
    batches: Iterator[pa.RecordBatch], spill: Spill
) -> tuple[np.ndarray, list[tuple[pa.RecordBatch, np.ndarray]]]:
    """Concatenate the segments on disk, with a separator after each.

    Return the memory-mapped text and, for each batch, its non-text columns and segment offsets.
    """
    batch_metadata, n_written = [], 0
    with spill.file() as file:
        for rows in batches:
            texts = Texts.of(rows["text"])
            symbols = texts.values.astype(np.uint16) + _FIRST_BYTE
            file.write(np.insert(symbols, texts.offsets[1:], _SEPARATOR))
            offsets = n_written + texts.offsets + np.arange(len(texts) + 1)
            # Copy the rows, because a view would keep the batch's texts in memory.
            batch_metadata.append(
                (rows.drop_columns("text").take(np.arange(len(rows))), offsets)
            )
            n_written = offsets[-1]
        file.write(np.array([_END], np.uint16))
        return memory_map(file, np.uint16), batch_metadata


def _flag_repeated_starts(text: np.ndarray, length: int, spill: Spill) -> np.ndarray:
    """Flag suffixes whose LCP with a neighbour in the suffix array is at least ``length``."""
    is_duplicate = spill.zeros(len(text), np.bool_)
    prev_position = 0
    for positions, lcp in descending_suffixes(text, _FIRST_BYTE + 256, spill):
        is_match = lcp >= length
        is_duplicate[positions[is_match]] = True
        is_duplicate[np.append(prev_position, positions[:-1])[is_match]] = True
        prev_position = positions[-1]
    return is_duplicate


def _slice_segments(
    rows: pa.RecordBatch,
    texts: Texts,
    starts: np.ndarray,
    ends: np.ndarray,
    groups: np.ndarray,
    may_repeat_itself: np.ndarray,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Slice the given byte ranges from the texts and yield them as batches of segment rows."""
    for batch_start in range(0, len(starts), _ROWS_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _ROWS_PER_BATCH)
        row_idx = find_segment_ids(texts.offsets, starts[batch_slice])
        data = [
            texts.data[a:b]
            for a, b in zip(starts[batch_slice].tolist(), ends[batch_slice].tolist())
        ]
        doc_offsets = (
            rows["start"].to_numpy()[row_idx]
            + starts[batch_slice]
            - texts.offsets[row_idx]
        )
        parent_columns = rows.select(["copies", *DOC_KEY]).take(row_idx).columns
        segment_columns = groups[batch_slice], data, may_repeat_itself[batch_slice]
        yield pa.record_batch(
            [*segment_columns, *parent_columns, doc_offsets], schema=schema
        )


def _to_batch_positions(texts: Texts, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-text lists of ``(start, end)`` spans into batch-level positions."""
    base = texts.offsets[spans.value_parent_indices().to_numpy()]
    flat_spans = spans.flatten()
    return (
        base + flat_spans.field("start").to_numpy(),
        base + flat_spans.field("end").to_numpy(),
    )
