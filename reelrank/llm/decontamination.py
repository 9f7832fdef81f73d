"""Detect and remove evaluation benchmark passages from training documents.

Benchmark items are indexed in a generalised suffix automaton, which is broadcast. Running a
document's words through it gives the longest benchmark match ending at each word, without
shuffling the corpus. A benchmark too large for one automaton is split into parts. Each extra part
costs one scan that checkpoints only its hits, and a single join attaches them to the documents.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.limits import pieces
from reelrank.llm.corpus import (
    DOC_KEY,
    broadcast_with_code,
    doc_key_columns,
    apply_text_udf,
    text_bytes,
    with_struct_fields,
    with_doc_results,
)
from reelrank.llm.suffix_automaton import ROOT, UNKNOWN, SuffixAutomaton
from reelrank.llm.texts import (
    ALPHANUMERIC,
    Texts,
    group_into_lists,
    merge_ranges,
    lengths_to_offsets,
    find_segment_ids,
    concat_ranges,
    span_lists,
)
from reelrank.scratch import checkpoint

# An automaton uses about 10 bytes of memory per byte of text, and about 100 during construction.
PART_BYTES = 4 * 1024 * 1024

_SPANS = "array<struct<start: bigint, end: bigint>>"
_COLUMNS = (
    f"n_words bigint, n_hit bigint, longest_match bigint, hit_spans {_SPANS}, "
    "item_ids array<string>, kept_text string"
)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_coverage: float = 0.05,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Check each document for overlap with a ``benchmark`` of ``item_id`` and ``text`` columns.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A word is a
    hit if it is in a passage shared with a benchmark item, and that passage has at least ``window``
    words or is the whole item. The following columns are added, replacing any of the same name:

    - ``n_words``, ``n_hit``, and ``longest_match``: the most consecutive words shared with an item.
    - ``hit_spans``: the maximal runs of hit words. ``kept_text`` is the text with them removed.
    - ``item_ids``: the ids of the matched items, as distinct sorted strings.
    - ``contaminated``: true if ``n_hit > 0`` and ``n_hit / n_words >= max_coverage``.

    A null or empty text has no words, is not contaminated and gets an empty ``kept_text``. Long
    texts are not truncated. Results depend only on ``text``, so duplicate rows get equal results.
    Items without words match nothing, duplicate items count once, and an item with a null id
    produces hits but is omitted from ``item_ids``. An empty benchmark flags no documents, and an
    empty corpus gives an empty result.

    ``part_bytes`` is the approximate limit on benchmark text per automaton; results are unaffected.
    """
    if window < 1:
        raise ValueError("the window must have at least one word")
    *prior_parts, last_part = _split_benchmark(benchmark, part_bytes)
    if prior_parts:
        hits_df = _materialize_hits(docs, prior_parts, window)
        scored = with_doc_results(
            docs, hits_df, lambda hits: _find_hits(last_part, window, hits)
        )
    else:
        scored = with_struct_fields(docs, _find_hits(last_part, window))
    is_contaminated = (F.col("n_hit") > 0) & (
        F.try_divide("n_hit", "n_words") >= max_coverage
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    return scored.withColumns({"item_ids": item_ids, "contaminated": is_contaminated})


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into parts of about ``part_bytes``.

    Always returns at least one part.
    """
    items = benchmark.select(F.col("item_id").cast("string"), text_bytes()).distinct()
    row_bytes = F.octet_length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0))
    n_parts = pieces(items.agg(F.sum(row_bytes)).first()[0] or 0, part_bytes)
    part_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
    return [items.filter(part_id == i) for i in range(n_parts)]


def _materialize_hits(
    docs: DataFrame, parts: list[DataFrame], window: int
) -> DataFrame:
    """Checkpoint each part's hits and aggregate them into one row per matched document.

    The result omits the document text, and its spans may overlap.
    """

    def checkpoint_part_hits(items: DataFrame) -> DataFrame:
        nested = docs.select(
            *doc_key_columns(), _find_hits(items, window).alias("hits")
        )
        hits_df = nested.select(
            *DOC_KEY, "hits.longest_match", "hits.hit_spans", "hits.item_ids"
        )
        return checkpoint(hits_df.filter(F.col("longest_match") > 0))

    array_aggs = [
        F.flatten(F.collect_set(name)).alias(name) for name in ("hit_spans", "item_ids")
    ]
    by_document = reduce(DataFrame.union, map(checkpoint_part_hits, parts)).groupBy(
        *DOC_KEY
    )
    return by_document.agg(F.max("longest_match").alias("longest_match"), *array_aggs)


def _find_hits(
    items: DataFrame, window: int, prior_hits: Column | None = None
) -> Column:
    """Match ``text`` against one benchmark part and merge the result with any ``prior_hits``."""
    index_bc = broadcast_with_code(
        items.sparkSession, _BenchmarkIndex.of(items.toArrow(), window)
    )

    def match_batch(
        texts: Texts, prior_max: pa.Array, spans: pa.Array, item_ids: pa.Array
    ) -> dict:
        index = index_bc.value
        words = texts.lower().words(ALPHANUMERIC)
        tokens = (
            pc.index_in(words.to_arrow(), index.vocabulary)
            .fill_null(UNKNOWN)
            .to_numpy()
        )
        states, lengths = index.automaton.match(tokens, words.offsets)
        last_pos, sizes, window_states = index.windows.find(
            index.automaton, states, lengths
        )

        doc_offsets = words.offsets[spans.value_parent_indices().to_numpy()]
        start, stop = (
            doc_offsets + field.to_numpy() for field in spans.flatten().flatten()
        )
        start = np.append(start, last_pos + 1 - sizes)
        stop = np.append(stop, last_pos + 1)
        start, stop = merge_ranges(start, stop, words.offsets)
        part_max = np.maximum.reduceat(np.append(lengths, 0), words.offsets[:-1]) * (
            words.counts > 0
        )
        doc_idx, hit_ids = index.items_of(
            find_segment_ids(words.offsets, last_pos), window_states
        )
        doc_idx = np.concatenate([item_ids.value_parent_indices().to_numpy(), doc_idx])
        order = np.argsort(doc_idx)
        hit_ids = pa.concat_arrays(
            [item_ids.flatten().cast(hit_ids.type), hit_ids]
        ).take(order)
        return {
            "n_words": words.counts,
            "n_hit": np.diff(
                lengths_to_offsets(stop - start)[np.searchsorted(start, words.offsets)]
            ),
            "longest_match": np.maximum(prior_max.to_numpy(), part_max),
            "hit_spans": span_lists(start, stop, words.offsets),
            "item_ids": group_into_lists(hit_ids, doc_idx[order], len(texts)),
            "kept_text": replace(words, texts=texts).without(start, stop).to_arrow(),
        }

    initial = {
        "longest_match": F.lit(0),
        "hit_spans": F.array().cast(_SPANS),
        "item_ids": F.array().cast("array<string>"),
    }
    if prior_hits is not None:
        initial = {
            name: F.coalesce(prior_hits[name], default)
            for name, default in initial.items()
        }
    return apply_text_udf(match_batch, _COLUMNS, *initial.values())


@dataclass(frozen=True)
class _WindowStates:
    """Lookup tables that identify each window of a benchmark item by an automaton state.

    Attributes:
        full: maps each state to the state containing its suffix of ``size`` words.
        short: maps each state to its longest suffix that is a whole item shorter than ``size``.
    """

    size: int
    full: np.ndarray
    short: np.ndarray

    def find(
        self, automaton: SuffixAutomaton, states: np.ndarray, match_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the last word position, size and state of every matched window."""
        last_pos = np.flatnonzero(match_lengths >= self.size)
        matches = [
            (last_pos, np.full(len(last_pos), self.size), self.full[states[last_pos]])
        ]
        last_pos = np.flatnonzero(self.short[states])
        item_states = self.short[states[last_pos]]
        while len(last_pos):
            sizes = automaton.lengths[item_states]
            is_complete = sizes <= match_lengths[last_pos]
            matches.append(
                (last_pos[is_complete], sizes[is_complete], item_states[is_complete])
            )
            item_states = self.short[automaton.links[item_states]]
            last_pos = last_pos[item_states != ROOT]
            item_states = item_states[item_states != ROOT]
        return tuple(map(np.concatenate, zip(*matches)))


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Search index for one benchmark part. ``sources`` holds sorted ``window << 32 | item`` keys."""

    vocabulary: pa.Array
    automaton: SuffixAutomaton
    windows: _WindowStates
    sources: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkIndex:
        words = Texts.of(items["text"].combine_chunks()).lower().words(ALPHANUMERIC)
        encoded = words.to_arrow().dictionary_encode()
        tokens = encoded.indices.to_numpy()
        automaton = SuffixAutomaton.build(tokens, words.offsets)
        states, match_lengths = automaton.match(tokens, words.offsets)

        is_short = np.zeros(len(automaton.lengths), np.bool_)
        is_short[
            states[words.offsets[1:][(words.counts > 0) & (words.counts < window)] - 1]
        ] = True
        is_full = (automaton.lengths >= window) & (
            automaton.lengths[automaton.links] < window
        )
        windows = _WindowStates(
            window, automaton.nearest(is_full), automaton.nearest(is_short)
        )
        last_pos, sizes, window_states = windows.find(automaton, states, match_lengths)
        item_idx = find_segment_ids(words.offsets, last_pos)
        # A short item may occur inside a longer one, but does not count as one of its windows.
        is_window = sizes == np.minimum(words.counts[item_idx], window)
        sources = np.unique(
            window_states[is_window].astype(np.int64) << 32 | item_idx[is_window]
        )
        item_ids = items["item_id"].combine_chunks()
        return cls(encoded.dictionary, automaton, windows, sources, item_ids)

    def items_of(
        self, texts: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Map (text index, window state) matches to distinct (text index, item id) pairs."""
        texts, windows = np.divmod(np.unique(texts << 32 | windows), 1 << 32)
        start, stop = np.searchsorted(
            self.sources, [windows << 32, (windows + 1) << 32]
        )
        items = self.sources[concat_ranges(start, stop - start)] % (1 << 32)
        texts, items = np.divmod(
            np.unique(np.repeat(texts, stop - start) << 32 | items), 1 << 32
        )
        return texts, self.item_ids.take(items)
