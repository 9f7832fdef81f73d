"""Shingle sets, bottom-k sketches, and pairwise comparison within a bounded tile of documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import xxhash

from reelrank.llm.texts import (
    NOT_WHITESPACE,
    Texts,
    hash_windows,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)

_PADDING = np.iinfo(np.int64).max


@dataclass(frozen=True)
class HashSets:
    """Sets of hash values; set ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array) -> HashSets:
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def first(self, count: int) -> HashSets:
        """Truncate each set to its first ``count`` values."""
        sizes = np.minimum(self.sizes, count)
        return HashSets(
            self.values[concat_ranges(self.offsets[:-1], sizes)],
            lengths_to_offsets(sizes),
        )

    def padded(self, width: int) -> np.ndarray:
        """Return a matrix of each set's first ``width`` values, padded with the int64 maximum."""
        matrix = np.full((len(self.sizes), width), _PADDING)
        matrix[np.arange(width) < self.sizes[:, None]] = self.first(width).values
        return matrix

    def digests(self) -> list[bytes]:
        return [xxhash.xxh3_128_digest(self[row]) for row in range(len(self.sizes))]

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.values)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection and candidate filtering.

    Attributes:
        threshold: minimum Jaccard similarity between shingle sets.
        sketch_size: number of smallest hash values kept in each set's sketch.
        miss_probability: maximum false-negative probability for a pair exactly at the threshold.
            It is much lower for more similar pairs, and zero if their union fits in a sketch.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_probability: float = 1e-7

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.sketch_size) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )
        if not 1 <= self.least_shared <= self.threshold * self.sketch_size:
            raise ValueError(
                "a sketch of this size cannot keep to that miss probability"
            )

    @cached_property
    def least_shared(self) -> int:
        """Minimum number of shared values required in a full union sketch (a binomial quantile)."""
        k, p = self.sketch_size, self.threshold
        cdf = accumulate(comb(k, i) * p**i * (1 - p) ** (k - i) for i in range(k + 1))
        return sum(probability <= self.miss_probability for probability in cdf)

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reaches(self, numerator, denominator):
        """Check ``numerator / denominator >= threshold`` for integers, arrays or columns."""
        return (
            numerator * self._ratio.denominator >= denominator * self._ratio.numerator
        )

    def shingles(self, texts: Texts) -> HashSets:
        """Return each text's distinct shingle hashes, sorted so that its sketch is a prefix."""
        words = texts.lower().words(NOT_WHITESPACE)
        word_hashes = words.hashes()
        widths = np.minimum(words.counts, self.shingle_words)
        counts = (words.counts - widths + 1) * (widths > 0)
        offsets = lengths_to_offsets(counts)
        values = np.empty(offsets[-1], np.int64)
        for width in set(widths.tolist()) - {0}:
            rows = np.flatnonzero(widths == width)
            shingle_hashes = hash_windows(
                word_hashes, concat_ranges(words.offsets[rows], counts[rows]), width
            )
            values[concat_ranges(offsets[rows], counts[rows])] = shingle_hashes >> 1
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        distinct_mask = run_starts(values)
        distinct_mask[offsets[:-1][counts > 0]] = True
        return HashSets(
            values[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]
        )

    def plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the padded sketch pairs whose estimated similarity passes the filter.

        The smallest values across both sketches are a random sample of the union, and the
        fraction present in both estimates the Jaccard similarity.
        """
        merged = np.sort(np.hstack(np.broadcast_arrays(left, right)), axis=1)
        is_valid = merged != _PADDING
        is_duplicate = (
            np.pad(merged[:, 1:] == merged[:, :-1], ((0, 0), (1, 0))) & is_valid
        )
        rank = np.cumsum(is_valid & ~is_duplicate, axis=1, dtype=np.int32)
        num_shared = np.count_nonzero(is_duplicate & (rank <= self.sketch_size), axis=1)
        num_sampled = np.minimum(rank[:, -1], self.sketch_size)
        return num_shared * self.sketch_size >= num_sampled * self.least_shared

    def confirmed(
        self, query_set: np.ndarray, sets: HashSets, rows: np.ndarray
    ) -> np.ndarray:
        """Check the exact Jaccard threshold between ``query_set`` and each set at ``rows``."""
        sizes = sets.sizes[rows]
        values = sets.values[concat_ranges(sets.offsets[rows], sizes)]
        is_shared = (
            query_set.take(np.searchsorted(query_set, values), mode="clip") == values
        )
        num_shared = np.diff(lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)])
        return self.reaches(num_shared, len(query_set) + sizes - num_shared)

    def pairwise_links(self, left: Texts, right: Texts) -> np.ndarray:
        """Return a mask of the rows where the left and right texts are near duplicates."""
        left = self.shingles(left)
        right = self.shingles(right)
        is_match = self.plausible(
            left.padded(self.sketch_size), right.padded(self.sketch_size)
        )
        is_match &= (left.sizes > 0) & (right.sizes > 0)
        for row in np.flatnonzero(is_match):
            is_match[row] = self.confirmed(left[row], right, np.array([row]))[0]
        return is_match


class Tile:
    """Documents to compare pairwise, either within one block or across two blocks.

    Each row has ``n_shingles``, a ``sketch``, the sketch's ``indexed`` values, and the block flags
    ``in_first`` and ``in_second``. Both flags are set in a single-block tile.
    """

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig):
        self._similarity = similarity
        self._sizes = rows["n_shingles"].to_numpy()
        self._sketches = HashSets.of(rows["sketch"].combine_chunks()).padded(
            similarity.sketch_size
        )
        self._indexed = HashSets.of(rows["indexed"].combine_chunks())
        self._in_first = rows["in_first"].to_numpy()
        self._in_second = rows["in_second"].to_numpy()

    def with_plausible_partner(self) -> np.ndarray:
        """Return a mask of the documents with at least one candidate passing the sketch filter."""
        has_candidate = np.zeros(len(self._sizes), np.bool_)
        for row, candidates in self._overlaps():
            candidates = self._plausible(
                row, candidates[~(has_candidate[candidates] & has_candidate[row])]
            )
            has_candidate[candidates] = True
            has_candidate[row] |= len(candidates) > 0
        return has_candidate

    def spanning_links(self, texts: Texts) -> Iterator[tuple[int, int]]:
        """Yield a spanning forest of the verified pairs, which has fewer edges than documents."""
        sets = self._similarity.shingles(texts)
        component = np.arange(len(self._sizes))
        for row, candidates in self._overlaps():
            candidates = self._plausible(
                row, candidates[component[candidates] != component[row]]
            )
            for neighbour in candidates[
                self._similarity.confirmed(sets[row], sets, candidates)
            ]:
                if component[neighbour] != component[row]:
                    component[component == component[neighbour]] = component[row]
                    yield row, neighbour

    def _overlaps(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each first-block row with the second-block rows that share an indexed hash."""
        order = np.argsort(self._indexed.values)
        values = self._indexed.values[order]
        postings = np.repeat(np.arange(len(self._sizes)), self._indexed.sizes)[order]
        is_pending = self._in_second.copy()
        for row in np.flatnonzero(self._in_first):
            is_pending[row] = False
            starts = np.searchsorted(values, self._indexed[row])
            ends = np.searchsorted(values, self._indexed[row], "right")
            has_overlap = np.zeros_like(is_pending)
            has_overlap[postings[concat_ranges(starts, ends - starts)]] = True
            yield row, np.flatnonzero(has_overlap & is_pending)

    def _plausible(self, row: int, candidates: np.ndarray) -> np.ndarray:
        query_size = self._sizes[row]
        candidate_sizes = self._sizes[candidates]
        smaller = np.minimum(query_size, candidate_sizes)
        larger = np.maximum(query_size, candidate_sizes)
        candidates = candidates[self._similarity.reaches(smaller, larger)]
        if not len(candidates):
            return candidates
        return candidates[
            self._similarity.plausible(self._sketches[row], self._sketches[candidates])
        ]
