"""External-memory suffix array and longest common prefix (LCP) construction by induced sorting.

This follows SA-IS (Nong et al., 2009) and its external-memory variant with priority queues
(Bingmann et al., 2013). A suffix is *L-type* (``large``) if it is greater than the next suffix and
*S-type* (``small``) otherwise. An S-type suffix that follows an L-type one is *leftmost S-type*, or
*LMS* (``valleys``). Once the LMS suffixes are sorted, an ascending scan induces the L-type suffixes
and a descending scan the S-type ones. The LMS suffixes are sorted by naming the LMS substrings
between them and recursively sorting the suffixes of that reduced text.

A scan dequeues all available ``(rank, position, LCP, run length)`` tuples from a disk-backed queue
as a batch, and pushes the tuples for the preceding positions. The text and the per-symbol counters
are memory-mapped, so only a few pages are held in memory regardless of the text length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from reelrank.llm.disk_queue import DiskQueue, Spill
from reelrank.llm.texts import run_starts

_RANK, _POSITION, _COMMON, _RUN = range(4)

# Batches of consecutive tuples from a scan (one per column), each with a mask of the induced ones.
_Runs = Iterator[tuple[np.ndarray, np.ndarray]]


def descending_suffixes(
    text: np.ndarray, alphabet_size: int, spill: Spill
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of suffix positions, largest suffix first, and each LCP with the previous one.

    All symbols must be less than ``alphabet_size``, and the text must end with a unique 0 sentinel.
    """
    if len(text) == 1:
        yield np.zeros(1, np.int32), np.zeros(1, np.int32)
        return
    level = _RecursionLevel(text, alphabet_size, spill)
    for tuples, _ in _batch_runs(
        level.induce(level.sorted_valleys(), _RUN + 1), spill.page
    ):
        yield tuples[_POSITION], tuples[_COMMON]


class _RecursionLevel:
    """One SA-IS recursion level: a text, its LMS positions and its per-symbol bucket sizes."""

    def __init__(self, text: np.ndarray, alphabet_size: int, spill: Spill):
        self.text, self.spill = text, spill
        self.dtype = np.int32 if len(text) < 2**30 else np.int64
        self.large, self.small, self.valley_counts = (
            self._zeros(alphabet_size) for _ in range(3)
        )
        lms = self._zeros(len(text) // 2)
        count = 0
        next_is_s_type = True
        one = self.dtype(1)
        for page in reversed(spill.pages(len(text) - 1)):
            symbols = text[page]
            next_symbols = text[page.start + 1 : page.stop + 1]
            # In a run of equal symbols, every suffix has the same type as the last one.
            run_ends = np.append(np.flatnonzero(symbols != next_symbols), len(symbols))
            run_types = np.append(symbols < next_symbols, next_is_s_type)[run_ends]
            is_s_type = np.repeat(run_types, np.diff(run_ends, prepend=-1))
            page_lms = page.start + 1 + np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1])
            np.add.at(self.small, symbols[is_s_type[:-1]], one)
            np.add.at(self.large, symbols[~is_s_type[:-1]], one)
            np.add.at(self.valley_counts, text[page_lms], one)
            lms[count : count + len(page_lms)] = page_lms[::-1]
            count = count + len(page_lms)
            next_is_s_type = is_s_type[0]
        self.valleys = lms[:count][::-1]

    def induce(self, lms_tuples: Iterable[np.ndarray], n_fields: int) -> _Runs:
        """Induce all suffixes in descending order, with an S-type mask, from ascending LMS ones."""
        n_l_type = int(self.large.sum())
        l_scan = self._scan(
            lms_tuples, n_fields, n_l_type + len(self.valleys), descending=False
        )
        l_tuples = self._zeros(n_fields * (n_l_type + 1)).reshape(n_fields, -1)
        count = 0
        for tuples, is_induced in _batch_runs(l_scan, self.spill.page):
            # The sentinel is never induced, so it must also seed the second scan.
            seeds = tuples.compress(is_induced | (tuples[_RANK] == 0), axis=1)
            l_tuples[:, count : count + seeds.shape[1]] = seeds
            count += seeds.shape[1]
        return self._scan(
            self._reversed(l_tuples), n_fields, len(self.text), descending=True
        )

    def sorted_valleys(self) -> Iterator[np.ndarray]:
        """Yield the tuples of the LMS suffixes in ascending order."""
        names, alphabet_size, order = self._name_stretches()
        reduced_lcp = self._zeros(len(order) + 1)
        if alphabet_size < len(names):
            count = 0
            for indices, lcp in descending_suffixes(names, alphabet_size, self.spill):
                order[count : count + len(indices)] = indices
                reduced_lcp[count : count + len(indices)] = lcp
                count += len(indices)
        ascending = order[::-1]
        reduced_lcp = reduced_lcp[:0:-1]
        yield np.array([[0], [len(self.text) - 1], [0], [1]], self.dtype)
        for page in self.spill.pages(len(ascending) - 1):
            prev_idx = ascending[page]
            idx = ascending[1:][page]
            n_shared = reduced_lcp[1:][page]
            position = self.valleys[idx]
            mismatch = self.valleys[idx + n_shared]
            lcp = (
                mismatch
                - position
                + self._common(mismatch, self.valleys[prev_idx + n_shared])
            )
            run_length = 1 + self._common(position, position + 1)
            yield np.array([position, position, lcp, run_length], self.dtype)

    def _name_stretches(self) -> tuple[np.ndarray, int, np.ndarray]:
        """Name each LMS substring by its rank.

        Returns the names in text order, the number of distinct names, and the LMS indices sorted
        by descending name.
        """
        text, lms = self.text, self.valleys
        pos_to_idx, names, order = (
            self._zeros(n) for n in (len(text), len(lms), len(lms))
        )

        def bucket_by_first_symbol() -> Iterator[np.ndarray]:
            for page in self.spill.pages(len(lms)):
                pos_to_idx[lms[page]] = np.arange(page.start, page.stop)
                positions = lms[page][_stable_argsort(text[lms[page]])]
                yield np.array([positions, positions])

        count = n_distinct = 0
        for tuples, s_mask in _batch_runs(
            self.induce(bucket_by_first_symbol(), 2), self.spill.page
        ):
            batch = tuples[_POSITION].compress(s_mask)
            batch = pos_to_idx[batch.compress(text.take(batch - 1) > text.take(batch))]
            order[count : count + len(batch)] = batch
            # The first LMS substring is compared with the sentinel, which equals no other.
            indices = np.append(order[count - 1] if count else len(lms) - 1, batch)
            starts = lms[indices]
            lengths = lms[np.minimum(indices + 1, len(lms) - 1)] - starts + 1
            equals_prev = lengths[1:] == lengths[:-1]
            equals_prev &= (
                self._common(starts[1:], starts[:-1], lengths[1:]) >= lengths[1:]
            )
            names[batch] = n_distinct + np.cumsum(~equals_prev)
            count = count + len(batch)
            n_distinct = n_distinct + int(np.count_nonzero(~equals_prev))
        order[-1], names[-1] = len(lms) - 1, n_distinct + 1
        return np.subtract(n_distinct + 1, names, out=names), n_distinct + 1, order

    def _scan(
        self, seeds: Iterable[np.ndarray], n_fields: int, size: int, descending: bool
    ) -> _Runs:
        """Yield the seeds and the suffixes they induce in order, with a mask of the induced ones.

        Within each first-symbol bucket, the induced suffixes come before the seeds.
        """
        text = self.text
        direction = slice(None, None, -1 if descending else 1)
        n_induced = self.small if descending else self.large
        n_seeds = self.large if descending else self.valley_counts
        next_induced, next_seed, first_seed = (
            self._zeros(len(n_induced)) for _ in range(3)
        )
        bucket_sizes = np.add(n_induced, n_seeds, out=next_seed)
        np.cumsum(bucket_sizes[direction], dtype=self.dtype, out=first_seed[direction])
        first_seed -= n_seeds
        np.subtract(first_seed, n_induced, out=next_induced)
        next_seed[:] = first_seed

        queue = DiskQueue(size, n_fields, self.dtype, self.spill)
        for tuples in seeds:
            tuples[_RANK], _ = _allocate_ranks(next_seed, text.take(tuples[_POSITION]))
            queue.push(tuples)
        lcp_state = _LcpState(self._zeros(len(n_induced)))
        resume_rank, stride = 0, 1
        for tuples in queue.drain():
            rank = tuples[_RANK]
            position = tuples[_POSITION].astype(np.intp)
            symbol = text.take(position)
            preceding = text.take(position - 1)
            is_induced = rank < first_seed.take(symbol)
            is_source = (
                (preceding < symbol) & (preceding > 0)
                if descending
                else preceding > symbol
            )
            is_source |= is_induced & (preceding == symbol)
            is_source[: max(0, resume_rank - rank[0])] = False
            (idx,) = is_source.nonzero()
            idx = idx.take(_stable_argsort(preceding.take(idx)))
            induced = tuples.take(idx, axis=1)
            target = preceding.take(idx)
            induced[_RANK], bounds = _allocate_ranks(next_induced, target)
            induced[_POSITION] -= 1
            if n_fields > _COMMON:
                buckets = target.take(bounds[:-1])
                induced[_COMMON] = lcp_state.induce(
                    tuples, symbol, idx, buckets, bounds
                )
                induced[_RUN] = 1 + induced[_RUN] * (target == symbol.take(idx))
            if (
                len(idx) == len(rank)
                and symbol[0] == symbol[-1] == target[0] == target[-1]
            ):
                if induced[_RANK, 0] == rank[-1] + 1:
                    stride = min(4 * stride, max(1, self.spill.page // len(idx)))
                    induced = self._along_runs(induced, stride)
                    next_induced[target[0]] = induced[_RANK, -1] + 1
                    resume_rank = lcp_state.after_last_source[target[0]] = induced[
                        _RANK, -len(idx)
                    ]
            else:
                stride = max(1, stride // 2)
            queue.push(induced)
            yield tuples, is_induced

    def _along_runs(self, tuples: np.ndarray, max_steps: int) -> np.ndarray:
        """Append up to ``max_steps`` induction steps for tuples that are all in runs of one symbol.

        Each step induces only the next, so a scan would otherwise process one tiny batch per step.
        """
        positions = tuples[_POSITION] - np.arange(1, max_steps + 1)[:, None]
        in_run = (
            self.text.take(np.maximum(positions, -1)) == self.text[tuples[_POSITION, 0]]
        )
        steps = np.arange(1 + np.append(in_run.all(axis=1), False).argmin())
        step_deltas = np.array([tuples.shape[1], -1, 1, 1])[: len(tuples), None, None]
        expanded = tuples[:, None, :] + step_deltas * steps[:, None]
        return expanded.reshape(len(tuples), -1).astype(self.dtype)

    def _reversed(self, tuples: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted tuples in reverse, shifting LCPs so each refers to the new predecessor."""
        carry = 0
        for page in self.spill.pages(tuples.shape[1]):
            reversed_page = tuples[:, ::-1][:, page].copy()
            if len(reversed_page) > _COMMON:
                lcp = np.append(carry, reversed_page[_COMMON])
                reversed_page[_COMMON], carry = lcp[:-1], lcp[-1]
            yield reversed_page

    def _common(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LCP of each pair of distinct suffixes, comparing up to about ``limit``."""
        lcp, active, width = np.zeros(len(a), np.intp), np.arange(len(a)), 1
        while len(active):
            offsets = lcp[active] + np.arange(width)[:, None]
            left, right = (
                self.text.take(side[active] + offsets, mode="clip") for side in (a, b)
            )
            is_equal = left == right
            matched = (
                is_equal[0]
                if width == 1
                else np.logical_and.accumulate(is_equal).sum(axis=0)
            )
            lcp[active] += matched
            active = active.compress(matched == width)
            if limit is not None:
                active = active.compress(lcp[active] < limit[active])
            width = 1 if len(active) > 256 else min(2 * width, 1024)
        return lcp

    def _zeros(self, count: int) -> np.ndarray:
        return self.spill.zeros(count, self.dtype)


class _LcpState:
    """State carried between the batches of a scan to induce LCP values.

    The LCP of two suffixes induced consecutively into a bucket is one more than that of their
    sources, which is the minimum LCP in the range between those sources. Only values smaller than
    all later ones can be such a minimum, so only those are kept, as in a monotonic stack.
    """

    def __init__(self, after_last_source: np.ndarray):
        self.after_last_source = after_last_source
        self._ranks = self._values = np.zeros(0, after_last_source.dtype)
        self._symbol, self._run = None, 0

    def induce(
        self,
        tuples: np.ndarray,
        symbol: np.ndarray,
        sources: np.ndarray,
        buckets: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Complete the LCPs of ``tuples`` in place and return the LCPs induced by ``sources``.

        Sources are grouped by their preceding symbol. ``buckets`` holds each group's symbol and
        ``bounds`` the group boundaries.
        """
        rank, _, lcp, run_length = tuples
        # At the L-type/S-type boundary of a bucket, the LCP is the shorter of the two run lengths.
        boundary_lcp = np.minimum(run_length[1:], run_length[:-1]) * (
            symbol[1:] == symbol[:-1]
        )
        np.maximum(lcp[1:], boundary_lcp, out=lcp[1:])
        if symbol[0] == self._symbol:
            lcp[0] = max(lcp[0], min(run_length[0], self._run))
        self._symbol, self._run = symbol[-1], run_length[-1]

        values = np.concatenate([self._values, lcp])
        ranks = np.concatenate([self._ranks, rank])
        stop = sources + (len(self._values) + 1)
        start = np.empty_like(stop)
        start[1:] = stop[:-1]
        group_starts = bounds[:-1]
        start_ranks = self.after_last_source.take(buckets)
        start[group_starts] = ranks.searchsorted(start_ranks)
        induced_lcp = _range_minima(values, start, stop) + 1
        induced_lcp[group_starts] *= start_ranks > 0
        self.after_last_source.put(
            buckets, sources.take(bounds[1:] - 1) + (int(rank[0]) + 1)
        )

        last_min_idx = len(values) - 1 - values[::-1].argmin()
        values = values[last_min_idx:]
        ranks = ranks[last_min_idx:]
        is_candidate = run_starts(np.minimum.accumulate(values[::-1]))[::-1]
        self._values, self._ranks = values[is_candidate], ranks[is_candidate]
        return induced_lcp


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort``. Sorting packed (value, index) keys is several times faster."""
    if len(symbols) < 256 or symbols.itemsize != 4:
        return symbols.argsort(kind="stable")
    return (
        np.sort(symbols.astype(np.int64) << 32 | np.arange(len(symbols))) & 0xFFFFFFFF
    )


def _allocate_ranks(
    next_rank: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Allocate the next free ranks to suffixes grouped by first symbol.

    Returns the ranks and the group boundaries, and advances ``next_rank`` in place.
    """
    is_boundary = np.ones(len(symbols) + 1, np.bool_)
    np.not_equal(symbols[1:], symbols[:-1], out=is_boundary[1:-1])
    (bounds,) = is_boundary.nonzero()
    buckets = symbols.take(bounds[:-1]).astype(np.intp)
    counts = bounds[1:] - bounds[:-1]
    first_rank = next_rank[buckets]
    next_rank[buckets] = first_rank + counts
    return (first_rank - bounds[:-1]).repeat(counts) + np.arange(len(symbols)), bounds


def _range_minima(
    values: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over non-empty ranges using a sparse table."""
    level = np.frexp(stop - start)[1].astype(np.intp) - 1
    size = len(values)
    table = np.empty((level.max(initial=0) + 1, size), values.dtype)
    table[0] = values
    for row in range(1, len(table)):
        half = 1 << (row - 1)
        np.minimum(
            table[row - 1, :-half], table[row - 1, half:], out=table[row, :-half]
        )
    row_start = level * size
    return np.minimum(
        table.take(row_start + start), table.take(row_start + stop - (1 << level))
    )


def _batch_runs(runs: _Runs, page_size: int) -> _Runs:
    """Concatenate a scan's short runs into batches of about ``page_size`` tuples."""
    buffer, count = [], 0
    for run in runs:
        buffer.append(run)
        count += run[0].shape[-1]
        if count >= page_size:
            yield tuple(np.concatenate(parts, axis=-1) for parts in zip(*buffer))
            buffer, count = [], 0
    if buffer:
        yield tuple(np.concatenate(parts, axis=-1) for parts in zip(*buffer))
