"""Disk-backed arrays and a priority queue for data that may far exceed a task's memory.

Data spills to anonymous temporary files in Spark's local directories, which are deleted when the
task ends. They hold only intermediate data, so a task retried elsewhere simply rebuilds them.
"""

from __future__ import annotations

import mmap
import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import IO

import numpy as np

from reelrank.llm.texts import run_starts


@dataclass(frozen=True)
class Spill:
    """Spill policy that keeps at most ``page`` tuples or numbers per collection in memory."""

    page: int = 1 << 16

    def file(self) -> IO[bytes]:
        local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
        return tempfile.TemporaryFile(
            dir=local_dirs[os.getpid() % len(local_dirs)] or None
        )

    def zeros(self, count: int, dtype: np.dtype) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it is longer than one page."""
        if count <= self.page:
            return np.zeros(count, dtype)
        with self.file() as file:
            file.truncate(count * np.dtype(dtype).itemsize)
            return memory_map(file, dtype)

    def pages(self, count: int) -> list[slice]:
        return [
            slice(start, min(start + self.page, count))
            for start in range(0, count, self.page)
        ]


def memory_map(file: IO[bytes], dtype: np.dtype) -> np.ndarray:
    """Memory-map a file as an array that stays valid after the file is closed."""
    file.flush()
    return np.frombuffer(mmap.mmap(file.fileno(), 0), dtype)


class DiskQueue:
    """A disk-backed priority queue with exactly one tuple for each rank from 0 to ``size - 1``.

    Tuples are the columns of an array whose first row is the rank. Only the head page of ranks is
    held in memory. Tuples for later pages are buffered and appended to their page's region of a
    single spill file, so each is written and read at most once, in blocks.
    """

    def __init__(self, size: int, n_fields: int, dtype: np.dtype, spill: Spill):
        self._size = size
        self._page_size = min(size, spill.page)
        self._head = np.empty((n_fields, self._page_size), dtype)
        self._arrived = np.zeros(self._page_size + 1, np.bool_)
        self._base = 0
        self._buffer: list[np.ndarray] = []
        self._buffered = 0
        self._stored = [0] * len(spill.pages(size))
        self._file = spill.file() if size > spill.page else None

    def push(self, tuples: np.ndarray) -> None:
        """Enqueue tuples. Their ranks must not have been dequeued yet."""
        in_head = tuples[0] < self._base + self._page_size
        n_in_head = np.count_nonzero(in_head)
        if n_in_head:
            self._place(
                tuples
                if n_in_head == len(in_head)
                else tuples.compress(in_head, axis=1)
            )
        if n_in_head < len(in_head):
            self._buffer.append(
                tuples.compress(~in_head, axis=1) if n_in_head else tuples
            )
            self._buffered += len(in_head) - n_in_head
            if self._buffered >= self._page_size:
                self._flush()

    def drain(self) -> Iterator[np.ndarray]:
        """Dequeue all tuples in rank order, in batches of consecutive available ranks.

        More tuples may be pushed during iteration.
        """
        for self._base in range(0, self._size, self._page_size):
            if self._base:
                self._turn_page()
            offset = 0
            end = min(self._page_size, self._size - self._base)
            while offset < end:
                n_ready = int(self._arrived[offset:].argmin())
                if not n_ready:
                    raise RuntimeError(
                        f"the tuple of rank {self._base + offset} was never pushed"
                    )
                yield self._head[:, offset : offset + n_ready].copy()
                offset += n_ready
        if self._file:
            self._file.close()

    def _place(self, tuples: np.ndarray) -> None:
        slots = tuples[0].astype(np.intp) - self._base
        for field, values in zip(self._head, tuples):
            field[slots] = values
        self._arrived[slots] = True

    def _flush(self) -> None:
        if not self._buffer:
            return
        tuples = np.concatenate(self._buffer, axis=1, dtype=self._head.dtype)
        self._buffer, self._buffered = [], 0
        pages = (tuples[0] // self._page_size).astype(
            np.min_scalar_type(len(self._stored))
        )
        order = np.argsort(pages, kind="stable")
        rows = np.ascontiguousarray(tuples.T).take(order, axis=0)
        pages = pages[order]
        for start, stop in pairwise(
            [*np.flatnonzero(run_starts(pages)).tolist(), len(pages)]
        ):
            page = int(pages[start])
            self._seek(page * self._page_size + self._stored[page])
            self._file.write(rows[start:stop])
            self._stored[page] += stop - start

    def _turn_page(self) -> None:
        self._flush()
        count = self._stored[self._base // self._page_size]
        rows = np.empty((count, len(self._head)), self._head.dtype)
        self._seek(self._base)
        self._file.readinto(rows.reshape(-1))
        self._arrived[:] = False
        self._place(rows.T)

    def _seek(self, tuple_offset: int) -> None:
        self._file.seek(tuple_offset * len(self._head) * self._head.itemsize)
