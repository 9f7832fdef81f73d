from __future__ import annotations

import os
import random
import tracemalloc
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import queries
from reelrank.llm.disk_queue import DiskQueue, Spill
from reelrank.llm.induced_sort import descending_suffixes
from reelrank.llm.suffix_dedup import dedup_by_suffix_array
from tests.llm.brute_force import sha256, deduplicate_bytes
from tests.llm.corpora import (
    edge_case_texts,
    collect_by_id,
    documents,
    assign_doc_ids,
    random_text,
    sample_rows,
)

REPEATS = st.tuples(st.lists(st.integers(1, 4), max_size=12), st.integers(1, 9))


def collect_results(deduplicated_df):
    rows_by_id = collect_by_id(
        deduplicated_df, "n_bytes", "n_removed", "removed_spans", "kept_bytes"
    )
    return {
        i: (size, removed, len(spans), kept_bytes)
        for i, (size, removed, spans, kept_bytes) in rows_by_id.items()
    }


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(REPEATS, max_size=6), st.sampled_from([2, 17, 1000]))
def test_induced_sort_returns_suffix_and_lcp_arrays(repeats, page_size):
    text = [symbol for pattern, count in repeats for symbol in pattern * count] + [0]

    runs = descending_suffixes(np.array(text, np.uint16), 5, Spill(page_size))
    positions, lcp = (np.concatenate(column).tolist() for column in zip(*runs))

    suffixes = sorted((text[start:] for start in range(len(text))), reverse=True)
    assert positions == [len(text) - len(suffix) for suffix in suffixes]
    assert lcp == [0, *(len(os.path.commonprefix(pair)) for pair in pairwise(suffixes))]


def test_long_runs_are_sorted_across_pages():
    text = [1] * 700 + [2] + [1] * 300 + [3, 2] * 400 + [3] * 500 + [1] * 299 + [0]

    runs = descending_suffixes(np.array(text, np.uint16), 4, Spill(50))
    positions, lcp = (np.concatenate(column).tolist() for column in zip(*runs))

    suffixes = [bytes(text[start:]) for start in positions]
    assert suffixes == sorted(
        (bytes(text[start:]) for start in range(len(text))), reverse=True
    )
    assert lcp[1:] == [len(os.path.commonprefix(pair)) for pair in pairwise(suffixes)]


def test_peak_memory_stays_bounded_as_text_grows():
    def measure_peak_memory(size):
        text = np.append(
            np.tile(np.random.default_rng(0).integers(1, 5, size // 2), 2), 0
        )
        tracemalloc.start()
        assert sum(
            len(run) for run, _ in descending_suffixes(text, 5, Spill(2048))
        ) == len(text)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak_bytes

    assert measure_peak_memory(200_000) < 2 * measure_peak_memory(20_000)


def test_disk_queue_orders_tuples_across_pages_and_raises_on_missing_rank():
    ranks = np.random.default_rng(0).permutation(100)
    queue = DiskQueue(101, 2, np.int32, Spill(7))
    for batch in np.split(ranks, 20):
        queue.push(np.array([batch, -batch]))
    drained = []
    with pytest.raises(RuntimeError, match="rank 100"):
        for run in queue.drain():
            drained += run[1].tolist()
    assert drained == [-rank for rank in range(100)]


@pytest.mark.parametrize("length", [1, 12, 400])
def test_dedup_matches_brute_force_across_many_small_shards(spark, length):
    rows = assign_doc_ids(edge_case_texts(length))
    result = dedup_by_suffix_array(documents(spark, rows), length, 20_000, Spill(4096))
    assert collect_results(result) == deduplicate_bytes(rows, length)


def test_dedup_matches_brute_force_when_all_documents_share_a_passage(
    spark, any_limits
):
    rng = random.Random(3)
    passage = random_text(rng, 20)
    short_passage = "just too short to repeat on its own ..."
    fillers = [[random_text(rng, 4) for _ in range(3)] for _ in range(300)]
    rows = assign_doc_ids(
        [f"{a} {passage} {b}{short_passage}{c}" for a, b, c in fillers]
    )
    result = dedup_by_suffix_array(documents(spark, rows), 48)
    assert collect_results(result) == deduplicate_bytes(rows, 48)


@pytest.mark.parametrize(("size", "removed"), [(399, 0), (400, 400)])
def test_minimum_duplicate_length_is_measured_in_bytes(spark, size, removed):
    # A synthetic 80-word passage, surrounded by different bytes in each document.
    passage = "".join(f"é{i:02} " for i in range(80)).encode()[:size].decode()
    rows = [(1, f"({passage})"), (2, f"[{passage}]")]
    remaining, num_spans = ("", 1) if removed else (passage, 0)

    assert collect_results(dedup_by_suffix_array(documents(spark, rows))) == {
        1: (size + 2, removed, num_spans, f"({remaining})".encode()),
        2: (size + 2, removed, num_spans, f"[{remaining}]".encode()),
    }


def test_report_matches_brute_force(spark, medium_dir):
    expected = deduplicate_bytes(
        sample_rows(medium_dir, "documents", "doc_id", "text"), 400
    )
    report = queries.suffix_array_dedup(spark, medium_dir)
    assert collect_by_id(report, *report.columns[1:]) == {
        doc_id: (*counts, sha256(kept_bytes))
        for doc_id, (*counts, kept_bytes) in expected.items()
    }
