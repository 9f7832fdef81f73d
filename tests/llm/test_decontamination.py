from __future__ import annotations

import random
import subprocess
import sys
from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import decontamination, queries
from reelrank.llm.corpus import broadcast_with_code
from reelrank.llm.decontamination import PART_BYTES, decontaminate
from reelrank.llm.suffix_automaton import SuffixAutomaton
from reelrank.llm.texts import lengths_to_offsets
from reelrank.scratch import checkpoint
from tests.llm.brute_force import benchmark_hits, sha256, windows
from tests.llm.corpora import (
    edge_case_texts,
    collect_by_id,
    documents,
    assign_doc_ids,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df

BENCHMARK_SCHEMA = "item_id bigint, text string"
COLUMNS = "n_words", "n_hit", "item_ids", "contaminated"


def flat(sequences):
    return np.fromiter(chain.from_iterable(sequences), np.int32), lengths_to_offsets(
        [*map(len, sequences)]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2))), st.lists(st.lists(st.integers(-1, 3))))
def test_automaton_finds_longest_match_at_each_position(items, texts):
    item_ngrams = {
        ngram
        for item in items
        for size in range(len(item))
        for ngram in windows(item, size + 1)
    }
    texts = [*texts, (list(chain.from_iterable(items)) * 600)[:600]]
    expected = []
    for text in texts:
        size = 0
        for end in range(1, len(text) + 1):
            candidate_sizes = range(size + 1, 0, -1)
            size = next(
                (
                    n
                    for n in candidate_sizes
                    if tuple(text[end - n : end]) in item_ngrams
                ),
                0,
            )
            expected.append(size)

    assert (
        SuffixAutomaton.build(*flat(items)).match(*flat(texts))[1].tolist() == expected
    )


def test_removes_matched_spans_and_flags_contamination_by_coverage(spark):
    items = [
        (10, "One two three four"),
        (9, "Two, three!"),
        (9, "two three"),
        (None, "z"),
    ]
    items += [(3, "?"), (4, "x y z")]
    rows = [(1, "Say: ONE two-three. Stop"), (2, "z" + " a" * 19), (3, "z" + " a" * 20)]
    rows += [(4, "four")]

    result = decontaminate(
        documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items), window=3
    )

    assert collect_by_id(result, *COLUMNS, "longest_match", "kept_text") == {
        1: (5, 3, ["10", "9"], True, 3, "Say: . Stop"),
        2: (20, 1, [], True, 1, " a" * 19),
        3: (21, 1, [], False, 1, " a" * 20),
        4: (1, 0, [], False, 1, "four"),
    }


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 300])
def test_hits_match_brute_force_regardless_of_benchmark_partitioning(spark, part_bytes):
    rng = random.Random(2)

    def make_text(num_words):
        return " ".join(rng.choices(["a", "B", "c.", "é", "5"], k=num_words))

    items = list(
        enumerate([None, "", *[make_text(rng.randint(3, 12)) for _ in range(40)]])
    )
    texts = [make_text(rng.randrange(80)) for _ in range(80)]
    rows = assign_doc_ids([*edge_case_texts(), *texts, make_text(9000)])

    result = decontaminate(
        documents(spark, rows),
        make_df(spark, BENCHMARK_SCHEMA, items),
        5,
        0.05,
        part_bytes,
    )

    assert collect_by_id(result, *COLUMNS) == benchmark_hits(rows, items, 5)


def test_partitioned_benchmark_gives_same_result_without_checkpointing_text(
    spark, monkeypatch
):
    items = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(n, f"w{n} w{n + 1} w{n + 2} w{n + 3}") for n in range(12)],
    )
    passage = " ".join(f"w{n}" for n in range(15))
    rows = [(1, f"a {passage} b")] * 2 + [
        (1, "w3 w4"),
        (None, passage),
        (2, None),
        (3, "clean"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    checkpoint_schemas = []

    def checkpoint_spy(hits):
        checkpoint_schemas.append(hits.schema.simpleString())
        return checkpoint(hits)

    monkeypatch.setattr(decontamination, "checkpoint", checkpoint_spy)
    baseline, partitioned = (
        decontaminate(docs, items, 3, part_bytes=size) for size in (PART_BYTES, 60)
    )

    assert sorted(map(repr, partitioned.collect())) == sorted(
        map(repr, baseline.collect())
    )
    assert len(checkpoint_schemas) > 1 and not any(
        "text" in schema for schema in checkpoint_schemas
    )


def test_broadcast_automaton_unpickles_without_package_installed(spark, tmp_path):
    broadcast = broadcast_with_code(spark, SuffixAutomaton.build(*flat([[0, 1]])))
    script = (
        "import pickle, sys; print(pickle.load(open(sys.argv[1], 'rb')).lengths.max())"
    )
    command = [sys.executable, "-I", "-c", script, broadcast._path]
    assert int(subprocess.check_output(command, cwd=tmp_path)) == 2


def test_empty_benchmark_produces_no_hits(spark):
    result = decontaminate(
        documents(spark, [(1, "a b")]), make_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert collect_by_id(result, *COLUMNS, "kept_text") == {1: (2, 0, [], False, "a b")}


def test_report_matches_brute_force(spark, medium_dir):
    rows = sample_rows(medium_dir, "documents", "doc_id", "text")
    expected = benchmark_hits(
        rows, sample_rows(medium_dir, "benchmark", "item_id", "text"), 13
    )

    report = queries.decontamination(spark, medium_dir)

    assert collect_by_id(report, *report.columns[1:]) == {
        doc_id: (
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()),
            contaminated,
        )
        for doc_id, (n_words, n_hit, item_ids, contaminated) in expected.items()
    }
    assert any(row[-1] for row in expected.values())
