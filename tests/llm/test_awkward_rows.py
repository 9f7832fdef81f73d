"""Test how the operators handle nulls, duplicate rows, column name conflicts and empty input."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reelrank.llm.decontamination import decontaminate
from reelrank.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
    label_spans,
)
from reelrank.llm.license_scan import scan_licenses
from reelrank.llm.line_dedup import dedup_lines
from reelrank.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from reelrank.llm.packing import pack_documents
from reelrank.llm.substring_dedup import dedup_substrings
from reelrank.llm.suffix_dedup import dedup_by_suffix_array
from reelrank.llm.syncmers import fingerprint_documents
from reelrank.llm.token_rollups import count_tokens
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, get_sorted_rows

A, B, C, D = (
    "\n".join(random_text(random.Random(9 * i + j), 30) for j in range(4))
    for i in range(4)
)

# Covers a duplicate row, two texts sharing an id, a duplicate text with a null id, and null or empty text.
ROWS = [
    (1, A),
    (1, A),
    (2, B),
    (2, C),
    (3, C),
    (None, D),
    (4, D),
    (None, None),
    (5, None),
    (6, ""),
]


def _model(spark):
    training_df = make_df(
        spark, "text string, lang string", [("abc", "a"), ("xyz", "x")]
    )
    return fit_language_model(training_df, TrainingConfig(steps=2))


def _benchmark(spark):
    return make_df(spark, "item_id bigint, text string", [(1, B), (None, None)])


OPERATORS = {
    "tokens": (count_tokens, "n_tokens"),
    "licenses": (scan_licenses, "n_words"),
    "languages": (lambda df: identify_languages(df, _model(df.sparkSession)), "score"),
    "language spans": (
        lambda df: label_spans(df, _model(df.sparkSession)),
        "lang_spans",
    ),
    "lines": (dedup_lines, "n_removed"),
    "fingerprints": (fingerprint_documents, "anchors"),
    "benchmark": (
        lambda df: decontaminate(df, _benchmark(df.sparkSession)),
        "hit_spans",
    ),
    "suffixes": (dedup_by_suffix_array, "n_removed"),
    "substrings": (dedup_substrings, "n_removed"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_input_and_overwrites_existing_output_columns(spark, name):
    operator, result_column = OPERATORS[name]
    docs_df = with_conflicting_columns(documents(spark, ROWS)).withColumn(
        result_column, F.lit("old")
    )

    result = operator(docs_df).toArrow()

    assert len(set(result.column_names)) == result.num_columns
    assert result.column_names[: len(docs_df.columns)] == docs_df.columns
    assert get_sorted_rows(result.select(["doc_id", "text"])) == get_sorted_rows(
        documents(spark, ROWS)
    )
    assert set(get_sorted_rows(result.select(CONFLICTING_COLUMNS))) == {
        CONFLICTING_COLUMNS
    }
    assert "old" not in result[result_column].to_pylist()
    assert all(column.null_count == 0 for column in result.columns[2:])
    first, second = (row for row in result.to_pylist() if row["doc_id"] == 1)
    assert first == second


@pytest.mark.parametrize(
    "operator",
    [
        *(operator for operator, _ in OPERATORS.values()),
        near_duplicate_classes,
        pack_documents,
    ],
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("operator", "emptied"),
    [
        (dedup_lines, [(None, D), (3, C)]),
        (dedup_substrings, [(None, D), (3, C)]),
        (dedup_by_suffix_array, [(None, D), (1, A), (1, A), (2, C), (3, C), (4, D)]),
    ],
)
def test_dedup_removes_text_from_expected_rows(spark, operator, emptied):
    duplicates_df = operator(documents(spark, ROWS)).filter("n_removed > 0")
    assert get_sorted_rows(duplicates_df.select("doc_id", "text")) == emptied


def test_near_dedup_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, ROWS))

    clusters_df = near_duplicate_classes(docs_df).drop("n_shingles")
    deduped_df = drop_near_duplicates(docs_df)

    assert get_sorted_rows(clusters_df) == [
        (None, None, True),
        (None, 4, False),
        *[(i, i, True) for i in (1, 1, 2, 2)],
        (3, 2, False),
        *[(i, i, True) for i in (4, 5, 6)],
    ]
    expected_rows = [row for row in ROWS if row not in ((3, C), (None, D))]
    assert get_sorted_rows(deduped_df) == get_sorted_rows(
        with_conflicting_columns(documents(spark, expected_rows))
    )


def test_packing_includes_all_edge_case_rows(spark):
    packed_df = pack_documents(with_conflicting_columns(documents(spark, ROWS)))
    assert get_sorted_rows(packed_df.select("doc_id")) == get_sorted_rows(
        documents(spark, ROWS).select("doc_id")
    )
    assert packed_df.select("sequence_id", "offset").distinct().count() == len(ROWS)
