from __future__ import annotations

import random

import pytest

from reelrank.llm import queries
from reelrank.llm.line_dedup import dedup_lines
from tests.llm.brute_force import deduplicate_lines
from tests.llm.corpora import (
    collect_by_id,
    documents,
    assign_doc_ids,
    uses_python_udf,
    sample_rows,
)

COLUMNS = "n_lines", "n_removed", "kept_text"


def test_removes_one_and_two_line_duplicates(spark):
    rows = [
        (1, "a\nb\nmenu"),
        (2, "x\n menu\r\n\ny"),
        (3, "menu"),
        (4, "a\nb"),
        (5, "q\nr\nq"),
    ]
    result = dedup_lines(documents(spark, rows))
    assert collect_by_id(result, *COLUMNS) == {
        1: (3, 0, "a\nb\nmenu"),
        2: (4, 1, "x\n\ny"),
        3: (1, 1, ""),
        4: (2, 2, ""),
        5: (3, 1, "q\nr"),
    }
    assert not uses_python_udf(result)


def test_removes_only_later_duplicates_of_at_least_min_lines(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\nb\n\n c\r\nd\n\ny"),
        (3, "a\nb\nz"),
        (4, "q\nq\nq\nq\nq"),
    ]
    result = dedup_lines(documents(spark, rows), min_lines=3, gram_lines=2)
    assert collect_by_id(result, *COLUMNS) == {
        1: (4, 0, "a\nb\nc\nd"),
        2: (7, 4, "x\n\ny"),
        3: (3, 0, "a\nb\nz"),
        4: (5, 4, "q"),
    }
    assert not uses_python_udf(result)


@pytest.mark.parametrize(("min_lines", "gram_lines"), [(1, 1), (3, 2), (6, 2)])
def test_winnowing_matches_brute_force(spark, min_lines, gram_lines):
    rng = random.Random(min_lines)
    lines = ["", " ", "one", "one\r", "two", "drei ü", "4", "5"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(120)]
    footer = "\n".join(f"footer {i}" for i in range(7))
    texts += [f"page {i}\n{footer}" for i in range(200)]
    texts += [None, "\n".join(str(i % 15_000) for i in range(20_000))]
    rng.shuffle(texts)
    rows = assign_doc_ids(texts)

    result = dedup_lines(documents(spark, rows), min_lines, gram_lines)

    assert collect_by_id(result, *COLUMNS) == deduplicate_lines(rows, min_lines)


def test_report_matches_brute_force(spark, medium_dir):
    rows = sample_rows(medium_dir, "documents", "doc_id", "text")
    assert collect_by_id(
        queries.line_dedup(spark, medium_dir), *COLUMNS
    ) == deduplicate_lines(rows, 1)
