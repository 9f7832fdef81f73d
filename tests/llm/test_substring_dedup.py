from __future__ import annotations

import random

import pytest

from reelrank.llm import occurrences, queries
from reelrank.llm.substring_dedup import dedup_substrings, difference_cover
from tests.llm.brute_force import sha256, deduplicate_words
from tests.llm.corpora import (
    edge_case_texts,
    collect_by_id,
    documents,
    assign_doc_ids,
    random_text,
    sample_rows,
)


def collect_results(deduplicated_df):
    rows_by_id = collect_by_id(deduplicated_df, "n_words", "n_removed", "kept_text")
    return {
        i: (*counts, b" ".join(kept_text.encode().split()))
        for i, (*counts, kept_text) in rows_by_id.items()
    }


def test_difference_cover_is_complete_and_within_size_bound():
    for period in range(1, 400):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
        assert len(cover) <= (1.5 * period) ** 0.5 + 6
    assert len(difference_cover(13)) == 4


def test_finds_minimum_length_duplicate_at_every_offset_pair(spark):
    rng, texts = random.Random(0), []
    for shift in range(13 * 13):
        window = random_text(rng, 20)
        texts += [
            f"a{shift} " * (shift // 13) + window,
            f"b{shift} " * (shift % 13) + window,
        ]
        texts.append(window.rsplit(" ", 1)[0])
    rows = assign_doc_ids(texts)

    removed_counts = collect_by_id(
        dedup_substrings(documents(spark, rows)), "n_removed"
    )

    assert [removed_counts[doc_id][0] for doc_id, _ in rows] == [0, 20, 0] * 169


@pytest.mark.parametrize(
    ("window", "period"), [(1, None), (3, None), (20, None), (20, 20)]
)
def test_dedup_matches_brute_force(spark, monkeypatch, window, period):
    monkeypatch.setattr(occurrences, "PLACES_PER_BUCKET", 500)
    monkeypatch.setattr(occurrences, "MOST_FAN_OUT", 5)
    rows = assign_doc_ids(edge_case_texts(window))
    result = dedup_substrings(documents(spark, rows), window, period)
    assert collect_results(result) == deduplicate_words(rows, window)


def test_report_matches_brute_force(spark, medium_dir):
    expected = deduplicate_words(
        sample_rows(medium_dir, "documents", "doc_id", "text"), 20
    )
    report = queries.substring_dedup(spark, medium_dir)
    assert collect_by_id(report, *report.columns[1:]) == {
        doc_id: (*counts, sha256(kept_text))
        for doc_id, (*counts, kept_text) in expected.items()
    }
