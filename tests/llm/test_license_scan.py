from __future__ import annotations

import random

import pytest

from reelrank.llm import queries
from reelrank.llm.license_scan import NOTICES, Notice, scan_licenses
from tests.llm.brute_force import alphanumeric_words, edit_distance, windows
from tests.llm.corpora import (
    collect_by_id,
    documents,
    assign_doc_ids,
    random_text,
    sample_rows,
)


def test_returns_spans_labels_and_edit_distances(spark):
    # Synthetic license notices, some with deliberate typos.
    texts = [
        "Für alle: released UNDER the\nMIT-License. (CC BY-NC 4.0)",
        "the Apahce License, Version 2.0",
        "thunder the mit licensees; under the mpl license; apache license version 1; cc by nd",
        "under the mit",
        "license",
        None,
        "x " * 1_200_000 + "cc by nc cc by nc",
    ]
    actual = collect_by_id(
        scan_licenses(documents(spark, list(enumerate(texts)))), "notices", "labels"
    )

    def get_spans(doc_id):
        data = texts[doc_id].encode()
        return [
            (data[n["start"] : n["end"]], n["word"], n["edits"])
            for n in actual[doc_id][0]
        ]

    assert get_spans(0) == [(b"UNDER the\nMIT-License", 3, 0), (b"CC BY-NC", 7, 0)]
    assert get_spans(1) == [(b"Apahce License, Version 2", 1, 2)]
    assert get_spans(6) == [(b"cc by nc", 1_200_000, 0), (b"cc by nc", 1_200_003, 0)]
    assert [actual[i][1] for i in range(6)] == [
        "cc-by-nc,mit",
        "apache-2",
        "",
        "",
        "",
        "",
    ]


def test_seeded_search_matches_brute_force_edit_distance(spark):
    rng = random.Random(1)
    notices = NOTICES[:4]
    texts = []
    for _ in range(300):
        chars = list(rng.choice(notices).phrase)
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", " ", "e", "q", "é"])
        texts.append(
            f"{random_text(rng, rng.randrange(3))} {''.join(chars)} {rng.choice('a ')}"
        )
    rows = assign_doc_ids(texts)

    actual = collect_by_id(
        scan_licenses(documents(spark, rows), notices), "notices", "score"
    )

    for doc_id, text in rows:
        words, best_score = alphanumeric_words(text), 0.0
        ngrams = [
            ngram for size in range(1, len(words) + 1) for ngram in windows(words, size)
        ]
        for notice in notices:
            distances = [
                edit_distance(b" ".join(ngram), notice.phrase.encode())
                for ngram in ngrams
                if abs(len(b" ".join(ngram)) - len(notice.phrase)) <= notice.max_edits
                and all(word.encode() in ngram for word in notice.exact_words)
            ]
            expected = sorted(d for d in distances if d <= notice.max_edits)[:1]
            assert [
                n["edits"] for n in actual[doc_id][0] if n["phrase"] == notice.phrase
            ] == expected
            best_score = max(
                [best_score, *(1 - edits / len(notice.phrase) for edits in expected)]
            )
        assert actual[doc_id][1] == pytest.approx(best_score)


def test_notice_rejects_unnormalized_phrase():
    with pytest.raises(ValueError, match="lower-case words"):
        Notice("mit", "MIT-License")


def test_report_counts_all_exact_matches(spark, medium_dir):
    columns = "n_words", "n_base", "first_word", "last_word", "base_labels"
    report = collect_by_id(queries.license_scan(spark, medium_dir), *columns)
    base_notices = [n for n in NOTICES if n.phrase in queries.BASE_PHRASES]
    for doc_id, text in sample_rows(medium_dir, "documents", "doc_id", "text"):
        words, starts, labels = alphanumeric_words(text), [], set()
        for notice in base_notices:
            phrase = tuple(notice.phrase.encode().split())
            if matches := [
                pos
                for pos, ngram in enumerate(windows(words, len(phrase)))
                if ngram == phrase
            ]:
                starts = starts + matches
                labels = labels | {notice.label}
        bounds = min(starts, default=None), max(starts, default=None)
        assert report[doc_id] == (
            len(words),
            len(starts),
            *bounds,
            ",".join(sorted(labels)),
        )
    assert any(row[1] for row in report.values())
