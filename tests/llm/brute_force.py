"""Brute-force reference implementations of the text operators."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

from tests.llm.corpora import Corpus


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def alphanumeric_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", utf8(text).lower())


def windows(sequence, size: int) -> list[tuple]:
    return [
        tuple(sequence[start : start + size])
        for start in range(len(sequence) - size + 1)
    ]


def find_duplicate_positions(
    sequences: dict[int, list], window_size: int
) -> dict[int, set[int]]:
    """Return each document's positions covered by a window that already occurred in the corpus."""
    seen = set()
    duplicate_positions = defaultdict(set)
    for doc_id in sorted(sequences):
        for start, window in enumerate(windows(sequences[doc_id], window_size)):
            if window in seen:
                duplicate_positions[doc_id].update(range(start, start + window_size))
            seen.add(window)
    return duplicate_positions


def deduplicate_words(
    rows: Corpus, window_size: int
) -> dict[int, tuple[int, int, bytes]]:
    words_by_doc = {doc_id: utf8(text).split() for doc_id, text in rows}
    removed = find_duplicate_positions(words_by_doc, window_size)
    return {
        i: (
            len(words),
            len(removed[i]),
            b" ".join(w for n, w in enumerate(words) if n not in removed[i]),
        )
        for i, words in words_by_doc.items()
    }


def deduplicate_lines(
    rows: Corpus, window_size: int
) -> dict[int, tuple[int, int, str]]:
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n") if text else [], set()
        nonblank_indices = [
            index for index, line in enumerate(lines) if line.strip(" \t\r")
        ]
        for window in windows(nonblank_indices, window_size):
            content = tuple(lines[index].strip(" \t\r") for index in window)
            if content in seen:
                removed.update(range(window[0], window[-1] + 1))
            seen.add(content)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        result[doc_id] = len(lines), len(removed), deduped_text
    return result


def deduplicate_bytes(
    rows: Corpus, window_size: int
) -> dict[int, tuple[int, int, int, bytes]]:
    """Return each document's byte count, removed byte and span counts, and remaining bytes."""

    def hash_windows(data: bytes):
        return (
            hash(data[start : start + window_size])
            for start in range(len(data) - window_size + 1)
        )

    counts = Counter(h for _, text in rows for h in hash_windows(utf8(text)))
    result = {}
    for doc_id, text in rows:
        data = utf8(text)
        removal_mask = bytearray(len(data))
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                removal_mask[start : start + window_size] = b"\1" * window_size
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = (
            len(data),
            sum(removal_mask),
            len(re.findall(b"\1+", removal_mask)),
            deduped_bytes,
        )
    return result


def cluster_near_duplicates(
    rows: Corpus, shingle_size: int, threshold: str = "0.8"
) -> dict[int, tuple]:
    """Return each document's shingle count, cluster id, and whether its id is the cluster's lowest."""
    shingles, min_jaccard = {}, Fraction(threshold)
    for doc_id, text in rows:
        words = utf8(text).lower().split()
        shingles[doc_id] = (
            set(map(hash, windows(words, min(shingle_size, len(words)))))
            if words
            else set()
        )
    cluster_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= min_jaccard * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                i: min_id if cluster_id == max_id else cluster_id
                for i, cluster_id in cluster_ids.items()
            }
    return {
        i: (len(shingles[i]), cluster_ids[i], cluster_ids[i] == i) for i in shingles
    }


def benchmark_hits(
    rows: Corpus, benchmark_items: Corpus, ngram_size: int
) -> dict[int, tuple]:
    """Return each document's word count, matched word count, matched item ids and contamination flag."""
    ngram_index, result = defaultdict(set), {}
    for item_id, text in benchmark_items:
        if words := alphanumeric_words(text):
            for ngram in windows(words, min(ngram_size, len(words))):
                ngram_index[ngram].add(str(item_id))
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in rows:
        words = alphanumeric_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram]
        result[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(matched_ids),
            0 < 20 * len(matched_positions) >= len(words),
        )
    return result


def edit_distance(a: bytes, b: bytes) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]
