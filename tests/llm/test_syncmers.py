from __future__ import annotations

import random
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from reelrank.llm.syncmers import (
    CHARACTERS,
    Syncmers,
    find_best_alignment,
    fingerprint_documents,
    jaccard_similarity,
)
from tests.llm.brute_force import utf8, windows
from tests.llm.corpora import (
    edge_case_texts,
    collect_by_id,
    documents,
    assign_doc_ids,
    random_text,
    uses_python_udf,
)
from tests.support import make_df


def spark_hash(values) -> int:
    """Reproduce Spark's ``xxhash64`` for a sequence of encoded strings and longs."""
    digest = 42
    for value in values:
        data = (
            value
            if isinstance(value, bytes)
            else value.to_bytes(8, "little", signed=True)
        )
        digest = xxhash.xxh64_intdigest(data, digest)
    return digest - (digest >> 63 << 64)


def closed_syncmers(text: str | None, k: int, s: int) -> list[dict]:
    word_hashes = [spark_hash([word]) for word in utf8(text).split()]
    anchors = []
    for position, kmer in enumerate(windows(word_hashes, k)):
        smer_hashes = [spark_hash(smer) for smer in windows(kmer, s)]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.append({"hash": spark_hash(kmer), "position": position})
    return anchors


def all_anchors(text: str | None, k: int, s: int) -> list[dict]:
    word_hashes = [spark_hash([word]) for word in utf8(text).split()]
    anchors = closed_syncmers(text, k, s)
    spans, marker = list(pairwise(range(len(word_hashes) + 1))), []
    if len(word_hashes) >= 2 * (2 * k - s - 1):
        spans = [
            (0, anchors[0]["position"]),
            (anchors[-1]["position"] + k, len(word_hashes)),
        ]
        marker = [b"end"]
    anchors += [
        {"hash": spark_hash(word_hashes[a:b] + marker), "position": a}
        for a, b in spans
        if a < b
    ]
    return sorted(anchors, key=lambda anchor: anchor["position"])


def compute_similarity_and_alignment(spark, pairs, syncmers=Syncmers()):
    left, right = (syncmers.anchors(F.col(name)).alias(name) for name in "ab")
    anchors = make_df(spark, "a string, b string", pairs).select(left, right)
    columns = F.col("a"), F.col("b")
    return [
        tuple(row)
        for row in anchors.select(
            jaccard_similarity(*columns), find_best_alignment(*columns)
        ).collect()
    ]


@pytest.mark.parametrize(("k", "s"), [(7, 2), (12, 3), (2, 1), (9, 4)])
def test_anchors_match_reference_closed_syncmers(spark, k, s):
    rows = assign_doc_ids(edge_case_texts())
    result = fingerprint_documents(documents(spark, rows), Syncmers(k, s))

    actual = collect_by_id(result, "anchors", "fingerprint")

    for doc_id, text in rows:
        expected_anchors, syncmers = all_anchors(text, k, s), closed_syncmers(
            text, k, s
        )
        expected_fingerprint = " ".join(
            f"{a['position']}:{a['hash'] % 2**64:X}" for a in expected_anchors
        )
        assert actual[doc_id] == (expected_anchors, expected_fingerprint)
        assert all(
            b["position"] - a["position"] <= k - s for a, b in pairwise(syncmers)
        )
    assert not uses_python_udf(result)


def test_aligns_shifted_passage(spark):
    rng = random.Random(0)
    text = random_text(rng, 400)
    other = random_text(rng, 400)
    pairs = [
        (text, text),
        (text, f"{random_text(rng, 37)} {text}"),
        (text, other),
        (None, " "),
    ]

    identical, shifted, unrelated, blank = compute_similarity_and_alignment(
        spark, pairs
    )

    first_position = closed_syncmers(text, 7, 2)[0]["position"]
    num_shared_anchors = sum(
        anchor["position"] >= first_position for anchor in all_anchors(text, 7, 2)
    )
    assert identical == (1.0, (len(all_anchors(text, 7, 2)), 0))
    assert 0.85 < shifted[0] < 1 and shifted[1] == (num_shared_anchors, 37)
    assert (unrelated, blank) == ((0.0, None), (1.0, None))


def test_half_overlapping_texts_have_positive_similarity_at_any_length(spark):
    rng, pairs = random.Random(1), []
    for num_words in [*range(2, 60)] * 10:
        shared = random_text(rng, num_words - num_words // 2)
        num_unique = num_words // 2
        pairs.append(
            (
                f"{shared} {random_text(rng, num_unique)}",
                f"{random_text(rng, num_unique - 1)} {shared}",
            )
        )
    assert all(
        similarity > 0
        for similarity, _ in compute_similarity_and_alignment(spark, pairs)
    )


def test_finds_eleven_word_passage_in_long_text(spark):
    rng = random.Random(2)
    passages = [random_text(rng, 11) for _ in range(200)]
    pairs = [
        (passage, f"{random_text(rng, 50)} {passage} {random_text(rng, 50)}")
        for passage in passages
    ]
    assert all(
        alignment and alignment["shift"] == 50
        for _, alignment in compute_similarity_and_alignment(spark, pairs)
    )


def test_character_syncmers_align_text_without_spaces(spark):
    text = "".join(chr(0x4E00 + i * 7 % 500) for i in range(300))
    ((similarity, alignment),) = compute_similarity_and_alignment(
        spark, [(text, text[10:])], Syncmers(unit=CHARACTERS)
    )
    assert similarity > 0.9 and alignment["shift"] == -10
