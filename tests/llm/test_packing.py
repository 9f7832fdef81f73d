from __future__ import annotations

import struct
import zlib
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelrank.llm import queries
from reelrank.llm.grouping_ga import Island
from reelrank.llm.packing import (
    EvolutionConfig,
    pack_documents,
    pack_pieces,
    to_sequences,
)
from reelrank.llm.tokens import default_tokenizer
from tests.llm.corpora import edge_case_texts, documents, assign_doc_ids, sample_rows
from tests.support import make_df, get_sorted_rows


def expected_chunks(rows, capacity: int) -> list[tuple]:
    encode = Tokenizer.from_file(str(default_tokenizer())).encode
    chunks = []
    for doc_id, text in sorted(rows):
        token_ids = [*encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(sorted(range(len(token_ids), 0, -capacity))):
            chunk = token_ids[max(0, end - capacity) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            chunks.append((doc_id, chunk_index, end - len(chunk), len(chunk), checksum))
    return chunks


def count_sequences(packed, capacity: int) -> int:
    """Count the packed sequences, asserting that each is contiguous and within capacity."""
    placements = get_sorted_rows(packed.select(["sequence_id", "offset", "length"]))
    count = 0
    for count, (_, sequence) in enumerate(
        groupby(placements, key=lambda row: row[0]), 1
    ):
        end = 0
        for _, offset, length in sequence:
            assert offset == end
            end += length
        assert end <= capacity
    return count


def test_chunks_and_packs_edge_case_texts_without_losing_tokens(spark):
    rows = assign_doc_ids(
        [*edge_case_texts(), *[" a" * count for count in (63, 64, 127)]]
    )
    config = EvolutionConfig(shard_size=30, islands=2, epochs=2, generations=5)

    packed = pack_documents(documents(spark, rows), capacity=64, evolution=config)

    chunks = get_sorted_rows(packed)
    sequences = {row[0]: row for row in get_sorted_rows(to_sequences(packed))}
    assert [(*row[:4], zlib.crc32(row[4])) for row in chunks] == expected_chunks(
        rows, 64
    )
    assert count_sequences(packed, 64) == len(sequences)
    for doc_id, _, _, length, token_ids, sequence_id, offset in chunks:
        _, sequence_token_ids, doc_ids, offsets = sequences[sequence_id]
        assert sequence_token_ids[4 * offset : 4 * (offset + length)] == token_ids
        assert (doc_id, offset) in zip(doc_ids, offsets)


def test_packs_sample_within_one_sequence_of_lower_bound(spark, medium_dir):
    packed = queries.best_fit_packing(spark, medium_dir).toArrow()
    chunks = expected_chunks(
        sample_rows(medium_dir, "documents", "doc_id", "text"), 2048
    )
    assert [row[:5] for row in get_sorted_rows(packed)] == chunks
    assert (
        count_sequences(packed, 2048)
        <= -(-sum(chunk[3] for chunk in chunks) // 2048) + 1
    )


def test_genetic_algorithm_beats_best_fit_decreasing_on_adversarial_input(spark):
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, 60)
    second = rng.integers(251, 259, 60)
    lengths = np.concatenate([first, second, 1000 - first - second])
    island = Island(lengths, 1000, rng)
    greedy_bin_count, _ = island.cost(island.founders(1)[0])

    packed = pack_pieces(
        make_df(spark, "length int", [(n,) for n in lengths.tolist()]), 1000
    )

    assert 60 <= count_sequences(packed.toArrow(), 1000) <= 63 < greedy_bin_count


def test_crossover_assigns_each_item_once_within_bin_capacity():
    rng = np.random.default_rng(1)
    for size in (1, 2, 5, 200):
        island = Island(rng.integers(1, 100, size), 100, rng)
        child, donor = island.founders(2)
        for _ in range(50):
            child, donor = island.crossover(donor, child), child
            bin_loads = np.bincount(child, island.lengths)
            assert len(child) == size and 0 < bin_loads.min() and bin_loads.max() <= 100


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_df(spark, "length int", [(5,), (11,), (0,), (None,)]), 10)
