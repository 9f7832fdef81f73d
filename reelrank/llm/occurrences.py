"""Find positions with duplicate hashes when there are too many to store one Spark row for each.

One row per occurrence would be several times the size of the text. Instead, occurrences are packed
into compressed blocks, one per hash bucket, and Spark shuffles the blocks. Duplicates within a
batch are resolved map-side, so a hot hash sends only one record per batch. Each bucket's results
are shuffled back by document, also in blocks, and aggregated into one row per document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from reelrank.limits import MAX_TASKS, get_shuffle_partitions, pieces
from reelrank.llm.corpus import DOC_KEY, arrow_schema, slice_text_batch
from reelrank.llm.texts import mix, run_starts

PLACES_PER_BUCKET = 1_000_000
PLACES_PER_BATCH = 500_000
MOST_FAN_OUT = 1024

_RECORD = np.dtype(
    [
        ("id", "<i8"),
        ("variant", "<i4"),
        ("hash", "<u8"),
        ("place", "<i4"),
        ("bucket", "<i4"),
        ("settled", "?"),
    ]
)
_DOCUMENT_BYTES = _RECORD["id"].itemsize + _RECORD["variant"].itemsize
_BLOCKS = "bucket int, block binary"
_FOUND = "id bigint, variant int, places array<int>"

# Maps a batch of documents to each occurrence's row index, position, hash and bucketing hash.
OccurrenceExtractor = Callable[
    [pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
]


def find_shared_occurrences(
    rows: DataFrame, extractor: OccurrenceExtractor, n_expected: int
) -> DataFrame:
    """Return each document's positions (``places``) whose hash also occurs elsewhere.

    Only 32 bits of each hash are shuffled, so about one position in 4,000 is a false positive.
    """
    return _find_repeats(rows, extractor, n_expected, with_origins=True, hash_bits=32)


def find_later_occurrences(
    rows: DataFrame, extractor: OccurrenceExtractor, n_expected: int
) -> DataFrame:
    """Return each document's positions (``places``) whose hash also occurs at an earlier position.

    A second hash selects the bucket, so each 64-bit hash is compared with only about a million
    others, regardless of corpus size.
    """
    return _find_repeats(rows, extractor, n_expected, with_origins=False, hash_bits=64)


def _find_repeats(
    rows: DataFrame,
    extractor: OccurrenceExtractor,
    n_expected: int,
    with_origins: bool,
    hash_bits: int,
) -> DataFrame:
    """Find duplicates in about ``n_expected`` positions; ``rows`` need a key and binary ``text``."""
    n_buckets = max(
        get_shuffle_partitions(rows.sparkSession), pieces(n_expected, PLACES_PER_BUCKET)
    )
    router = _BucketRouter.to(n_buckets)
    schema = arrow_schema(_FOUND)

    def partition_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records, bucket_hashes in _record_batches(batches, extractor):
            records["bucket"] = bucket_hashes % router.buckets
            duplicates, redundant = _find_duplicate_records(records, with_origins)
            pending = np.delete(records, redundant)
            pending["hash"] >>= 64 - hash_bits
            source_bucket = int(router.home(records[:1].copy())["bucket"][0])
            yield router.blocks(
                np.concatenate([router.home(records[duplicates]), pending]),
                source_bucket,
            )

    def find_bucket_duplicates(blocks: pa.Table) -> pa.Table:
        records = _unpack_records(blocks)
        pending = records[~records["settled"]]
        duplicates, _ = _find_duplicate_records(pending, with_origins)
        resolved = np.concatenate(
            [records[records["settled"]], router.home(pending[duplicates])]
        )
        return pa.table(router.blocks(resolved, blocks["bucket"][0].as_py()))

    def aggregate_by_document(blocks: pa.Table) -> pa.Table:
        records = _unpack_records(blocks)
        order = np.lexsort((records["variant"], records["id"]))
        ids, variants, positions = (records[key][order] for key in (*DOC_KEY, "place"))
        doc_starts = np.flatnonzero(run_starts(ids, variants))
        position_lists = pa.ListArray.from_arrays(
            np.append(doc_starts, len(records)), positions
        )
        return pa.table([ids[doc_starts], variants[doc_starts], position_lists], schema)

    # A record's routing depends on its batch, so a retried task must see rows in the same order.
    blocks_df = rows.sortWithinPartitions(*DOC_KEY).mapInArrow(
        partition_records, _BLOCKS
    )
    duplicates_df = router.deliver(blocks_df).applyInArrow(
        find_bucket_duplicates, _BLOCKS
    )
    return router.deliver(duplicates_df).applyInArrow(aggregate_by_document, _FOUND)


@dataclass(frozen=True)
class _BucketRouter:
    """Routes records through a multi-stage shuffle, resolving one digit of the bucket id per hop.

    Shuffling to a million buckets in a single hop would leave only one record per block.
    """

    fan_out: int
    hops: int

    @classmethod
    def to(cls, n_buckets: int) -> _BucketRouter:
        hops = max(1, math.ceil(math.log(n_buckets, MOST_FAN_OUT)))
        return cls(math.ceil(n_buckets ** (1 / hops)), hops)

    @property
    def buckets(self) -> int:
        return self.fan_out**self.hops

    def home(self, records: np.ndarray) -> np.ndarray:
        """Mark records as resolved and assign them to their document's bucket, in place."""
        records["settled"], records["hash"] = True, 0
        doc_keys = (records["id"] ^ records["variant"]).astype(np.uint64)
        records["bucket"] = mix(doc_keys) % self.buckets
        return records

    def blocks(
        self, records: np.ndarray, source_bucket: int, hop: int = 1
    ) -> pa.RecordBatch:
        """Pack records from ``source_bucket`` into one block per target bucket for this hop."""
        digits = records["bucket"] // self.fan_out ** (hop - 1) % self.fan_out
        order = np.argsort(digits.astype(np.uint16), kind="stable")
        records, starts = records.take(order), np.flatnonzero(run_starts(digits[order]))
        blocks = [
            _pack(records[a:b]) for a, b in pairwise([*starts.tolist(), len(records)])
        ]
        modulus = self.fan_out**hop
        targets = (
            source_bucket
            - source_bucket % modulus
            + records["bucket"][starts] % modulus
        )
        return pa.record_batch(
            {"bucket": targets, "block": pa.array(blocks, pa.binary())}
        )

    def deliver(self, blocks: DataFrame, hop: int = 1) -> GroupedData:
        """Shuffle blocks through the hops from ``hop`` onward and group them by final bucket."""

        def route_next_hop(rows: pa.Table) -> pa.Table:
            return pa.table(
                self.blocks(_unpack_records(rows), rows["bucket"][0].as_py(), hop + 1)
            )

        grouped = blocks.repartitionById(
            min(self.buckets, MAX_TASKS), "bucket"
        ).groupBy("bucket")
        if hop == self.hops:
            return grouped
        return self.deliver(grouped.applyInArrow(route_next_hop, _BLOCKS), hop + 1)


def _record_batches(
    batches: Iterator[pa.RecordBatch], extractor: OccurrenceExtractor
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of about ``PLACES_PER_BATCH`` records with their bucketing hashes."""
    buffer, n_buffered = [], 0
    for rows in (rows for batch in batches for rows in slice_text_batch(batch)):
        row_ids, positions, hashes, bucket_hashes = extractor(rows)
        records = np.zeros(len(row_ids), _RECORD)
        records["hash"], records["place"] = hashes, positions
        for key in DOC_KEY:
            records[key] = rows[key].to_numpy()[row_ids]
        buffer.append((records, bucket_hashes))
        n_buffered += len(records)
        if n_buffered >= PLACES_PER_BATCH:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _find_duplicate_records(
    records: np.ndarray, with_origins: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the duplicates to report, and of all but the first record per hash."""
    order = np.argsort(records["hash"])
    is_run_start = run_starts(records["hash"][order])
    indices = order[~(is_run_start & np.roll(is_run_start, -1))]
    sort_keys = [records[key][indices] for key in ("place", "variant", "id", "hash")]
    order = np.lexsort(sort_keys)
    indices, sort_keys = indices[order], [key[order] for key in sort_keys]
    is_first = run_starts(sort_keys[-1])
    # Duplicate input rows repeat the same positions, which must not count as later occurrences.
    is_later = run_starts(*sort_keys) & ~is_first
    duplicates = indices[is_later]
    if with_origins:
        group_ids = (np.cumsum(is_first) - 1)[is_later]
        duplicates = np.concatenate(
            [duplicates, indices[is_first][group_ids[run_starts(group_ids)]]]
        )
    return np.sort(duplicates), indices[~is_first]


def _unpack_records(blocks: pa.Table) -> np.ndarray:
    return np.concatenate([_unpack(block.as_py()) for block in blocks["block"]]).view(
        _RECORD
    )


def _pack(records: np.ndarray) -> bytes:
    """Run-length encode the document keys, transpose the records into byte planes and compress."""
    record_bytes = records.view(np.uint8).reshape(len(records), -1)
    run_flags = run_starts(records["id"], records["variant"])
    payload = record_bytes[:, _DOCUMENT_BYTES:].T
    doc_keys = record_bytes[run_flags, :_DOCUMENT_BYTES].T
    planes = b"".join(
        part.tobytes() for part in (np.packbits(run_flags), payload, doc_keys)
    )
    return len(records).to_bytes(4) + zstandard.compress(planes, 1)


def _unpack(block: bytes) -> np.ndarray:
    count = int.from_bytes(block[:4])
    width = _RECORD.itemsize - _DOCUMENT_BYTES
    planes = np.frombuffer(zstandard.decompress(block[4:]), np.uint8)
    run_flags, payload, doc_keys = np.split(
        planes, np.cumsum([pieces(count, 8), count * width])
    )
    run_ids = np.cumsum(np.unpackbits(run_flags, count=count), dtype=np.intp) - 1
    record_keys = doc_keys.reshape(_DOCUMENT_BYTES, -1).T.take(run_ids, axis=0)
    return np.hstack([record_keys, payload.reshape(width, count).T]).ravel()
