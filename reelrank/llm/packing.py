"""Pack tokenised documents into training sequences, splitting only those that exceed the capacity.

Chunks that fill a sequence need no packing. The rest are hash-partitioned into shards of bounded
size, and each shard is packed by an island-model grouping genetic algorithm. Each island is one
Spark group; between epochs, a shuffle migrates its best packing to the next island. The search
shuffles only lengths and bin indices.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.limits import get_shuffle_partitions, pieces
from reelrank.llm.corpus import arrow_schema, apply_text_udf
from reelrank.llm.grouping_ga import Island
from reelrank.llm.texts import Texts, concat_ranges, span_lists
from reelrank.llm.tokens import Encoder
from reelrank.scratch import checkpoint, checkpoint_measured

CAPACITY = 2048

_PIECES_SCHEMA = "pieces array<struct<start: bigint, end: bigint, ids: binary>>"
_ISLANDS_SCHEMA = "shard bigint, island int, lengths array<int>, packings array<array<int>>, cost array<bigint>"


@dataclass(frozen=True)
class EvolutionConfig:
    """Hyperparameters for the genetic algorithm.

    Attributes:
        shard_size: average number of chunks per shard.
        islands: number of populations per shard.
        epochs: number of evolution rounds, with a migration between consecutive rounds.
        generations: number of offspring each island produces per epoch.
        population: number of packings each island retains.
    """

    shard_size: int = 8192
    islands: int = 4
    epochs: int = 3
    generations: int = 40
    population: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shard_size, self.islands, self.epochs, self.population) < 1:
            raise ValueError(
                "shard size, islands, epochs and population must be positive"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer: str | Path | None = None,
    capacity: int = CAPACITY,
    end_id: int = 0,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per chunk.

    Each text is tokenised in full and followed by ``end_id``, so a null or empty text yields one
    token. The output columns are ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token
    offset in the document), ``length``, ``ids`` (little-endian uint32), ``sequence_id`` and
    ``offset``. Every row is packed, including duplicates and rows with a null ``doc_id``. Other
    columns are ignored, and an empty input returns no rows.
    """
    return pack_pieces(
        chunk_documents(docs, tokenizer, capacity, end_id), capacity, evolution
    )


def plan_packing(docs: DataFrame, tokenizer: str | Path | None = None) -> DataFrame:
    """Like :func:`pack_documents`, but replace ``ids`` with ``ids_crc32`` to avoid shuffling ids."""
    chunks = chunk_documents(docs, tokenizer)
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), CAPACITY
    )


def to_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer: str | Path | None = None,
    capacity: int = CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each document into chunks of ``capacity`` tokens. Only the first may be shorter."""
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    encoder = Encoder(docs.sparkSession, tokenizer)

    def encode_and_chunk(texts: Texts) -> dict:
        ids, offsets = encoder.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        offsets = offsets + np.arange(len(offsets))
        counts = -(-np.diff(offsets) // capacity)
        ends = np.repeat(offsets[1:], counts) + capacity * concat_ranges(
            1 - counts, counts
        )
        starts = np.concatenate([[0], ends[:-1]])
        chunk_bytes = Texts(
            ids.tobytes(), ids.itemsize * np.append(starts, len(ids))
        ).to_arrow()
        return {"pieces": span_lists(starts, ends, offsets, ids=chunk_bytes)}

    spans = F.posexplode(
        apply_text_udf(encode_and_chunk, _PIECES_SCHEMA)["pieces"]
    ).alias("piece", "span")
    length = (F.col("span.end") - F.col("span.start")).alias("length")
    return docs.select("doc_id", spans).select(
        "doc_id", "piece", "span.start", length, "span.ids"
    )


def pack_pieces(
    chunks: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks whose ``length`` is between 1 and ``capacity``.

    No shard uses more sequences than best-fit decreasing would. Within a sequence, chunks are
    ordered by descending length, with ties broken by input order.
    """
    is_partial = F.col("length") < capacity
    # Checkpoint to keep the row ids stable, so a retried task sees the same shards.
    indexed, metrics = checkpoint_measured(
        chunks.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"),
            "length",
            F.monotonically_increasing_id().alias("number"),
        ),
        short=F.count_if(is_partial),
        misfits=F.count("*") - F.count_if(F.col("length").between(1, capacity)),
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have no length from 1 to {capacity}"
        )
    n_shards = pieces(metrics["short"], evolution.shard_size)
    shard_id = F.pmod(F.xxhash64("number"), F.lit(n_shards))
    partial_chunks = indexed.filter(is_partial).withColumn("shard", shard_id)
    longest_first = F.sort_array(
        F.collect_list(F.struct(-F.col("length"), "number", "length"))
    )
    shards = checkpoint(
        partial_chunks.groupBy("shard")
        .agg(longest_first.alias("items"))
        .select(
            "shard",
            "items.number",
            F.col("items.length").cast("array<int>").alias("lengths"),
        )
    )
    bin_assignments = (
        _find_best_packings(shards.drop("number"), capacity, evolution)
        .join(shards, "shard")
        .select("shard", F.inline(F.arrays_zip("number", "bin")))
        .select(
            "number",
            (F.col("bin").cast("bigint") * n_shards + F.col("shard")).alias("bin"),
        )
    )
    # Bin-packed sequences get even ids; sequences holding a single full chunk get odd ids.
    sequence_id = F.coalesce(2 * F.col("bin"), 2 * F.col("number") + 1).alias(
        "sequence_id"
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("length"), "number"
    )
    offset = (F.sum("length").over(sequence_window) - F.col("length")).alias("offset")
    return (
        indexed.join(bin_assignments, "number", "left")
        .select("*", sequence_id)
        .select("row.*", "sequence_id", offset)
    )


def _find_best_packings(
    shards: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Pack the ``lengths`` of each ``shard`` and return the best ``bin`` assignments found."""
    schema = arrow_schema(_ISLANDS_SCHEMA)

    def run_epoch(islands: DataFrame, epoch: int) -> DataFrame:
        def evolve_island(group: pa.Table) -> pa.Table:
            shard_id = group["shard"][0].as_py()
            island_id = group["island"][0].as_py()
            lengths = group["lengths"][0].values.to_numpy()
            rng = np.random.default_rng([evolution.seed, shard_id, island_id, epoch])
            island = Island(lengths.astype(np.int64), capacity, rng)
            existing = [
                p.values.to_numpy() for row in group["packings"] for p in row.values
            ]
            initial = sorted(existing, key=np.ndarray.tobytes) or island.founders(
                evolution.population
            )
            packings = island.evolve(
                initial, evolution.population, evolution.generations
            )
            packings_int32 = [packing.astype(np.int32) for packing in packings]
            row = shard_id, island_id, lengths, packings_int32, island.cost(packings[0])
            return pa.table([[value] for value in row], schema)

        # The rows are small but expensive to process, so Spark must not coalesce these partitions.
        partitioned = islands.repartition(
            get_shuffle_partitions(islands.sparkSession), "shard", "island"
        )
        return partitioned.groupBy("shard", "island").applyInArrow(
            evolve_island, _ISLANDS_SCHEMA
        )

    islands = shards.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1))).alias("island"),
        F.array().cast("array<array<int>>").alias("packings"),
    )
    islands = run_epoch(islands, 0)
    for epoch in range(1, evolution.epochs):
        islands = run_epoch(_migrate(islands, evolution.islands), epoch)
    best_packing = F.min_by(F.col("packings")[0], F.struct("cost", "island"))
    return islands.groupBy("shard").agg(best_packing.alias("bin"))


def _migrate(islands: DataFrame, n_islands: int) -> DataFrame:
    """Copy each island's best packing to the next island in the ring, retaining all populations."""
    next_island = ((F.col("island") + 1) % n_islands).alias("island")
    elite = F.struct(next_island, F.slice("packings", 1, 1).alias("packings"))
    population_and_elite = F.array(F.struct("island", "packings"), elite)
    return islands.select("shard", "lengths", F.inline(population_and_elite))
