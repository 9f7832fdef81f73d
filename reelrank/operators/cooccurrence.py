"""Item-item similarity from exact co-occurrence counts.

A self-join on the user would turn a user with ``d`` movies into ``d * d`` rows. Instead, users are
hashed into shards and movies into blocks, and a task counts one shard's overlaps for one pair of
blocks. Overlap is symmetric, so each pair is counted once and ranked in both directions. With
multiple shards, a movie's counts against a whole block are shuffled as one packed vector and summed
by tree aggregation. Only the top matches become rows. No user or movie is capped or sampled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.limits import Limits, pieces
from reelrank.operators.joins import Lookup, join_lookup
from reelrank.operators.ordering import top_n
from reelrank.operators.tiles import (
    top_n_per_row,
    hash_to_block,
    repartition_by_tile,
    replicate_per_block,
    flatten_lists,
    map_groups,
    map_tiles,
    filter_non_empty_lists,
)
from reelrank.scratch import checkpoint_and_count, checkpoint_measured

_OVERLAPS_SCHEMA = pa.schema(
    {
        "slot": pa.int32(),
        "block_pair": pa.int32(),
        "shard": pa.int32(),
        "counts": pa.binary(),
    }
)
_TOP_MATCHES_SCHEMA = pa.schema(
    {
        "movie_id": pa.int64(),
        "place": pa.int32(),
        "other_id": pa.int64(),
        "shared_users": pa.int64(),
        "similarity": pa.float64(),
    }
)
_PACKED_DTYPE = np.dtype("<u4")
_SHARDS_PER_SUM = 32
_MOVIES_PER_BATCH = 128
_VALUES_PER_PAIR = 8
# Fixed overhead: regardless of size, a basket is a row that is sorted, copied and looked up by user.
_VALUES_PER_BASKET = 64
# A count is packed with its slot, and copied into a growing Arrow buffer and from there to Spark.
_VALUES_PER_COUNT = 4

# A movie's slot in the lower block of a pair, and its overlap with each slot of the higher block.
_Vector = tuple[int, np.ndarray]


@dataclass(frozen=True)
class _BlockIndex:
    """An index with one row per ``block``: its ``movies``, sorted by id, with audience sizes."""

    rows: DataFrame
    blocks: int
    movie_count: int
    pair_count: int
    basket_count: int

    @classmethod
    def of(
        cls, baskets: DataFrame, basket_count: int, slots: DataFrame, blocks: int
    ) -> _BlockIndex:
        audience_sizes = (
            baskets.select("block", F.explode("slots").alias("slot"))
            .groupBy("block", "slot")
            .agg(F.count("*").alias("audience"))
        )
        index_df, metrics = checkpoint_measured(
            slots.join(audience_sizes.hint("shuffle_hash"), ["block", "slot"], "left")
            .fillna({"audience": 0})
            .groupBy("block")
            .agg(
                F.sort_array(F.collect_list(F.struct("movie_id", "audience"))).alias(
                    "movies"
                ),
                F.sum("audience").alias("pairs"),
            ),
            movies=F.sum(F.size("movies")),
            pairs=F.sum("pairs"),
        )
        return cls(
            index_df,
            blocks,
            metrics["movies"] or 0,
            metrics["pairs"] or 0,
            basket_count=basket_count,
        )

    @property
    def block_pairs(self) -> int:
        """The number of unordered block pairs, including each block paired with itself."""
        return self.blocks * (self.blocks + 1) // 2

    @property
    def counts_per_pair(self) -> int:
        """The number of overlap counts that one block pair can have."""
        return pieces(self.movie_count, self.blocks) ** 2

    def shards(self, limits: Limits) -> int:
        """Return the number of user shards needed for two blocks' baskets to fit in a task."""
        num_values = max(
            self.pair_count * _VALUES_PER_PAIR, self.basket_count * _VALUES_PER_BASKET
        )
        return pieces(
            num_values * min(2, self.blocks), limits.task_values * self.blocks
        )

    def copy_per_pair(self, df: DataFrame, key: str) -> DataFrame:
        """Replicate each row for every ``block_pair`` its ``block`` forms with a ``partner``."""
        low = F.least("block", "partner")
        high = F.greatest("block", "partner")
        pair_id = (high * (high + 1) / 2 + low).cast("int")
        return replicate_per_block(df, "partner", self.blocks, key).withColumn(
            "block_pair", pair_id
        )

    def tiled_with(self, df: DataFrame, num_groups: int) -> list[DataFrame]:
        """Co-partition ``df`` and this index into one tile per ``group`` and ``block_pair``."""
        tile = F.col("group") * self.block_pairs + F.col("block_pair")
        replicated_index = replicate_per_block(
            self.copy_per_pair(self.rows, "block"), "group", num_groups, "block"
        )
        sides = (side.withColumn("tile", tile) for side in (df, replicated_index))
        return [
            repartition_by_tile(side, num_groups * self.block_pairs) for side in sides
        ]


def find_co_rated_movies(ratings: DataFrame, n: int = 10) -> DataFrame:
    """Return each movie's top ``n`` as ``movie_id, place, other_id, shared_users, similarity``.

    Uses cosine similarity: shared users over the square root of the product of the audience sizes.
    """
    limits = Limits.of(ratings.sparkSession)
    pairs = ratings.select(
        F.col("user_id").cast("bigint"), F.col("movie_id").cast("bigint")
    )
    movies, movie_count = checkpoint_and_count(
        pairs.dropna().select("movie_id").distinct()
    )
    # Reserve half of a task's memory budget for its two blocks' counts and half for their baskets.
    max_block_size = isqrt(pieces(limits.task_values, 2 * _VALUES_PER_COUNT))
    blocks = pieces(movie_count, min(limits.block_size, max_block_size))
    slots = _assign_slots(movies, blocks)
    sets_per_user = pieces(movie_count, limits.block_size)
    baskets, basket_count = checkpoint_and_count(
        _build_baskets(pairs, slots, blocks, sets_per_user)
    )
    block_index = _BlockIndex.of(baskets, basket_count, slots.rows, blocks)
    num_shards = block_index.shards(limits)
    if num_shards == 1:
        top_matches = _rank_single_shard(baskets, block_index, n)
    else:
        overlaps = _count_overlaps_per_shard(baskets, block_index, num_shards)
        top_matches = _rank_per_block(overlaps, block_index, num_shards, limits, n)
    if blocks == 1:
        return top_matches
    # A tile emits at most ``n`` rows per movie, so sorting them before the shuffle would drop none.
    return top_n(
        top_matches.repartition("movie_id"),
        ["movie_id"],
        [F.desc("similarity"), "other_id"],
        n,
    )


def _assign_slots(movies: DataFrame, blocks: int) -> Lookup:
    """Assign each movie a ``block``, a ``slot`` within it in id order, and a global ``number``.

    These surrogate keys replace the movie id in every shuffle and are usually a quarter its size.
    """
    slot = F.row_number().over(Window.partitionBy("block").orderBy("movie_id")) - 1
    slots_df, metrics = checkpoint_measured(
        movies.withColumn("block", hash_to_block("movie_id", blocks))
        .withColumn("slot", slot)
        .withColumn("number", F.col("slot") * blocks + F.col("block")),
        movies=F.count("*"),
        wide=F.count_if(F.col("number").try_cast("smallint").isNull()),
    )
    downcast_number = F.col("number").cast("int" if metrics["wide"] else "smallint")
    return Lookup.counted(
        slots_df.withColumn("number", downcast_number), metrics["movies"], 3
    )


def _build_baskets(
    pairs: DataFrame, slots: Lookup, blocks: int, sets_per_user: int
) -> DataFrame:
    """Return ``user_id, block, slots``: the distinct movies each user has rated in each block.

    A few large sets are cheaper to build and shuffle than one per block, so they are split later.
    """
    slot_type = slots.rows.schema["number"].dataType
    rated_blocks = F.array_distinct(
        F.transform("numbers", lambda number: number % blocks)
    )
    numbers_in_block = F.filter(
        "numbers", lambda number: number % blocks == F.col("block")
    )
    return (
        join_lookup(pairs.dropna(), slots, "movie_id")
        .groupBy("user_id", F.col("block") % sets_per_user)
        .agg(F.collect_set("number").alias("numbers"))
        .withColumn("block", F.explode(rated_blocks))
        .withColumn(
            "slots",
            F.transform(numbers_in_block, lambda n: (n / blocks).cast(slot_type)),
        )
        .select("user_id", "block", "slots")
    )


def _build_basket_tiles(
    baskets: DataFrame, block_index: _BlockIndex, num_shards: int
) -> list[DataFrame]:
    """Tile each shard's baskets as ``subjects`` (lower block) and ``others`` (higher block)."""
    sharded = baskets.withColumn("group", hash_to_block("user_id", num_shards))
    basket_tiles, index_tiles = block_index.tiled_with(
        block_index.copy_per_pair(sharded, "user_id"), num_shards
    )
    block = F.col("block")
    partner = F.col("partner")
    slots = F.col("slots")
    subjects = F.when(block <= partner, slots).alias("subjects")
    others = F.when(block >= partner, slots).alias("others")
    return [basket_tiles.select("tile", "user_id", subjects, others), index_tiles]


def _rank_single_shard(
    baskets: DataFrame, block_index: _BlockIndex, n: int
) -> DataFrame:
    """Count and rank overlaps in the same task, since a single shard covers all users."""

    def rank_tile(baskets: pa.Table, blocks: pa.Table) -> pa.Table:
        return _rank_overlaps(_count_overlaps(baskets), blocks, n)

    return map_tiles(
        *_build_basket_tiles(baskets, block_index, 1), rank_tile, _TOP_MATCHES_SCHEMA
    )


def _count_overlaps_per_shard(
    baskets: DataFrame, block_index: _BlockIndex, num_shards: int
) -> DataFrame:
    """Compute partial overlap counts for each shard."""

    def count_tile(baskets: pa.Table, metadata: pa.Table) -> pa.Table:
        return _pack(_count_overlaps(baskets), like=metadata)

    basket_tiles, index_tiles = _build_basket_tiles(baskets, block_index, num_shards)
    tile_metadata = index_tiles.select(
        "tile", "block_pair", F.col("group").alias("shard")
    )
    return map_tiles(basket_tiles, tile_metadata, count_tile, _OVERLAPS_SCHEMA)


def _rank_per_block(
    overlaps: DataFrame,
    block_index: _BlockIndex,
    num_shards: int,
    limits: Limits,
    n: int,
) -> DataFrame:
    """Tree-aggregate and rank the shard counts, in movie groups small enough to fit in memory."""

    def rank_tile(vectors: pa.Table, blocks: pa.Table) -> pa.Table:
        return _rank_overlaps(_sum_packed_counts(vectors), blocks, n)

    counts_per_sum = block_index.counts_per_pair * min(num_shards, _SHARDS_PER_SUM)
    num_groups = pieces(counts_per_sum * _VALUES_PER_COUNT, limits.task_values)
    group = hash_to_block("slot", num_groups).alias("group")
    while num_shards > _SHARDS_PER_SUM:
        resharded = overlaps.withColumn(
            "shard", (F.col("shard") / _SHARDS_PER_SUM).cast("int")
        )
        overlaps = map_groups(
            resharded.groupBy(group, "block_pair", "shard"),
            _merge_shard_counts,
            _OVERLAPS_SCHEMA,
        )
        num_shards = pieces(num_shards, _SHARDS_PER_SUM)
    return map_tiles(
        *block_index.tiled_with(overlaps.select("*", group), num_groups),
        rank_tile,
        _TOP_MATCHES_SCHEMA,
    )


def _count_overlaps(baskets: pa.Table) -> Iterator[_Vector]:
    """Yield each slot in ``subjects`` with its co-occurrence counts against ``others``."""
    other_baskets = filter_non_empty_lists(
        baskets.select(["user_id", "others"]), "others"
    ).combine_chunks()
    subject_slots, lengths = flatten_lists(baskets["subjects"])
    basket_indices = (
        pc.index_in(baskets["user_id"], other_baskets["user_id"])
        .fill_null(-1)
        .to_numpy()
    )
    basket_per_subject = np.repeat(basket_indices, lengths)
    for slot, positions in _group_positions_by_id(subject_slots.to_numpy()):
        row_indices = basket_per_subject[positions]
        co_rated_slots, _ = flatten_lists(
            other_baskets["others"].take(row_indices[row_indices >= 0])
        )
        if len(co_rated_slots):
            yield slot, np.bincount(co_rated_slots.to_numpy())


def _merge_shard_counts(vectors: pa.Table) -> pa.Table:
    return _pack(_sum_packed_counts(vectors), like=vectors)


def _rank_overlaps(vectors: Iterable[_Vector], blocks: pa.Table, n: int) -> pa.Table:
    """Return the top ``n`` matches for each movie in both blocks, given their overlap counts."""
    block_movies = [movies.values for movies in blocks.sort_by("block")["movies"]]
    if not block_movies:
        return _TOP_MATCHES_SCHEMA.empty_table()
    lower_block = block_movies[0]
    higher_block = block_movies[-1]
    counts = np.zeros((len(lower_block), len(higher_block)), np.uint32)
    for slot, vector in vectors:
        counts[slot, : len(vector)] = vector
    if lower_block is higher_block:
        np.fill_diagonal(counts, 0)
    batches = list(_select_top_matches(counts, lower_block, higher_block, n))
    if lower_block is not higher_block:
        batches.extend(_select_top_matches(counts.T, higher_block, lower_block, n))
    return pa.Table.from_batches(batches, _TOP_MATCHES_SCHEMA).combine_chunks()


def _select_top_matches(
    counts: np.ndarray, movies: pa.StructArray, other_movies: pa.StructArray, n: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``n`` matches per row of ``counts``, a ``movies`` by ``other_movies`` matrix."""
    movie_ids, audience_sizes = (field.to_numpy() for field in movies.flatten())
    other_ids, other_audience_sizes = (
        field.to_numpy() for field in other_movies.flatten()
    )
    nonzero_slots = np.flatnonzero(counts.any(axis=1))
    for slots in np.array_split(
        nonzero_slots, pieces(len(nonzero_slots), _MOVIES_PER_BATCH)
    ):
        overlaps = counts[slots]
        cosines = overlaps / np.sqrt(
            np.outer(audience_sizes[slots].astype(float), other_audience_sizes)
        )
        row, rank, column, similarity = top_n_per_row(
            np.where(overlaps, cosines, -np.inf), n
        )
        columns = [
            movie_ids[slots[row]],
            rank,
            other_ids[column],
            overlaps[row, column],
            similarity,
        ]
        yield pa.record_batch(columns, schema=_TOP_MATCHES_SCHEMA)


def _group_positions_by_id(ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct id with the positions at which it occurs."""
    order = np.argsort(ids, kind="stable")
    unique_ids, offsets = np.unique(ids[order], return_index=True)
    return zip(unique_ids.tolist(), np.split(order, offsets[1:]))


def _pack(vectors: Iterable[_Vector], like: pa.Table) -> pa.Table:
    """Serialise each vector's non-zero slots and counts with ``like``'s block pair and shard."""
    metadata = {name: like[name][0].as_py() for name in ("block_pair", "shard")}
    rows = []
    for slot, counts in vectors:
        nonzero_slots = np.flatnonzero(counts)
        packed = (
            np.stack([nonzero_slots, counts[nonzero_slots]])
            .astype(_PACKED_DTYPE)
            .tobytes()
        )
        rows.append({"slot": slot, "counts": packed, **metadata})
    return pa.Table.from_pylist(rows, _OVERLAPS_SCHEMA)


def _sum_packed_counts(vectors: pa.Table) -> Iterator[_Vector]:
    """Unpack the count vectors and yield their sum for each movie slot."""
    packed = vectors["counts"]
    for slot, rows in _group_positions_by_id(vectors["slot"].to_numpy()):
        partials = [
            np.frombuffer(packed[row].as_buffer(), _PACKED_DTYPE).reshape(2, -1)
            for row in rows
        ]
        slots, counts = np.hstack(partials)
        yield slot, np.bincount(slots, counts).astype(np.int64)
