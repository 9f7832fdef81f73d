"""Nearest-neighbour search over factor vectors using cosine similarity."""

from __future__ import annotations

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.vectors import rounded_score, squared_norm
from reelrank.limits import MAX_TASKS, Limits, pieces
from reelrank.literals import create_literal_df
from reelrank.operators.inner_product import (
    Vectors,
    merge_tiles,
    search_tiles,
    top_inner_products,
)
from reelrank.operators.joins import VALUE_BYTES, Lookup, join_lookup
from reelrank.operators.ordering import top_n
from reelrank.operators.tiles import (
    as_lists,
    as_matrix,
    repartition_by_tile,
    explode_block_ids,
)
from reelrank.scratch import checkpoint, checkpoint_and_count, checkpoint_measured

log = logging.getLogger(__name__)

_PILOT_QUERIES = 400
_MIN_MEAN_CELL_SIZE = 32
_MAX_CENTRE_BYTES = 256 * 1024 * 1024
_SAMPLE_MARGIN = 64
_SCORES_PER_CHUNK = 1_000_000


def find_exact_neighbours(vectors_df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """Return each vector's ``n`` nearest neighbours as ``<key>, place, similar_id, similarity``.

    Self-matches are excluded, as are zero vectors, whose cosine similarity is undefined. Ties are
    broken by ascending ID.
    """
    normalised_df, count = checkpoint_and_count(normalise_vectors(vectors_df, key))
    return _search(normalised_df, count, normalised_df, count, n).toDF(
        key, "place", "similar_id", "similarity"
    )


def find_approximate_neighbours(
    vectors_df: DataFrame, key: str, n: int = 10, recall: float = 0.9
) -> DataFrame:
    """Approximate :func:`find_exact_neighbours` to a target ``recall`` at much lower cost.

    Uses an inverted file (IVF) index: vectors are assigned to cells around about ``sqrt(count)``
    sampled centroids, and each query probes only its nearest cells. The probe count is calibrated
    against the exact neighbours of a pilot sample.
    """
    rounded_features = F.transform("features", rounded_score)
    normalised_df, metrics = checkpoint_measured(
        normalise_vectors(vectors_df, key),
        count=F.count("*"),
        rank=F.max(F.size("features")),
    )
    if not metrics["count"]:
        schema = f"`{key}` bigint, place int, similar_id bigint, similarity double"
        return create_literal_df(vectors_df.sparkSession, schema, [])
    # Among duplicate unit vectors, only those with the lowest IDs can be returned as neighbours.
    is_first = F.col("place") == 1
    candidates_df, distinct_metrics = checkpoint_measured(
        top_n(
            normalised_df.withColumn("point", rounded_features),
            ["point"],
            ["id"],
            n + 1,
        ),
        count=F.count_if(is_first),
    )
    centroids = _sample_centres(
        candidates_df.filter(is_first), distinct_metrics["count"], metrics["rank"]
    )
    candidates_df = _with_nearest_cells(candidates_df, centroids, 1).withColumn(
        "cell", F.col("cells")[0]
    )
    candidate_counts = _cell_sizes(candidates_df, len(centroids))

    pilot_df = checkpoint(
        _sample(normalised_df, metrics["count"], _PILOT_QUERIES, seed=2)
    )
    probe_count = _estimate_probe_count(
        pilot_df, candidates_df, centroids, candidate_counts, n, recall
    )
    log.info("searching %d of %d cells per vector", probe_count, len(centroids))
    queries_df = _with_nearest_cells(
        normalised_df, centroids, probe_count, usable=candidate_counts > 0
    )
    queries_df = queries_df.withColumn("cell", F.explode("cells"))
    matches_df = _search_cells(
        queries_df,
        _cell_sizes(queries_df, len(centroids)),
        candidates_df,
        candidate_counts,
        n,
    )
    return matches_df.toDF(key, "place", "similar_id", "similarity")


def normalise_vectors(vectors_df: DataFrame, key: str) -> DataFrame:
    """Return L2-normalised ``id, features``, so that dot products equal cosine similarities.

    Zero vectors are dropped.
    """
    norms = F.array_repeat(F.sqrt(squared_norm("features")), F.size("features"))
    return vectors_df.filter(F.exists("features", lambda x: x != 0)).select(
        F.col(key).cast("bigint").alias("id"),
        F.zip_with("features", norms, lambda x, norm: x / norm).alias("features"),
    )


def _search(
    queries_df: DataFrame,
    query_count: int,
    candidates_df: DataFrame,
    candidate_count: int,
    n: int,
) -> DataFrame:
    candidates = Vectors(
        candidates_df.withColumnRenamed("id", "similar_id"),
        "similar_id",
        candidate_count,
    )
    self_pairs_df = queries_df.select("id", F.col("id").alias("similar_id"))
    return top_inner_products(
        Vectors(queries_df, "id", query_count), candidates, n, self_pairs_df
    )


def _sample(
    vectors_df: DataFrame, row_count: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample the ``sample_size`` rows with the lowest hashes, prefiltering to reduce sort cost."""
    hash_bucket = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(row_count, 1)))
    prefiltered_df = vectors_df.filter(hash_bucket < 2 * sample_size + _SAMPLE_MARGIN)
    return (
        prefiltered_df.orderBy(hash_bucket, "id")
        .limit(sample_size)
        .select("id", "features")
    )


def _sample_centres(vectors_df: DataFrame, row_count: int, rank: int) -> np.ndarray:
    """Sample centroids that follow the data distribution. Only ``row_count`` sets their number."""
    centroid_count = max(
        1, min(math.isqrt(row_count), row_count // _MIN_MEAN_CELL_SIZE)
    )
    if centroid_count * rank * VALUE_BYTES > _MAX_CENTRE_BYTES:
        raise ValueError(
            f"{centroid_count} centres of length {rank} are too large to broadcast"
        )
    return as_matrix(
        _sample(vectors_df, row_count, centroid_count, seed=1).toArrow()["features"]
    )


def _with_nearest_cells(
    vectors_df: DataFrame,
    centroids: np.ndarray,
    probe_count: int,
    usable: np.ndarray | None = None,
) -> DataFrame:
    """Checkpoint ``id, features`` with each vector's ``probe_count`` nearest usable ``cells``."""
    cell_ids = np.arange(len(centroids), dtype=np.int32)
    if usable is not None:
        cell_ids = cell_ids[usable]
        centroids = centroids[usable]
    broadcast_centroids = vectors_df.sparkSession.sparkContext.broadcast(
        (cell_ids, centroids)
    )

    @F.arrow_udf("array<int>")
    def find_nearest_cells(features: pa.Array) -> pa.Array:
        centroid_ids, centroid_matrix = broadcast_centroids.value
        chunk_count = pieces(len(features) * len(centroid_ids), _SCORES_PER_CHUNK)
        indices = [
            np.argpartition(chunk @ centroid_matrix.T, -probe_count, axis=1)[
                :, -probe_count:
            ].flatten()
            for chunk in np.array_split(as_matrix(features), chunk_count)
        ]
        return as_lists(
            centroid_ids[np.concatenate(indices)], np.full(len(features), probe_count)
        )

    return checkpoint(
        vectors_df.select(
            "id", "features", find_nearest_cells("features").alias("cells")
        )
    )


def _cell_sizes(df: DataFrame, cell_count: int) -> np.ndarray:
    counts = df.groupBy("cell").count().toArrow()
    sizes = np.zeros(cell_count, dtype=np.int64)
    sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return sizes


def _estimate_probe_count(
    pilot_df: DataFrame,
    candidates_df: DataFrame,
    centroids: np.ndarray,
    candidate_counts: np.ndarray,
    n: int,
    recall: float,
) -> int:
    """Return the fewest probes that reach ``recall`` on the pilot and always fill the top ``n``."""
    ground_truth = _search(
        pilot_df, _PILOT_QUERIES, candidates_df, int(candidate_counts.sum()), n
    )
    ground_truth = Lookup.counted(
        ground_truth.select("id", "similar_id"), _PILOT_QUERIES * n, 2
    )
    assignments_df = candidates_df.select(F.col("id").alias("similar_id"), "cell")
    neighbour_cells_df = (
        join_lookup(assignments_df, ground_truth, "similar_id")
        .groupBy("id")
        .agg(F.collect_list("cell"))
    )
    cell_ranks = []
    for _, features, cells in pilot_df.join(neighbour_cells_df, "id").collect():
        scores = centroids @ features
        cell_ranks += [
            np.count_nonzero(scores[candidate_counts > 0] >= scores[c]) for c in cells
        ]
    probes_for_recall = np.quantile(cell_ranks or [1], recall, method="higher")
    sorted_cell_sizes = np.sort(candidate_counts[candidate_counts > 0])
    probes_for_top_n = np.searchsorted(np.cumsum(sorted_cell_sizes), n + 1) + 1
    return int(min(max(probes_for_recall, probes_for_top_n), len(sorted_cell_sizes)))


def _search_cells(
    queries_df: DataFrame,
    query_counts: np.ndarray,
    candidates_df: DataFrame,
    candidate_counts: np.ndarray,
    n: int,
) -> DataFrame:
    """Search within each ``cell``, splitting large cells into tiles as in the exact search."""
    spark = queries_df.sparkSession
    limits = Limits.of(spark)
    stripes, columns = (
        sizes // limits.block_size + 1 for sizes in (query_counts, candidate_counts)
    )
    end_offsets = np.cumsum(stripes * columns)
    grid = {
        "cell": np.arange(len(end_offsets)),
        "first": end_offsets - stripes * columns,
        "stripes": stripes,
        "columns": columns,
    }
    grid_table = pa.table(
        {name: values.astype(np.int32) for name, values in grid.items()}
    )
    grid_lookup = Lookup.counted(
        spark.createDataFrame(grid_table), len(end_offsets), len(grid)
    )
    tile_id = (
        F.col("first") + F.col("stripe") * F.col("columns") + F.col("column")
    ).alias("tile")
    query_tiles_df = (
        join_lookup(queries_df, grid_lookup, "cell")
        .withColumn("stripe", F.pmod(F.hash("id"), "stripes"))
        .withColumn("column", explode_block_ids(F.col("columns")))
        .select(
            tile_id,
            F.col("id").alias("query_id"),
            "features",
            F.array("id").alias("excluded"),
        )
    )
    candidate_tiles_df = (
        join_lookup(candidates_df, grid_lookup, "cell")
        .withColumn("stripe", explode_block_ids(F.col("stripes")))
        .withColumn("column", F.pmod(F.hash("id"), "columns"))
        .select(tile_id, F.col("id").alias("candidate_id"), "features")
    )
    task_count = min(
        max(limits.cores, pieces(int(query_counts.sum()), limits.block_size)), MAX_TASKS
    )
    tile_dfs = [
        repartition_by_tile(df, int(end_offsets[-1]), task_count)
        for df in (query_tiles_df, candidate_tiles_df)
    ]
    return merge_tiles(search_tiles(*tile_dfs, n), n)
