"""Impute vectors for cold-start movies from movies with similar genres and tags.

A genre is shared by much of the catalog, so joining movies on their terms would approach a cross
join. Blocks of movies are compared in NumPy instead, and only the top matches are emitted as rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.limits import Limits, pieces
from reelrank.model import FactorModel
from reelrank.operators.inner_product import MATCHES_SCHEMA, merge_tiles
from reelrank.operators.joins import Lookup, join_lookup
from reelrank.operators.scoring import vector_lookup
from reelrank.operators.tiles import (
    hash_to_block,
    repartition_by_tile,
    replicate_per_block,
    map_tiles,
)
from reelrank.scratch import checkpoint, checkpoint_measured


def impute_movie_vectors(
    movies: DataFrame, tags: DataFrame, model: FactorModel, n: int = 10
) -> DataFrame:
    """Return ``movie_id, term_count, donor_ids, features`` for catalog movies without a vector.

    The donors are the ``n`` catalog movies with a vector whose term sets have the highest Jaccard
    similarity above 0, in descending order, with ties broken by the lower id. ``features`` is the
    mean of their vectors, or null if there are no donors.
    """
    model_movies = model.movies.select("movie_id", F.lit(True).alias("is_donor"))
    catalog = Lookup.measure(
        movies.select("movie_id").join(model_movies, "movie_id", "left").fillna(False)
    )
    terms = checkpoint(
        join_lookup(extract_movie_terms(movies, tags), catalog, "movie_id")
    )
    term_counts = Lookup.measure(
        terms.groupBy("movie_id").agg(F.count("*").alias("term_count"))
    )
    matches = _find_nearest_donors(join_lookup(terms, term_counts, "movie_id"), n)

    vectors = vector_lookup(model, "movie").renamed("candidate_id", "features")
    donor_struct = F.struct("place", "candidate_id", "features")
    donors = (
        join_lookup(matches, vectors, "candidate_id")
        .groupBy(F.col("query_id").alias("movie_id"))
        .agg(F.sort_array(F.collect_list(donor_struct)).alias("donors"))
    )
    vector_sum = F.aggregate(
        "donors.features",
        F.array_repeat(F.lit(0.0), model.shape.rank),
        lambda acc, vector: F.zip_with(acc, vector, lambda a, b: a + b),
    )
    cold_movies = catalog.rows.filter(~F.col("is_donor"))
    return (
        cold_movies.join(term_counts.rows, "movie_id", "left")
        .join(donors, "movie_id", "left")
        .select(
            "movie_id",
            F.coalesce("term_count", F.lit(0)).alias("term_count"),
            F.coalesce("donors.candidate_id", F.array()).alias("donor_ids"),
            F.transform(vector_sum, lambda x: x / F.size("donors")).alias("features"),
        )
    )


def extract_movie_terms(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Return distinct ``movie_id, term`` rows from genres and tags, lowercased and trimmed."""
    genres = movies.select("movie_id", F.explode(F.split("genres", r"\|")).alias("tag"))
    terms = genres.union(tags.select("movie_id", "tag"))
    terms = terms.select("movie_id", F.lower(F.trim("tag")).alias("term"))
    return terms.filter(F.col("term") != "").distinct()


def _find_nearest_donors(terms: DataFrame, n: int) -> DataFrame:
    """Find each cold-start movie's top ``n`` donors. Only terms found on both sides are tiled."""
    is_donor = F.col("is_donor")
    term_flags = terms.groupBy("term").agg(
        (F.max(is_donor) & ~F.min(is_donor)).alias("is_shared")
    )
    shared_terms, row_counts = checkpoint_measured(
        join_lookup(
            terms, Lookup.measure(term_flags.filter("is_shared")), "term", "left_semi"
        ),
        donors=F.count_if(is_donor),
        lacking=F.count_if(~is_donor),
    )
    limits = Limits.of(terms.sparkSession)
    num_donor_blocks = pieces(row_counts["donors"], limits.hot_key_rows)
    num_query_blocks = max(
        pieces(row_counts["lacking"], limits.hot_key_rows),
        pieces(limits.cores, num_donor_blocks),
    )
    query_tiles = replicate_per_block(
        shared_terms.filter(~is_donor), "column", num_donor_blocks, "movie_id"
    ).withColumn(
        "tile",
        hash_to_block("movie_id", num_query_blocks) * num_donor_blocks
        + F.col("column"),
    )
    donor_tiles = replicate_per_block(
        shared_terms.filter(is_donor), "stripe", num_query_blocks, "movie_id"
    ).withColumn(
        "tile",
        F.col("stripe") * num_donor_blocks
        + hash_to_block("movie_id", num_donor_blocks),
    )

    def search(query_rows: pa.Table, donor_rows: pa.Table) -> pa.Table:
        return _search_tile(query_rows, donor_rows, n)

    tiles = [
        repartition_by_tile(df, num_query_blocks * num_donor_blocks)
        for df in (query_tiles, donor_tiles)
    ]
    return merge_tiles(map_tiles(*tiles, search, MATCHES_SCHEMA), n)


def _search_tile(queries: pa.Table, donors: pa.Table, n: int) -> pa.Table:
    """Rank donors by Jaccard similarity, one query movie at a time, using an inverted index."""
    if not queries.num_rows or not donors.num_rows:
        return MATCHES_SCHEMA.empty_table()
    queries = queries.sort_by("movie_id")
    all_terms = pa.concat_arrays(
        [table["term"].combine_chunks() for table in (donors, queries)]
    )
    donor_terms, query_terms = np.split(
        all_terms.dictionary_encode().indices.to_numpy(), [donors.num_rows]
    )
    donor_ids, first_rows, donor_indices = np.unique(
        donors["movie_id"].to_numpy(), return_index=True, return_inverse=True
    )
    donor_term_counts = donors["term_count"].to_numpy()[first_rows]
    order = np.argsort(donor_terms)
    inverted_index = np.split(
        donor_indices[order],
        np.cumsum(np.bincount(donor_terms, minlength=query_terms.max())),
    )

    movie_ids, offsets = np.unique(queries["movie_id"].to_numpy(), return_index=True)
    term_counts = queries["term_count"].to_numpy()[offsets]
    matches = []
    for movie_id, term_count, terms in zip(
        movie_ids, term_counts, np.split(query_terms, offsets[1:])
    ):
        overlaps = np.bincount(np.concatenate([inverted_index[term] for term in terms]))
        candidates = np.flatnonzero(overlaps)
        similarity = overlaps[candidates] / (
            term_count + donor_term_counts[candidates] - overlaps[candidates]
        )
        top_indices = np.argsort(-similarity, kind="stable")[:n]
        query_ids = np.full_like(top_indices, movie_id)
        ranks = np.arange(1, len(top_indices) + 1)
        matches.append(
            (
                query_ids,
                ranks,
                donor_ids[candidates[top_indices]],
                similarity[top_indices],
            )
        )
    return pa.table(
        [np.concatenate(chunks) for chunks in zip(*matches)], schema=MATCHES_SCHEMA
    )
