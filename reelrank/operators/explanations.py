"""Generate "because you liked ..." explanations for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.vectors import dot, rounded_score
from reelrank.limits import Limits, pieces, estimate_sort_partitions
from reelrank.model import FactorModel
from reelrank.operators.evaluation import LIKED_RATINGS
from reelrank.operators.joins import Lookup, join_lookup
from reelrank.operators.neighbours import normalise_vectors
from reelrank.operators.ordering import first_per_key
from reelrank.operators.tiles import hash_to_block
from reelrank.scratch import checkpoint_and_count


def explain(
    recommendations: DataFrame, ratings: DataFrame, model: FactorModel
) -> DataFrame:
    """Add the user's most similar liked movie to each recommendation as ``liked_id, similarity``.

    Both are null if the user has liked no movie that has a vector. Recommendation lists are short,
    so the cost is linear in the number of liked movies. These are repartitioned according to the
    number of comparisons they will produce, so that each task sorts a bounded number of rows.
    """
    recs_lookup = Lookup.measure(recommendations)
    unit_vectors = Lookup.measure(normalise_vectors(model.movies, "movie_id"))
    liked = ratings.filter(F.col("rating").between(*LIKED_RATINGS))
    candidates, liked_count = checkpoint_and_count(
        liked.select("user_id", F.col("movie_id").alias("liked_id")).distinct()
    )
    spark = ratings.sparkSession
    partition_keys = ["user_id"]
    max_list_size = (
        recs_lookup.rows.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    )
    num_blocks = pieces(unit_vectors.row_count, Limits.of(spark).hot_key_rows)
    if num_blocks > 1 and recs_lookup.can_be_broadcast():
        # Only a shuffle join handles user skew on its own, so salt the key for a broadcast join.
        partition_keys.append(hash_to_block("liked_id", num_blocks))
    repartitioned = candidates.repartition(
        estimate_sort_partitions(spark, liked_count * max_list_size), *partition_keys
    )
    candidates = join_lookup(
        repartitioned, recs_lookup, "user_id", key_source=candidates
    )
    for prefix in ("liked", "movie"):
        candidates = join_lookup(
            candidates,
            unit_vectors.renamed(f"{prefix}_id", f"{prefix}_unit"),
            f"{prefix}_id",
        )
    similarity = rounded_score(dot("liked_unit", "movie_unit", model.shape.rank))
    join_keys = ["user_id", "place"]
    most_similar = first_per_key(
        candidates.select(*join_keys, "liked_id", similarity.alias("similarity")),
        join_keys,
        [F.desc("similarity"), "liked_id"],
    )
    return recs_lookup.rows.join(most_similar, join_keys, "left")
