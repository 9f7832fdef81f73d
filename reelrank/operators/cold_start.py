"""Cold-start filtering of users and movies with too few ratings to be modelled."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numbers import bucketize
from reelrank.functions.times import utc_time
from reelrank.literals import create_literal_df
from reelrank.operators.joins import Lookup, join_lookup
from reelrank.scratch import checkpoint_measured

KINDS = ("user", "movie")


@dataclass(frozen=True)
class Thresholds:
    """Minimum rating counts for a user or movie to be considered active."""

    min_user: int = 5
    min_movie: int = 10

    def minimum(self) -> Column:
        """Return the threshold for the row's ``kind``."""
        return F.when(F.col("kind") == "user", self.min_user).otherwise(self.min_movie)

    def is_met(self) -> Column:
        """Return whether a :func:`count_activity` row meets its threshold."""
        return F.col("raw_rows") >= self.minimum()


def opposite_kind(kind: str) -> str:
    """Return ``movie`` for ``user``, and vice versa."""
    return "movie" if kind == "user" else "user"


def has_both_ids() -> Column:
    return F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()


def convert_epoch(ratings: DataFrame) -> DataFrame:
    """Convert ``epoch_s`` to a UTC timestamp and rename it to ``rated_at``."""
    converted = ratings.withColumn("epoch_s", utc_time(F.col("epoch_s")))
    return converted.withColumnRenamed("epoch_s", "rated_at")


def aggregate_per_entity(ratings: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate ratings by ``kind, entity_id`` for every non-null user and movie in one scan."""
    return (
        ratings.select(
            "*", F.posexplode(F.array("user_id", "movie_id")).alias("kind", "entity_id")
        )
        .filter(F.col("entity_id").isNotNull())
        .groupBy("kind", "entity_id")
        .agg(*aggregates)
        .withColumn("kind", F.when(F.col("kind") == 0, "user").otherwise("movie"))
    )


def count_activity(ratings: DataFrame) -> DataFrame:
    """Return ``kind, entity_id, raw_rows``; duplicates and rows with other null columns count."""
    return aggregate_per_entity(ratings, F.count("*").alias("raw_rows"))


def filter_by_kind(entities: DataFrame, kind: str) -> DataFrame:
    """Filter :func:`aggregate_per_entity` output to one ``kind``, keyed by ``<kind>_id``."""
    filtered = entities.filter(F.col("kind") == kind).drop("kind")
    return filtered.withColumnRenamed("entity_id", f"{kind}_id")


def join_entities(
    df: DataFrame, entities: DataFrame, metric: str, how: str = "inner"
) -> DataFrame:
    """Join an :func:`aggregate_per_entity` metric as ``user_<metric>`` and ``movie_<metric>``."""
    checkpointed, counts = checkpoint_measured(
        entities.select("kind", "entity_id", metric),
        **{kind: F.count_if(F.col("kind") == kind) for kind in KINDS},
    )
    for kind in KINDS:
        metric_values = filter_by_kind(checkpointed, kind).withColumnRenamed(
            metric, f"{kind}_{metric}"
        )
        df = join_lookup(
            df, Lookup.counted(metric_values, counts[kind], 2), f"{kind}_id", how
        )
    return df


def cold_start_filter(
    ratings: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Build the silver ratings by keeping rows whose user and movie are both active.

    Counts are computed once on the unfiltered table, so a retained user or movie can end up below
    its threshold. Semi-joins the active ids or anti-joins the inactive ids, whichever are fewer.
    """
    group_filters = {
        f"{kind}_{is_active}": (F.col("kind") == kind)
        & (thresholds.is_met() == is_active)
        for kind, is_active in product(KINDS, (True, False))
    }
    activity, group_sizes = checkpoint_measured(
        count_activity(ratings),
        **{name: F.count_if(condition) for name, condition in group_filters.items()},
    )
    filtered = ratings.filter(has_both_ids())
    for kind in KINDS:
        use_active = group_sizes[f"{kind}_True"] < group_sizes[f"{kind}_False"]
        group = f"{kind}_{use_active}"
        ids = activity.filter(group_filters[group]).select(
            F.col("entity_id").alias(f"{kind}_id")
        )
        how = "left_semi" if use_active else "left_anti"
        filtered = join_lookup(
            filtered, Lookup.counted(ids, group_sizes[group], 1), f"{kind}_id", how
        )
    return filtered


def activity_report(
    ratings: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Report each user's and movie's active status and row counts before and after filtering."""
    silver_counts = aggregate_per_entity(
        cold_start_filter(ratings, thresholds), F.count("*").alias("kept")
    )
    return (
        count_activity(ratings)
        .join(silver_counts, ["kind", "entity_id"], "left")
        .select(
            "kind",
            "entity_id",
            "raw_rows",
            thresholds.is_met().alias("is_active"),
            F.coalesce("kept", F.lit(0)).alias("silver_rows"),
        )
    )


def sweep_thresholds(
    ratings: DataFrame, user_thresholds: Sequence[int], movie_thresholds: Sequence[int]
) -> DataFrame:
    """Count the rows, users and movies retained by each combination of thresholds.

    Instead of running the filter per combination, each row, user and movie is counted under the
    strictest thresholds it meets. That small aggregate is then rolled up to all lower thresholds.
    """
    level = F.when(
        F.col("kind") == "user", bucketize(F.col("raw_rows"), tuple(user_thresholds))
    ).otherwise(bucketize(F.col("raw_rows"), tuple(movie_thresholds)))
    level_columns = ["user_level", "movie_level"]
    bucketed_ratings = join_entities(
        ratings, count_activity(ratings).withColumn("level", level).dropna(), "level"
    )
    user_row_counts = bucketed_ratings.groupBy("user_id", *level_columns).agg(
        F.count("*").alias("kept_rows")
    )
    users = user_row_counts.groupBy("user_id", "user_level").agg(
        F.max("movie_level").alias("movie_level"),
        F.sign(F.sum("kept_rows")).alias("user_count"),
    )
    movies = bucketed_ratings.groupBy("movie_id", "movie_level").agg(
        F.max("user_level").alias("user_level"), F.lit(1).alias("movie_count")
    )
    totals = [
        F.coalesce(F.sum(F.col(name).cast("bigint")), F.lit(0)).alias(name)
        for name in ("kept_rows", "user_count", "movie_count")
    ]

    def explode_met_thresholds(thresholds: Sequence[int], level_column: str) -> Column:
        return F.explode(
            F.filter(
                F.lit(list(thresholds)),
                lambda threshold: threshold <= F.col(level_column),
            )
        )

    def union_all(*dfs: DataFrame) -> DataFrame:
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )

    threshold_counts = (
        union_all(user_row_counts, users, movies)
        .groupBy(*level_columns)
        .agg(*totals)
        .withColumn("min_user", explode_met_thresholds(user_thresholds, "user_level"))
        .withColumn(
            "min_movie", explode_met_thresholds(movie_thresholds, "movie_level")
        )
    )
    grid = create_literal_df(
        ratings.sparkSession,
        "min_user int, min_movie int",
        (
            {"min_user": u, "min_movie": m}
            for u, m in product(user_thresholds, movie_thresholds)
        ),
    )
    return (
        union_all(threshold_counts, grid).groupBy("min_user", "min_movie").agg(*totals)
    )
