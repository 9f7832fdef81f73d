"""Data profiling and summary statistics for ratings and related tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType, StructField

from reelrank.functions.numbers import finite_or_null
from reelrank.functions.times import utc_date
from reelrank.operators.cold_start import count_activity, has_both_ids

# Valid ratings: 0.5 to 5.0 in half-star increments.
RATING_SCALE = tuple(half_stars / 2 for half_stars in range(1, 11))

# 2^14 buckets give a standard error of about 0.8 percent.
_SKETCH_BITS = 14


def preview(
    df: DataFrame, n: int = 5, columns: Sequence[str] = (), order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or ``n`` arbitrary rows if it is empty."""
    ordered_df = df.orderBy(*order_by) if order_by else df
    return ordered_df.limit(n).select(*(columns or df.columns))


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, row_count`` for each table."""
    count_dfs = (
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, count_dfs)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Compute row, null and exact distinct counts and a control total for each column.

    The control total sums finite numbers or string lengths to detect values altered by a load.
    """
    value = F.col("value")

    def profile_field(field: StructField) -> DataFrame:
        if isinstance(field.dataType, IntegralType):
            amount = value.cast("decimal(19, 0)")
        elif isinstance(field.dataType, NumericType):
            amount = finite_or_null("value")
        else:
            amount = (
                F.length(value)
                if isinstance(field.dataType, StringType)
                else F.lit(None)
            )
        frequency = F.col("count")
        return (
            df.groupBy(df[f"`{field.name}`"].alias("value"))
            .count()
            .agg(
                F.lit(table_name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.coalesce(F.sum(frequency), F.lit(0)).alias("row_count"),
                F.coalesce(F.sum(F.when(value.isNull(), frequency)), F.lit(0)).alias(
                    "null_count"
                ),
                F.count(value).alias("distinct_count"),
                F.sum(amount * frequency).cast("double").alias("total"),
            )
        )

    return reduce(DataFrame.unionByName, map(profile_field, df.schema))


def rating_defects(ratings_df: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Return a single row counting each type of data quality issue in the raw ratings.

    Ratings are aggregated by distinct row, then user-movie pair, then movie. Duplicates are
    counted at each level, and only one row per movie is joined to the catalog.
    """

    def overflows_int32(name: str) -> Column:
        return ~F.col(name).between(-(2**31), 2**31 - 1)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("total_rows")))

    def sum_columns(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    distinct_df = ratings_df.groupBy("user_id", "movie_id", "rating", "epoch_s").agg(
        F.count("*").alias("total_rows")
    )
    pair_counts_df = distinct_df.groupBy("user_id", "movie_id").agg(
        *sum_columns("total_rows"),
        count_rows_where(F.col("rating").isNull()).alias("null_rating_rows"),
        count_rows_where(~F.col("rating").isin(*RATING_SCALE)).alias("off_scale_rows"),
        count_rows_where(F.coalesce("epoch_s", F.lit(0)) == 0).alias("no_time_rows"),
        F.sum(F.col("total_rows") - 1).alias("repeated_rows"),
    )
    movie_counts_df = pair_counts_df.groupBy("movie_id").agg(
        *sum_columns(*pair_counts_df.columns[2:]),
        count_rows_where(F.col("user_id").isNull()).alias("null_user_rows"),
        count_rows_where(
            overflows_int32("user_id") | overflows_int32("movie_id")
        ).alias("wide_id_rows"),
        F.sum(F.when(has_both_ids(), F.col("total_rows") - 1)).alias(
            "repeated_pair_rows"
        ),
    )
    has_movie_id = F.col("movie_id").isNotNull()
    totals = {
        "total_rows": F.sum("total_rows"),
        "null_user_rows": F.sum("null_user_rows"),
        "null_movie_rows": count_rows_where(~has_movie_id),
        "null_rating_rows": F.sum("null_rating_rows"),
        "off_scale_rows": F.sum("off_scale_rows"),
        "no_time_rows": F.sum("no_time_rows"),
        "wide_id_rows": F.sum("wide_id_rows"),
        "unknown_movie_rows": count_rows_where(
            has_movie_id & F.col("is_listed").isNull()
        ),
        "repeated_rows": F.sum("repeated_rows"),
        "repeated_pair_rows": F.sum("repeated_pair_rows"),
    }
    catalog_df = movies_df.select("movie_id", F.lit(True).alias("is_listed"))
    return movie_counts_df.join(catalog_df, "movie_id", "left").agg(
        *[F.coalesce(total, F.lit(0)).alias(name) for name, total in totals.items()]
    )


def rating_stats_aggregates() -> list[Column]:
    """Build aggregates for the total row count and the mean and sample stddev of finite ratings."""
    rating = finite_or_null("rating")
    return [
        F.count("*").alias("total_ratings"),
        F.avg(rating).alias("avg_rating"),
        F.stddev_samp(rating).alias("std_rating"),
    ]


def user_stats(ratings_df: DataFrame) -> DataFrame:
    """Return ``user_id, total_ratings, avg_rating, std_rating`` for each user."""
    return ratings_df.groupBy("user_id").agg(*rating_stats_aggregates())


def top_user_stats(stats_df: DataFrame, k: int = 10) -> DataFrame:
    """Rank the top ``k`` users by ``total_ratings``, breaking ties by ascending user ID."""
    order_by = [F.desc("total_ratings"), F.asc("user_id")]
    # The unpartitioned window is safe because it runs after the limit, on at most k rows.
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return stats_df.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def most_active_users(counts_df: DataFrame, k: int = 10) -> DataFrame:
    """Return ``place, user_id, total_ratings`` for the top ``k`` users, given one row per user."""
    return top_user_stats(counts_df.select("user_id", "total_ratings"), k)


def rating_distribution(ratings_df: DataFrame) -> DataFrame:
    """Return ``rating, row_count`` for each distinct rating, including null."""
    return ratings_df.groupBy("rating").agg(F.count("*").alias("row_count"))


def distinct_summary(silver_df: DataFrame) -> DataFrame:
    """Return a single row with ``silver_rows`` and the exact ``user_count`` and ``movie_count``."""
    is_user = F.col("kind") == "user"
    return count_activity(silver_df).agg(
        F.coalesce(F.sum(F.when(is_user, F.col("raw_rows"))), F.lit(0)).alias(
            "silver_rows"
        ),
        F.count_if(is_user).alias("user_count"),
        F.count_if(~is_user).alias("movie_count"),
    )


def cold_start_filter_summary(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Return a single-row summary of the data removed and retained by the cold-start filter."""
    bronze_count_df = bronze_df.agg(F.count("*").alias("bronze_rows"))
    combined_df = bronze_count_df.unionByName(
        distinct_summary(silver_df), allowMissingColumns=True
    )
    removed_count = F.col("bronze_rows") - F.col("silver_rows")
    return combined_df.agg(
        *[F.max(name).alias(name) for name in combined_df.columns]
    ).select(
        "bronze_rows",
        "silver_rows",
        removed_count.alias("removed_rows"),
        F.bround(F.try_divide(removed_count * 100, "bronze_rows"), 1).alias(
            "removed_pct"
        ),
        "user_count",
        "movie_count",
    )


def movie_profile(
    movies_df: DataFrame, ratings_df: DataFrame, tags_df: DataFrame
) -> DataFrame:
    """Compute the rater count, mean rating and most frequent tag for each catalog movie.

    Tags are trimmed and lowercased before comparison. Both fact tables are aggregated before the
    join to avoid skew from popular movies.
    """
    rating_stats_df = ratings_df.groupBy("movie_id").agg(
        F.count("*").alias("rating_rows"),
        F.count_distinct("user_id").alias("rater_count"),
        F.avg(finite_or_null("rating")).alias("avg_rating"),
    )
    tag_stats_df = (
        tags_df.select("movie_id", F.lower(F.trim("tag")).alias("tag"))
        .filter(F.col("tag") != "")
        .groupBy("movie_id", "tag")
        .count()
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("tag_count"),
            F.min_by("tag", F.struct(-F.col("count"), "tag")).alias("top_tag"),
        )
    )
    return (
        movies_df.select("movie_id", "title")
        .join(rating_stats_df, "movie_id", "left")
        .join(tag_stats_df, "movie_id", "left")
        .fillna(0, ["rating_rows", "rater_count", "tag_count"])
    )


def monthly_distinct_estimates(ratings_df: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct users, movies and pairs per UTC month and overall.

    The table is scanned once: the ``all`` row is the union of the monthly HyperLogLog sketches.
    """
    sketch_cols = {
        "user_count": F.col("user_id"),
        "movie_count": F.col("movie_id"),
        "pair_count": F.when(has_both_ids(), F.xxhash64("user_id", "movie_id")),
    }
    monthly_df = ratings_df.groupBy(
        F.trunc(utc_date(F.col("epoch_s")), "month").alias("period")
    ).agg(
        F.count("*").alias("row_count"),
        *[
            F.hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in sketch_cols.items()
        ],
    )
    overall_df = monthly_df.agg(
        F.lit("all").alias("period"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *[F.hll_union_agg(name).alias(name) for name in sketch_cols],
    )
    return (
        monthly_df.withColumn(
            "period", F.coalesce(F.date_format("period", "yyyy-MM"), F.lit("unknown"))
        )
        .unionByName(overall_df)
        .withColumns({name: F.hll_sketch_estimate(name) for name in sketch_cols})
    )


def activity_quantiles(
    ratings_df: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of row counts per user and per movie, within 0.01 percent rank error."""
    estimates = F.percentile_approx(
        "raw_rows", [pct / 100 for pct in percentiles], 10_000
    )
    return (
        count_activity(ratings_df)
        .groupBy("kind")
        .agg(F.count("*").alias("id_count"), estimates.alias("rating_rows"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select("kind", "id_count", F.inline(F.arrays_zip("pct", "rating_rows")))
        .select("kind", "pct", "id_count", "rating_rows")
    )
