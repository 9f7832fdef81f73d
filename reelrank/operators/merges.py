"""Change detection: compute only the rows that an upsert needs to write.

Target rows have an ``outcome``: ``kept`` from the initial load, or ``inserted`` or ``updated`` by
the last merge that wrote them. Merges are idempotent: replaying an input yields no changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numbers import is_finite
from reelrank.operators.cold_start import has_both_ids
from reelrank.operators.ordering import first_per_key

PAIR = ("user_id", "movie_id")

# For each user-movie pair, keep the rating that sorts highest on these columns. Nulls sort lowest.
_RATING_PRECEDENCE = ("epoch_s", "update_id", "rating")


def mark_initial_load(df: DataFrame) -> DataFrame:
    """Mark rows as not yet modified by any merge."""
    return df.withColumn("outcome", F.lit("kept"))


def get_latest_ratings(ratings_df: DataFrame) -> DataFrame:
    """Return the latest valid rating for each user-movie pair.

    Input without an ``update_id`` column is treated as historical data.
    """
    if "update_id" not in ratings_df.columns:
        ratings_df = ratings_df.withColumn("update_id", F.lit(None).cast("bigint"))
    valid_df = ratings_df.filter(has_both_ids() & is_finite("rating"))
    latest_df = first_per_key(
        valid_df, PAIR, [F.desc(name) for name in _RATING_PRECEDENCE]
    )
    return latest_df.select(*PAIR, "rating", "epoch_s", "update_id")


def detect_rating_changes(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the ratings to upsert. Late-arriving updates never overwrite newer ratings."""
    return _detect_changes(
        target_df,
        get_latest_ratings(updates_df),
        PAIR,
        _RATING_PRECEDENCE,
        lambda new, old: new > old,
    )


def detect_catalog_changes(target_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return the latest source record for each movie, if it is new or differs from the target."""
    latest_first = [F.desc("file_name"), F.desc("line_no")]
    latest_df = first_per_key(
        parsed_df.dropna(subset=["movie_id"]), ["movie_id"], latest_first
    )
    return _detect_changes(
        target_df,
        latest_df.select("movie_id", "title", "genres"),
        ["movie_id"],
        ["title", "genres"],
        lambda new, old: new != old,
    )


def _detect_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    merge_keys: Sequence[str],
    compare_cols: Sequence[str],
    should_update: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return the source rows to insert or update.

    Both inputs must have one row per key. Values are wrapped in structs for null-safe comparison.
    """
    value = F.struct(*compare_cols)
    old_value = F.col("_old")
    return (
        source_df.join(
            target_df.select(*merge_keys, value.alias("_old")), list(merge_keys), "left"
        )
        .filter(old_value.isNull() | should_update(value, old_value))
        .withColumn(
            "outcome", F.when(old_value.isNull(), "inserted").otherwise("updated")
        )
        .drop("_old")
    )
