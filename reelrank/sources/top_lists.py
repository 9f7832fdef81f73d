"""Storage for per-user top-N recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources.tables import Warehouse

_TABLE_NAME = "recommendations"
_ENTRIES_TYPE = (
    "array<struct<place: int, movie_id: bigint, prediction: double, is_new: boolean>>"
)


class RecommendationStore:
    """Stores each user's recommendations in one row, so an upsert cannot leave stale entries."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.keyed_table(
            _TABLE_NAME,
            f"user_id bigint, entries {_ENTRIES_TYPE}, model_version bigint",
            ["user_id"],
        )

    def replace_all(self, recs: DataFrame, version: int | None) -> None:
        """Overwrite the table with one model's ``user_id, place, movie_id, prediction`` rows."""
        self.warehouse.overwrite_table(
            _TABLE_NAME, _collect_entries_per_user(recs, version)
        )

    def replace_for(
        self, users: DataFrame, recs: DataFrame, version: int | None
    ) -> None:
        """Upsert recommendations for ``users``, clearing them for any user not in ``recs``."""
        previous = (
            users.select("user_id")
            .distinct()
            .join(self.table.read(), "user_id")
            .select("user_id", F.col("entries.movie_id").alias("listed_before"))
        )
        previous_movie_ids = F.coalesce("listed_before", F.array())
        entries = F.transform(
            "entries",
            lambda entry: entry.withField(
                "is_new", ~F.array_contains(previous_movie_ids, entry["movie_id"])
            ),
        )
        updates = _collect_entries_per_user(recs, version).join(
            previous, "user_id", "full"
        )
        self.table.upsert(updates.withColumn("entries", entries))

    def read(self) -> DataFrame:
        """Return one row per recommendation.

        ``is_new`` flags movies that were not in the user's previous recommendations.
        """
        return self.table.read().select("user_id", F.inline("entries"), "model_version")


def _collect_entries_per_user(recs: DataFrame, version: int | None) -> DataFrame:
    entry = F.struct("place", "movie_id", "prediction", F.lit(False).alias("is_new"))
    return recs.groupBy("user_id").agg(
        F.sort_array(F.collect_list(entry)).alias("entries"),
        F.lit(version).cast("bigint").alias("model_version"),
    )
