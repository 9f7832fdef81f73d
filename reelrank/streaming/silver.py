"""Incremental cold-start filtering for the silver tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numbers import finite_or_null
from reelrank.literals import create_literal_df
from reelrank.operators.cold_start import (
    Thresholds,
    count_activity,
    convert_epoch,
    has_both_ids,
    join_entities,
)
from reelrank.operators.profiling import rating_stats_aggregates
from reelrank.scratch import checkpoint
from reelrank.sources.bronze import RawTable
from reelrank.sources.folders import Folder
from reelrank.sources.tables import KeyedTable, Warehouse
from reelrank.streaming.job import StreamJob

SILVER_RATINGS = "silver_ratings"
SILVER_USER_STATS = "silver_user_stats"

_RATING_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz"
)
_USER_STATS_SCHEMA = (
    "user_id bigint, total_ratings bigint, avg_rating double, std_rating double"
)
_MOMENTS_SCHEMA = f"{_USER_STATS_SCHEMA}, finite_ratings bigint"
_COUNTS_SCHEMA = "kind string, entity_id bigint, raw_rows bigint, activated_in string"
_PENDING_SCHEMA = "user_id bigint, movie_id bigint, rows array<struct<rating double, rated_at timestamp_ntz>>"
_PAIR_KEYS = ["user_id", "movie_id"]
_ENTITY_KEYS = ["kind", "entity_id"]


class IncrementalSilver:
    """Incrementally updates ``silver_ratings`` and ``silver_user_stats`` from the raw ratings.

    The raw table is read as a file stream, so each row is processed once, whichever job wrote it.
    Counts never decrease, so silver ratings are append-only. Each batch uses the stored counts and
    all rows ever buffered as pending; an id buffers fewer rows than its threshold. Earlier
    ratings are reprocessed only after the raw or silver ratings table has been overwritten.
    """

    def __init__(self, warehouse: Warehouse, thresholds: Thresholds = Thresholds()):
        self.warehouse = warehouse
        self.thresholds = thresholds
        self._raw = RawTable(warehouse, "ratings").table
        self._ratings = warehouse.table(
            SILVER_RATINGS, f"{_RATING_SCHEMA}, had_waited boolean"
        )
        state_dir = self._ratings.folder / "_state"
        self._counts = KeyedTable(state_dir / "counts", _COUNTS_SCHEMA, _ENTITY_KEYS)
        self._held = KeyedTable(state_dir / "held", _PENDING_SCHEMA, _PAIR_KEYS)
        self._moments = KeyedTable(state_dir / "users", _MOMENTS_SCHEMA, ["user_id"])
        self._labels: list[str] = []

    def follow(self) -> StreamJob:
        """Build the streaming job from the raw table to silver."""
        raw_stream = self._raw.stream()
        checkpoint_dir = self._progress()
        return StreamJob(
            raw_stream,
            self._ratings,
            self._add,
            checkpoint=checkpoint_dir,
            has_state=False,
        )

    def catch_up(self) -> DataFrame:
        """Process all available raw ratings and return the rows appended to silver.

        ``had_waited`` flags rows that were buffered by an earlier batch.
        """
        self._labels = []
        self.follow().catch_up()
        template_df = self.warehouse.read_table(SILVER_RATINGS).withColumn(
            "had_waited", F.lit(False)
        )
        batch_dfs = (
            self._ratings.batch(batch_label).read() for batch_label in self._labels
        )
        return reduce(DataFrame.union, batch_dfs, template_df.limit(0))

    def _progress(self) -> Folder:
        """Return the stream's checkpoint directory, resetting silver if there is no valid one.

        Both the raw and silver tables record its name, so overwriting either invalidates it.
        """
        silver_dir, raw_dir = (
            table.folder / "_progress" for table in (self._ratings, self._raw)
        )
        prefix = f"{self.thresholds.min_user}-{self.thresholds.min_movie}-"
        for name in silver_dir.names():
            if name.startswith(prefix) and (raw_dir / name).exists():
                return silver_dir / name
        for table, schema in (
            (SILVER_RATINGS, _RATING_SCHEMA),
            (SILVER_USER_STATS, _USER_STATS_SCHEMA),
        ):
            self.warehouse.overwrite_table(
                table, create_literal_df(self.warehouse.spark, schema, [])
            )
        name = prefix + uuid.uuid4().hex
        (silver_dir / name).make()
        (raw_dir / name).make()
        return silver_dir / name

    def _add(self, batch_df: DataFrame, batch_label: str) -> None:
        """Update activity counts and release rows whose user and movie now meet their thresholds.

        Steps already committed for this batch label are skipped. Pending rows are written last,
        so a batch retried after a partial failure reads the same pending rows.
        """
        self._labels.append(batch_label)
        if self._held.ends_with(batch_label):
            return
        self._counts.upsert(self._new_counts(batch_df, batch_label), batch_label)
        incoming_df = convert_epoch(batch_df.filter(has_both_ids()))
        candidates_df = (
            self._held.read()
            .select(*_PAIR_KEYS, F.inline("rows"), F.lit(True).alias("had_waited"))
            .unionByName(incoming_df.withColumn("had_waited", F.lit(False)))
        )
        entities_df = self._counts.read().withColumn(
            "is_short", ~self.thresholds.is_met()
        )
        previously_inactive_df = entities_df.filter(
            F.col("is_short") | (F.col("activated_in") == batch_label)
        )
        flagged_df = join_entities(
            candidates_df, previously_inactive_df, "is_short", "left"
        )
        # Null if both ids were already active, in which case any buffered row was released earlier.
        flagged_df = flagged_df.withColumn(
            "is_short", F.greatest("user_is_short", "movie_is_short")
        )
        is_released = F.coalesce(~F.col("is_short"), ~F.col("had_waited"))
        self._ratings.append(flagged_df.filter(is_released), batch_label)
        batch_stats_df, pending_df = _aggregate_released_and_pending(
            flagged_df.filter(is_released | F.col("is_short"))
        )
        self._moments.upsert(self._new_user_stats(batch_stats_df), batch_label)
        user_stats_df = self._moments.read().drop("finite_ratings")
        self.warehouse.overwrite_table(SILVER_USER_STATS, user_stats_df)
        self._held.upsert(pending_df.filter("has_grown"), batch_label)

    def _new_counts(self, batch_df: DataFrame, batch_label: str) -> DataFrame:
        stored_df = self._counts.read().withColumnRenamed("raw_rows", "earlier_rows")
        total = F.col("raw_rows") + F.coalesce("earlier_rows", F.lit(0))
        activated_in = F.coalesce(
            "activated_in", F.when(self.thresholds.is_met(), batch_label)
        )
        counts_df = (
            count_activity(batch_df)
            .join(stored_df, _ENTITY_KEYS, "left")
            .withColumn("raw_rows", total)
        )
        return counts_df.withColumn("activated_in", activated_in)

    def _new_user_stats(self, batch_stats_df: DataFrame) -> DataFrame:
        """Merge stored and batch statistics (Chan et al., 1979) for users with new silver rows."""
        count = F.col("finite_ratings")
        mean = F.col("avg_rating")
        total = F.sum(count)
        ss_within = F.sum(
            F.coalesce((count - 1) * F.col("std_rating") ** 2, F.lit(0.0))
        )
        ss_between = (
            (F.max(mean) - F.min(mean)) ** 2 * F.max(count) * F.min(count) / total
        )
        return (
            batch_stats_df.withColumn("has_gained", F.lit(True))
            .unionByName(self._moments.read(), allowMissingColumns=True)
            .groupBy("user_id")
            .agg(
                F.sum("total_ratings").alias("total_ratings"),
                F.try_divide(F.sum(count * mean), total).alias("avg_rating"),
                F.when(total > 1, F.sqrt((ss_within + ss_between) / (total - 1))).alias(
                    "std_rating"
                ),
                total.alias("finite_ratings"),
                F.max("has_gained").alias("has_gained"),
            )
            .filter("has_gained")
        )


def _aggregate_released_and_pending(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute released-row statistics per user and pending ``rows`` per user-movie pair in one scan.

    Released rows are grouped by user. The few rows still below a threshold are grouped by value,
    with the rating cast to string because grouping by a double would normalize -0.0 to 0.0.
    """
    rating = F.col("rating")
    pending_key = F.struct(
        "movie_id", rating.cast("string").alias("rating"), "rated_at", "had_waited"
    )
    aggregated_df = checkpoint(
        df.groupBy(
            "user_id", F.when(F.col("is_short"), pending_key).alias("waiting")
        ).agg(
            *rating_stats_aggregates(),
            F.count(finite_or_null("rating")).alias("finite_ratings"),
        )
    )
    row = F.struct(rating.cast("double").alias("rating"), "rated_at")
    repeated_rows = F.array_repeat(row, F.col("total_ratings").cast("int"))
    pending_df = (
        aggregated_df.filter(F.col("waiting").isNotNull())
        .select("user_id", "waiting.*", "total_ratings")
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.flatten(F.collect_list(repeated_rows)).alias("rows"),
            F.max(~F.col("had_waited")).alias("has_grown"),
        )
    )
    return aggregated_df.filter(F.col("waiting").isNull()).drop("waiting"), pending_df
