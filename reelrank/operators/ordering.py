"""Skew-aware ranking and as-of join operators for groups of any size.

A window sorts each group in a single task. To avoid that bottleneck, hot groups are
range-partitioned into consecutive slices, which are sorted independently and then combined using
one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelrank.limits import MAX_TASKS, Limits
from reelrank.operators.joins import HotKeys, Lookup, join_lookup
from reelrank.scratch import checkpoint

Order = Sequence[Column | str]

# Slices are hash-partitioned across tasks, so balancing the load takes several per core.
_SLICES_PER_CORE = 4


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    n: int,
    number_as: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so a hot group shuffles ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(number_as, row_number).filter(F.col(number_as) <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in the given order."""
    return top_n(df, keys, order_by, 1, number_as="_first").drop("_first")


def number_rows(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    With no keys, the whole table is one group. The order of tied rows is non-deterministic.
    """
    if not keys:
        return number_rows(df.withColumn("_all", F.lit(0)), ["_all"], order_by).drop(
            "_all"
        )
    regular_df, hot_df = _separate_hot_groups(df, keys, order_by)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = regular_df.select(
        "*",
        F.row_number().over(window).cast("bigint").alias("position"),
        F.count("*").over(unbounded_window).alias("group_size"),
    )
    if hot_df is None:
        return numbered_df
    slice_stats_df = hot_df.groupBy(*keys, "_slice").agg(
        F.count("*").alias("n"), F.min("_row").alias("first")
    )
    preceding_count = F.coalesce(
        F.sum("n").over(_preceding_slices_window(keys)), F.lit(0)
    )
    offsets_df = slice_stats_df.select(
        *keys,
        "_slice",
        (preceding_count + 1 - F.col("first")).alias("_shift"),
        F.sum("n").over(Window.partitionBy(*keys)).alias("group_size"),
    )
    position = F.col("_row") + F.col("_shift")
    return numbered_df.union(
        _join_slices(hot_df, offsets_df, keys).select(
            *df.columns, position, "group_size"
        )
    )


def as_of_join(
    events_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    event_time: str,
    precedence: Sequence[str],
) -> DataFrame:
    """Join each event to the latest ``history_df`` row for its key at or before the event time.

    ``precedence`` lists the time column of ``history_df`` followed by its tie-breakers; the
    highest-sorting row is used. Unmatched events get nulls. Both tables are unioned into one
    timeline and scanned once, which avoids joining each event to every earlier row.
    """
    if not keys:
        events_df, history_df = (
            df.withColumn("_all", F.lit(0)) for df in (events_df, history_df)
        )
        return as_of_join(events_df, history_df, ["_all"], event_time, precedence).drop(
            "_all"
        )
    state_cols = [
        *precedence,
        *[c for c in history_df.columns if c not in (*keys, *precedence)],
    ]
    states_df = history_df.dropna(subset=[*keys, precedence[0]]).select(
        *keys,
        F.col(precedence[0]).alias("_time"),
        F.struct(*state_cols).alias("_state"),
    )
    timeline_df = checkpoint(
        events_df.withColumn("_time", F.col(event_time))
        .unionByName(states_df, allowMissingColumns=True)
        .withColumn("_is_event", F.col("_state").isNull())
    )
    order_by = ["_time", "_is_event"]

    def forward_fill_events(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn("_state", F.max("_state").over(running_window)).filter(
            "_is_event"
        )

    regular_df, hot_df = _separate_hot_groups(timeline_df, keys, order_by)
    result_df = forward_fill_events(regular_df, *keys)
    if hot_df is not None:
        prior_states_df = (
            hot_df.groupBy(*keys, "_slice")
            .agg(F.max("_state").alias("_last"))
            .select(
                *keys,
                "_slice",
                F.max("_last").over(_preceding_slices_window(keys)).alias("_earlier"),
            )
        )
        filled_df = _join_slices(
            forward_fill_events(hot_df, "_slice", *keys), prior_states_df, keys
        )
        filled_df = filled_df.withColumn("_state", F.coalesce("_state", "_earlier"))
        result_df = result_df.union(filled_df.select(*result_df.columns))
    return result_df.select(*events_df.columns, "_state.*")


def _separate_hot_groups(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular rows and hot-key rows (``None`` if there are no hot keys).

    Hot-key rows get a ``_slice`` ID and a ``_row`` ID that is consecutive within the slice. Both
    follow the sort order.
    """
    hot_keys = HotKeys.find(df, keys)
    if hot_keys is None:
        return df, None
    slice_count = max(
        _SLICES_PER_CORE * Limits.of(df.sparkSession).cores, hot_keys.task_count
    )
    tagged_df = hot_keys.with_salt_count(df)
    # The source partition ID lets identical rows span slices. Range boundaries are sampled, so the
    # checkpoint is required for all downstream reads to see the same slice and row IDs.
    sliced_df = checkpoint(
        tagged_df.filter(F.col("_salts") > 1)
        .withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(min(slice_count, MAX_TASKS), *keys, *order_by, "_origin")
        .sortWithinPartitions(*keys, *order_by)
        .select(*df.columns)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    return tagged_df.filter(F.col("_salts") == 1).select(*df.columns), sliced_df


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_slices(
    df: DataFrame, summaries_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join one summary row per slice, using a struct as a null-safe join key."""
    join_key = F.struct(*keys, "_slice")
    lookup = Lookup.measure(
        summaries_df.withColumn("_identity", join_key).drop(*keys, "_slice")
    )
    return join_lookup(
        df.withColumn("_identity", join_key), lookup, "_identity", "left"
    )
