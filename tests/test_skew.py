"""Check that skew handling distributes hot keys across tasks without changing results."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelrank.operators.joins import Lookup, join_lookup
from reelrank.operators.ordering import as_of_join, number_rows
from reelrank.operators.tiles import replicate_per_block
from reelrank.operators.versions import with_version_as_of
from tests.awkward import timestamp_at
from tests.support import assert_same_table, make_df, get_sorted_rows


def skewed_df(spark):
    """Return 3,000 rows, of which a third are duplicates of one row and a third have a null key."""
    bucket = F.col("id") % 3
    return spark.range(3000, numPartitions=12).select(
        F.when(bucket == 0, 7).when(bucket == 1, F.col("id")).alias("key"),
        F.when(bucket == 0, 0).otherwise(F.col("id") % 50).alias("value"),
    )


def get_max_partition_fraction(df):
    partition_sizes = Counter(
        row[-1] for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_limits, how):
    fact_df = skewed_df(spark)
    lookup_df = spark.range(0, 2000, 7).select(
        F.col("id").alias("key"), F.lit("x").alias("label")
    )
    joined = join_lookup(fact_df, Lookup.measure(lookup_df), "key", how)
    assert_same_table(joined, fact_df.join(lookup_df, "key", how))


def test_salting_distributes_duplicate_rows_and_null_keys(spark, tiny_limits):
    lookup_df = spark.range(3000).select(
        F.col("id").alias("key"), F.col("id").alias("label")
    )
    fact_df = skewed_df(spark)
    assert get_max_partition_fraction(fact_df.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        get_max_partition_fraction(
            join_lookup(fact_df, Lookup.measure(lookup_df), "key", "left")
        )
        < 1 / 4
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, tiny_limits, capsys):
    for text, is_broadcast in (("x", True), ("x" * 1000, False)):
        lookup = Lookup.measure(
            make_df(spark, "key bigint, words array<string>", [(7, [text])])
        )
        join_lookup(spark.range(10).toDF("key"), lookup, "key").explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_row_replication_is_distributed_across_tasks(spark, tiny_limits):
    replicated = replicate_per_block(
        spark.range(1, numPartitions=1), "block", 2500, "id"
    )
    assert get_sorted_rows(replicated) == [(0, block) for block in range(2500)]
    assert get_max_partition_fraction(replicated) < 1 / 4


@pytest.mark.parametrize("keys", [["key"], []])
def test_rows_in_skewed_groups_are_numbered_in_order(spark, tiny_limits, keys):
    df = skewed_df(spark).select(*keys, "value")
    sorted_rows = get_sorted_rows(df)
    group_sizes = Counter(row[:-1] for row in sorted_rows)
    row_numbers = Counter()
    expected = []
    for row in sorted_rows:
        row_numbers[row[:-1]] += 1
        expected.append((*row, row_numbers[row[:-1]], group_sizes[row[:-1]]))

    numbered = number_rows(df, keys, ["value"])

    assert get_sorted_rows(numbered) == expected
    assert get_max_partition_fraction(numbered) < 1 / 3


def test_as_of_join_forward_fills_matches_across_slices(spark, any_limits):
    rng = random.Random(1)
    keys = [1] * 6 + [2, 3, None]
    events = [
        (n, rng.choice(keys), rng.choice([None, 50, *range(100)])) for n in range(600)
    ]
    history = [
        (rng.choice(keys), rng.choice([None, 10, 11, 50, 90]), n) for n in range(60)
    ]

    joined = as_of_join(
        make_df(spark, "event int, key int, time int", events),
        make_df(spark, "key int, since int, serial int", history),
        ["key"],
        "time",
        ["since", "serial"],
    )

    def get_latest_as_of(key, time):
        candidates = [
            row for row in history if None not in (*row, time) and row[0] == key
        ]
        return max(
            (row[1:] for row in candidates if row[1] <= time), default=(None, None)
        )

    assert get_sorted_rows(joined) == [
        (n, key, time, *get_latest_as_of(key, time)) for n, key, time in events
    ]


@pytest.mark.parametrize("change_count", [0, 3, 300])
def test_resolves_versions_for_short_and_long_alias_histories(
    spark, tiny_limits, change_count
):
    changes = [
        (n, "m", "Live", str(n + 1), timestamp_at(10 * n)) for n in range(change_count)
    ]
    seconds = range(-10, 400, 5)
    events = make_df(
        spark, "second int, time timestamp_ntz", [(s, timestamp_at(s)) for s in seconds]
    )

    versioned_events = with_version_as_of(
        events, "time", make_df(spark, "alias_changes", changes), "m", "Live"
    )

    expected = [(s, min(s // 10 + 1, change_count) or None) for s in seconds]
    assert get_sorted_rows(versioned_events.drop("time")) == expected
