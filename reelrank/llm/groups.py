"""Join rows to their group's aggregates, salting hot keys to handle data skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.limits import MAX_TASKS, Limits, get_shuffle_partitions, pieces
from reelrank.scratch import checkpoint_and_count, checkpoint_measured

_SHARES_PER_PARTITION = 4
_MIN_SHARE_ROWS = 64
_MIN_ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class GroupSizes:
    """A checkpointed table with one row per group and its exact row count, ``n_rows``.

    Attributes:
        share: the target maximum rows per task for one group. It is a fixed fraction of all rows,
            so at most ``4 * MAX_TASKS`` groups exceed it, and their keys can be broadcast.
        largest: the row count of the largest group.
    """

    table: DataFrame
    keys: list[str]
    share: int
    largest: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], *aggregates: Column, min_rows: int = 1
    ) -> GroupSizes:
        """Aggregate by ``keys`` and keep the groups with at least ``min_rows`` rows.

        Rows are partially aggregated before the shuffle.
        """
        groups_df, stats = checkpoint_measured(
            df.groupBy(*keys)
            .agg(F.count("*").alias("n_rows"), *aggregates)
            .filter(F.col("n_rows") >= min_rows),
            count=F.count("*"),
            total=F.coalesce(F.sum("n_rows"), F.lit(0)),
            largest=F.coalesce(F.max("n_rows"), F.lit(0)),
        )
        n_buckets = _SHARES_PER_PARTITION * min(
            get_shuffle_partitions(df.sparkSession), MAX_TASKS
        )
        bucket_rows = max(_MIN_SHARE_ROWS, pieces(stats["total"], n_buckets))
        return cls(
            _compact(groups_df, stats["count"]),
            list(keys),
            bucket_rows,
            stats["largest"],
        )

    def join(self, df: DataFrame, *salt_cols: str, how: str = "inner") -> DataFrame:
        """Join ``df`` to the group table, salting hot keys with a hash of ``salt_cols``."""
        if self.largest <= self.share:
            return df.join(self.table, self.keys, how)
        n_salts = F.ceil(F.col("n_rows") / self.share)
        hot_keys_df = self.table.filter(n_salts > 1).select(
            *self.keys, n_salts.alias("_salts")
        )
        salted_df = (
            df.join(F.broadcast(hot_keys_df), self.keys, "left")
            .withColumn(
                "_salt", F.pmod(F.xxhash64(*salt_cols), F.coalesce("_salts", F.lit(1)))
            )
            .drop("_salts")
        )
        replicated_df = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")


def compact_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint and coalesce a DataFrame that may be too small for the session's partitioning."""
    return _compact(*checkpoint_and_count(df))


def _compact(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce ``df`` to a partition count that suits its size.

    A shuffle creates one block per map and reduce task pair, so few tasks should read a small table.
    """
    cores = Limits.of(df.sparkSession).cores
    return df.coalesce(max(cores, pieces(row_count, _MIN_ROWS_PER_TASK)))
