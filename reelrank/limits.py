"""Size limits that control how work is partitioned. They affect query plans, never results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.reelrank.broadcastBytes"
HOT_KEY_ROWS = "spark.reelrank.hotKeyRows"
TASK_VALUES = "spark.reelrank.taskValues"
BLOCK_SIZE = "spark.reelrank.blockSize"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Upper bound on the number of partitions requested for any shuffle.
MAX_TASKS = 100_000
# Memory footprint of a narrow row in a sort, including its pointer and prefix, in numeric values.
_VALUES_PER_SORTED_ROW = 16


@dataclass(frozen=True)
class Limits:
    """Size limits for a Spark session.

    Attributes:
        broadcast_bytes: maximum measured size of a table to broadcast.
        hot_key_rows: maximum rows per key in one task before the key is split across tasks.
        task_values: memory budget of one NumPy task, in numeric values.
        block_size: number of users or movies along one side of a matrix tile.
        cores: number of tasks the cluster runs concurrently.
    """

    broadcast_bytes: int
    hot_key_rows: int
    task_values: int
    block_size: int
    cores: int

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        def get_int_conf(key: str, default: int) -> int:
            return int(spark.conf.get(key, str(default)))

        return cls(
            broadcast_bytes=get_int_conf(BROADCAST_BYTES, 64 * 1024 * 1024),
            hot_key_rows=get_int_conf(HOT_KEY_ROWS, 200_000),
            task_values=get_int_conf(TASK_VALUES, 32_000_000),
            block_size=get_int_conf(BLOCK_SIZE, 16_384),
            cores=spark.sparkContext.defaultParallelism,
        )


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle Spark will not resize, preferring the session's.

    Spark's default of 200 is too high for one machine and too low for a large cluster.
    """
    cores = spark.sparkContext.defaultParallelism
    default = cores if is_local_mode(spark) else max(cores, 200)
    return int(spark.conf.get(SHUFFLE_PARTITIONS, None) or default)


def estimate_sort_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate the partitions needed to sort data that expands to ``row_count`` rows post-shuffle.

    Spark sizes partitions by shuffle bytes, so it cannot account for that expansion.
    """
    num_partitions = pieces(
        row_count * _VALUES_PER_SORTED_ROW, Limits.of(spark).task_values
    )
    return max(get_shuffle_partitions(spark), min(num_partitions, MAX_TASKS))


def pieces(total: int, chunk_size: int) -> int:
    """Return the number of chunks needed for ``total`` items (ceiling division, at least one)."""
    return max(1, -(-total // chunk_size))
