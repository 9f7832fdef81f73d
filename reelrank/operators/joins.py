"""Skew-aware joins between a large fact table and a lookup with one or a few rows per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, StringType, StructType

from reelrank.limits import Limits
from reelrank.scratch import checkpoint_measured

ROW_BYTES = 24
VALUE_BYTES = 8

# Any key outside the 100,000 most frequent accounts for less than 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000
_SAMPLED_ROWS_PER_HOT_KEY = 400


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, with upper bounds on its row count and size in bytes."""

    rows: DataFrame
    row_count: int
    size_bytes: int

    @classmethod
    def measure(cls, df: DataFrame) -> Lookup:
        """Checkpoint ``df`` and collect its size metrics in the same pass."""
        row_bytes = sum(
            (_value_bytes(F.col(field.name), field.dataType) for field in df.schema),
            F.lit(ROW_BYTES),
        )
        stored_df, metrics = checkpoint_measured(
            df, count=F.count("*"), bytes=F.sum(row_bytes)
        )
        return cls(stored_df, metrics["count"], metrics["bytes"] or 0)

    @classmethod
    def counted(cls, df: DataFrame, row_count: int, values_per_row: int) -> Lookup:
        """Create a lookup from a numeric DataFrame with a known row count."""
        return cls(
            df, row_count, row_count * (ROW_BYTES + VALUE_BYTES * values_per_row)
        )

    def renamed(self, *columns: str) -> Lookup:
        """Return a copy of the lookup with its columns renamed."""
        return replace(self, rows=self.rows.toDF(*columns))

    def can_be_broadcast(self) -> bool:
        return self.size_bytes <= Limits.of(self.rows.sparkSession).broadcast_bytes


def join_lookup(
    fact_df: DataFrame,
    lookup: Lookup,
    on: str | Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Perform a skew-aware inner, left, semi or anti join against a lookup.

    A lookup within the broadcast limit is broadcast to avoid shuffling ``fact_df``. A larger one
    uses a shuffle join, with the hot keys of ``fact_df`` salted. Detecting hot keys requires a
    scan of ``fact_df``, or of a cheaper ``key_source`` with the same keys.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if lookup.can_be_broadcast():
        joined_df = fact_df.join(F.broadcast(lookup.rows), join_keys, how)
    elif hot_keys := HotKeys.find(
        fact_df if key_source is None else key_source, join_keys
    ):
        joined_df = _salted_join(fact_df, lookup.rows, hot_keys, how)
    else:
        joined_df = fact_df.join(lookup.rows, join_keys, how)
    fact_cols = fact_df.columns
    return joined_df.select(
        *fact_cols, *[c for c in joined_df.columns if c not in fact_cols]
    )


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys with too many rows for one task, and the total number of tasks they need."""

    keys: Sequence[str]
    table: DataFrame
    task_count: int

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
        """Return the hot keys, or ``None``. Keys are hashed, so null is treated like any other key.

        Key frequencies are estimated from a sample, which only affects partitioning; all rows are
        still processed.
        """
        threshold = Limits.of(df.sparkSession).hot_key_rows
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        hot_keys_df, metrics = checkpoint_measured(
            df.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(_key_hash(df, keys).alias("_key_hash"))
            .agg(
                F.ceil(F.count("*") / (fraction * threshold))
                .cast("int")
                .alias("_salts")
            )
            .filter(F.col("_salts") > 1)
            .orderBy(F.desc("_salts"))
            .limit(MAX_HOT_KEYS),
            salts=F.sum("_salts"),
        )
        return cls(keys, hot_keys_df, metrics["salts"]) if metrics["salts"] else None

    def with_salt_count(self, df: DataFrame) -> DataFrame:
        """Add ``_salts``, the number of salt buckets for each row's key (1 unless it is hot)."""
        return (
            df.withColumn("_key_hash", _key_hash(df, self.keys))
            .join(F.broadcast(self.table), "_key_hash", "left")
            .fillna({"_salts": 1})
            .drop("_key_hash")
        )


def _salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys, how: str
) -> DataFrame:
    # Salting by input partition ID spreads out even identical rows. Unlike a random salt, it is
    # deterministic across task retries regardless of row order.
    salt_count = F.col("_salts")
    salted_df = hot_keys.with_salt_count(fact_df).withColumn(
        "_salt", F.spark_partition_id() % salt_count
    )
    replicated_df = hot_keys.with_salt_count(lookup_df).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    join_keys = [*hot_keys.keys, "_salt"]
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), join_keys, how)
        .drop("_salt")
    )


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys, casting integers to bigint so that hashes match on both sides of a join."""
    types = {key: df.schema[key].dataType for key in keys}
    return F.xxhash64(
        *[
            F.col(k).cast("bigint") if isinstance(t, IntegralType) else k
            for k, t in types.items()
        ]
    )


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return VALUE_BYTES + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, StructType):
        field_bytes = (
            _value_bytes(value[field.name], field.dataType) for field in data_type
        )
        return sum(field_bytes, F.lit(VALUE_BYTES))
    if isinstance(data_type, ArrayType):
        element_bytes = F.aggregate(
            value, F.lit(0), lambda acc, x: acc + _value_bytes(x, data_type.elementType)
        )
        return VALUE_BYTES + F.coalesce(element_bytes, F.lit(0))
    return F.lit(VALUE_BYTES)
