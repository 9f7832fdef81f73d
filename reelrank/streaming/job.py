"""Shared streaming utilities for exactly-once writes and deduplication of redelivered rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.limits import SHUFFLE_PARTITIONS, get_shuffle_partitions
from reelrank.model import FactorModel, FactorTables
from reelrank.scratch import cached
from reelrank.session import defaults
from reelrank.sources.folders import Folder
from reelrank.sources.tables import Table, Warehouse

# Late rows must never be dropped, so state is unbounded and has to be on disk, not on the heap.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its sink table.

    ``write`` receives each micro-batch and a label to pass to its table writes. A batch replayed
    after a restart has the same rows and label, so completed writes are skipped. The checkpoint is
    stored in the table's directory by default, because neither is valid without the other. Set
    ``has_state=False`` for a stream with no aggregation or deduplication to avoid an extra pass.
    """

    stream: DataFrame
    table: Table
    write: Callable[[DataFrame, str], None]
    output_mode: str = "append"
    checkpoint: Folder | None = None
    has_state: bool = True

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with ``DataStreamWriter.trigger`` options (default: run until stopped)."""
        writer = (
            self.stream.writeStream.foreachBatch(self._write_batch)
            .outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                (self.checkpoint or self.table.folder / "_stream").path,
            )
        )
        spark = self.stream.sparkSession
        with defaults(
            spark,
            {**_STATE_ON_DISK, SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark))},
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the table's contents."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if (
            self.write == self.table.append
            and not self.table.batch(label).folder.exists()
        ):
            # A plain append reads the whole batch exactly once, which also commits its state.
            self.write(batch, label)
            return
        with cached(batch):
            # Count to force a state commit, even if every write is skipped as already complete.
            if self.has_state:
                batch.count()
            self.write(batch, label)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null ``key`` and deduplicate the rest by key, without a watermark.

    Streaming deduplication has no map-side step, so each task first deduplicates locally before
    the shuffle. This stops a burst of redeliveries from skewing one state partition. Only the keys
    leave the JVM for this step. An aggregation would also work, but would keep entire rows in
    state indefinitely.
    """

    @F.arrow_udf("boolean")
    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        mask = np.zeros(len(keys), np.bool_)
        mask[np.unique(keys.to_numpy(zero_copy_only=False), return_index=True)[1]] = (
            True
        )
        return pa.array(mask)

    prefiltered = stream.dropna(subset=[key]).filter(
        is_first_occurrence.asNondeterministic()(key)
    )
    return prefiltered.dropDuplicates([key])


def get_or_pin_model(
    warehouse: Warehouse, table: str, factors: FactorTables, version: int | None
) -> FactorModel:
    """Return the model pinned for the table's stream, pinning ``version`` if there is none yet.

    The pin is stored next to the stream's checkpoint, so a restart never mixes model versions.
    """
    pin_folder = warehouse.root / f"{table}/_model"
    if pin_names := pin_folder.names():
        (pinned_version,) = map(int, pin_names)
        if pinned_version != version and pinned_version not in factors.versions:
            raise LookupError(
                f"{table} is fed by version {pinned_version}, whose vectors are gone"
            )
        return factors.model(pinned_version)
    if version is not None:
        (pin_folder / version).make()
    return factors.model(version)
