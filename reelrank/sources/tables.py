"""Parquet-backed tables. Concurrent writes to the same table are not supported.

Full overwrites go through the Spark catalog. Each append or upsert adds one directory, named so
that a replayed batch can be detected without listing earlier batches.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.literals import create_literal_df
from reelrank.scratch import new_scratch_path
from reelrank.sources.folders import Folder
from reelrank.sources.inputs import STREAM_OPTIONS

log = logging.getLogger(__name__)

# Every Nth upsert also compacts all earlier upserts into a snapshot to keep reads cheap.
UPSERTS_PER_SNAPSHOT = 16

_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}


class Table:
    """A table made up of all Parquet files in a directory and its subdirectories."""

    def __init__(self, folder: Folder, schema: str, key: Sequence[str] = ()):
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self.key = list(key)

    def read(self) -> DataFrame:
        if not self.folder.exists():
            return create_literal_df(self.spark, self.schema, [])
        return (
            self.spark.read.schema(self.schema)
            .options(**_RECURSIVE_READ_OPTIONS)
            .parquet(self.folder.path)
        )

    def stream(self) -> DataFrame:
        """Read the table as a stream of appended rows."""
        self.folder.make()
        reader = self.spark.readStream.schema(self.schema).options(
            **_RECURSIVE_READ_OPTIONS, **STREAM_OPTIONS
        )
        return reader.parquet(self.folder.path)

    def batch(self, label: str) -> Table:
        """Return the batch appended under ``label`` as a table."""
        return Table(self.folder / label, self.schema)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows unless ``label`` was already written. Skip keys added by ``append_new``."""
        target = self.batch(label or uuid.uuid4().hex)
        loaded = self.batch("loaded")
        if not target.folder.exists():
            target.folder.publish(self._lacking(df, loaded))

    def append_new(self, df: DataFrame) -> None:
        """Deduplicate by key and append the rows whose key is not already in the table."""
        target = self.folder / f"loaded/{uuid.uuid4().hex}"
        target.publish(self._lacking(df.dropDuplicates(self.key), self))

    def _lacking(self, df: DataFrame, table: Table) -> DataFrame:
        table_exists = table.folder.exists()
        return self._conform(
            df.join(table.read(), self.key, "left_anti") if table_exists else df
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        fields = StructType.fromDDL(self.schema)
        return df.select(*[F.col(field.name).cast(field.dataType) for field in fields])


class KeyedTable(Table):
    """A merge-on-read table that supports upserts by key without rewriting the base data."""

    def read(self) -> DataFrame:
        return reduce(
            self._overlay, self._layers(self._upserts.count_numbered()), super().read()
        )

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Upsert rows by key, skipping a replayed batch. Keys must be unique and non-null."""
        if label and self.ends_with(label):
            return
        df = self._conform(df)
        upsert_count = self._upserts.count_numbered()
        if (upsert_count + 1) % UPSERTS_PER_SNAPSHOT == 0:
            df = reduce(self._overlay, [*self._layers(upsert_count), df])
        (self._upserts / upsert_count).publish(df, label)

    def ends_with(self, label: str) -> bool:
        """Return whether the last upsert used ``label``. A stream only replays its last batch."""
        return (
            self._upserts / f"{self._upserts.count_numbered() - 1}/{label}"
        ).exists()

    @property
    def _upserts(self) -> Folder:
        return self.folder / f"_upserts/{'-'.join(self.key)}"

    def _upsert(self, index: int) -> DataFrame:
        return Table(self._upserts / index, self.schema).read()

    def _layers(self, count: int) -> Iterator[DataFrame]:
        """Yield the latest snapshot, then the latest row per key upserted after it.

        Only the first ``count`` upserts are considered.
        """
        start = count - count % UPSERTS_PER_SNAPSHOT
        if start:
            yield self._upsert(start - 1)
        if count == start + 1:
            yield self._upsert(start)
        elif count > start:
            row = F.struct("*").alias("_row")
            dfs = (
                self._upsert(n).select(row, F.lit(n).alias("_n"))
                for n in range(start, count)
            )
            by_key = reduce(DataFrame.union, dfs).groupBy(
                *[f"_row.{key}" for key in self.key]
            )
            yield by_key.agg(F.max_by("_row", "_n").alias("_row")).select("_row.*")

    def _overlay(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        return (
            base.join(changes, self.key, "left_anti")
            .select(*base.columns)
            .unionByName(changes)
        )


class Warehouse:
    """A directory of tables that is also a database in the Spark catalog."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        database: str | None = None,
    ):
        """Open the warehouse at ``folder``, or at a new path in the cluster's shared storage."""
        self.spark = spark
        self.root = Folder(spark, folder or new_scratch_path(spark, "warehouse"))
        self.folder = self.root.path
        digest = hashlib.sha256(self.folder.encode()).hexdigest()
        self.database = database or f"reelrank_{digest[:12]}"

    def table(self, name: str, schema: str, key: Sequence[str] = ()) -> Table:
        return Table(self.root / name, schema, key)

    def keyed_table(self, name: str, schema: str, key: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.root / name, schema, key)

    def has_table(self, name: str) -> bool:
        """Return whether ``overwrite_table`` has written this table in any session."""
        return (self.root / f"{name}/_SUCCESS").exists()

    def overwrite_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table, including its appends and upserts, and return the saved table.

        If the location has files but the table is not in the catalog, the files are moved to a
        backup directory rather than deleted.
        """
        table = f"{self.database}.{name}"
        folder = self.root / name
        create_sql = (
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION {folder}"
        )
        self.spark.sql(create_sql, args={"database": self.database}, folder=self.folder)
        if Folder(self.spark, self._database_folder()).path != self.folder:
            raise ValueError(
                f"the database {self.database} does not lie in {self.folder}"
            )
        if not self.spark.catalog.tableExists(table) and folder.exists():
            log.warning(
                "the earlier files of %s are kept in %s", name, folder.set_aside().path
            )
        options = {
            **_RECURSIVE_READ_OPTIONS,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        df.write.format("parquet").mode("overwrite").options(**options).saveAsTable(
            table
        )
        return self.spark.table(table)

    def read_table(self, name: str) -> DataFrame:
        """Read the table's current state. Sessions without a shared metastore read it by path."""
        table = f"{self.database}.{name}"
        folder = self.root / name
        if self.spark.catalog.tableExists(table):
            self.spark.catalog.refreshTable(table)
            df = self.spark.table(table)
        elif self.has_table(name):
            schema = self.spark.read.parquet(f"{folder.path}/part-00000-*").schema
            df = Table(folder, schema.toDDL()).read()
        else:
            raise LookupError(f"no table {name!r} in {self.folder}")
        keys = (folder / "_upserts").names()
        return (
            KeyedTable(folder, df.schema.toDDL(), keys[0].split("-")).read()
            if keys
            else df
        )

    def _database_folder(self) -> str:
        return unquote(self.spark.catalog.getDatabase(self.database).locationUri)
