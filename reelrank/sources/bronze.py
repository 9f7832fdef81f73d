"""The three bronze (raw) tables that all downstream stages read from.

A bronze table consists of one historical load and any number of incremental feeds, such as rating
updates or landing files. Each feed has its own subdirectory and may store extra columns to
deduplicate redelivered records.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.literals import create_literal_df
from reelrank.operators.ordering import first_per_key
from reelrank.sources.inputs import SCHEMAS, Inputs
from reelrank.sources.tables import Table, Warehouse

# Maps each input table to its bronze table.
RAW_TABLES = {
    "ratings": "bronze_ratings",
    "movies": "bronze_movies",
    "movie_tags": "bronze_tags",
}


class RawTable:
    """The bronze table for the input table ``kind``, created empty if it does not exist."""

    def __init__(self, warehouse: Warehouse, kind: str):
        self.warehouse = warehouse
        self.kind = kind
        self.name = RAW_TABLES[kind]
        if not warehouse.has_table(self.name):
            warehouse.overwrite_table(
                self.name, create_literal_df(warehouse.spark, SCHEMAS[kind], [])
            )
        self.table = warehouse.table(self.name, SCHEMAS[kind])

    @classmethod
    def seeded(cls, warehouse: Warehouse, kind: str, inputs: Inputs) -> RawTable:
        """Return the bronze table, seeding it from the input table if it has no historical load."""
        raw_table = cls(warehouse, kind)
        if not raw_table._has_history():
            raw_table._history(inputs.path(kind), "copied").folder.publish(
                inputs.table(kind)
            )
        return raw_table

    def read(self) -> DataFrame:
        return self.warehouse.read_table(self.name)

    def feed(self, name: str, schema: str, key_cols: Sequence[str]) -> Table:
        return Table(self.table.folder / name, schema, key_cols)

    def streamed_history(self, source: str) -> Table | None:
        """Return the streaming sink for ``source``, or ``None`` if another historical load exists.

        Historical rows have no key to deduplicate on, so a second load would duplicate the first.
        """
        history = self._history(source, "streamed")
        return history if history.folder.exists() or not self._has_history() else None

    def _history(self, source: str, mode: str) -> Table:
        return self.table.batch(
            f"history/{mode}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"
        )

    def _has_history(self) -> bool:
        if any(
            not name.startswith("_") for name in (self.table.folder / "history").names()
        ):
            return True
        reader = self.warehouse.spark.read.schema(self.table.schema)
        return not reader.parquet(f"{self.table.folder.path}/part-*").isEmpty()


def get_bronze_updates_table(warehouse: Warehouse) -> Table:
    """Return the updates feed of the bronze ratings table, unique by ``update_id``."""
    return RawTable(warehouse, "ratings").feed(
        "updates", SCHEMAS["rating_updates"], ["update_id"]
    )


class MovieCatalog:
    """Bronze movies deduplicated by id, preferring an upserted row, then the latest delivered."""

    def __init__(self, warehouse: Warehouse):
        if not warehouse.has_table(RAW_TABLES["movies"]):
            raise LookupError(f"no movies have been loaded into {warehouse.folder}")
        schema = (
            f"{SCHEMAS['movies']}, outcome string, file_name string, line_no bigint"
        )
        self._table = warehouse.keyed_table(RAW_TABLES["movies"], schema, ["movie_id"])

    def read(self) -> DataFrame:
        """Return ``movie_id, title, genres`` and the ``outcome`` of each movie's last merge."""
        df = self._table.read().dropna(subset=["movie_id"]).fillna({"outcome": "kept"})
        latest = first_per_key(
            df, ["movie_id"], [F.desc("file_name"), F.desc("line_no"), "title"]
        )
        return latest.drop("file_name", "line_no")

    def upsert(self, changes: DataFrame) -> None:
        self._table.upsert(
            changes.withColumns({"file_name": F.lit(None), "line_no": F.lit(None)})
        )
