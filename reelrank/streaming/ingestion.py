"""Streaming ingestion of ratings and files into the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.landing import FileFormat
from reelrank.sources.bronze import RawTable, get_bronze_updates_table
from reelrank.sources.deliveries import IngestionTables
from reelrank.sources.folders import Folder
from reelrank.sources.inputs import Inputs
from reelrank.sources.tables import Warehouse
from reelrank.streaming.job import StreamJob, deduplicate_stream


def ingest_history(inputs: Inputs, warehouse: Warehouse) -> StreamJob | None:
    """Ingest each ``ratings`` file exactly once.

    Return ``None`` if the warehouse's rating history was loaded from another source.
    """
    source_path = Folder(inputs.spark, inputs.path("ratings")).path
    history = RawTable(warehouse, "ratings").streamed_history(source_path)
    return history and StreamJob(inputs.stream("ratings"), history, history.append)


def ingest_updates(updates: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Deduplicate updates by ``update_id`` and append them to the raw ratings."""
    table = get_bronze_updates_table(warehouse)
    return StreamJob(deduplicate_stream(updates, "update_id"), table, table.append)


def ingest_files(
    lines: DataFrame, file_format: FileFormat, warehouse: Warehouse
) -> StreamJob:
    """Ingest valid lines from files matching ``file_format`` and quarantine invalid lines."""
    tables = IngestionTables(warehouse, file_format)
    matching_lines = lines.filter(F.col("file_name").startswith(file_format.prefix))
    return StreamJob(matching_lines, tables.accepted, tables.load_batch)
