"""Jobs that ingest landing files and rating updates into warehouse tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import landing, merges
from reelrank.sources.bronze import MovieCatalog, RawTable
from reelrank.sources.deliveries import IngestionTables
from reelrank.sources.inputs import SCHEMAS, Inputs
from reelrank.sources.tables import Warehouse
from reelrank.workflow import seed_history

_CURRENT_RATINGS = "current_ratings"


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every landing file to help detect schema drift."""
    return landing.infer_column_types(Inputs(spark, data_dir).table("landing_lines"))


def ingest_rating_files(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load rating files, quarantine malformed lines, and return accepted and rejected rows."""
    tables = IngestionTables(Warehouse(spark, store), landing.RATING_FILES)
    tables.load(Inputs(spark, data_dir).table("landing_lines"))
    rejected = tables.rejected.read().drop("line_text")
    return tables.accepted.read().unionByName(rejected, allowMissingColumns=True)


def ingest_inferred_files(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Append landing files to the raw tables.

    A file is rejected entirely if its inferred types are incompatible with the table schema.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, store)

    def load_files(file_format: landing.FileFormat) -> DataFrame:
        return IngestionTables(warehouse, file_format).load_inferred(
            inputs.table("landing_lines")
        )

    seed_history(warehouse, inputs)
    for table_name in ("movies", "movie_tags"):
        RawTable.seeded(warehouse, table_name, inputs)
    file_formats = landing.RATING_FILES, landing.MOVIE_FILES, landing.TAG_FILES
    return reduce(DataFrame.unionByName, map(load_files, file_formats))


def merge_catalog_files(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert catalog landing files into the stored movie table, using the last line per movie."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, store)
    RawTable.seeded(warehouse, "movies", inputs)
    catalog = MovieCatalog(warehouse)
    incoming_movies = landing.parse_lines(
        inputs.table("landing_lines"), landing.MOVIE_FILES
    )
    catalog.upsert(merges.detect_catalog_changes(catalog.read(), incoming_movies))
    return catalog.read()


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert the latest rating per user and movie, handling duplicate and late-arriving updates."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, store)
    if not warehouse.has_table(_CURRENT_RATINGS):
        history = merges.get_latest_ratings(inputs.table("ratings"))
        warehouse.overwrite_table(_CURRENT_RATINGS, merges.mark_initial_load(history))
    target = warehouse.keyed_table(
        _CURRENT_RATINGS,
        f"{SCHEMAS['ratings']}, update_id bigint, outcome string",
        merges.PAIR,
    )
    target.upsert(
        merges.detect_rating_changes(target.read(), inputs.table("rating_updates"))
    )
    return target.read()
