"""Full rebuild and recurring refresh workflows, whose stages exchange data through the warehouse."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelrank.literals import create_literal_df
from reelrank.model import FactorModel
from reelrank.operators import als, dashboard, profiling, splits, tuning
from reelrank.operators.cold_start import Thresholds, cold_start_filter, convert_epoch
from reelrank.operators.least_squares import Setting
from reelrank.operators.recommend import attach_titles, recommend_unseen
from reelrank.operators.runs import REGISTRATION_RUN
from reelrank.operators.versions import MODEL_NAME, PRODUCTION
from reelrank.scratch import checkpoint
from reelrank.sources.bronze import MovieCatalog, get_bronze_updates_table
from reelrank.sources.csv_files import read_csv
from reelrank.sources.inputs import SCHEMAS, Inputs
from reelrank.sources.model_store import ModelStore, utc_now
from reelrank.sources.run_history import RUN_SCHEMA, log_runs, run_history
from reelrank.sources.tables import Warehouse
from reelrank.sources.top_lists import RecommendationStore
from reelrank.streaming.ingestion import ingest_history
from reelrank.streaming.silver import (
    SILVER_RATINGS,
    SILVER_USER_STATS,
    IncrementalSilver,
)

log = logging.getLogger(__name__)

# Maps each bronze table to its source CSV file or directory and the source schema.
BRONZE_SOURCES = {
    "bronze_ratings": ("ratings.csv", SCHEMAS["ratings"]),
    "bronze_movies": ("movies.csv", SCHEMAS["movies"]),
    "bronze_tags": ("tags.csv", SCHEMAS["movie_tags"]),
}


@dataclass(frozen=True)
class GridSearchResult:
    """Grid search results and the registered version of the best model."""

    split_rows: dict[str, int]
    trials: list[tuning.Trial]
    best: tuning.Trial
    version: int


@dataclass(frozen=True)
class WorkflowReport:
    """Per-stage metrics and the stored recommendations."""

    bronze_rows: dict[str, int]
    attrition: Row
    search: GridSearchResult
    recommendations: DataFrame


def run_workflow(
    warehouse: Warehouse,
    csv_dir: str,
    thresholds: Thresholds = Thresholds(),
    param_grid: Sequence[Setting] = tuning.GRID,
    iterations: int = als.ITERATIONS,
    infer_schema: bool = False,
) -> WorkflowReport:
    """Run the full pipeline: load, clean, tune, register, promote, recommend and build dashboards.

    Every stage either overwrites its tables or skips data it has already written, so an
    interrupted run can be completed by rerunning it.
    """
    bronze_counts = load_bronze(warehouse, csv_dir, infer_schema)
    silver_df, filter_summary = store_silver(
        warehouse, warehouse.read_table("bronze_ratings"), thresholds
    )
    search_result = search_and_register(warehouse, silver_df, param_grid, iterations)
    model, recommendations_df = promote_and_recommend(warehouse, search_result.version)

    movies_df = MovieCatalog(warehouse).read()
    panels = dashboard.build_panels(
        silver_df, movies_df, run_history(warehouse).read(), model
    )
    for name, panel_df in panels.items():
        warehouse.overwrite_table(f"dashboard_{name}", panel_df)
    return WorkflowReport(
        bronze_counts,
        filter_summary,
        search_result,
        recommendations_df.drop("model_version"),
    )


def run_refresh(
    warehouse: Warehouse,
    updates_df: DataFrame,
    hyperparams: Setting = Setting(),
    iterations: int = als.ITERATIONS,
) -> DataFrame:
    """Ingest new ratings, refresh silver, retrain, promote, and return the new top-10 recommendations.

    The run id is derived from a checksum of the ratings, so replaying the same updates adds no rows
    or model versions, and an interrupted run can be completed by rerunning it.
    """
    get_bronze_updates_table(warehouse).append_new(updates_df)
    IncrementalSilver(warehouse).catch_up()
    cells_df = checkpoint(als.rating_cells(warehouse.read_table(SILVER_RATINGS)))
    fingerprint = repr(
        (
            tuple(cells_df.agg(F.sum("weight"), _checksum()).first()),
            hyperparams,
            iterations,
        )
    )
    version = ModelStore(warehouse).register(
        MODEL_NAME,
        als.train_jointly(cells_df, [hyperparams], iterations),
        run_id=hashlib.md5(fingerprint.encode()).hexdigest(),
        tags={"dataset": SILVER_RATINGS, "algorithm": "ALS"},
    )
    return promote_and_recommend(warehouse, version)[1]


def promote_and_recommend(
    warehouse: Warehouse, version: int
) -> tuple[FactorModel, DataFrame]:
    """Promote a model version to production and regenerate all stored top-10 recommendations.

    Returns the model reloaded by alias and the stored recommendations joined with movie titles.
    """
    model_store = ModelStore(warehouse)
    rec_store = RecommendationStore(warehouse)
    movies_df = MovieCatalog(warehouse).read()
    model_store.set_alias(MODEL_NAME, PRODUCTION, version)
    model = model_store.load(MODEL_NAME, PRODUCTION)
    log.info("%s points at version %d: %s", PRODUCTION, model.version, model.shape)
    recommendations_df = recommend_unseen(
        model, movies_df, warehouse.read_table(SILVER_RATINGS)
    )
    rec_store.replace_all(recommendations_df, model.version)
    log.info("stored %d recommendations", rec_store.read().count())
    return model, attach_titles(rec_store.read().drop("is_new"), movies_df)


def recommend_from_store(
    warehouse: Warehouse,
    selector: str | int | None = PRODUCTION,
    users_df: DataFrame | None = None,
    missing_ok: bool = False,
) -> DataFrame:
    """Return top-10 recommendations with titles for all users, or for those in ``users_df``.

    ``selector`` is the alias or version of a stored model. If no model matches, raise an error,
    or with ``missing_ok`` warn and return no rows.
    """
    model = ModelStore(warehouse).load(MODEL_NAME, selector, missing_ok)
    movies_df = MovieCatalog(warehouse).read()
    recommendations_df = recommend_unseen(
        model, movies_df, warehouse.read_table(SILVER_RATINGS), users_df
    )
    version_col = F.lit(model.version).cast("bigint").alias("model_version")
    return attach_titles(recommendations_df, movies_df).select(
        "user_id", "place", "movie_id", "title", version_col, "prediction"
    )


def seed_history(warehouse: Warehouse, inputs: Inputs) -> None:
    """Backfill the raw table from the input ratings, unless it was loaded from another source."""
    if ingestion_job := ingest_history(inputs, warehouse):
        ingestion_job.catch_up()
    else:
        log.info(
            "the store has its own ratings, so %s is not read", inputs.path("ratings")
        )


def current_silver(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Return the warehouse's silver ratings, falling back to the inputs if the table is missing."""
    table_exists = warehouse.has_table(SILVER_RATINGS)
    return warehouse.read_table(SILVER_RATINGS) if table_exists else inputs.silver()


def load_bronze(
    warehouse: Warehouse, csv_dir: str, infer_schema: bool = True
) -> dict[str, int]:
    """Overwrite the three bronze tables with the raw CSV data and return their row counts.

    Schema inference costs an extra pass and never yields narrower types than the standard schemas.
    If it is disabled, the standard schemas are applied.
    """
    for name, (file_name, schema) in BRONZE_SOURCES.items():
        path = f"{csv_dir}/{file_name}"
        raw_df = read_csv(
            warehouse.spark, path, None if infer_schema else schema, at_least=schema
        )
        warehouse.overwrite_table(name, raw_df)
    bronze_tables = {name: warehouse.read_table(name) for name in BRONZE_SOURCES}
    row_counts = dict(profiling.table_counts(bronze_tables).collect())
    ratings_df = bronze_tables["bronze_ratings"]
    log.info("raw rows: %s", row_counts)
    log.info("ratings schema: %s", ratings_df.schema.simpleString())
    log.info("sample ratings: %s", profiling.preview(ratings_df).collect())
    return row_counts


def store_silver(
    warehouse: Warehouse, ratings_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> tuple[DataFrame, Row]:
    """Overwrite ``silver_ratings``, ``silver_user_stats`` and ``silver_rating_counts``.

    Returns the stored ratings and a summary of what the cold-start filter dropped and retained.
    """
    filtered_df = convert_epoch(cold_start_filter(ratings_df, thresholds))
    silver_df = warehouse.overwrite_table(SILVER_RATINGS, filtered_df)
    warehouse.overwrite_table(SILVER_USER_STATS, profiling.user_stats(silver_df))
    warehouse.overwrite_table(
        "silver_rating_counts", profiling.rating_distribution(silver_df)
    )
    filter_summary = profiling.cold_start_filter_summary(ratings_df, silver_df).first()
    log.info("cold-start filter: %s", filter_summary.asDict())
    return silver_df, filter_summary


def search_and_register(
    warehouse: Warehouse,
    silver_df: DataFrame,
    param_grid: Sequence[Setting] = tuning.GRID,
    iterations: int = als.ITERATIONS,
    model_name: str = MODEL_NAME,
    dataset: str = SILVER_RATINGS,
) -> GridSearchResult:
    """Run a grid search on an 80/20 split, log the runs, and register the best model without refitting.

    Run ids are derived from a checksum of the ratings, so repeating a search on the same ratings is
    idempotent. New ratings produce new runs and a new model version.
    """
    started_at = utc_now()
    cells_df = checkpoint(splits.split_by_hash(als.rating_cells(silver_df)))
    split_summary = sorted(
        cells_df.groupBy("split_name").agg(F.sum("weight"), _checksum()).collect()
    )
    split_counts = {"train": 0, "test": 0} | {
        name: count for name, count, _ in split_summary
    }
    log.info("holdout: %s", split_counts)
    trials = tuning.grid_search(*splits.sides(cells_df), param_grid, iterations)
    fingerprint = repr(
        (
            model_name,
            dataset,
            [tuple(row) for row in split_summary],
            tuple(param_grid),
            iterations,
        )
    )

    def record_runs(runs: Sequence[dict]) -> list[str]:
        run_ids = [
            hashlib.md5(f"{fingerprint}{run['run_name']}".encode()).hexdigest()
            for run in runs
        ]
        common_fields = {
            "experiment": model_name,
            "started_at": started_at,
            "max_iter": iterations,
        }
        rows = [
            {**run, **common_fields, "run_id": run_id}
            for run, run_id in zip(runs, run_ids)
        ]
        log.info("runs: %s", runs)
        log_runs(warehouse, create_literal_df(warehouse.spark, RUN_SCHEMA, rows))
        return run_ids

    record_runs([trial.figures() for trial in trials])
    best = tuning.best_trial(trials)
    (run_id,) = record_runs(
        [{**best.figures(), "run_name": REGISTRATION_RUN, "dataset": dataset}]
    )
    version = ModelStore(warehouse).register(
        model_name,
        best.model,
        run_id,
        description=f"Best of {len(trials)} grid points: {best.run_name}",
        tags={"dataset": dataset, "algorithm": "ALS"},
    )
    return GridSearchResult(split_counts, trials, best, version)


def _checksum() -> Column:
    """Return an aggregate expression for an order-independent checksum of the rating cells."""
    return F.bit_xor(
        F.xxhash64("user_id", "movie_id", "weight", F.col("total").cast("float"))
    )
