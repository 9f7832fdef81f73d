"""Model registry jobs for training runs, model versions and aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.literals import create_literal_df
from reelrank.operators import runs, versions
from reelrank.operators.evaluation import compare_models
from reelrank.operators.joins import Lookup, join_lookup
from reelrank.operators.scoring import score_by_version, score_pairs
from reelrank.operators.versions import MODEL_NAME, PRODUCTION, STAGING
from reelrank.sources.inputs import Inputs
from reelrank.sources.model_store import ModelStore
from reelrank.sources.tables import Warehouse


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each experiment's completed grid search runs and flag those with the lowest RMSE."""
    return runs.run_leaderboard(Inputs(spark, data_dir).table("training_runs"))


def best_run_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run with the lowest RMSE for each logged grid search."""
    return runs.best_run_per_search(Inputs(spark, data_dir).table("training_runs"))


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest version, its RMSE, and whether it is in production."""
    table_names = ("model_versions", "alias_changes", "training_runs")
    return versions.latest_versions(*map(Inputs(spark, data_dir).table, table_names))


def save_model_version(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Register the oldest retained model as a new version, stage it, and reload it by alias.

    This rollback preserves history: versions are immutable and append-only.
    """
    inputs = Inputs(spark, data_dir)
    registry = ModelStore.seeded(Warehouse(spark, store), inputs, copy_vectors=True)
    factors = inputs.factors()
    oldest = factors.model(min(factors.versions, default=None))
    version = registry.register(
        MODEL_NAME, oldest, description=f"Copy of version {oldest.version}"
    )
    registry.set_alias(MODEL_NAME, STAGING, version)
    staged = registry.load(MODEL_NAME, STAGING)
    return staged.vectors().select(
        "kind", "entity_id", _version_literal(staged.version), "features"
    )


def promote_latest_version(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Promote the latest version to production and verify it by scoring the updated pairs."""
    inputs = Inputs(spark, data_dir)
    registry = ModelStore.seeded(Warehouse(spark, store), inputs)
    version = registry.latest_version(MODEL_NAME)
    if version is not None:
        registry.set_alias(MODEL_NAME, PRODUCTION, version)
    model = registry.load(
        MODEL_NAME, None if version is None else PRODUCTION, missing_ok=True
    )
    predictions = score_pairs(_get_updated_pairs(inputs), model)
    return predictions.select(
        "user_id", "movie_id", _version_literal(model.version), "prediction"
    )


def promote_if_better(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Promote the latest version if it lowers RMSE on the updates or none is in production."""
    inputs = Inputs(spark, data_dir)
    registry = ModelStore.seeded(Warehouse(spark, store), inputs)
    current = registry.load(MODEL_NAME, PRODUCTION, missing_ok=True)
    latest = registry.load(
        MODEL_NAME, registry.latest_version(MODEL_NAME), missing_ok=True
    )
    metrics = compare_models(inputs.updates(), current, latest).first()
    is_better = metrics.compared_rows > 0 and metrics.latest_rmse < metrics.current_rmse
    if latest.version is not None and (is_better or current.version is None):
        registry.set_alias(MODEL_NAME, PRODUCTION, latest.version)
    decision = {
        "current_version": current.version,
        "latest_version": latest.version,
        **metrics.asDict(),
        "production_version": registry.resolve(MODEL_NAME, PRODUCTION),
    }
    return create_literal_df(
        spark,
        "current_version bigint, latest_version bigint, compared_rows bigint, "
        "current_rmse double, latest_rmse double, production_version bigint",
        [decision],
    )


def score_by_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the updated pairs with every aliased version and the oldest one, pinned by number.

    Each version is scored once, even if multiple aliases point to it.
    """
    inputs = Inputs(spark, data_dir)
    factors = inputs.factors()
    alias_changes = inputs.table("alias_changes").filter(
        F.col("model_name") == MODEL_NAME
    )
    alias_refs = versions.current_aliases(alias_changes).select(
        F.concat(F.lit("@"), "alias_name").alias("model_ref"), "model_version"
    )
    pinned_rows = [
        {"model_ref": str(v), "model_version": v} for v in factors.versions[:1]
    ]
    pinned_refs = create_literal_df(
        spark, "model_ref string, model_version bigint", pinned_rows
    )
    model_refs = Lookup.measure(alias_refs.unionByName(pinned_refs))
    available_refs = model_refs.rows.filter(
        F.col("model_version").isin(factors.versions)
    )
    versions_to_score = available_refs.agg(F.collect_set("model_version")).scalar()
    pairs = _get_updated_pairs(inputs).withColumn("wanted", versions_to_score)
    pairs = pairs.select(
        "user_id", "movie_id", F.explode("wanted").alias("model_version")
    )
    return join_lookup(
        score_by_version(pairs, factors), model_refs, "model_version"
    ).select("model_ref", "user_id", "movie_id", "model_version", "prediction")


def _get_updated_pairs(inputs: Inputs) -> DataFrame:
    return inputs.table("rating_updates").select("user_id", "movie_id").distinct()


def _version_literal(number: int | None) -> Column:
    return F.lit(number).cast("bigint").alias("model_version")
