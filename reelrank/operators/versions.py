"""Queries over the model registry's version and alias change tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numbers import finite_or_null
from reelrank.operators.ordering import as_of_join, first_per_key

MODEL_NAME = "recommender"
PRODUCTION = "Production"
STAGING = "Staging"

_LONGEST_INLINED_TIMELINE = 128


def version_number() -> Column:
    """Cast ``model_version`` to bigint. As a string, 9 would sort after 10."""
    return F.col("model_version").cast("bigint")


def current_aliases(changes: DataFrame) -> DataFrame:
    """Return ``model_name, alias_name, model_version`` from the latest change to each alias."""
    alias_keys = ["model_name", "alias_name"]
    latest_changes = first_per_key(
        changes, alias_keys, [F.desc("set_at"), F.desc("change_id")]
    )
    return latest_changes.select(*alias_keys, version_number().alias("model_version"))


def resolve_alias(changes: DataFrame, model_name: str, alias: str) -> int | None:
    """Return the version an alias points to, or ``None`` if it was never set."""
    target = current_aliases(_filter_alias_changes(changes, model_name, alias)).first()
    return target.model_version if target else None


def latest_versions(
    versions: DataFrame, changes: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return each model's latest version, its run's RMSE, and whether it is in production."""
    latest = versions.groupBy("model_name").agg(
        F.count("*").alias("version_count"),
        F.max(version_number()).alias("latest_version"),
        F.max_by("run_id", version_number()).alias("run_id"),
    )
    run_rmse = runs.select("run_id", finite_or_null("rmse").alias("latest_rmse"))
    production = current_aliases(changes.filter(F.col("alias_name") == PRODUCTION))
    return (
        latest.join(run_rmse, "run_id", "left")
        .join(production, "model_name", "left")
        .select(
            "model_name",
            "version_count",
            "latest_version",
            "latest_rmse",
            F.col("model_version").alias("production_version"),
            F.col("latest_version")
            .eqNullSafe(F.col("model_version"))
            .alias("is_current"),
        )
    )


def with_version_as_of(
    events: DataFrame, time_col: str, changes: DataFrame, model_name: str, alias: str
) -> DataFrame:
    """Add the alias's ``model_version`` as of each event's timestamp, or null if it was unset.

    A short alias history is inlined as an expression to avoid shuffling the events; a long one
    uses an as-of join.
    """
    timeline = _filter_alias_changes(changes, model_name, alias).select(
        "set_at", "change_id", version_number().alias("model_version")
    )
    recent_changes = (
        timeline.orderBy(F.desc("set_at"), F.desc("change_id"))
        .select(F.col("set_at").cast("string"), "model_version")
        .take(_LONGEST_INLINED_TIMELINE + 1)
    )
    if len(recent_changes) > _LONGEST_INLINED_TIMELINE:
        joined = as_of_join(events, timeline, [], time_col, ["set_at", "change_id"])
        return joined.select(*events.columns, "model_version")
    version_cases = [
        F.when(F.col(time_col) >= F.lit(set_at).cast("timestamp_ntz"), version)
        for set_at, version in recent_changes
    ]
    return events.withColumn(
        "model_version", F.coalesce(*version_cases, F.lit(None).cast("bigint"))
    )


def _filter_alias_changes(changes: DataFrame, model_name: str, alias: str) -> DataFrame:
    return changes.filter(
        (F.col("model_name") == model_name) & (F.col("alias_name") == alias)
    )
