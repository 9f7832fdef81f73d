"""Queries over the training run log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numbers import (
    DIGITS,
    SCIENTIFIC,
    finite_or_null,
    is_finite,
    parse_number,
)
from reelrank.operators.joins import Lookup, join_lookup

# Name of the run that records a model registration. It is not part of any hyperparameter search.
REGISTRATION_RUN = "als_best_model"


def with_typed_parameters(runs: DataFrame) -> DataFrame:
    """Cast parameters logged as strings to numeric types. Invalid values become null."""
    return runs.withColumns(
        {
            "factor_rank": parse_number(F.col("factor_rank"), DIGITS, "int"),
            "reg_param": parse_number(F.col("reg_param"), SCIENTIFIC, "double"),
            "max_iter": parse_number(F.col("max_iter"), DIGITS, "int"),
            "rmse": finite_or_null("rmse"),
        }
    )


def finished_grid_runs(runs: DataFrame) -> DataFrame:
    """Return ``run_id, experiment, label, rmse`` for grid runs with parameters and finite RMSE."""
    label = F.format_string("rank=%s\nreg=%s", "factor_rank", "reg_param")
    return (
        runs.filter((F.col("run_name") != REGISTRATION_RUN) & is_finite("rmse"))
        .filter(F.col("factor_rank").isNotNull() & F.col("reg_param").isNotNull())
        .select("run_id", "experiment", label.alias("label"), "rmse")
    )


def run_leaderboard(runs: DataFrame) -> DataFrame:
    """Return finished grid runs; ``is_best`` flags all runs with their experiment's lowest RMSE."""
    finished = finished_grid_runs(runs)
    min_rmse = Lookup.measure(
        finished.groupBy("experiment").agg(F.min("rmse").alias("lowest"))
    )
    is_best = F.col("rmse") == F.col("lowest")
    return (
        join_lookup(finished, min_rmse, "experiment")
        .withColumn("is_best", is_best)
        .drop("lowest")
    )


def best_run_per_search(runs: DataFrame) -> DataFrame:
    """Return the run with the lowest finite RMSE and the total run count for each search.

    Ties go to the earliest run.
    """
    sort_key = F.struct(
        "rmse",
        F.col("run_seq").isNull(),
        "run_seq",
        "run_id",
        "factor_rank",
        "reg_param",
    )
    return (
        runs.filter(F.col("search_id").isNotNull())
        .groupBy("search_id")
        .agg(
            F.min(F.when(is_finite("rmse"), sort_key)).alias("best"),
            F.count("*").alias("run_count"),
        )
        .filter(F.col("best").isNotNull())
        .select(
            "search_id",
            "best.run_id",
            "best.factor_rank",
            "best.reg_param",
            "best.rmse",
            "run_count",
        )
    )
