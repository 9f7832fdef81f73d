"""Storage for the training run history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelrank.sources.tables import Table, Warehouse

RUN_SCHEMA = (
    "run_id string, experiment string, run_name string, started_at timestamp_ntz, "
    "factor_rank int, reg_param double, max_iter int, dataset string, rmse double"
)


def run_history(warehouse: Warehouse) -> Table:
    """Return the run history table, which has one row per run with typed hyperparameters."""
    return warehouse.table("run_history", RUN_SCHEMA, ["run_id"])


def log_runs(warehouse: Warehouse, runs: DataFrame) -> None:
    """Append runs to the history, skipping any whose ``run_id`` already exists."""
    run_history(warehouse).append_new(runs)
