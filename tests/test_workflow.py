"""Tests for the full rebuild workflow and the CLI."""

from __future__ import annotations

import pytest

from reelrank import cli, workflow
from reelrank.operators.runs import with_typed_parameters
from reelrank.plans.cleaning_sql import BUILD_SILVER
from reelrank.plans.reporting_sql import USER_STATS
from reelrank.sources.bronze import get_bronze_updates_table
from reelrank.sources.csv_files import write_csv
from reelrank.sources.run_history import log_runs, run_history
from tests.awkward import START, TABLES
from tests.support import assert_same_table, make_df, get_sorted_rows


@pytest.fixture(scope="module")
def csv_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    for table, file_stem in (
        ("ratings", "ratings"),
        ("movies", "movies"),
        ("movie_tags", "tags"),
    ):
        write_csv(
            make_df(spark, table, TABLES[table]), str(folder / f"{file_stem}.csv")
        )
    return str(folder)


def test_bronze_tables_with_inferred_schema_accept_updates(
    spark, warehouse, csv_folder
):
    row_counts = workflow.load_bronze(warehouse, csv_folder)
    assert row_counts["bronze_tags"] == len(TABLES["movie_tags"])
    column_types = [dtype for _, dtype in warehouse.read_table("bronze_ratings").dtypes]
    assert column_types == ["bigint", "bigint", "double", "bigint"]
    update_df = make_df(spark, "rating_updates", [(1, 2, 3, 4.0, 777, START)])
    get_bronze_updates_table(warehouse).append_new(update_df)
    assert (2, 3, 4.0, 777) in get_sorted_rows(warehouse.read_table("bronze_ratings"))


def test_logged_runs_are_deduplicated_and_parameters_parsed_strictly(spark, warehouse):
    raw_values = ["10", "1e-2", " 10", "2147483648", "1d", None]
    runs = [
        (str(n), "e", 1, 1, "grid", START, v, v, v, None, 0.5)
        for n, v in enumerate(raw_values)
    ]
    for batch in (runs[:4], runs[2:] * 2):
        log_runs(
            warehouse, with_typed_parameters(make_df(spark, "training_runs", batch))
        )

    assert get_sorted_rows(
        run_history(warehouse).read().select("run_id", "factor_rank", "reg_param")
    ) == [
        ("0", 10, 10.0),
        ("1", None, 0.01),
        ("2", None, None),
        ("3", None, 2147483648.0),
        ("4", None, None),
        ("5", None, None),
    ]


def test_cli_writes_job_result_to_store_and_output_path(
    spark, awkward_dir, warehouse, tmp_path
):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "build_silver",
            awkward_dir,
            "--store",
            warehouse.folder,
            "--output",
            output_path,
        ]
    )
    assert_same_table(
        spark.read.parquet(output_path), warehouse.read_table("silver_ratings")
    )
