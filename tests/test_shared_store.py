"""Check that jobs sharing a warehouse reuse each other's output without duplicating rows."""

from __future__ import annotations

import pytest
from reelrank.plans import cleaning, ingestion, streams
from reelrank.plans.ingestion_sql import MERGE_CATALOG_FILES
from reelrank.plans.shared_sql import RATED_AT, UPDATES_CTE, cold_start_filter
from reelrank.sources.bronze import MovieCatalog
from reelrank.sources.tables import Warehouse
from tests.awkward import TABLES
from tests.support import assert_same_table, make_df, run_sql

NEW_USER_ID = 777

REFRESHED_SILVER_SQL = f"""
WITH {UPDATES_CTE},
everything AS (FROM ratings UNION ALL SELECT user_id, movie_id, rating, epoch_s FROM updates)
SELECT user_id, movie_id, rating, {RATED_AT} AS rated_at FROM ({cold_start_filter("everything")})"""


def test_batch_and_streaming_jobs_write_same_ratings_exactly_once(
    spark, awkward_dir, warehouse
):
    expected = run_sql(REFRESHED_SILVER_SQL, awkward_dir)
    cleaning.refresh_silver(spark, awkward_dir, warehouse.folder)
    streams.stream_ingest_updates(spark, awkward_dir, warehouse.folder)

    for job in (streams.stream_silver, cleaning.build_silver, streams.stream_silver):
        assert_same_table(job(spark, awkward_dir, warehouse.folder), expected)
    other_warehouse = Warehouse(spark, warehouse.folder, "another_catalog")
    assert_same_table(other_warehouse.read_table("silver_ratings"), expected)


def test_rejects_rating_history_from_second_source(spark, awkward_dir, warehouse):
    warehouse.overwrite_table(
        "bronze_ratings", make_df(spark, "ratings", TABLES["ratings"])
    )
    with pytest.raises(ValueError, match="another source"):
        streams.stream_silver(spark, awkward_dir, warehouse.folder)


def test_all_file_loaders_write_to_same_bronze_tables(spark, awkward_dir, warehouse):
    ingestion.ingest_inferred_files(spark, awkward_dir, warehouse.folder)
    expected_catalog = run_sql(MERGE_CATALOG_FILES, awkward_dir).drop_columns("outcome")
    assert_same_table(MovieCatalog(warehouse).read().drop("outcome"), expected_catalog)

    lines = ingestion.ingest_rating_files(spark, awkward_dir, warehouse.folder)
    tags = streams.stream_ingest_tag_files(spark, awkward_dir, warehouse.folder)

    valid_count = lines.filter("reject_reason IS NULL").count()
    assert (
        warehouse.read_table("bronze_ratings").count()
        == len(TABLES["ratings"]) + valid_count
    )
    assert (
        warehouse.read_table("bronze_tags").count()
        == len(TABLES["movie_tags"]) + tags.count()
    )
    assert lines.count() == lines.select("file_name", "line_no").distinct().count()


@pytest.mark.parametrize("job", [streams.stream_personalise])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
