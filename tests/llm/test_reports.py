"""Tests for the CLI and for reports that have a reference SQL query."""

from __future__ import annotations

import duckdb
import pytest

from reelrank.llm import queries, queries_sql
from reelrank.llm.__main__ import main
from tests.support import assert_same_table


@pytest.mark.parametrize(
    "name", ["line_dedup", "decontamination", "substring_dedup", "minhash_dedup"]
)
def test_report_matches_reference_sql(spark, small_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, small_dir), expected)


def test_cli_writes_report(spark, small_dir, tmp_path):
    output = str(tmp_path / "report")
    main(["license_scan", small_dir, "--output", output])
    assert_same_table(
        spark.read.parquet(output), queries.license_scan(spark, small_dir)
    )
