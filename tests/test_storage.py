"""Tests for warehouse tables, CSV I/O and the model store."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelrank import scratch
from reelrank.model import FactorModel, ModelShape
from reelrank.operators.signatures import Signature
from reelrank.operators.versions import MODEL_NAME, PRODUCTION, current_aliases
from reelrank.plans import ingestion, registry
from reelrank.sources.csv_files import read_csv, write_csv
from reelrank.sources.folders import Folder
from reelrank.sources.inputs import SCHEMAS, Inputs
from reelrank.sources.model_store import ModelStore
from reelrank.sources.tables import UPSERTS_PER_SNAPSHOT, Warehouse
from tests import awkward
from tests.support import (
    add_parquet_file,
    make_arrow_table,
    assert_same_table,
    make_df,
    get_sorted_rows,
    settings,
)

ITEMS_SCHEMA = "value string, id int"


def make_constant_model(spark, value):
    user_factors = make_df(
        spark, "user_id bigint, features array<float>", [(1, [value])]
    )
    return FactorModel(
        user_factors, user_factors.toDF("movie_id", "features"), ModelShape(1, 1, 1)
    )


def local(warehouse):
    return Path(warehouse.folder.removeprefix("file:"))


def failing(df):
    return df.repartition(2).filter(F.assert_true(F.spark_partition_id() < 0).isNull())


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    scratch.get_checkpoint_dir(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {scratch.CHECKPOINT_DIR: str(tmp_path)}):
            assert Path(scratch.new_scratch_path(spark, "job")).parent == tmp_path


def test_overwrite_removes_old_files_and_is_visible_to_new_catalog(spark, warehouse):
    warehouse.overwrite_table("items", make_df(spark, ITEMS_SCHEMA, [("a", 1)]))
    warehouse.table("items", ITEMS_SCHEMA).append(
        make_df(spark, ITEMS_SCHEMA, [("c", 3)])
    )
    assert get_sorted_rows(warehouse.read_table("items")) == [("a", 1), ("c", 3)]

    warehouse.overwrite_table("items", make_df(spark, ITEMS_SCHEMA, [("b", 2)]))

    assert get_sorted_rows(spark.table(f"{warehouse.database}.items")) == [("b", 2)]
    assert get_sorted_rows(
        Warehouse(spark, warehouse.folder, "other").read_table("items")
    ) == [("b", 2)]
    assert len(list(local(warehouse).rglob("*.parquet"))) == 1
    with pytest.raises(LookupError):
        warehouse.read_table("missing")


def test_overwrite_preserves_unmanaged_files(spark, warehouse):
    (local(warehouse) / "items").mkdir(parents=True)
    (local(warehouse) / "items" / "notes.txt").write_text("mine")

    stored_df = warehouse.overwrite_table(
        "items", make_df(spark, ITEMS_SCHEMA, [("a", 1)])
    )

    assert get_sorted_rows(stored_df) == [("a", 1)]
    assert [path.read_text() for path in local(warehouse).rglob("notes.txt")] == [
        "mine"
    ]


def test_batch_write_does_not_list_previous_batches(spark, warehouse, monkeypatch):
    monkeypatch.delattr(Folder, "names")
    df = make_df(spark, ITEMS_SCHEMA, [("a", 1)])
    append_table = warehouse.table("a", ITEMS_SCHEMA)
    upsert_table = warehouse.keyed_table("b", ITEMS_SCHEMA, ["id"])
    for batch_id in ("batch-0", "batch-1", "batch-1"):
        append_table.append(df, batch_id)
        upsert_table.upsert(df, batch_id)
    assert len(list(local(warehouse).rglob("*.parquet"))) == 4


@pytest.mark.parametrize("count", [0, 1, 2, 3, 8, 100])
def test_counts_numbered_entries(spark, tmp_path, count):
    for index in range(count):
        (tmp_path / str(index)).mkdir()
    assert Folder(spark, tmp_path).count_numbered() == count


def test_writer_and_catalog_resolve_relative_path_consistently(spark, tmp_path):
    relative_path = os.path.relpath(tmp_path / "my store")
    stored_df = Warehouse(spark, relative_path).overwrite_table(
        "items", make_df(spark, ITEMS_SCHEMA, [("a", 1)])
    )
    assert get_sorted_rows(stored_df) == [("a", 1)]


def test_append_is_atomic_and_retries_are_idempotent(spark, warehouse):
    table = warehouse.table("items", ITEMS_SCHEMA)
    df = make_df(spark, ITEMS_SCHEMA, [("a", 1), ("b", 2)])
    with pytest.raises(PySparkException):
        table.append(failing(df), "first")
    assert get_sorted_rows(table.read()) == []

    table.append(df, "first")
    table.append(df, "first")

    assert_same_table(table.read(), df)


def test_upsert_keeps_latest_value_before_and_after_snapshot(spark, warehouse):
    table = warehouse.keyed_table("items", ITEMS_SCHEMA, ["id"])
    expected = {}
    for step in range(UPSERTS_PER_SNAPSHOT + 3):
        changes = {step % 3: f"step {step}", 100 + step: None}
        table.upsert(
            make_df(
                spark, ITEMS_SCHEMA, [(value, key) for key, value in changes.items()]
            )
        )
        expected |= changes
        if step % 6 == 0:
            assert {
                key: value for value, key in get_sorted_rows(table.read())
            } == expected
    assert table.read().count() == len(expected)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 4
    table.append(make_df(spark, ITEMS_SCHEMA, [("appended", 999)]))
    assert {key: value for value, key in get_sorted_rows(table.read())} == expected | {
        999: "appended"
    }


@pytest.mark.parametrize("table", ["ratings", "movies", "movie_tags"])
def test_csv_round_trip_preserves_values_except_empty_strings(spark, tmp_path, table):
    rows = awkward.TABLES[table]
    write_csv(make_df(spark, table, rows), str(tmp_path / "files"))

    loaded_df = read_csv(spark, str(tmp_path / "files"), SCHEMAS[table])

    expected = [tuple(None if value == "" else value for value in row) for row in rows]
    assert_same_table(loaded_df, make_arrow_table(SCHEMAS[table], expected))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_types_are_inferred_and_headers_renamed(spark, tmp_path, line_end):
    lines = [
        "userId,movieId,rating,title",
        '8589934592,2,3.5,"Say ""Hi"", Bob"',
        "1,,4,Plain",
        "",
    ]
    (tmp_path / "in.csv").write_bytes(line_end.join(lines).encode())

    loaded_df = read_csv(spark, str(tmp_path / "in.csv"))

    schema = "user_id bigint, movie_id int, rating double, title string"
    expected = [(2**33, 2, 3.5, 'Say "Hi", Bob'), (1, None, 4.0, "Plain")]
    assert_same_table(loaded_df, make_arrow_table(schema, expected))


def test_reads_single_line_and_multiline_csv_files_together(spark, tmp_path):
    (tmp_path / "large [1].csv").write_text(
        "movieId,title,genres\n" + '1,"a ""b""",\n' * 20_000
    )
    (tmp_path / "small 100%.csv").write_text(
        f'movieId,title,genres\n{2**40},"two\nlines",007\n'
    )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        loaded_df = read_csv(spark, str(tmp_path), at_least=SCHEMAS["movies"])
        assert loaded_df.select(F.spark_partition_id()).distinct().count() > 5

    counts = get_sorted_rows(loaded_df.groupBy(*loaded_df.columns).count())
    assert counts == [(1, 'a "b"', None, 20_000), (2**40, "two\nlines", "007", 1)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_multiline_csv_file_is_split_across_partitions(
    spark, tmp_path, tiny_limits, line_end
):
    # Synthetic edge cases: an unmatched quote, record-like text, and a field spanning input splits.
    titles = [
        "two\nlines",
        '12" single',
        'a "b"\r\n\n7,c,d\r',
        "\n",
        "plain",
        ',\n",',
    ] * 500
    titles[1000] = "long\n" * 4000
    fields = [
        t if t == '12" single' else '"' + t.replace('"', '""') + '"' for t in titles
    ]
    lines = [
        "",
        "movieId,title,genres",
        *(f"{n},{field},x" for n, field in enumerate(fields)),
    ]
    (tmp_path / "in.csv").write_bytes(line_end.join(lines).encode())

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        loaded_df = read_csv(spark, str(tmp_path / "in.csv"))
        assert loaded_df.select(F.spark_partition_id()).distinct().count() > 5

    expected = [(n, title, "x") for n, title in enumerate(titles)]
    assert_same_table(
        loaded_df,
        make_arrow_table("movie_id int, title string, genres string", expected),
    )


def test_rejects_multiline_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('title,genres\n"two\nlines",x\n')
    (tmp_path / "b.csv").write_text('genres,title\nx,"two\nlines"\n')
    with pytest.raises(ValueError, match="headers"):
        read_csv(spark, str(tmp_path))


def test_csv_schema_is_matched_by_column_name(spark, tmp_path):
    (tmp_path / "in.csv").write_text("movieId,note,userId\n2,007,1\n")
    path = str(tmp_path / "in.csv")
    schema = "user_id bigint, movie_id bigint"

    row = read_csv(spark, path, schema).first()

    assert row.asDict() == {"user_id": 1, "movie_id": 2, "note": "007"}
    with pytest.raises(ValueError, match="lacks rating"):
        read_csv(spark, path, f"{schema}, rating double")


@pytest.mark.parametrize(
    "job",
    [
        ingestion.ingest_rating_files,
        ingestion.ingest_inferred_files,
        ingestion.merge_catalog_files,
        ingestion.upsert_latest_ratings,
        registry.promote_latest_version,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, warehouse, job):
    first_result = job(spark, awkward_dir, warehouse.folder).toArrow()
    assert_same_table(job(spark, awkward_dir, warehouse.folder), first_result)


def test_versions_are_immutable_and_aliases_can_be_reassigned(spark, warehouse):
    store = ModelStore(warehouse)
    assert (
        store.register("m", make_constant_model(spark, 1.0), "run-a", tags={"k": "v"})
        == 1
    )
    assert store.register("m", make_constant_model(spark, 2.0), "run-b") == 2
    assert store.register("m", make_constant_model(spark, 3.0), "run-a") == 1

    for version in (2, 1, 1):
        store.set_alias("m", PRODUCTION, version)
        assert get_sorted_rows(store.load("m").users) == [(1, [float(version)])]

    assert get_sorted_rows(store.load("m", 2).movies) == [(1, [2.0])]
    assert store.alias_changes.read().count() == 2
    assert store.load("m", "production", missing_ok=True).users.isEmpty()
    with pytest.raises(LookupError, match="'production'"):
        store.load("m", "production")
    first_version = store.list_versions("m").orderBy("model_version").first()
    assert (store.signatures("m")[1], first_version.tags) == (Signature(), {"k": "v"})


def test_partially_written_version_cannot_be_loaded_or_promoted(spark, warehouse):
    store = ModelStore(warehouse)
    model = make_constant_model(spark, 1.0)
    with pytest.raises(PySparkException):
        store.register("m", model.with_movies(failing(model.movies), 1))

    assert store.latest_version("m") is None
    with pytest.raises(LookupError):
        store.load("m", 1)
    with pytest.raises(LookupError):
        store.set_alias("m", PRODUCTION, 1)
    assert store.register("m", model) == 1


def test_promotion_leaves_other_aliases_unchanged(spark, awkward_dir, warehouse):
    registry.promote_latest_version(spark, awkward_dir, warehouse.folder)

    before = set(
        get_sorted_rows(
            current_aliases(Inputs(spark, awkward_dir).table("alias_changes"))
        )
    )
    after = set(
        get_sorted_rows(current_aliases(ModelStore(warehouse).alias_changes.read()))
    )
    assert before - after == {(MODEL_NAME, PRODUCTION, 9)}
    assert after - before == {(MODEL_NAME, PRODUCTION, 10)}


@pytest.mark.parametrize(
    ("rating", "alias", "expected"),
    [
        (4.0, PRODUCTION, 10),
        (3.0, PRODUCTION, 9),
        (2.0, PRODUCTION, 9),
        (2.0, "Staging", 10),
    ],
)
def test_only_strictly_better_version_replaces_production(
    spark, tmp_path, rating, alias, expected
):
    start = awkward.START
    add_parquet_file(tmp_path, "user_factors", [(1, 9, [2.0]), (1, 10, [4.0])])
    add_parquet_file(tmp_path, "movie_factors", [(1, 9, [1.0]), (1, 10, [1.0])])
    add_parquet_file(
        tmp_path, "model_versions", [(MODEL_NAME, v, None, start) for v in ("9", "10")]
    )
    add_parquet_file(tmp_path, "alias_changes", [(1, MODEL_NAME, alias, "9", start)])
    add_parquet_file(tmp_path, "rating_updates", [(1, 1, 1, rating, 0, start)])

    assert (
        registry.promote_if_better(spark, str(tmp_path)).first().production_version
        == expected
    )
