from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import random_text, with_conflicting_columns
from tests.support import make_df, get_sorted_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_rng = random.Random(0)
CLEAN, LONG, OWN, ITEM = (random_text(_rng, count) for count in (200, 30_000, 50, 20))
LINES = "\n".join(random_text(_rng, 8) for _ in range(3))
TEXTS = {
    1: CLEAN,
    2: None,
    3: "",
    4: "12 34",
    5: LINES,
    6: LINES,
    7: f"{OWN}\n{LINES}",
    8: f"{CLEAN} more",
    9: f"{ITEM} more",
    10: f"{LONG} {ITEM}",
    None: random_text(_rng, 40),
}
ROWS = [
    (i, t, None if i == 1 else "xx", None, t and len(t) or None)
    for i, t in TEXTS.items()
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    benchmark = make_df(spark, "item_id bigint, text string", [(1, ITEM)])
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    make_df(spark, DOCUMENT_SCHEMA, ROWS).write.parquet(f"{path}/documents.parquet")
    return path


def test_each_stage_filters_previous_output_and_preserves_schema(
    spark, folder, tmp_path
):
    result_columns = (
        "score",
        "lang_pred",
        "kept_text",
        "n_removed",
        "n_hit",
        "contaminated",
        "kept",
    )
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, [*ROWS, ROWS[0]]))
    docs = docs.withColumns({name: F.lit(name) for name in result_columns})
    expected_dtypes = docs.dtypes
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == expected_dtypes
        doc_ids_by_stage[name] = [row[0] for row in get_sorted_rows(docs)]

    assert doc_ids_by_stage == {
        "language_id": [None, 1, 1, 5, 6, 7, 8, 9, 10],
        "line_dedup": [None, 1, 1, 5, 7, 8, 9, 10],
        "minhash_dedup": [None, 1, 1, 5, 7, 9, 10],
        "decontamination": [None, 1, 1, 5, 7, 10],
    }
    texts = {**TEXTS, 7: OWN, 10: f"{LONG} "}
    assert get_sorted_rows(docs) == [
        (i, texts[i], "xx", None, len(texts[i]), *docs.columns[5:])
        for i in doc_ids_by_stage["decontamination"]
    ]


@pytest.mark.parametrize("name", ["line_dedup", "minhash_dedup", "decontamination"])
def test_downstream_stages_pass_through_null_and_empty_texts(spark, folder, name):
    docs = make_df(spark, DOCUMENT_SCHEMA, [*ROWS[1:3], (None,) * 5])
    assert get_sorted_rows(
        dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    ) == get_sorted_rows(docs)


def test_keeps_only_first_occurrence_of_boilerplate_line(spark, folder):
    texts = {1: "one\nmenu", 2: "menu\ntwo", 3: "menu"}
    docs = make_df(
        spark, DOCUMENT_SCHEMA, [(i, t, "xx", None, len(t)) for i, t in texts.items()]
    )
    result = corpus_pipeline.remove_repeated_lines(spark, docs, folder)
    assert get_sorted_rows(result.select("doc_id", "text", "n_chars")) == [
        (1, "one\nmenu", 8),
        (2, "two", 3),
    ]


def test_full_pipeline_packs_retained_documents(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert get_sorted_rows(packed.select("doc_id").distinct()) == [
        (None,),
        (1,),
        (5,),
        (7,),
        (10,),
    ]


def test_every_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_df(spark, DOCUMENT_SCHEMA, []), folder).collect() == []


def test_unlabeled_corpus_drops_only_texts_without_letters(spark, folder):
    docs = make_df(spark, DOCUMENT_SCHEMA, ROWS[:5]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    result = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert get_sorted_rows(result.select("doc_id", "lang")) == [(1, None), (5, None)]
