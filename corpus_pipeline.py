"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to the cluster's shared
directory and read by the next stage, so losing an executor never recomputes an earlier stage. All
stages except the last preserve their input columns, regardless of column names.

In every stage, long texts are never truncated, identical rows are kept or dropped together, null
ids sort last, nulls in other columns pass through, and empty input produces empty output. The first
stage drops null and empty texts; later stages pass them through, and packing gives them one token.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.corpus import read_table, temp_column_name
from reelrank.llm.decontamination import decontaminate
from reelrank.llm.language_id import fit_language_model, has_letter, identify_languages
from reelrank.llm.line_dedup import dedup_lines
from reelrank.llm.near_dedup import drop_near_duplicates
from reelrank.llm.packing import plan_packing
from reelrank.scratch import new_scratch_path
from reelrank.session import build_session

# Low enough to keep a document that is split evenly between two languages.
MIN_LANGUAGE_SCORE = 0.4

_READ_COLUMNS = ("doc_id", "text", "lang", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low language score, and fill in missing ``lang`` values.

    The model is trained on the documents with a ``lang`` label. If there are none, only the letter
    filter is applied. Null and empty texts count as having no letters.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter())
    identified_df = identify_languages(_mask_unused_columns(docs), model).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _restore_columns(
        identified_df.withColumn("lang", F.coalesce("lang", "lang_pred")), docs
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no text."""
    return _restore_columns(
        _apply_removals(dedup_lines(_mask_unused_columns(docs)), "n_removed"), docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    flagged_df = decontaminate(
        _mask_unused_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(
        _apply_removals(flagged_df.filter(~F.col("contaminated")), "n_hit"), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return plan_packing(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("minhash_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _mask_unused_columns(docs: DataFrame) -> DataFrame:
    """Give pass-through columns temporary names so that result columns cannot overwrite them."""
    return docs.toDF(
        *[
            name if name in _READ_COLUMNS else temp_column_name()
            for name in docs.columns
        ]
    )


def _restore_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Select the input columns, which come first in ``result_df``, and restore their names."""
    return result_df.select(*result_df.columns[: len(docs.columns)]).toDF(*docs.columns)


def _apply_removals(docs: DataFrame, count_col: str) -> DataFrame:
    """Where ``count_col`` is positive, use ``kept_text`` as the text, or drop the row if blank."""
    has_removals = F.col(count_col) > 0
    kept_text = F.col("kept_text")
    updates = {"text": kept_text, "n_chars": F.length(kept_text)}
    return docs.filter(~has_removals | kept_text.rlike(r"\S")).withColumns(
        {
            name: F.when(has_removals, value).otherwise(F.col(name))
            for name, value in updates.items()
            if name in docs.columns
        }
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    parser.add_argument("--master", help="Spark master, such as local[8]")
    args = parser.parse_args()
    run(build_session(args.master), args.data_dir).write.parquet(args.output)
