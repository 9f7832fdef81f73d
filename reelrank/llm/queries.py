"""Summary reports that each run one operator over a directory's full ``documents`` table.

Text outputs are reported as SHA-256 hashes, except in ``line_dedup``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.bottom_k import SimilarityConfig
from reelrank.llm.corpus import read_table
from reelrank.llm.decontamination import decontaminate
from reelrank.llm.language_id import fit_language_model, identify_languages
from reelrank.llm.license_scan import join_labels, scan_licenses
from reelrank.llm.line_dedup import dedup_lines
from reelrank.llm.near_dedup import near_duplicate_classes
from reelrank.llm.packing import plan_packing
from reelrank.llm.substring_dedup import dedup_substrings
from reelrank.llm.suffix_dedup import dedup_by_suffix_array

# Phrases whose exact matches are counted and located in the license report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's license labels and the positions of exact base phrase matches."""
    base_matches = F.filter(
        "notices", lambda n: (n["edits"] == 0) & n["phrase"].isin(*BASE_PHRASES)
    )
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        join_labels(base_matches).alias("base_labels"),
        "labels",
        "score",
        F.to_json("notices").alias("notices"),
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence of each."""
    return dedup_lines(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed", "kept_text"
    )


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a 2048-token training sequence."""
    return plan_packing(read_table(spark, sf_dir, "documents"))


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's overlap with the ``benchmark`` table and the items it matches."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontaminate(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after removing every copy of duplicated 400-byte substrings."""
    return dedup_by_suffix_array(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after deduplicating 20-word passages, keeping first occurrences."""
    normalised_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    return dedup_substrings(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def minhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a similarity threshold of 0.8."""
    docs = read_table(spark, sf_dir, "documents")
    return near_duplicate_classes(docs, SimilarityConfig(shingle_words=4))
