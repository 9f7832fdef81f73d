from __future__ import annotations

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from reelrank.llm import near_dedup, queries
from reelrank.llm.bottom_k import SimilarityConfig
from reelrank.llm.components import connected_components
from reelrank.llm.groups import GroupSizes
from reelrank.llm.near_dedup import near_duplicate_classes
from tests.llm import brute_force
from tests.llm.corpora import (
    edge_case_texts,
    collect_by_id,
    documents,
    mutate_text,
    assign_doc_ids,
    random_text,
    sample_rows,
)
from tests.support import make_df, get_sorted_rows

COLUMNS = "n_shingles", "component_id", "kept"


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    specs = [
        ("a", 1000),
        ("a", 800),
        ("a", 640),
        ("b", 1000),
        ("b", 799),
        ("c", 5),
        ("c", 4),
    ]
    texts = [*(make_text(*spec) for spec in specs), "Two  words", "two\nWORDS", "two"]
    rows = list(enumerate(texts))

    clusters = collect_by_id(
        near_duplicate_classes(documents(spark, rows)), "component_id"
    )

    assert [clusters[doc_id][0] for doc_id, _ in rows] == [0, 0, 0, 3, 4, 5, 5, 7, 7, 9]


@pytest.mark.parametrize(
    ("words", "threshold", "block"), [(5, "0.8", 512), (4, "0.7", 7)]
)
def test_clusters_match_brute_force(spark, words, threshold, block):
    rng = random.Random(words)
    base_text = random_text(rng, 200)
    variants = [mutate_text(rng, base_text, rng.randint(2, 14)) for _ in range(200)]
    chained_variants = [base_text := mutate_text(rng, base_text, 4) for _ in range(40)]
    texts = edge_case_texts(words) + variants + chained_variants
    rng.shuffle(texts)
    rows = assign_doc_ids(texts)

    config = SimilarityConfig(words, float(threshold))
    clusters = near_duplicate_classes(documents(spark, rows), config, block)

    assert collect_by_id(clusters, *COLUMNS) == brute_force.cluster_near_duplicates(
        rows, words, threshold
    )


def test_prunes_templated_pages_before_pairwise_comparison(spark, monkeypatch):
    def make_page(prefix, num_unique_words):
        template = [f"t{i}" for i in range(204)]
        return " ".join(template + [f"{prefix}_{i}" for i in range(num_unique_words)])

    # The template has 200 shingles, so two pages match if their non-template words total at most 50.
    distinct_pages = [make_page(i, 27 + i % 30) for i in range(400)]
    near_duplicates = [make_page("a", 24), make_page("b", 26), make_page("c", 26)]
    rows = assign_doc_ids(distinct_pages + near_duplicates)
    visits = []
    original_tile_visits = near_dedup._tile_visits

    def tile_visits_spy(*args):
        visits.append(original_tile_visits(*args))
        return visits[-1]

    monkeypatch.setattr(near_dedup, "_tile_visits", tile_visits_spy)
    clusters = collect_by_id(
        near_duplicate_classes(documents(spark, rows), block_documents=16), *COLUMNS
    )

    assert clusters == brute_force.cluster_near_duplicates(rows, 5)
    assert sum(not kept for *_, kept in clusters.values()) == 2
    assert visits[0].count() < len(distinct_pages) / 10


def test_rejects_sketch_too_small_for_miss_probability():
    with pytest.raises(ValueError, match="miss probability"):
        SimilarityConfig(sketch_size=4)


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(40), 40)
    edges = [
        *pairwise(path_nodes),
        *[(999, leaf) for leaf in range(100, 400)],
        (7, 7),
        (50, 50),
    ]
    roots = connected_components(make_df(spark, "a bigint, b bigint", edges))
    expected_star = [(node, 100) for node in (*range(101, 400), 999)]
    assert (
        get_sorted_rows(roots) == [(node, 0) for node in range(1, 40)] + expected_star
    )


def test_join_spreads_hot_key_across_partitions(spark, tiny_limits):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = spark.range(30_000).withColumn("key", key)

    joined = (
        GroupSizes.of(df, ["key"])
        .join(df, "id")
        .withColumn("task", F.spark_partition_id())
    )

    assert get_sorted_rows(joined.groupBy("n_rows").count()) == [
        (1, 20_000),
        (10_000, 10_000),
    ]
    assert (
        max(count for _, count in get_sorted_rows(joined.groupBy("task").count()))
        < 7000
    )


def test_report_matches_brute_force(spark, medium_dir):
    rows = sample_rows(medium_dir, "documents", "doc_id", "text")
    report = queries.minhash_dedup(spark, medium_dir)
    assert collect_by_id(report, *COLUMNS) == brute_force.cluster_near_duplicates(
        rows, 4
    )
