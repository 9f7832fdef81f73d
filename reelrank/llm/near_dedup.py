"""Cluster near-duplicate documents using bottom-k MinHash sketches from a single hash function.

1. Collapse documents with identical shingle sets to one representative.
2. Build an inverted index of the sketches with prefix filtering. Two sketches that pass the
   similarity estimate share about half their values, including one from the rarer half of each.
   Only that half is indexed, which keeps common passages out of the posting lists. A document
   whose rarer half is unique to it has no match.
3. Compare each remaining document with a pivot, the most typical member of one of its posting
   lists. This resolves a near-duplicate cluster of any size with one comparison per member.
4. Prune templated pages, which share posting lists without being duplicates. When many documents
   fail to match their pivot, counting the shingles unique to each one rules most of them out
   exactly, without pairwise comparisons.
5. Compare documents that still share a posting list in tiles of bounded size, first by sketch and
   then, if the estimate passes, by full set. Each tile returns a spanning forest, never all pairs.
6. Run connected components on the verified edges to form clusters.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.limits import get_shuffle_partitions
from reelrank.llm.bottom_k import SimilarityConfig, Tile
from reelrank.llm.components import connected_components
from reelrank.llm.corpus import (
    DOC_KEY,
    doc_key_columns,
    apply_text_udf,
    attach_texts,
    with_struct_fields,
    without,
)
from reelrank.llm.groups import GroupSizes, compact_checkpoint
from reelrank.llm.occurrences import find_shared_occurrences
from reelrank.llm.texts import Texts, mix, concat_ranges

BLOCK_DOCUMENTS = 128
BLOCK_SHINGLES = 500_000

_SKETCH = "n_shingles bigint, digest binary, sketch array<bigint>"
_LINKS = "id bigint, variant int, other_id bigint, other_variant int"


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Each document is represented by the
    distinct shingles of its full text; text shorter than a shingle counts as one shingle. Two
    documents are linked if the Jaccard similarity of their full sets meets the threshold.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.

    Text that is null or has no words has no shingles and is never linked. Null ids sort last.
    Duplicate rows count as one document and get the same result. Other columns are ignored, and
    empty input produces empty output. ``block_documents`` does not affect the result.
    """
    clusters_df = _cluster_documents(docs, similarity, block_documents)
    return clusters_df.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_classes`` keeps, with all columns unchanged."""
    return without(
        docs,
        _cluster_documents(docs, similarity, BLOCK_DOCUMENTS).filter(~F.col("kept")),
    )


def _node_id() -> Column:
    return F.struct(*DOC_KEY)


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, block_documents: int
) -> DataFrame:
    sketches_df = compact_checkpoint(
        docs.select(
            "doc_id", *doc_key_columns(), _compute_sketch(similarity).alias("set")
        ).select("doc_id", *DOC_KEY, "set.*")
    )
    members_df = _with_representatives(sketches_df.drop("sketch"))
    representatives_df = (
        members_df.filter(_node_id() == F.col("leader"))
        .select(*DOC_KEY, "n_shingles")
        .distinct()
    )
    profiles_df = _find_shared_values(sketches_df, similarity).join(
        representatives_df, list(DOC_KEY)
    )
    texts_df = attach_texts(docs, _with_pivots(compact_checkpoint(profiles_df)))
    texts_df = compact_checkpoint(texts_df.dropDuplicates(list(DOC_KEY)))
    candidates_df = _compare_with_pivots(texts_df, similarity)
    edges_df = candidates_df.filter("attached").select(_node_id(), "pivot")
    roots_df = connected_components(
        edges_df.union(_find_tile_links(candidates_df, similarity, block_documents))
    )

    groups = GroupSizes.of(members_df, ["leader"])
    groups_with_roots = replace(
        groups,
        table=groups.table.join(roots_df.toDF("leader", "root"), "leader", "left"),
    )
    root = F.coalesce("root", "leader")
    component_id = F.when(root["id"] == F.col("id"), F.col("doc_id")).otherwise(
        root["id"]
    )
    result_columns = {"component_id": component_id, "kept": root == _node_id()}
    return groups_with_roots.join(members_df, "id").withColumns(result_columns)


def _compute_sketch(similarity: SimilarityConfig) -> Column:
    def build_sketches(texts: Texts) -> dict:
        shingle_sets = similarity.shingles(texts)
        bottom_k = shingle_sets.first(similarity.sketch_size).to_arrow()
        return {
            "n_shingles": shingle_sets.sizes,
            "digest": shingle_sets.digests(),
            "sketch": bottom_k,
        }

    return apply_text_udf(build_sketches, _SKETCH)


def _with_representatives(rows: DataFrame) -> DataFrame:
    """Add ``leader``: the first document with the same shingle set, or itself for an empty set."""
    non_empty_df = rows.filter(F.col("n_shingles") > 0)
    duplicate_groups = GroupSizes.of(
        non_empty_df, ["digest"], F.min(_node_id()).alias("leader"), min_rows=2
    )
    return compact_checkpoint(
        duplicate_groups.join(non_empty_df, "id", how="left")
        .unionByName(rows.filter(F.col("n_shingles") == 0), allowMissingColumns=True)
        .select(
            "doc_id",
            *DOC_KEY,
            "n_shingles",
            F.coalesce("leader", _node_id()).alias("leader"),
        )
    )


def _find_shared_values(
    sketches_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the documents that share enough sketch values with others to be candidates.

    ``shared`` lists those values, most frequent first. ``indexed`` holds the rarest of them, and
    ``label`` is the minimum of the most frequent ones, which near duplicates tend to share.
    """
    values_df = sketches_df.select(
        *DOC_KEY, F.size("sketch").alias("size"), F.explode("sketch")
    )
    values_df = values_df.withColumnRenamed("col", "value")
    entry = F.struct((-F.col("n_rows")).alias("rarity"), "value")
    min_shared = F.ceil(
        F.col("size") * similarity.least_shared / similarity.sketch_size
    ).cast("int")
    shared_values = F.col("entries.value")
    weight = F.aggregate(
        "entries.rarity", F.lit(0.0), lambda acc, rarity: acc + F.log(-rarity)
    )
    return (
        GroupSizes.of(values_df, ["value"], min_rows=2)
        .join(values_df, "id")
        .groupBy(*DOC_KEY, "size")
        .agg(F.sort_array(F.collect_set(entry)).alias("entries"))
        .filter(F.size("entries") >= min_shared)
        .select(
            *DOC_KEY,
            shared_values.alias("shared"),
            F.slice(shared_values, min_shared, F.col("size")).alias("indexed"),
            F.array_min(F.slice(shared_values, 1, min_shared)).alias("label"),
            weight.alias("weight"),
        )
    )


def _with_pivots(profiles_df: DataFrame) -> DataFrame:
    """Add ``pivot``: the document with the most frequent values of those containing the label."""
    postings_df = profiles_df.select(
        *DOC_KEY, "weight", F.explode("shared").alias("label")
    )
    pivot_agg = F.max_by(_node_id(), F.struct("weight", *DOC_KEY)).alias("pivot")
    pivots = GroupSizes.of(postings_df, ["label"], pivot_agg)
    return pivots.join(profiles_df, "id").select(
        *DOC_KEY, "n_shingles", "indexed", "pivot"
    )


def _compare_with_pivots(
    candidates_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``attached``: whether the document is a near duplicate of its pivot."""

    def compare(texts: Texts, pivot_texts: pa.Array) -> dict:
        return {"attached": similarity.pairwise_links(texts, Texts.of(pivot_texts))}

    pivots_df = candidates_df.select(_node_id(), "n_shingles", "text").toDF(
        "pivot", "size", "pivot_text"
    )
    groups = GroupSizes.of(candidates_df, ["pivot"])
    pairs_df = replace(groups, table=groups.table.join(pivots_df, "pivot")).join(
        candidates_df, "id"
    )
    size_filter = similarity.reaches(
        F.least("n_shingles", "size"), F.greatest("n_shingles", "size")
    )
    result = apply_text_udf(
        compare, "attached boolean", F.when(size_filter, F.col("pivot_text"))
    )
    return compact_checkpoint(
        with_struct_fields(pairs_df, result).select(*candidates_df.columns, "attached")
    )


def _find_tile_links(
    candidates_df: DataFrame, similarity: SimilarityConfig, block_documents: int
) -> DataFrame:
    """Return edges connecting all near duplicates not already connected through a pivot."""
    tile_key = ["first_block", "second_block"]

    def filter_by_sketch(rows: pa.Table) -> pa.Table:
        return rows.select([*tile_key, *DOC_KEY, "in_first", "in_second"]).filter(
            Tile(rows, similarity).with_plausible_partner()
        )

    def verify_candidates(rows: pa.Table) -> pa.Table:
        # Sort so that a retried task produces the same spanning forest.
        rows = rows.sort_by([(key, "ascending") for key in DOC_KEY])
        edges = Tile(rows, similarity).spanning_links(
            Texts.of(rows["text"].combine_chunks())
        )
        nodes = rows.select(DOC_KEY)
        endpoints = (
            nodes.take(idx) for idx in np.array(list(edges), np.int64).reshape(-1, 2).T
        )
        columns = [column for endpoint in endpoints for column in endpoint.columns]
        return pa.table(columns, [*DOC_KEY, "other_id", "other_variant"])

    def group_by_tile(assignments_df: DataFrame, documents_df: DataFrame):
        # Tiles are compute-heavy for their size, so Spark must not coalesce these partitions.
        df = assignments_df.join(documents_df, list(DOC_KEY))
        return df.repartition(
            get_shuffle_partitions(df.sparkSession), *tile_key
        ).groupBy(*tile_key)

    counts_df = _with_private_counts(candidates_df, similarity, block_documents)
    assignments_df = _tile_visits(
        _find_candidate_groups(counts_df, similarity), block_documents
    )
    tile_docs_df = candidates_df.join(
        assignments_df.select(*DOC_KEY).distinct(), list(DOC_KEY)
    )
    tile_docs_df = compact_checkpoint(
        with_struct_fields(tile_docs_df, _compute_sketch(similarity))
    )
    filtered_df = group_by_tile(assignments_df, tile_docs_df.drop("text")).applyInArrow(
        filter_by_sketch, assignments_df.schema
    )
    edges_df = group_by_tile(filtered_df, tile_docs_df).applyInArrow(
        verify_candidates, _LINKS
    )
    return edges_df.select(
        _node_id(), F.struct(*[F.col(f"other_{key}").alias(key) for key in DOC_KEY])
    )


def _with_private_counts(
    candidates_df: DataFrame, similarity: SimilarityConfig, block_documents: int
) -> DataFrame:
    """Add ``private``: a lower bound on the number of shingles found in no other candidate.

    Counting shuffles the candidates' shingles. That has no benefit when each pivot's unmatched
    documents fit in one block, so in that case the bound is left at zero.
    """
    pivot_stats_df = candidates_df.groupBy("pivot").agg(
        F.count_if(~F.col("attached")).alias("apart"),
        F.sum("n_shingles").alias("shingles"),
    )
    max_unmatched, n_shingles = pivot_stats_df.agg(
        F.max("apart"), F.sum("shingles")
    ).first()
    if (max_unmatched or 0) <= block_documents:
        return candidates_df.withColumn("private", F.lit(0))

    def extract_shingles(rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        shingle_sets = similarity.shingles(Texts.of(rows["text"]))
        row_ids = np.repeat(np.arange(len(rows)), shingle_sets.sizes)
        hashes = shingle_sets.values.view(np.uint64)
        return row_ids, concat_ranges(0, shingle_sets.sizes), mix(hashes), hashes

    shared_df = find_shared_occurrences(
        candidates_df.select(*DOC_KEY, "text"), extract_shingles, n_shingles
    )
    counts_df = shared_df.select(
        *DOC_KEY, F.size(F.array_distinct("places")).alias("n_shared")
    )
    n_unique = F.col("n_shingles") - F.coalesce("n_shared", F.lit(0))
    return candidates_df.join(counts_df, list(DOC_KEY), "left").withColumn(
        "private", n_unique
    )


def _find_candidate_groups(
    candidates_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document with its ``group`` and every ``other`` group that may contain a match.

    Each pivot's documents form two groups: those that match it (``attached``) and the rest.
    Attached documents need no comparison within their own group. Shingles unique to either of two
    documents count towards their union but not their intersection, so a group is pruned if even
    its member with the fewest unique shingles cannot meet the threshold.
    """
    group_id = F.xxhash64("pivot", "attached").alias("group")
    grouped_df = candidates_df.select(
        *DOC_KEY, "n_shingles", "private", "attached", "indexed", group_id
    )
    postings_df = (
        compact_checkpoint(grouped_df)
        .withColumn("value", F.explode("indexed"))
        .drop("indexed")
    )
    min_unique_df = (
        postings_df.groupBy("value", "group")
        .min("private")
        .toDF("value", "other", "fewest")
    )
    posting_sizes = GroupSizes.of(postings_df, ["value"], min_rows=2)
    n_shingles = F.col("n_shingles")
    return compact_checkpoint(
        replace(posting_sizes, table=posting_sizes.table.join(min_unique_df, "value"))
        .join(postings_df, "id")
        .filter((F.col("other") != F.col("group")) | ~F.col("attached"))
        .filter(
            similarity.reaches(
                n_shingles - F.col("private"), n_shingles + F.col("fewest")
            )
        )
        .select(*DOC_KEY, "n_shingles", "group", "other")
        .distinct()
    )


def _tile_visits(meetings: DataFrame, block_documents: int) -> DataFrame:
    """Assign each document to the tiles in which it must be compared.

    The documents of each (``group``, ``other``) pair form one side of a comparison and are split
    into blocks. Each document is replicated once per block on the opposite side.
    """
    pair_key = ["group", "other"]
    sides = GroupSizes.of(meetings, pair_key, F.sum("n_shingles").alias("shingles"))
    min_blocks = F.col("n_rows") / block_documents, F.col("shingles") / BLOCK_SHINGLES
    block_counts_df = sides.table.withColumn(
        "blocks", F.least(F.ceil(F.greatest(*min_blocks)), "n_rows")
    )
    opposite_df = block_counts_df.select("other", "group", "blocks").toDF(
        *pair_key, "other_blocks"
    )
    own_block = F.xxhash64(
        "group", "other", F.pmod(F.xxhash64(*DOC_KEY), F.col("blocks"))
    )
    other_block = F.xxhash64("other", "group", "number")
    return compact_checkpoint(
        replace(sides, table=block_counts_df.join(opposite_df, pair_key))
        .join(meetings, "id")
        .withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
        )
        .select(
            F.least(own_block, other_block).alias("first_block"),
            F.greatest(own_block, other_block).alias("second_block"),
            *DOC_KEY,
            (own_block <= other_block).alias("in_first"),
            (own_block >= other_block).alias("in_second"),
        )
    )
