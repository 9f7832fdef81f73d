"""Deduplicate lines, or runs of lines, using winnowing (Schleimer et al., 2003).

Each window of ``min_lines`` lines selects its smallest line n-gram hash as a fingerprint. Identical
windows select the same hash, so every duplicate run shares a fingerprint with its first occurrence.
Shared fingerprints are extended left and right, and each extension is compared with the earliest
position that has the same extension. There is no pairwise comparison, so a run found in a third of
the corpus costs no more than any other. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.corpus import DOC_KEY, doc_key_columns, with_doc_results
from reelrank.llm.expressions import slice_elements, ngram_hashes, indexes, let
from reelrank.llm.groups import GroupSizes
from reelrank.scratch import checkpoint


def dedup_lines(docs: DataFrame, min_lines: int = 1, gram_lines: int = 1) -> DataFrame:
    """Add ``n_lines``, ``n_removed`` and ``kept_text``, replacing columns of those names.

    A line is removed if it is part of a run of at least ``min_lines`` lines that also starts
    earlier, either in a document with a smaller id or in the same document. Runs are detected on
    the original input. Lines are compared by 64-bit hash after trimming spaces, tabs and carriage
    returns. Blank lines are not counted, and are removed only inside a removed window of
    ``min_lines`` lines. ``gram_lines`` is the fingerprint length; it only affects performance.

    Most boilerplate is one or two lines long, so by default every line is a fingerprint and only
    its first occurrence is kept. Increase ``min_lines`` for text in which single lines naturally
    repeat, such as source code.

    Null or empty text has no lines and an empty ``kept_text``. Long texts are not truncated. Null
    ids sort last. Identical rows have the same sort position, so they get the same result. Empty
    input produces empty output.
    """
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must be from 1 to min_lines")
    fingerprints = let(
        _content_lines(), lambda lines: _winnow(lines, min_lines, gram_lines)
    )
    positions_df = checkpoint(
        docs.select(*doc_key_columns(), "text").select(*DOC_KEY, F.inline(fingerprints))
    )
    shared_df = GroupSizes.of(positions_df, ["fingerprint"], min_rows=2).join(
        positions_df, "id", "around"
    )

    extensions = [
        _extend_fingerprint(start, min_lines)
        for start in range(min_lines - gram_lines + 1)
    ]
    runs_df = checkpoint(
        shared_df.select(
            *DOC_KEY, "fingerprint", F.inline(F.array(*extensions))
        ).dropna()
    )
    position = F.struct(*DOC_KEY, "first")
    run_groups = GroupSizes.of(
        runs_df, ["fingerprint", "run"], F.min(position).alias("origin"), min_rows=2
    )
    duplicates_df = (
        run_groups.join(runs_df, "id", "first")
        .filter(position > F.col("origin"))
        .select(*DOC_KEY, F.explode(F.sequence("first", "last")).alias("line"))
        .groupBy(*DOC_KEY)
        .agg(F.collect_set("line").alias("lines"))
    )
    return with_doc_results(
        docs, duplicates_df, lambda result: _remove_lines(result["lines"])
    )


def _split_lines() -> Column:
    empty_array = F.array().cast("array<string>")
    return F.when(F.col("text") != "", F.split("text", "\n")).otherwise(empty_array)


def _content_lines() -> Column:
    """Return the ``hash`` and ``number`` of each non-blank line."""

    def hash_line(line: Column, index: Column) -> Column:
        return F.when(
            line != "", F.struct(F.xxhash64(line).alias("hash"), index.alias("number"))
        )

    trimmed = F.transform(_split_lines(), lambda line: F.btrim(line, F.lit(" \t\r")))
    return F.array_compact(F.transform(trimmed, hash_line))


def _winnow(lines: Column, min_lines: int, gram_lines: int) -> Column:
    """Return each selected ``fingerprint`` and the lines ``around`` it that a run could include."""
    n_context = min_lines - gram_lines

    def select_fingerprints(ngrams: Column) -> Column:
        def find_leftmost_min(start: Column) -> Column:
            window = F.array(*slice_elements(ngrams, start, n_context + 1))
            return (start + F.array_position(window, F.array_min(window)) - 1).cast(
                "int"
            )

        def build_fingerprint(index: Column) -> Column:
            context = [
                F.get(lines, index + i)
                for i in range(-n_context, gram_lines + n_context)
            ]
            return F.struct(
                ngrams[index].alias("fingerprint"), F.array(*context).alias("around")
            )

        min_positions = F.transform(
            indexes(F.size(ngrams) - n_context), find_leftmost_min
        )
        return F.transform(F.array_distinct(min_positions), build_fingerprint)

    return let(
        let(lines["hash"], lambda hashes: ngram_hashes(hashes, gram_lines)),
        select_fingerprints,
    )


def _extend_fingerprint(start: int, min_lines: int) -> Column:
    """Extend a fingerprint to the ``run`` at ``start``. Endpoints outside the document are null."""
    lines = [F.col("around")[start + offset] for offset in range(min_lines)]
    return F.struct(
        F.xxhash64(*[line["hash"] for line in lines]).alias("run"),
        lines[0]["number"].alias("first"),
        lines[-1]["number"].alias("last"),
    )


def _remove_lines(line_numbers: Column) -> Column:
    line_numbers = F.coalesce(line_numbers, F.array().cast("array<int>"))

    def build_result(lines: Column) -> Column:
        kept_lines = F.transform(
            F.array_except(indexes(F.size(lines)), line_numbers), lambda i: lines[i]
        )
        return F.struct(
            F.size(lines).cast("bigint").alias("n_lines"),
            F.size(line_numbers).cast("bigint").alias("n_removed"),
            F.array_join(kept_lines, "\n").alias("kept_text"),
        )

    return let(_split_lines(), build_result)
