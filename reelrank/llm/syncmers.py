"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer is an anchor if its minimum s-mer is in the first or last position. Selection depends only
on the k-mer, so a passage has the same anchors regardless of its position or surrounding edits.
Any ``k - s`` consecutive k-mers include an anchor, so two texts that share ``2k - s - 1``
consecutive units share an anchor. Uses only built-in Spark functions and requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.corpus import with_struct_fields
from reelrank.llm.expressions import slice_elements, ngram_hashes, indexes, let

WORDS = r"\S+"
CHARACTERS = r"\S"


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmer selector for k-mers of ``k`` units and s-mers of ``s`` units.

    Selects a fraction of about ``2 / (k - s + 1)`` of all k-mers. A unit is one match of the
    ``unit`` regex. Use ``CHARACTERS`` for scripts without spaces.
    """

    k: int = 7
    s: int = 2
    unit: str = WORDS

    def __post_init__(self) -> None:
        if not 1 <= self.s < self.k:
            raise ValueError("s must be at least 1 and less than k")

    def anchors(self, text: Column) -> Column:
        """Return the ``hash`` and ``position`` (in units) of each anchor, ordered by position.

        A k-mer is also selected if its first or last s-mer ties for the minimum. Syncmers overlap,
        so they cover everything but a short prefix and suffix. Each of those is hashed into an
        extra anchor so that every edit is detected.

        In a text shorter than ``2 * (2k - s - 1)`` units, half the text may contain no syncmer.
        Such a text keeps its syncmers, which match texts of any length, and gets one anchor per
        unit instead of the prefix and suffix anchors. Two texts therefore always share an anchor
        if they share a contiguous span covering half of the longer text.
        """
        units = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(self.unit), 0)
        return let(
            F.transform(units, lambda unit: F.xxhash64(unit)), self._anchors_of_units
        )

    def _anchors_of_units(self, units: Column) -> Column:
        def find_syncmer_positions(smer_hashes: Column) -> Column:
            def is_closed(start: Column) -> Column:
                first, *middle, last = slice_elements(
                    smer_hashes, start, self.k - self.s + 1
                )
                return (
                    F.least(first, last) <= F.least(*middle, last)
                    if middle
                    else F.lit(True)
                )

            return F.filter(indexes(F.size(units) - self.k + 1), is_closed)

        def build_edge_anchor(start: Column, stop: Column) -> Column:
            # The marker stops a one-unit prefix or suffix from matching a short text's unit anchor.
            anchor = _anchor(
                [F.slice(units, start + 1, stop - start), F.lit("end")], start
            )
            return F.array_repeat(anchor, (stop > start).cast("int"))

        def build_anchors(positions: Column) -> Column:
            syncmers = F.transform(
                positions, lambda pos: _anchor(slice_elements(units, pos, self.k), pos)
            )
            start = F.array_min(positions)
            stop = F.array_max(positions) + self.k
            sparse_anchors = F.concat(
                build_edge_anchor(F.lit(0), start),
                syncmers,
                build_edge_anchor(stop, F.size(units)),
            )
            unit_anchors = F.transform(units, lambda unit, pos: _anchor([unit], pos))
            dense_anchors = F.array_sort(
                F.concat(syncmers, unit_anchors),
                lambda a, b: a["position"] - b["position"],
            )
            is_short = F.size(units) < 2 * (2 * self.k - self.s - 1)
            return F.when(is_short, dense_anchors).otherwise(sparse_anchors)

        return let(
            let(ngram_hashes(units, self.s), find_syncmer_positions), build_anchors
        )


def fingerprint_documents(
    docs: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Add an ``anchors`` column and its string serialization, ``fingerprint``.

    The result depends only on the full ``text``, so identical texts and duplicate rows get the same
    fingerprint. Null, empty or blank text yields no anchors and an empty fingerprint. Empty input
    yields empty output, and existing columns with the output names are overwritten.
    """

    def build_result(anchors: Column) -> Column:
        return F.struct(
            anchors.alias("anchors"), to_fingerprint(anchors).alias("fingerprint")
        )

    return with_struct_fields(docs, let(syncmers.anchors(F.col("text")), build_result))


def to_fingerprint(anchors: Column) -> Column:
    """Serialize anchors as space-separated ``position:hash`` pairs with hexadecimal hashes."""
    return F.array_join(
        F.transform(
            anchors, lambda a: F.concat_ws(":", a["position"], F.hex(a["hash"]))
        ),
        " ",
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' anchor hashes, or 1 if both are empty."""
    left, right = left["hash"], right["hash"]
    intersection_size = F.size(F.array_intersect(left, right))
    union_size = F.size(F.array_union(left, right))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def matched_positions(left: Column, right: Column) -> Column:
    """Return the sorted ``(left, right)`` positions of the anchors that two texts share.

    A repeated anchor yields one pair: its last position on the left and its first on the right.
    """

    def tag_with_side(anchors: Column, side: int) -> Column:
        tag = F.lit(side).alias("side")
        return F.transform(
            anchors,
            lambda a: F.struct(a["hash"].alias("hash"), tag, a["position"].alias("at")),
        )

    def extract_matches(merged: Column) -> Column:
        def is_cross_side_match(i: Column) -> Column:
            current, following = merged[i], merged[i + 1]
            return (current["hash"] == following["hash"]) & (
                current["side"] < following["side"]
            )

        def to_position_pair(i: Column) -> Column:
            return F.struct(
                merged[i]["at"].alias("left"), merged[i + 1]["at"].alias("right")
            )

        return F.sort_array(
            F.transform(
                F.filter(indexes(F.size(merged) - 1), is_cross_side_match),
                to_position_pair,
            )
        )

    return let(
        F.sort_array(F.concat(tag_with_side(left, 0), tag_with_side(right, 1))),
        extract_matches,
    )


def find_best_alignment(left: Column, right: Column) -> Column:
    """Return the ``shift`` (in units) that aligns the most anchors, and their count ``n_aligned``.

    Ties resolve to the larger shift. Returns null if the texts share no anchors.
    """

    def find_most_frequent(shifts: Column) -> Column:
        def find_longest_run(run_ends: Column) -> Column:
            def summarize_run(end: Column, i: Column) -> Column:
                run_length = end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1))
                return F.struct(
                    run_length.alias("n_aligned"), shifts[end].alias("shift")
                )

            return F.array_max(F.transform(run_ends, summarize_run))

        def is_run_end(i: Column) -> Column:
            return ~shifts[i].eqNullSafe(F.get(shifts, i + 1))

        return let(F.filter(indexes(F.size(shifts)), is_run_end), find_longest_run)

    shifts = F.transform(
        matched_positions(left, right), lambda pair: pair["right"] - pair["left"]
    )
    return let(F.sort_array(shifts), find_most_frequent)


def _anchor(units: list[Column], position: Column) -> Column:
    return F.struct(F.xxhash64(*units).alias("hash"), position.alias("position"))
