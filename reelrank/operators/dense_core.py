"""K-core filtering: the largest ratings subset where every user and movie meets its threshold."""

from __future__ import annotations

import logging
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.limits import Limits, pieces
from reelrank.operators.cold_start import (
    KINDS,
    Thresholds,
    count_activity,
    has_both_ids,
    filter_by_kind,
)
from reelrank.operators.joins import Lookup, join_lookup
from reelrank.operators.tiles import as_lists, map_groups
from reelrank.scratch import checkpoint_measured

log = logging.getLogger(__name__)

# An entity at most this many rows above its threshold may be removed by a cascade in the same pass.
_AT_RISK_MARGIN_ROWS = 5
_ENTITIES_SCHEMA = pa.schema({"kind": pa.string(), "entity_id": pa.int64()})


def compute_dense_core(
    ratings: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Iteratively remove users and movies below their threshold until all remaining ones meet it.

    Each pass counts the remaining ratings and extends a checkpointed list of removed ids; the
    ratings are never rewritten. Removals can cascade, so a pass also propagates them among entities
    near their threshold. A long cascade then takes a few passes rather than one per removal.
    """
    valid_ratings = remaining = ratings.filter(has_both_ids())
    removed = None
    kind_counts = {kind: F.count_if(F.col("kind") == kind) for kind in KINDS}
    for iteration in count(1):
        at_risk, metrics = checkpoint_measured(
            count_activity(remaining)
            .withColumn("spare", F.col("raw_rows") - thresholds.minimum())
            .filter(F.col("spare") <= _AT_RISK_MARGIN_ROWS),
            failing=F.count_if(F.col("spare") < 0),
            rows=F.sum("raw_rows"),
            **kind_counts,
        )
        log.info(
            "pass %d: %d users and movies under their threshold",
            iteration,
            metrics["failing"],
        )
        if not metrics["failing"]:
            return remaining
        below_threshold = at_risk.filter(F.col("spare") < 0).select("kind", "entity_id")
        newly_removed = below_threshold.union(
            _find_cascading_removals(remaining, at_risk, metrics, iteration)
        )
        removed, removed_counts = checkpoint_measured(
            newly_removed if removed is None else removed.union(newly_removed),
            **kind_counts,
        )
        remaining = valid_ratings
        for kind in KINDS:
            removed_ids = Lookup.counted(
                filter_by_kind(removed, kind), removed_counts[kind], 1
            )
            remaining = join_lookup(remaining, removed_ids, f"{kind}_id", "left_anti")


def _find_cascading_removals(
    ratings: DataFrame, at_risk: DataFrame, metrics: dict, iteration: int
) -> DataFrame:
    """Find entities certain to drop below their threshold once those already below are removed.

    Only ratings between two at-risk entities are considered, in groups of bounded size. A group
    that holds only some of an entity's removed ratings can miss a removal, which the next pass
    catches, but it cannot produce a false positive.
    """
    edges = ratings.select("user_id", "movie_id")
    for kind in KINDS:
        margins = filter_by_kind(at_risk, kind).select(
            f"{kind}_id", F.col("spare").alias(f"{kind}_spare")
        )
        edges = join_lookup(
            edges, Lookup.counted(margins, metrics[kind], 2), f"{kind}_id"
        )
    num_groups = pieces(metrics["rows"], Limits.of(ratings.sparkSession).hot_key_rows)
    group = F.pmod(F.xxhash64("movie_id", F.lit(iteration)), F.lit(num_groups)).alias(
        "group"
    )
    return map_groups(edges.groupBy(group), _propagate_removals, _ENTITIES_SCHEMA)


def _propagate_removals(links: pa.Table) -> pa.Table:
    """Propagate removals breadth-first and return the entities that newly fall below threshold."""
    users, movies = (
        np.unique_inverse(links[f"{kind}_id"].to_numpy()) for kind in KINDS
    )
    entity_ids = np.concatenate([users.values, movies.values])
    endpoints = np.concatenate(
        [users.inverse_indices, len(users.values) + movies.inverse_indices]
    )
    margins = np.empty(len(entity_ids), np.int64)
    margins[endpoints] = np.concatenate(
        [links[f"{kind}_spare"].to_numpy() for kind in KINDS]
    )
    adjacency = as_lists(
        np.roll(endpoints, links.num_rows)[np.argsort(endpoints)],
        np.bincount(endpoints),
    )

    met_threshold = margins >= 0
    frontier = np.flatnonzero(margins < 0)
    while len(frontier):
        neighbours, decrements = np.unique_counts(
            adjacency.take(frontier).flatten().to_numpy()
        )
        frontier = neighbours[
            (margins[neighbours] >= 0) & (margins[neighbours] < decrements)
        ]
        margins[neighbours] -= decrements
    removed = np.flatnonzero(met_threshold & (margins < 0))
    return pa.table(
        [np.where(removed < len(users.values), *KINDS), entity_ids[removed]],
        schema=_ENTITIES_SCHEMA,
    )
