"""Refresh top-N recommendations from each user's latest ratings without retraining the model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelrank.model import FactorModel
from reelrank.operators import als
from reelrank.operators.joins import Lookup, join_lookup
from reelrank.operators.recommend import recommend_unseen
from reelrank.scratch import checkpoint
from reelrank.sources.bronze import MovieCatalog, RawTable, get_bronze_updates_table
from reelrank.sources.tables import Warehouse
from reelrank.sources.top_lists import RecommendationStore
from reelrank.streaming.job import StreamJob

USER_TASTES = "user_tastes"


def personalise(model: FactorModel, warehouse: Warehouse) -> StreamJob:
    """Stream raw rating updates and refresh the affected users' factors and recommendations.

    User factors are computed by ALS fold-in from all of a user's raw ratings and the model's movie
    factors. The result does not depend on the order or batching of updates, and also covers new
    users. The factors are upserted into the job's table, and the new recommendations replace the
    ones stored for those users.
    """
    raw = RawTable(warehouse, "ratings")
    catalog = MovieCatalog(warehouse)
    rec_store = RecommendationStore(warehouse)
    table = warehouse.keyed_table(
        USER_TASTES,
        "user_id bigint, rating_count bigint, features array<double>",
        ["user_id"],
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        users = Lookup.measure(batch.dropna().distinct())
        ratings = checkpoint(
            join_lookup(raw.read().drop("epoch_s"), users, "user_id", "left_semi")
        )
        factors = als.fold_in(ratings, model, "user")
        recs = recommend_unseen(
            model.with_users(factors, users.row_count), catalog.read(), ratings
        )
        rec_store.replace_for(factors, recs, model.version)
        table.upsert(factors, label)

    return StreamJob(
        get_bronze_updates_table(warehouse).stream().select("user_id"),
        table,
        write_batch,
    )
