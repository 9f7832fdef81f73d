"""Retrain the model as ratings accumulate, without interrupting scoring.

Training and scoring are separate streams that share only the registry. The trainer updates the
``Production`` alias once a version is complete, and the scorer resolves the alias for every
micro-batch. Scoring never blocks on training, and each response records the model version used.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators import als
from reelrank.operators.cold_start import cold_start_filter
from reelrank.operators.least_squares import Setting
from reelrank.operators.versions import MODEL_NAME, PRODUCTION
from reelrank.sources.bronze import RawTable
from reelrank.sources.model_store import ModelStore
from reelrank.sources.tables import Warehouse
from reelrank.streaming.ingestion import ingest_updates
from reelrank.streaming.job import StreamJob
from reelrank.streaming.scoring import answer_requests

log = logging.getLogger(__name__)

MIN_NEW_RATINGS = 10_000

_ROWS_TAG = "raw_rows"


class LiveModel:
    """A model retrained on the warehouse's raw ratings after every ``min_new_ratings`` new rows.

    Each training run performs all iterations, warm-starting from the production model's factors
    if they are compatible.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        min_new_ratings: int = MIN_NEW_RATINGS,
        setting: Setting = Setting(),
        model_name: str = MODEL_NAME,
    ):
        self.warehouse = warehouse
        self.min_new_ratings = min_new_ratings
        self.setting = setting
        self.model_name = model_name
        self.store = ModelStore(warehouse)
        self.raw = RawTable(warehouse, "ratings")

    def ensure_trained(self) -> None:
        """Retrain unless the production model is fully up to date, ignoring ``min_new_ratings``.

        Call this before the streams start and after the training stream has stopped.
        """
        self._retrain_if_behind(1)

    def learn_from(self, updates: DataFrame) -> StreamJob:
        """Build the training stream, which also ingests the updates into the raw table."""
        ingestion_job = ingest_updates(updates, self.warehouse)

        def write_batch(batch: DataFrame, label: str) -> None:
            ingestion_job.write(batch, label)
            self._retrain_if_behind(self.min_new_ratings)

        return replace(ingestion_job, write=write_batch)

    def answer(self, requests: DataFrame) -> StreamJob:
        """Build the scoring stream."""
        return answer_requests(
            requests, lambda: self.store.load(self.model_name), self.warehouse
        )

    def _retrain_if_behind(self, row_threshold: int) -> None:
        ratings = self.raw.read()
        prod_version = self.store.resolve(self.model_name, PRODUCTION)
        row_count = ratings.count()
        is_prod_version = F.col("model_version") == F.lit(prod_version)
        entry = (
            self.store.list_versions(self.model_name).filter(is_prod_version).first()
        )
        trained_row_count = entry and (entry.tags or {}).get(_ROWS_TAG)
        if (
            trained_row_count
            and abs(row_count - int(trained_row_count)) < row_threshold
        ):
            return

        can_warm_start = (
            entry and entry.factor_rank == self.setting.rank and entry.user_count
        )
        initial_model = (
            self.store.load(self.model_name, prod_version) if can_warm_start else None
        )
        version = self.store.register(
            self.model_name,
            als.train(cold_start_filter(ratings), self.setting, start=initial_model),
            run_id=f"after-version-{prod_version}-on-{row_count}-rows",
            tags={_ROWS_TAG: str(row_count)},
        )
        self.store.set_alias(self.model_name, PRODUCTION, version)
        log.info(
            "version %d, trained on %d raw ratings, is in production",
            version,
            row_count,
        )
