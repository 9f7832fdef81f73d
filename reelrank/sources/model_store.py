"""A Parquet-backed model registry with immutable versions and aliases that point to them."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelrank.literals import create_literal_df
from reelrank.model import FactorModel, FactorTables, ModelShape
from reelrank.operators.signatures import Signature
from reelrank.operators.versions import (
    MODEL_NAME,
    PRODUCTION,
    resolve_alias,
    version_number,
)
from reelrank.sources.folders import Folder
from reelrank.sources.inputs import SCHEMAS, Inputs
from reelrank.sources.tables import Warehouse

log = logging.getLogger(__name__)

_VERSIONS_SCHEMA = (
    "model_name string, model_version bigint, run_id string, created_at timestamp_ntz, "
    "vector_folder string, factor_rank int, user_count bigint, movie_count bigint, "
    "signature string, description string, tags map<string, string>"
)
_ALIAS_CHANGES_SCHEMA = (
    "change_id bigint, model_name string, alias_name string, model_version bigint, "
    "set_at timestamp_ntz"
)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


class ModelStore:
    """Stores versions and aliases for any number of named models.

    A version's metadata row is written after both of its factor tables and is the only reference
    to them, so an interrupted job never leaves a partial version that can be loaded. Aliases are
    stored as an append-only change log.
    """

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        key = ["model_name", "model_version"]
        self.versions = warehouse.table("model_versions", _VERSIONS_SCHEMA, key)
        self.alias_changes = warehouse.table("alias_changes", _ALIAS_CHANGES_SCHEMA)

    @classmethod
    def seeded(
        cls, warehouse: Warehouse, source: Inputs, copy_vectors: bool = False
    ) -> ModelStore:
        """Open the warehouse's registry, seeding it from ``source`` if it has no versions yet."""
        store = cls(warehouse)
        if store.versions.read().isEmpty():
            store.import_aliases(source)
            store.import_versions(source, MODEL_NAME, copy_vectors)
        return store

    def import_versions(
        self, source: Inputs, model_name: str, copy_vectors: bool = False
    ) -> None:
        """Import versions from another registry, leaving existing versions unchanged.

        The source's factor tables are assigned to ``model_name`` and referenced in place unless
        ``copy_vectors`` is set. Factors that the source never registered get a null ``created_at``.
        """
        factors = source.factors()
        folder = self._write_vectors(factors) if copy_vectors else source.folder
        factor_metadata = factors.shape_table().withColumns(
            {
                "model_name": F.lit(model_name),
                "vector_folder": F.lit(Folder(self.spark, folder).path),
                "signature": F.lit(Signature().to_json()),
                "description": F.lit(None),
                "tags": F.lit(None),
            }
        )
        registered = source.table("model_versions").withColumn(
            "model_version", version_number()
        )
        self.versions.append_new(
            registered.join(factor_metadata, self.versions.key, "full")
        )

    def import_aliases(self, source: Inputs) -> None:
        """Import the alias history from another registry. Subsequent calls are no-ops."""
        self.alias_changes.append(source.table("alias_changes"), label="imported")

    def register(
        self,
        model_name: str,
        model: FactorModel,
        run_id: str | None = None,
        description: str | None = None,
        tags: Mapping[str, str] | None = None,
        signature: Signature = Signature(),
        min_version: int = 1,
    ) -> int:
        """Register the model as the next version and return the version number.

        If ``run_id`` is already registered, return its existing version instead. ``min_version``
        lets a model migrated from another registry keep its version number.
        """
        max_version, existing_version = (
            self.list_versions(model_name)
            .agg(
                F.max("model_version"),
                F.max(F.when(F.col("run_id") == F.lit(run_id), F.col("model_version"))),
            )
            .first()
        )
        if existing_version is not None:
            return existing_version
        version = (
            min_version if max_version is None else max(max_version + 1, min_version)
        )
        users, movies = (
            factors.select(
                id_col, F.lit(version).cast("bigint").alias("model_version"), "features"
            )
            for factors, id_col in (
                (model.users, "user_id"),
                (model.movies, "movie_id"),
            )
        )
        entry = {
            "model_name": model_name,
            "model_version": version,
            "run_id": run_id,
            "vector_folder": self._write_vectors(FactorTables(users, movies)),
            "created_at": utc_now(),
            "factor_rank": model.shape.rank,
            "user_count": model.shape.user_count,
            "movie_count": model.shape.movie_count,
            "signature": signature.to_json(),
            "description": description,
            "tags": list((tags or {}).items()),
        }
        self.versions.append(create_literal_df(self.spark, _VERSIONS_SCHEMA, [entry]))
        return version

    def list_versions(self, model_name: str) -> DataFrame:
        return self.versions.read().filter(F.col("model_name") == model_name)

    def latest_version(self, model_name: str) -> int | None:
        """Return the highest registered version number, regardless of model quality."""
        registered = self.list_versions(model_name).filter(
            F.col("created_at").isNotNull()
        )
        return registered.agg(F.max("model_version")).first()[0]

    def resolve(self, model_name: str, alias: str) -> int | None:
        return resolve_alias(self.alias_changes.read(), model_name, alias)

    def set_alias(self, model_name: str, alias: str, version: int) -> None:
        """Point an alias to an existing version, unless it already points to that version."""
        if self._entry(model_name, version) is None:
            raise LookupError(f"{model_name!r} has no version {version}")
        is_match = (F.col("model_name") == model_name) & (F.col("alias_name") == alias)
        alias_version = F.max_by(
            "model_version", F.when(is_match, F.struct("set_at", "change_id"))
        )
        now = F.lit(utc_now().isoformat()).cast("timestamp_ntz")
        # Guard against clock skew: this change must sort last even if an earlier one is future-dated.
        change = self.alias_changes.read().agg(
            (F.coalesce(F.max("change_id"), F.lit(0)) + 1).alias("change_id"),
            F.lit(model_name).alias("model_name"),
            F.lit(alias).alias("alias_name"),
            F.lit(version).alias("model_version"),
            F.greatest(F.max("set_at"), now).alias("set_at"),
            alias_version.eqNullSafe(version).alias("is_unchanged"),
        )
        self.alias_changes.append(change.filter(~F.col("is_unchanged")))

    def signatures(self, model_name: str) -> dict[int, Signature]:
        """Return the stored signature of each version that has factors."""
        loadable = self.list_versions(model_name).filter(F.col("movie_count") > 0)
        rows = sorted(loadable.select("model_version", "signature").collect())
        return {
            version: Signature.from_json(signature_json)
            for version, signature_json in rows
        }

    def load(
        self,
        model_name: str,
        selector: str | int | None = PRODUCTION,
        missing_ok: bool = False,
    ) -> FactorModel:
        """Load a model by alias or version number.

        Raise ``LookupError`` if the alias is unset or the version has no factors. With
        ``missing_ok``, log a warning and return an empty model instead.
        """
        version = (
            self.resolve(model_name, selector)
            if isinstance(selector, str)
            else selector
        )
        entry = None if version is None else self._entry(model_name, version)
        if entry is None or entry.vector_folder is None:
            message = f"{selector!r} leads to no stored vectors of {model_name!r}"
            if not missing_ok:
                raise LookupError(message)
            log.warning(message)
            users, movies = (
                create_literal_df(self.spark, SCHEMAS[name], []).drop("model_version")
                for name in ("user_factors", "movie_factors")
            )
            return FactorModel(users, movies, ModelShape(), version)
        shapes = {
            version: ModelShape(entry.factor_rank, entry.user_count, entry.movie_count)
        }
        return Inputs(self.spark, entry.vector_folder).factors(shapes).model(version)

    def _entry(self, model_name: str, version: int) -> Row | None:
        return (
            self.list_versions(model_name)
            .filter(F.col("model_version") == version)
            .first()
        )

    def _write_vectors(self, factors: FactorTables) -> str:
        """Write both factor tables to a new directory and return its path.

        The tables are partitioned by version, so loading a model reads only its own partition.
        """
        target = Inputs(
            self.spark, f"{self.warehouse.folder}/model_vectors/{uuid.uuid4().hex}"
        )
        for name, vectors in (
            ("user_factors", factors.users),
            ("movie_factors", factors.movies),
        ):
            float_vectors = vectors.withColumn(
                "features", F.col("features").cast("array<float>")
            )
            float_vectors.write.partitionBy("model_version").parquet(target.path(name))
        return target.folder
