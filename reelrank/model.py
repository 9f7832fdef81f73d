"""Factor models represented as user and movie factor DataFrames with known sizes."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ModelShape(NamedTuple):
    """Factor rank and row counts, used to size joins and tiles."""

    rank: int = 0
    user_count: int = 0
    movie_count: int = 0


@dataclass(frozen=True)
class FactorModel:
    """A model that predicts ratings as the dot product of user and movie ``features``.

    Attributes:
        users: ``user_id, features``, one row per user.
        movies: ``movie_id, features``, one row per movie.
        shape: the factor rank and upper bounds on both row counts.
        version: the stored version number, or ``None`` if the model is not stored.
    """

    users: DataFrame
    movies: DataFrame
    shape: ModelShape
    version: int | None = None

    @classmethod
    def from_mllib(cls, als_model: ALSModel) -> FactorModel:
        """Convert a fitted MLlib ALS model for storage, evaluation or serving."""
        users = als_model.userFactors.select(
            F.col("id").cast("bigint").alias("user_id"), "features"
        )
        movies = als_model.itemFactors.select(
            F.col("id").cast("bigint").alias("movie_id"), "features"
        )
        return cls(
            users, movies, ModelShape(als_model.rank, users.count(), movies.count())
        )

    def with_users(self, users: DataFrame, count: int) -> FactorModel:
        return replace(self, users=users, shape=self.shape._replace(user_count=count))

    def with_movies(self, movies: DataFrame, count: int) -> FactorModel:
        return replace(
            self, movies=movies, shape=self.shape._replace(movie_count=count)
        )

    def vectors(self) -> DataFrame:
        """Union both factor tables, keyed by ``kind`` (``user`` or ``movie``) and ``entity_id``."""
        users, movies = (
            factors.withColumnRenamed(f"{kind}_id", "entity_id").select(
                F.lit(kind).alias("kind"), "*"
            )
            for kind, factors in (("user", self.users), ("movie", self.movies))
        )
        return users.unionByName(movies)


class FactorTables:
    """User and movie factors for multiple model versions, keyed by ``model_version``."""

    def __init__(
        self,
        users: DataFrame,
        movies: DataFrame,
        shapes: dict[int, ModelShape] | None = None,
    ):
        self.users = users
        self.movies = movies
        self._shapes = shapes

    def shape_table(self) -> DataFrame:
        """Return ``model_version, factor_rank, user_count, movie_count``.

        Does not read the user ``features`` column.
        """
        users = self.users.select(
            "model_version", F.lit(None).cast("int").alias("length")
        )
        movies = self.movies.select("model_version", F.size("features").alias("length"))
        return (
            users.unionByName(movies)
            .groupBy("model_version")
            .agg(
                F.coalesce(F.max("length"), F.lit(0)).alias("factor_rank"),
                F.count_if(F.col("length").isNull()).alias("user_count"),
                F.count("length").alias("movie_count"),
            )
        )

    @property
    def shapes(self) -> dict[int, ModelShape]:
        """The shape of each stored version, computed lazily and cached if not provided."""
        if self._shapes is None:
            shape_rows = self.shape_table().collect()
            self._shapes = {
                version: ModelShape(*sizes) for version, *sizes in shape_rows
            }
        return self._shapes

    @property
    def versions(self) -> list[int]:
        """The versions that have movie factors, in ascending order."""
        return sorted(
            version for version, shape in self.shapes.items() if shape.movie_count
        )

    def model(self, version: int | None) -> FactorModel:
        """Return the model for ``version``, or an empty model if it has no movie factors."""
        version_filter = (
            F.col("model_version") == version
            if version in self.versions
            else F.lit(False)
        )
        return FactorModel(
            self.users.filter(version_filter).select("user_id", "features"),
            self.movies.filter(version_filter).select("movie_id", "features"),
            self.shapes.get(version, ModelShape()),
            version,
        )

    def newest(self, skip: int = 0) -> FactorModel:
        """Return the latest model, or the one ``skip`` versions before it."""
        versions = self.versions
        return self.model(versions[-1 - skip] if skip < len(versions) else None)
