"""Batch scoring of user-movie pairs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from reelrank.functions.vectors import dot, rounded_score
from reelrank.model import FactorModel, FactorTables, ModelShape
from reelrank.operators.joins import ROW_BYTES, VALUE_BYTES, Lookup, join_lookup
from reelrank.scratch import checkpoint


def vector_lookup(model: FactorModel, entity: str) -> Lookup:
    """Return a lookup of ``<entity>_id, <entity>_vector`` for the model's users or movies."""
    vectors = model.users if entity == "user" else model.movies
    return _build_sized_lookup(
        vectors.select(f"{entity}_id", "features"), entity, [model.shape]
    )


def id_lookup(model: FactorModel, entity: str) -> Lookup:
    """Return a lookup of the user or movie ids in the model."""
    vectors = vector_lookup(model, entity)
    return Lookup.counted(vectors.rows.select(f"{entity}_id"), vectors.row_count, 1)


def attach_vectors(
    pairs: DataFrame, model: FactorModel, how: str = "inner", is_costly: bool = False
) -> DataFrame:
    """Add ``user_vector`` and ``movie_vector``.

    When the vectors are too large to broadcast, detecting hot keys takes extra passes over
    ``pairs``. Set ``is_costly`` if the pairs are expensive to recompute (e.g. parsed JSON) to
    checkpoint them before those passes.
    """
    lookups = {entity: vector_lookup(model, entity) for entity in ("user", "movie")}
    return _join_vectors(pairs, lookups, [], how, is_costly)


def score_pairs(
    pairs: DataFrame,
    model: FactorModel,
    keep_cold: bool = False,
    is_costly: bool = False,
) -> DataFrame:
    """Add the unclipped ``prediction``.

    Cold-start pairs (those with a null or unknown id) are dropped unless ``keep_cold`` is set, in
    which case their prediction is null.
    """
    prediction = rounded_score(dot("user_vector", "movie_vector", model.shape.rank))
    joined = attach_vectors(pairs, model, "left" if keep_cold else "inner", is_costly)
    return joined.select(*pairs.columns, prediction.alias("prediction"))


def score_by_version(
    pairs: DataFrame,
    factors: FactorTables,
    keep_cold: bool = False,
    is_costly: bool = False,
) -> DataFrame:
    """Score pairs like :func:`score_pairs`, using each row's ``model_version``."""
    shapes = [factors.shapes[version] for version in factors.versions]
    is_valid_version = F.col("model_version").isin(factors.versions)
    lookups = {
        entity: _build_sized_lookup(vectors.filter(is_valid_version), entity, shapes)
        for entity, vectors in (("user", factors.users), ("movie", factors.movies))
    }
    how = "left" if keep_cold else "inner"
    joined = _join_vectors(pairs, lookups, ["model_version"], how, is_costly)
    scores_by_rank = [
        F.when(F.size("movie_vector") == rank, dot("user_vector", "movie_vector", rank))
        for rank in sorted({shape.rank for shape in shapes})
    ]
    prediction = rounded_score(F.coalesce(*scores_by_rank, F.lit(None).cast("double")))
    return joined.select(*pairs.columns, prediction.alias("prediction"))


def drop_unscored(scored: DataFrame) -> DataFrame:
    """Drop rows whose prediction is null or NaN. NaN would otherwise sort above every number."""
    return scored.dropna(subset=["prediction"])


def _join_vectors(
    pairs: DataFrame,
    lookups: Mapping[str, Lookup],
    join_keys: list[str],
    how: str,
    is_costly: bool,
) -> DataFrame:
    """Join each vector lookup to ``pairs`` in order.

    The user join may shuffle, so it goes first to keep movie vectors out of that shuffle.
    """
    if is_costly and not all(lookup.can_be_broadcast() for lookup in lookups.values()):
        pairs = checkpoint(pairs)
    joined = pairs
    for entity, lookup in lookups.items():
        joined = join_lookup(
            joined, lookup, [*join_keys, f"{entity}_id"], how, key_source=pairs
        )
    return joined


def _build_sized_lookup(
    vectors: DataFrame, entity: str, shapes: Sequence[ModelShape]
) -> Lookup:
    """Build a lookup sized from ``shapes``, since vector length is fixed per model version."""
    is_float32 = isinstance(vectors.schema["features"].dataType.elementType, FloatType)
    element_bytes = VALUE_BYTES // 2 if is_float32 else VALUE_BYTES
    fixed_bytes = ROW_BYTES + VALUE_BYTES * (len(vectors.columns) + 2)
    counts = [
        shape.user_count if entity == "user" else shape.movie_count for shape in shapes
    ]
    size_bytes = sum(
        n * (fixed_bytes + element_bytes * shape.rank)
        for n, shape in zip(counts, shapes)
    )
    return Lookup(
        vectors.withColumnRenamed("features", f"{entity}_vector"),
        sum(counts),
        size_bytes,
    )
