"""Model input signatures and validation of requests against them."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions import payloads
from reelrank.functions.numbers import INTEGER, parse_number
from reelrank.literals import create_literal_df

# Maps signature type names to Spark SQL types.
TYPES = {"integer": "int", "long": "bigint", "double": "double"}

_OUTPUTS = [{"name": "prediction", "type": "double"}]
_CHECK_RESULT_SCHEMA = (
    "model_version bigint, request_id bigint, missing_fields array<string>, "
    "mistyped_fields array<string>, bad_records int, is_accepted boolean"
)


@dataclass(frozen=True)
class InputField:
    """A field in a request record."""

    name: str
    type: str
    required: bool = True

    def __post_init__(self) -> None:
        if self.type not in TYPES:
            raise ValueError(
                f"{self.name} has the type {self.type!r}, not one of {list(TYPES)}"
            )


@dataclass(frozen=True)
class Signature:
    """A model's input schema. Defaults to two 64-bit ids and an optional rating that is ignored."""

    inputs: tuple[InputField, ...] = (
        InputField(payloads.USER_KEY, "long"),
        InputField(payloads.MOVIE_KEY, "long"),
        InputField(payloads.RATING_KEY, "double", required=False),
    )

    @classmethod
    def from_json(cls, text: str) -> Signature:
        return cls(tuple(InputField(**field) for field in json.loads(text)["inputs"]))

    def to_json(self) -> str:
        return json.dumps(
            {"inputs": list(map(asdict, self.inputs)), "outputs": _OUTPUTS}
        )

    @property
    def required(self) -> dict[str, str]:
        """The Spark type of each required field, in order."""
        return {
            field.name: TYPES[field.type] for field in self.inputs if field.required
        }


def check_signatures(
    requests: DataFrame, signatures: Mapping[int, Signature]
) -> DataFrame:
    """Validate each request against the signature of each model version.

    ``missing_fields`` and ``mistyped_fields`` list the required fields that are missing or have
    the wrong type in any record, and ``bad_records`` counts those records. All three are null for
    a malformed body. Integers may be quoted; doubles may not. Each body is parsed only once,
    regardless of the number of versions.
    """
    if not signatures:
        return create_literal_df(requests.sparkSession, _CHECK_RESULT_SCHEMA, [])
    names = sorted(
        {payloads.USER_KEY, *(name for s in signatures.values() for name in s.required)}
    )
    # A generator prevents Spark from inlining the parse into every expression that uses it.
    records = F.explode_outer(
        F.array(payloads.parse_request_fields(F.col("body"), names))
    )
    results = [
        _check_signature(version, signature)
        for version, signature in signatures.items()
    ]
    return (
        requests.select("request_id", records.alias("records"))
        .select("request_id", F.inline(F.array(*results)))
        .select(
            "model_version",
            "request_id",
            "missing_fields",
            "mistyped_fields",
            "bad_records",
        )
        .withColumn("is_accepted", F.col("bad_records").eqNullSafe(0))
    )


def _check_signature(version: int, signature: Signature) -> Column:
    records = F.col("records")
    required = signature.required

    def is_missing(record: Column, name: str) -> Column:
        return record[name].isNull()

    def is_mistyped(record: Column, name: str) -> Column:
        return record[name].isNotNull() & ~_is_valid_integer(
            record[name], required[name]
        )

    def find_invalid_fields(predicate) -> Column:
        def name_if_invalid(name: str) -> Column:
            return F.when(
                F.exists(records, lambda record: predicate(record, name)), name
            )

        names = F.array_compact(
            F.array(*map(name_if_invalid, required)).cast("array<string>")
        )
        return F.when(records.isNotNull(), names)

    def is_invalid(record: Column) -> Column:
        violations = (
            is_missing(record, name) | is_mistyped(record, name) for name in required
        )
        return F.array_contains(F.array(F.lit(False), *violations), True)

    return F.struct(
        F.lit(version).cast("bigint").alias("model_version"),
        find_invalid_fields(is_missing).alias("missing_fields"),
        find_invalid_fields(is_mistyped).alias("mistyped_fields"),
        F.array_size(F.filter(records, is_invalid)).alias("bad_records"),
    )


def _is_valid_integer(value: Column, data_type: str) -> Column:
    if data_type == "double":
        return payloads.is_number(value)
    return parse_number(payloads.strip_marker(value), INTEGER, data_type).isNotNull()
