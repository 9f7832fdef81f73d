"""Build and parse the JSON payloads of the scoring endpoint.

Requests look like ``{"dataframe_records": [{"userId": 7, "movieId": 12, "rating": 0.0}]}`` and
responses like ``{"predictions": [3.9, null]}``, with one prediction per record.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Key names and the placeholder label of the wire format.
RECORDS_KEY = "dataframe_records"
USER_KEY = "userId"
MOVIE_KEY = "movieId"
RATING_KEY = "rating"
PREDICTIONS_KEY = "predictions"
DUMMY_RATING = 0.0

_RECORD_SCHEMA = f"struct<{USER_KEY}: string, {MOVIE_KEY}: string>"
# Also matches unterminated strings, which keeps matching linear.
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "s"
_OPENING, _CLOSING = (f"key_{secrets.token_hex(16)}" for _ in range(2))
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def build_request_body(user_id: Column, movie_ids: Column) -> Column:
    """Build a request to score one or more movies for a user, preserving their order.

    Integers need no escaping, and string concatenation is several times faster than ``to_json``.
    """
    prefix = F.concat(F.lit(f'{{"{USER_KEY}":'), user_id, F.lit(f',"{MOVIE_KEY}":'))
    suffix = F.lit(f',"{RATING_KEY}":{DUMMY_RATING}}}')
    separator = F.concat(suffix, F.lit(","), prefix)
    joined_ids = F.call_function(
        "array_join", movie_ids.cast("array<string>"), separator
    )
    return F.concat(
        F.lit(f'{{"{RECORDS_KEY}":['), prefix, joined_ids, suffix, F.lit("]}")
    )


def build_response_body(predictions: Column) -> Column:
    """Serialize an array of predictions as a response body."""
    return F.to_json(F.struct(predictions.alias(PREDICTIONS_KEY)))


def parse_request_records(body: Column) -> Column:
    """Parse a request into records with string ids, or return null if the body is malformed.

    A non-object item becomes a record with null ids, so later records keep their positions.
    """

    def extract_ids(record: Column) -> Column:
        return F.struct(
            *[strip_marker(record[key]).alias(key) for key in (USER_KEY, MOVIE_KEY)]
        )

    fallback = F.transform(
        parse_request_fields(body, [USER_KEY, MOVIE_KEY]), extract_ids
    )
    return F.coalesce(_parse_typed_items(body, RECORDS_KEY, _RECORD_SCHEMA), fallback)


def parse_request_fields(body: Column, names: Sequence[str]) -> Column:
    """Return the named fields of each record as *marked values*, or null if the body is malformed.

    A marked value is a value's JSON text or, for a string, its content prefixed with a marker. It
    is null for JSON nulls, missing fields and non-object items.
    """
    marked_schema = StructType(
        [StructField(_STRING_MARKER + name, StringType()) for name in names]
    )
    output_schema = StructType([StructField(name, StringType()) for name in names])

    def parse_record(item: Column) -> Column:
        return F.when(
            item.startswith("{"), F.from_json(item, marked_schema).cast(output_schema)
        )

    return F.transform(_parse_marked_items(body, RECORDS_KEY), parse_record)


def parse_response_predictions(body: Column) -> Column:
    """Return the predictions with non-numeric items as null, or null if the body is malformed."""
    items = _parse_marked_items(body, PREDICTIONS_KEY)
    fallback = F.transform(
        items, lambda item: F.when(is_number(item), item.try_cast("double"))
    )
    return F.coalesce(_parse_typed_items(body, PREDICTIONS_KEY, "double"), fallback)


def is_number(value: Column) -> Column:
    """Check whether a marked value is a JSON number, not a string, array, object or boolean."""
    return ~F.left(value, F.lit(1)).isin(_STRING_MARKER, "[", "{", "t", "f")


def strip_marker(value: Column) -> Column:
    """Remove the string marker from a marked value, if present."""
    return F.when(
        value.startswith(_STRING_MARKER), F.substr(value, F.lit(2))
    ).otherwise(value)


def _parse_marked_items(body: Column, key: str) -> Column:
    """Parse the array under ``key`` as marked values.

    One type mismatch fails the typed parse of the whole array, and parsing as strings cannot tell
    ``"3"`` from ``3``. So strings and keys first get a prefix that no other value starts with.
    """
    marked_body = F.regexp_replace(body, _JSON_STRING, f'"{_STRING_MARKER}$1')
    return _parse_typed_items(marked_body, _STRING_MARKER + key, "string")


def _parse_typed_items(body: Column, key: str, item_type: str) -> Column:
    """Return the array under ``key``, or null unless the body is exactly one well-formed object.

    ``from_json`` ignores anything after the first value, so the body is wrapped in an envelope
    whose final sentinel key is only reached if there is no trailing content. The key is random, so
    a body cannot forge it to close the envelope early.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_OPENING}": ['), body, F.lit(f', {{"{_CLOSING}": true}}]}}')
        ),
        f"{_OPENING} array<struct<{key}: array<{item_type}>, {_CLOSING}: boolean>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        values = parsed[_OPENING]
        is_valid = parsed["corrupt"].isNull() & F.get(values, 1)[_CLOSING]
        return F.when(is_valid, values[0][key])

    # Bind the parsed value to a lambda variable so the JSON is parsed once, not once per reference.
    return F.transform(F.array(envelope), unwrap)[0]
