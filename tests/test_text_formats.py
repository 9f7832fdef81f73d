"""Fuzz tests for CSV and JSON handling, checked against reference results computed in Python."""

from __future__ import annotations

import json
import random
import re

from pyspark.sql import functions as F

from reelrank.functions.csv_lines import split_fields
from reelrank.functions.payloads import parse_response_predictions
from reelrank.operators.serving import validate_requests
from reelrank.sources.csv_files import read_csv, write_csv
from reelrank.sources.inputs import SCHEMAS
from tests.support import make_df, get_sorted_rows

CHARACTERS = [
    '"',
    '"',
    ",",
    ",",
    "\\",
    " ",
    "\t",
    "\n",
    "\r",
    "\0",
    "#",
    "a",
    "1",
    "é",
    "🍿",
]
CHARACTERS += map(chr, (0x1A, 0x85, 0x2028, 0xFEFF, 0xFFFF))

# Injection suffixes that would close a JSON array or object wrapping the body.
JSON_SUFFIXES = [
    "]}",
    '],"x":[1',
    '],"closed":true}<html>',
    ',{"closed":true}]}',
    '],"bodies":[{}',
    ",{}",
]


def make_random_text(rng, max_length=6):
    return "".join(rng.choices(CHARACTERS, k=rng.randint(1, max_length)))


def mutate_text(rng, text):
    """Apply up to two small deletions, insertions or replacements, and sometimes add a suffix."""
    for _ in range(rng.randint(0, 2)):
        offset = rng.randrange(len(text) + 1)
        token = rng.choice(["", *'{}[]",:-.0e \n\\', "null", "7", '"7"'])
        text = text[:offset] + token + text[offset + rng.randint(0, 2) :]
    return text + rng.choice(JSON_SUFFIXES) if rng.random() < 0.15 else text


def extract_json_list(key, body):
    try:
        parsed = json.loads(body)
    except ValueError:
        return None
    items = parsed.get(key) if isinstance(parsed, dict) else None
    return items if isinstance(items, list) else None


def test_csv_round_trip_preserves_random_text(spark, tmp_path):
    rng = random.Random(1)
    movies = [(n, make_random_text(rng), make_random_text(rng)) for n in range(5000)]
    write_csv(make_df(spark, "movies", movies), str(tmp_path / "files"))
    loaded_rows = get_sorted_rows(
        read_csv(spark, str(tmp_path / "files"), SCHEMAS["movies"])
    )
    assert [
        pair for pair in zip(loaded_rows, movies, strict=True) if pair[0] != pair[1]
    ] == []


def test_split_fields_parses_random_csv_lines(spark):
    rng = random.Random(2)

    def encode_field(field):
        must_quote = '"' in field or "," in field
        return (
            '"' + field.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.3
            else field
        )

    records = [
        [make_random_text(rng)[1:] for _ in range(rng.randint(1, 4))]
        for _ in range(5000)
    ]
    lines = [
        (n, ",".join(map(encode_field, fields))) for n, fields in enumerate(records)
    ]
    parsed_df = make_df(spark, "n int, line string", lines).select(
        "n", split_fields(F.col("line"))
    )
    assert get_sorted_rows(parsed_df) == list(enumerate(records))


def test_malformed_request_parsing_matches_strict_json_parser(spark):
    rng = random.Random(3)
    records_json = '{"userId":12,"movieId":"-3"},null,{"movieId":40,"userId":5}'
    valid_body = '{"dataframe_records":[' + records_json + '],"x":1}'
    requests = [(n, mutate_text(rng, valid_body)) for n in range(5000)]

    def parse_id(record, key):
        value = record.get(key) if isinstance(record, dict) else None
        is_integer = type(value) in (int, str) and re.fullmatch("-?[0-9]+", str(value))
        return int(value) if is_integer else None

    expected = []
    for n, body in requests:
        records = extract_json_list("dataframe_records", body)
        indexed_records = [(0, None)] if records is None else enumerate(records, 1)
        expected += [
            (n, i, parse_id(r, "userId"), parse_id(r, "movieId"))
            for i, r in indexed_records
        ]
    validated_df = validate_requests(
        make_df(spark, "request_id int, body string", requests)
    )
    assert get_sorted_rows(validated_df.drop("reject_reason")) == expected


def test_malformed_response_parsing_matches_strict_json_parser(spark):
    rng = random.Random(4)
    valid_bodies = [
        '{"predictions":[3.25,null,4,-1e-2]}',
        '{"a":{},"predictions":["1",[2],3.5],"b":[]}',
    ]
    bodies = [(n, mutate_text(rng, rng.choice(valid_bodies))) for n in range(5000)]

    def parse_expected_predictions(body):
        items = extract_json_list("predictions", body)
        return items and [
            float(item) if type(item) in (int, float) else None for item in items
        ]

    responses_df = make_df(spark, "n int, body string", bodies)
    parsed_rows = get_sorted_rows(
        responses_df.withColumn("slots", parse_response_predictions(F.col("body")))
    )
    assert parsed_rows == [
        (n, body, parse_expected_predictions(body)) for n, body in bodies
    ]


def test_rejects_json_injection_and_string_predictions(spark):
    request = '{"dataframe_records":[{"userId":1,"movieId":1}]}],"x":[1'
    responses = [
        '{"predictions":[1.5]}],"closed":true}<html>',
        '{"predictions":["3.5",{"a":1,"a":2},2]}',
        '{"predictions":["\\"", "\\\\", 1e2, "\\u0033"]}',
    ]

    validated_df = validate_requests(
        make_df(spark, "request_id int, body string", [(1, request)])
    )
    responses_df = make_df(spark, "n int, body string", list(enumerate(responses)))

    assert get_sorted_rows(validated_df) == [(1, 0, None, None, "bad_body")]
    assert get_sorted_rows(
        responses_df.select("n", parse_response_predictions(F.col("body")))
    ) == [
        (0, None),
        (1, [None, None, 2.0]),
        (2, [None, None, 100.0, None]),
    ]
