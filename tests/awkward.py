"""Small input tables covering the edge cases that the jobs must handle.

All data is synthetic, including the deliberately malformed CSV lines and JSON bodies.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

NAN, INF = float("nan"), float("inf")
GUEST, BLOCKBUSTER = 9_000_001, 3
USERS = [*range(1, 40), -7, 0, 2**31, 2**63 - 1, GUEST]
MOVIES = [*range(1, 60), -2, 2**40]
# Falls in the hour that New York skips when daylight saving time begins.
START = datetime(2025, 3, 9, 2, 30)
START_EPOCH = 1_741_487_400

_random = random.Random(7)


def _random_rating():
    edge_cases = [None, NAN, INF, -INF, -1.0, 0.0, 3.7, 10.0]
    return (
        _random.choice(edge_cases)
        if _random.random() < 0.08
        else _random.randint(1, 10) / 2
    )


def _random_epoch():
    return _random.choice(
        [None, 0, 2**31 - 1, *[START_EPOCH + 40_000 * i for i in range(-8, 8)]]
    )


def _sample_skewed_id(ids):
    if _random.random() < 0.03:
        return None
    return ids[int(len(ids) * _random.random() ** 1.7)]


def timestamp_at(seconds):
    return START + timedelta(seconds=seconds)


def _ratings():
    rows = [
        (
            _sample_skewed_id(USERS),
            _sample_skewed_id(MOVIES),
            _random_rating(),
            _random_epoch(),
        )
        for _ in range(500)
    ]
    rows += [(GUEST, movie, _random_rating(), _random_epoch()) for movie in MOVIES * 2]
    rows += [(GUEST, BLOCKBUSTER, 4.0, 0)] * 320
    rows += [(100 + n, BLOCKBUSTER, 5.0, 5) for n in range(1, 7) for _ in range(n)]
    rows += [(None, None, None, None)] * 30
    return rows


def _updates():
    users = [*USERS, 103, 104, 777]
    movies = [*MOVIES, 888]
    rows = [
        (
            n,
            _sample_skewed_id(users[::-1]),
            _sample_skewed_id(movies[::-1]),
            _random_rating(),
            _random_epoch(),
            timestamp_at(n * 500.25),
        )
        for n in range(150)
    ]
    rows += [
        (
            200 + n,
            GUEST,
            BLOCKBUSTER,
            _random_rating(),
            _random_epoch(),
            timestamp_at(n * 900),
        )
        for n in range(70)
    ]
    rows += [
        (300 + n, 2, movie, 4.5, None, timestamp_at(n))
        for n, movie in enumerate(MOVIES)
    ]
    return rows + rows[:10] + [rows[20]] * 100


def _movies():
    titles = [
        None,
        "",
        " padded ",
        'Say "Hi", Bob (2001)',
        'back\\slash\\"',
        "two\nlines",
        "carriage\rreturn\r\n",
        "🎞️" * 40,
        "null",
        "#1",
        '"',
        "\t",
    ]
    ids = [movie for movie in MOVIES if movie % 11] + list(range(1000, 1480))
    return [
        (m, titles[i % len(titles)], [None, "", "A|B"][i % 3])
        for i, m in enumerate(ids)
    ]


def _tags():
    tags = [None, "", "  ", "Cosy", " cosy ", "ÉPIQUE", "épique", "null"]
    tags += ['a,"b"\n', "\tx", "🍿", "ｚ"]
    return [
        (
            _sample_skewed_id(USERS),
            _sample_skewed_id(MOVIES),
            _random.choice(tags),
            _random_epoch(),
        )
        for _ in range(150)
    ]


def _landing_lines():
    files = {
        "ratings_1.csv": [
            "userId,movieId,rating,timestamp",
            *["1,2,3.5,4"] * 60,
            "",
            ",,,",
            '"","","",""',
            '"1","2","3","4"',
            "-0,007,-1.50,-4",
            "9223372036854775807,-9223372036854775808,1,1",
            "9223372036854775808,1,1,1",
            "+1,2,3,4",
            "1, 2,3,4",
            "1,2,3.,4",
            "1,2,1e3,4",
            "1,2,NaN,4",
            "١,2,3,4",
            "1,2,3,4 ",
            '1,2,"3,5",4',
            '1,2,"3,4',
            '1,2,3"",4',
            '1,2,"3"x,4',
            "1;2;3;4",
            "1,2,3",
            "1,2,3,4,",
            " ",
            "userId,movieId,rating,timestamp",
        ],
        "ratings_2.csv": [
            'a,"b,c",,d,e',
            "2147483647,2147483648,,99999999999999999999,1",
            '-2147483648,"1",,1,1.5',
        ],
        "ratings_3.csv": ['broken"header', "1"],
        "ratings_4.csv": ["", "1,2,3,4"],
        "Ratings_5.csv": ["only,a,header"],
        "movies_1.csv": [
            "movieId,title,genres",
            *[f"4,Title {n},Drama" for n in range(50)],
            "1,,",
            "2,,",
            "5,first,x",
            '5000,"New, ""quoted"" \\ title",',
            ",no id,x",
            "6,too,many,fields",
            '7,"unclosed,x',
        ],
        "movies_2.csv": ["movieId,title,genres", "5,second,x", "3, padded ,A|B"],
        "tags_1.csv": [
            "userId,movieId,tag,timestamp",
            "1,2,null,3",
            "1,2,,",
            '1,2," a,""b"" \\ 🍿 ",3',
            '1,2,"' + 'long "" text, ' * 3000 + '",3',
            "1,2,x,unknown",
            "1,2,x",
            "",
        ],
    }
    return [
        (name, n, text)
        for name, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]


def _factors(ids):
    rows = []
    for version, rank in ((8, 3), (9, 20), (10, 4)):
        for index, entity_id in enumerate(ids):
            if (index + version) % 7:
                features = [_random.randint(0, 64) / 64 for _ in range(rank)]
                constant_features = {0: [0.5] * rank, 5: [0.0] * rank}.get(
                    index % 3 and index % 13
                )
                rows.append((entity_id, version, constant_features or features))
    return rows


def _runs():
    param_values = [
        "10",
        "30",
        None,
        " 10",
        "0.01",
        "1e-2",
        "+.5",
        "abc",
        "2147483648",
        "-1",
        "1d",
        "NaN",
    ]
    return [
        (
            f"run{n:02d}",
            _random.choice(["/a", "/a", "/A", "/b"]),
            _random.choice([None, 1, 1, 2, 3, n]),
            _random.choice([None, 1, 2]),
            _random.choice(["als_best_model", "ALS_best_model", "grid", "grid"]),
            timestamp_at(n),
            _random.choice(param_values),
            _random.choice(param_values),
            _random.choice(param_values),
            _random.choice([None, "films"]),
            _random.choice([None, NAN, INF, -INF, 0.8, 0.8, 0.9]),
        )
        for n in range(90)
    ]


def _calls():
    record = '{"userId": 1, "movieId": 2}'
    edge_case_ids = [
        '"007"',
        '"-7"',
        "null",
        '""',
        '" 1"',
        "1.0",
        "1e1",
        "true",
        "[1]",
        "{}",
        str(2**63),
    ]
    edge_case_records = [
        "null",
        "5",
        '"text"',
        '""',
        f"[{record}]",
        json.dumps(record),
        "{}",
        record,
    ]
    bodies = [
        (f'{{"dataframe_records": [{records}]}}', f'{{"predictions": [{predictions}]}}')
        for records, predictions in [
            *[
                (f'{{"userId": {raw_id}, "movieId": 2}}, {record}', "1.5, 2")
                for raw_id in edge_case_ids
            ],
            *[
                (f'{{"movieId": {raw_id},\n "userId": 1}}', "-2.5e-1")
                for raw_id in edge_case_ids
            ],
            (", ".join(edge_case_records), ", ".join(["3.5"] * len(edge_case_records))),
            (
                ", ".join([record] * 8),
                '"3.5", "NaN", true, [1], {"a": 1}, null, "", 4.25',
            ),
            ('{"userid": 1, "movieId": 2, "extra": {"userId": 3}}', "1"),
            ("", ""),
            (record, ""),
            (record, "1, 2"),
        ]
    ]
    valid_request = f'{{"dataframe_records": [{record}]}}'
    valid_response = '{"predictions": [1.0]}'
    for mutate in (
        lambda body: None,
        lambda body: "",
        lambda body: "null",
        lambda body: "<html>",
        lambda body: body[:-1],
        lambda body: body + "}",
        lambda body: body + " x",
        lambda body: body + body,
        lambda body: f"{body}, {body}",
        lambda body: f"[{body}]",
        lambda body: body.replace('"', "'"),
        lambda body: body.upper(),
        lambda body: body.replace("[", "").replace("]", ""),
        lambda body: f" {body}\n",
    ):
        bodies += [
            (mutate(valid_request), valid_response),
            (valid_request, mutate(valid_response)),
        ]
    edge_case_count = len(bodies)
    for _ in range(60):
        pairs = [
            (_sample_skewed_id(USERS[::-1]), _sample_skewed_id(MOVIES[::-1]))
            for _ in range(6)
        ]
        records = [
            {"userId": u, "movieId": m} for u, m in pairs + [(GUEST, BLOCKBUSTER)] * 2
        ]
        predictions = [_random.choice([None, 2.5, 3.25, 4.0]) for _ in records]
        bodies.append(
            (
                json.dumps({"dataframe_records": records}),
                json.dumps({"predictions": predictions}),
            )
        )

    requests = []
    responses = [(-1, timestamp_at(0), 200, valid_response)]
    for n, (request, response) in enumerate(bodies):
        offset_seconds = n * 37 % 100 * 900
        delay = _random.choice([0, 0, 0.0019, 600, 600.000001, -0.000001])
        status = 200 if n < edge_case_count else _random.choice([200] * 6 + [500, None])
        requests.append((n, timestamp_at(offset_seconds), request))
        if n < edge_case_count or n % 10:
            responses.append(
                (n, timestamp_at(offset_seconds + delay), status, response)
            )
    return requests + [requests[-1]] * 60, responses + responses[:5]


def _shuffled(rows):
    return _random.sample(rows, len(rows))


_requests, _responses = _calls()

TABLES = {
    name: _shuffled(rows)
    for name, rows in {
        "ratings": _ratings(),
        "rating_updates": _updates(),
        "movies": _movies(),
        "movie_tags": _tags(),
        "landing_lines": _landing_lines(),
        "user_factors": _factors([*USERS, 555]) + [(1, 11, [1.0])],
        "movie_factors": _factors([*MOVIES, 1400, 1450, 1460, 1479]),
        "training_runs": _runs(),
        "model_versions": [
            *[
                ("recommender", str(v), f"run{v:02d}", timestamp_at(v))
                for v in range(1, 11)
            ],
            ("Recommender", "99", None, timestamp_at(0)),
            ("other", "2", "unknown", timestamp_at(0)),
        ],
        "alias_changes": [
            (9, "recommender", "Production", "7", timestamp_at(900)),
            (1, "recommender", "Production", "8", timestamp_at(9_000)),
            (3, "recommender", "Production", "9", timestamp_at(45_000)),
            (2, "recommender", "Production", "10", timestamp_at(45_000)),
            (4, "recommender", "production", "8", timestamp_at(50_000)),
            (5, "recommender", "Staging", "10", datetime(2200, 1, 1)),
            (6, "recommender", "Archive", "1", timestamp_at(0)),
            (7, "other", "Production", "2", timestamp_at(60_000)),
        ],
        "serving_requests": _requests,
        "serving_responses": _responses,
    }.items()
}
