"""Small input tables covering edge cases. All content, including the corrupted text, is synthetic."""

import json
import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tastegrid.sources.tables import SCHEMAS

# Shortly before a DST transition in the test session's time zone.
START_TIME = datetime(2024, 3, 30, 22)

GUEST_USER_ID = 1
POPULAR_MOVIE_ID = 2**40 + 7
USER_IDS = [GUEST_USER_ID, 12, -3, 0, 2**53 + 1, 2**53 + 2, *range(100, 124)]
MOVIE_IDS = [POPULAR_MOVIE_ID, -1, *range(10, 52)]
MODEL_NAMES = [
    None,
    None,
    "",
    "svd",
    "svd",
    "popularity",
    "user_cf",
    "item_cf",
    "ncf",
    "SVD",
    " svd",
    "retired",
]

_VALID_RATINGS = [half_stars / 2 for half_stars in range(1, 11)]
_INVALID_RATINGS = [None, float("nan"), 0.0, -1.0, 5.5, float("inf")]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from rows; ``schema`` is a table name or a DDL string."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(", ")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[dtype])
            for index, (name, dtype) in enumerate(columns)
        }
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from rows; ``schema`` is a table name or a DDL string."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def add_file(data_dir, table_name, rows):
    """Append a Parquet part file to a table, with a later modification time than its existing files."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_number:03d}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), path)
    os.utime(path, (1_700_000_000 + part_number, 1_700_000_000 + part_number))


def make_edge_case_tables():
    """Return rows keyed by table name, with log tables sorted by ID."""
    rng = random.Random(7)
    return {
        "ratings": _make_ratings(rng),
        "movies": _make_movies(rng),
        "rating_lines": _make_rating_lines(),
        "feedback": _make_feedback(rng),
        "rating_messages": _make_messages(rng),
        "rec_requests": _make_requests(rng),
        "impressions": _make_impressions(rng),
        "click_log": _make_clicks(rng),
        "shadow_log": _make_shadow_log(rng),
        "model_arms": [
            ("svd", 7, 9, 6.5),
            ("popularity", 0, 4, 2.0),
            ("item_cf", 3, 2, 1.5),
            ("user_cf", 2, 2, 1.5),
        ],
        "user_factors": [
            (user, 3 + rng.random(), vector)
            for user, vector in zip(USER_IDS, _make_vectors(rng, 24))
        ],
        "movie_factors": list(zip([*MOVIE_IDS[:38], 999], _make_vectors(rng, 39))),
        "embeddings": _make_embeddings(rng),
    }


def _random_user_id(rng):
    return GUEST_USER_ID if rng.random() < 1 / 3 else rng.choice([*USER_IDS, 777])


def _random_timestamp(rng):
    return START_TIME + timedelta(
        minutes=20 * rng.randrange(24), microseconds=rng.choice([0, 0, 1, 999_999])
    )


def _make_vectors(rng, count):
    vectors = [[rng.gauss(0, 0.45) for _ in range(32)] for _ in range(count)]
    vectors[3], vectors[5] = [0.0] * 32, vectors[4]
    return vectors


def _make_ratings(rng):
    base_rows = [
        (user, movie, rng.choice(_VALID_RATINGS))
        for user in USER_IDS[2:]
        for movie in rng.sample(MOVIE_IDS, rng.randint(4, 36))
    ]
    identical_user_rows = [
        (user, movie, 4.0) for user in (200, 201, 202) for movie in (10, 11, 12, 60, 61)
    ]
    one_time_user_rows = [
        (user, POPULAR_MOVIE_ID, rng.choice([5.0, 3.3])) for user in range(300, 340)
    ]
    cascade_rows = [
        (400 + i, movie, 3.0)
        for i in range(6)
        for movie in (10, 11, 12, 70 + i, 71 + i)
    ]
    guest_rows = [
        (GUEST_USER_ID, rng.choice(MOVIE_IDS[:6]), rng.choice([1.0, 4.5]))
        for _ in range(330)
    ]
    rows = (
        base_rows
        + identical_user_rows
        + one_time_user_rows
        + cascade_rows
        + guest_rows
        + base_rows[:20]
    )
    rows += [
        (12, movie, rng.choice(_VALID_RATINGS))
        for movie in sorted({movie for _, movie, _ in rows})
    ]
    rows += [(user, 13, rating) for user in (100, 500) for rating in _INVALID_RATINGS]
    return [(*row, rng.choice([None, 0, 1_600_000_000, 1_700_000_000])) for row in rows]


def _make_movies(rng):
    titles = [
        None,
        "",
        "NA",
        "null",
        ' A, "B"\\ ',
        "Two\nlines",
        "Ünï 映画",
        "Same",
        "Same",
        "Same",
        "100%s",
    ]
    genres = [
        "Noir",
        "noir",
        "Space Opera",
        "Opera",
        " Farce",
        "Misc. `x`",
        "",
        "(no genres listed)",
        "Ｚ",
        "😀",
        "a*",
    ]
    return [
        (
            movie,
            titles[index] if index < len(titles) else f"Film {movie}",
            (
                None
                if index % 9 == 8
                else "|".join(rng.choices(genres, k=rng.randint(1, 3)))
            ),
        )
        for index, movie in enumerate([*MOVIE_IDS[:-4], 900])
    ]


def _make_rating_lines():
    header = "userId,movieId,rating,timestamp"
    lines = [
        *(
            header,
            f"{header}\r",
            f" {header}",
            "",
            "\r",
            "\r\r",
            "1,2,4.0,5",
            "1,2,4.0,5",
            "1,2,4,\r",
            "1,2,4,5\r\r",
        ),
        *(
            '"1","2","4.5",""',
            '""1"",2,4,5',
            '",2,4,5',
            "1,2,4",
            "1,2,4,5,6",
            ",,,",
            "1;2;4;5",
            "-1,2,4,5",
            "1,２,4,5",
        ),
        *(
            f"{'9' * 18},007,0.50,0",
            f"{'9' * 19},2,4,5",
            "1,2,.5,5",
            "1,2,4.,5",
            "1,2,5.01,5",
            "1,2,NaN,5",
            "1,2,4d,5",
        ),
        *(
            "1, 2,4,5",
            "1,2,4,2024-01-01",
            "1,2,4,-5",
            "1,2,4,5\n",
            f"1,2,{'1' * 400},5",
        ),
    ]
    return [
        (index, f"delivery_{index % 2}.csv", line) for index, line in enumerate(lines)
    ]


def _make_feedback(rng):
    rows = [
        (
            _random_user_id(rng) if index % 17 else None,
            rng.choice([*MOVIE_IDS, None, 5000]),
            (
                rng.choice([*_VALID_RATINGS, *_VALID_RATINGS, 2.999, 3.7])
                if index % 11
                else rng.choice(_INVALID_RATINGS)
            ),
            rng.choice(MODEL_NAMES),
            _random_timestamp(rng),
        )
        for index in range(70)
    ]
    return [(2**35 + 3 * index, *row) for index, row in enumerate(rows + rows[:8])]


def _make_messages(rng):
    def make_payload(**overrides):
        fields = {
            "user_id": _random_user_id(rng),
            "movie_id": rng.choice(MOVIE_IDS),
            "rating": rng.choice(_VALID_RATINGS),
        }
        return json.dumps(fields | {"timestamp": 1_711_000_000.75} | overrides)

    payloads = [make_payload() for _ in range(50)] + [
        None,
        "",
        "ping",
        "[1, 2, 4.0]",
        "null",
        make_payload()[:-9],
        make_payload() + " x",
    ]
    payloads += [make_payload(rating=value) for value in (9, -1.0, "4", None, True)]
    payloads += [make_payload(user_id=value) for value in ("1", 1.0, None, 2**63, [1])]
    payloads += [
        make_payload(timestamp=value)
        for value in (None, "12", -1, 0, 4e9, 1.7e12, {"at": 1})
    ]
    payloads += payloads[:3]
    rng.shuffle(payloads)
    rows = [
        (10 * index, payload, _random_timestamp(rng))
        for index, payload in enumerate(payloads)
    ]
    return sorted(rows + rows[::7], key=lambda row: row[0])


def _make_requests(rng):
    flag_values = [None, None, True, False]
    return [
        (
            3 * index,
            _random_user_id(rng),
            rng.choice(MODEL_NAMES),
            rng.choice([None, None, None, None, 10, 1, 2, 50, 51, 0, -5]),
            rng.choice(flag_values),
            rng.choice(flag_values),
            index % 7 == 0,
            _random_timestamp(rng),
        )
        for index in range(400)
    ]


def _make_impressions(rng):
    movie_lists = [
        ",".join(map(str, rng.choices(MOVIE_IDS[:12], k=rng.choice([1, 3, 14]))))
        for _ in range(70)
    ]
    movie_lists += ["", "010, 10,x,,11", "10,"]
    models = ["svd", "popularity", "all", "retired", "a:b"]
    return [
        (
            2**33 + index,
            _random_user_id(rng),
            rng.choice(models),
            ids,
            _random_timestamp(rng),
        )
        for index, ids in enumerate(movie_lists)
    ]


def _make_clicks(rng):
    movies = MOVIE_IDS[:12]
    models = MODEL_NAMES[2:]
    rewards = [0, 0.5, 1]
    return [
        (
            5 * index - 20,
            _random_user_id(rng),
            rng.choice(movies),
            rng.choice(models),
            rng.choice(rewards),
            _random_timestamp(rng),
        )
        for index in range(90)
    ]


def _make_shadow_log(rng):
    movie_lists = [
        [],
        [1],
        [1, 2, 3],
        [3, 2, 9],
        [1, 1, 2],
        [None],
        [None, 1],
        [1, 2, 3, 9],
    ]
    return [
        (
            index,
            _random_user_id(rng),
            "svd",
            rng.choice(MODEL_NAMES[5:]),
            *rng.choices(movie_lists, k=2),
            rng.random(),
            25.0 * index,
        )
        for index in range(50)
    ]


def _make_embeddings(rng):
    vectors = [[rng.gauss(0, 1) for _ in range(4)] for _ in range(14)]
    vectors += [vectors[0], [0.0] * 4, [1.0, 2.0], [-1.0, -2.0], [3.0], None, []]
    vectors += [
        [1.0, 1.0, 1.0, invalid_value]
        for invalid_value in (None, float("nan"), float("-inf"))
    ]
    return list(enumerate(vectors))
