"""Small test tables. All data is synthetic, including the malformed JSON."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelindex.model import NAME_FIELDS, PEOPLE_FIELDS, TABLE_SCHEMAS


def write_tables(folder, **tables) -> str:
    """Write every declared table as Parquet. Rows are tuples or dicts; dicts may omit columns."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in tables.get(name, ())
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")
    return str(folder)


def day(day_of_month: int) -> datetime:
    return datetime(2021, 1, day_of_month)


STOP_WORDS = [
    *(("english", word) for word in "a and it of the".split()),
    *(("russian", word) for word in "и её на".split()),
    ("german", "island"),
]

# Six films, each covering one document build rule. f9 and p9 are intentional orphan foreign keys.
SMALL_CATALOGUE = {
    "filmwork": [
        ("f1", "The Running Dogs", "The director's cut", Decimal("8.6"), day(1)),
        ("f2", "Новые книги", None, Decimal("0.0"), day(2)),
        ("f3", "No Links", "", None, day(2)),
        ("f4", "Writer Only", 'a "quoted"\r\nline\u2028', Decimal("5.0"), day(3)),
        ("f5", "Null Name", None, Decimal("7.0"), day(4)),
        ("f6", "No Timestamp", None, Decimal("6.0"), None),
    ],
    "person": [
        ("p1", "Ann LEE", day(1)),
        ("p2", "Иван ПЕТРОВ", day(2)),
        ("p3", "Ann LEE", day(2)),
        ("p4", None, day(3)),
        ("p5", "No Credits", day(4)),
    ],
    "genre": [
        ("g1", "Drama", day(1)),
        ("g2", "drama", day(2)),
        ("g3", "Комедия", day(3)),
    ],
    "career": [
        ("c1", "actor"),
        ("c2", "writer"),
        ("c3", "director"),
        ("c4", "producer"),
        ("c5", "Actor"),
    ],
    "genres_filmworks": [
        link.split("-")
        for link in "f1-g1 f1-g1 f1-g2 f2-g3 f4-g1 f5-g1 f6-g3 f9-g2".split()
    ],
    "persons_filmworks": [
        link.split("-")
        for link in (
            "f1-p1-c1 f1-p1-c1 f1-p3-c1 f1-p2-c2 f1-p1-c3 "
            "f2-p2-c4 f2-p1-c5 f4-p2-c2 f5-p4-c1 f5-p9-c3"
        ).split()
    ],
    "stop_words": STOP_WORDS,
}

_PHRASES = (
    "The Running Dogs|secret of the island|SECRETS, at an Island|running|dog dogs|family|war|"
    "it's|director's|Director’s|don't|ponies|relational|тайна старого города|Новые книги и фильмы|"
    "её|ёлки|и's|sci-fi 3.14|e\u0301te\u0301|été|森の星|🎬|_x_|\"\\\n|islnad|secrt|familly|runming"
).split("|")
_NAMES = (
    "Orvel Taskany|orvel  taskany |Orvel Brindow|Mira Taskany|Taskany Orvel|Велмира Долвинская|"
    "O'Varrel's| |"
).split("|")


def generate_random_tables(seed: int) -> dict[str, list]:
    """Generate tables with nulls, ties, duplicates, orphans and a hot key per foreign key column."""
    rng = random.Random(seed)

    def nullable(value):
        return None if rng.random() < 0.12 else value

    def random_array(factory):
        return nullable([nullable(factory()) for _ in range(rng.choice([0, 1, 2, 4]))])

    def skewed_key(prefix: str, count: int) -> str:
        return f"{prefix}{0 if rng.random() < 0.33 else rng.randrange(count + 3)}"

    def random_text() -> str:
        return " ".join(rng.choices(_PHRASES, k=rng.choice([0, 1, 1, 3, 8])))

    def random_edit_time():
        timestamps = [
            datetime(2024, 6, day_of_month)
            for day_of_month in (1, 1, 1, 10, 15, 20, 25)
        ]
        timestamp = rng.choice(
            [*timestamps, datetime(1690, 1, 1), datetime(1700, 1, 1)]
        )
        return nullable(
            timestamp + timedelta(microseconds=rng.choice([0, 0, 0, -1, 250_000]))
        )

    def random_feed_time():
        """Return a timestamp near the 30-minute DST gap in the test session's time zone."""
        offset = timedelta(
            minutes=10 * rng.randrange(40), microseconds=rng.choice([0, 0, 0, 1])
        )
        return (
            datetime(2024, 10, 5, 23)
            + offset
            + timedelta(days=rng.choice([0, 0, 0, 7]))
        )

    def make_document() -> dict:
        def make_person():
            return {
                "id": nullable(skewed_key("p", 150)),
                "full_name": nullable(rng.choice(_NAMES)),
            }

        return {
            "title": nullable(random_text()),
            "description": nullable(random_text()),
            "rating": nullable(rng.choice([0.0, 7.5, 8.6])),
            "genres": random_array(lambda: rng.choice(["drama", "Drama", "", "война"])),
            **{
                field: random_array(lambda: rng.choice(_NAMES)) for field in NAME_FIELDS
            },
            **{field: random_array(make_person) for field in PEOPLE_FIELDS},
        }

    def maybe_corrupt(body: str) -> str | None:
        return nullable(
            rng.choice([body] * 12 + [body[:-2], body + body, f"[{body}]", ""])
        )

    base_docs = [make_document() for _ in range(3)]
    overrides = [
        {"year": 1999},
        {"year": None, "Title": "x"},
        {"rating": "7.5"},
        {"rating": "high"},
    ]
    overrides += [
        {"title": 12},
        {"actors": {"id": "p1", "age": [4]}},
        {"genres": "drama"},
        {"id": ""},
    ]

    def make_message() -> str:
        fields = (
            {"id": nullable(skewed_key("f", 12))}
            | rng.choice(base_docs)
            | rng.choice(overrides + [{}] * 16)
        )
        return json.dumps(fields, ensure_ascii=rng.random() < 0.5)

    def make_response() -> str:
        empty_errors = [None, None, None, "", {}, [], 0, False]
        errors = [*empty_errors, "boom", {"type": "t", "reason": 5}, [1], 7]

        def make_item():
            result = {
                "_id": nullable(skewed_key("f", 12)),
                "status": rng.choice([200, 400, 429, 503, "x"]),
            }
            return {
                rng.choice(["index"] * 9 + ["update"]): {
                    **result,
                    "error": rng.choice(errors),
                }
            }

        return json.dumps({"took": 1, "items": random_array(make_item)})

    def make_change_event(change_id: int) -> tuple:
        source = rng.choice(
            ["filmwork"] * 4 + ["person", "person", "genre", "Person", "career"]
        )
        return (
            change_id,
            nullable(source),
            nullable(skewed_key(source[0], 12)),
            nullable(random_feed_time()),
            random_feed_time(),
        )

    def make_catalogue_edit(edit_id: int) -> tuple:
        source = rng.choice(
            ["filmwork"] * 3 + ["person", "person", "genre", "Person", "career"]
        )
        record_id = nullable(
            skewed_key(source[0], {"filmwork": 260, "person": 150}.get(source, 1))
        )
        record_id = rng.choice([record_id] * 8 + ["f261", "p151", "g8"])
        film_values = rng.choice(titles), nullable(random_text()), rng.choice(ratings)
        names = nullable(rng.choice(_NAMES)), nullable(rng.choice(["Farce", "drama"]))
        return (
            edit_id,
            random_feed_time(),
            nullable(source),
            record_id,
            *film_values,
            *names,
            random_edit_time(),
        )

    titles = [
        None,
        "",
        " ",
        "Secret  Island",
        "secret island ",
        "Новые книги",
        "War",
        "Dogs",
    ]
    ratings = [None, Decimal("0.0"), Decimal("7.5"), Decimal("10.0")]
    change_events = [make_change_event(n * 3) for n in range(300)]
    return {
        "filmwork": [
            (
                f"f{n}",
                rng.choice(titles),
                nullable(random_text()),
                rng.choice(ratings),
                random_edit_time(),
            )
            for n in range(260)
        ]
        + [("same", "Unchanged", None, None, datetime(2024, 6, 30))],
        "person": [
            (f"p{n}", nullable(rng.choice(_NAMES)), random_edit_time())
            for n in range(150)
        ],
        "genre": [
            (f"g{n}", name, random_edit_time())
            for n, name in enumerate(
                ["Drama", "drama", "Drama", None, "", "Война ", "Épopée"]
            )
        ],
        "career": [
            (f"c{n}", name)
            for n, name in enumerate(
                ["director", "actor", "writer", "actor", " Actor", None]
            )
        ],
        "persons_filmworks": [
            (
                nullable(skewed_key("f", 260)),
                nullable(skewed_key("p", 150)),
                nullable(skewed_key("c", 6)),
            )
            for _ in range(600)
        ],
        "genres_filmworks": [
            (nullable(skewed_key("f", 260)), nullable(skewed_key("g", 7)))
            for _ in range(400)
        ],
        "sync_marks": [
            ("filmwork", datetime(2024, 6, 10)),
            ("genre", None),
            ("Person", day(1)),
        ],
        "change_feed": change_events + rng.choices(change_events, k=40),
        "movies": [{"id": f"f{3 * n}", **make_document()} for n in range(90)]
        + [
            {"id": name, **make_document(), "rating": float(name)}
            for name in ("nan", "inf", "-inf")
        ]
        + [{"id": "same", "title": "Unchanged"}],
        "incoming_docs": [
            (900 - n, nullable(random_feed_time()), maybe_corrupt(make_message()))
            for n in range(250)
        ],
        "bulk_responses": [
            (n, random_feed_time(), nullable(200), maybe_corrupt(make_response()))
            for n in range(150)
        ],
        "stop_words": STOP_WORDS,
        "catalogue_edits": [make_catalogue_edit(500 - n) for n in range(120)],
    }
