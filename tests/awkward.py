"""Small edge-case tables with many ties, nulls, duplicates and extreme values.

All data here, including the malformed lines, is synthetic.
"""

import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from promolift.schemas import (
    COMPLETED,
    FEED_SCHEMAS,
    RECEIVED,
    TABLE_SCHEMAS,
    TRANSACTION,
    VIEWED,
)

PORTFOLIO_ROWS = [
    ("a", "bogo", 5, 5, 1.0, ["web", "email", "web", None]),
    ("B", "bogo_plus", 3, None, 0.5, []),
    ("é", "bogo+discount", None, 2, 2.25, None),
    ("", "Discount", 0, 0, 0.0, ["", "Email", "mobile "]),
    ("\U0001f381", None, 9, 2_000_000_000, 3.0, ["social"]),
    ("～", "", 9, 1, 400.0, ["mobile"]),
    ("no duration", "informational", 0, 1, None, ["email"]),
    ("nan duration", "discount", 7, 3, math.nan, ["email"]),
    ("negative", "discount", 7, 3, -1.0, ["web"]),
    ("never sent", "discount", 7, 3, 5.0, ["kiosk"]),
]
DRAFT_OFFER_ROWS = [
    ("a", "weekend_discount", 1, 1, 1.5, ["sms", "web", "web"]),
    ("d1", None, None, 2, 2.0, None),
    ("d2", "b.go", 4, 2, math.nan, [None]),
]
AMOUNTS = [
    "4.10",
    "0",
    "-3",
    "12,50",
    "NaN",
    "",
    None,
    " 1.005 ",
    "2.5e1",
    "-0.005",
    ".5",
    "7.",
    "1e17",
    "9",
    "15.75",
]
ASSUMPTIONS = [0.0, 0.3, 0.5, 1.0] * 5 + [None, math.nan, -0.1, 1.1, math.inf]
MALFORMED_LINES = [
    None,
    "",
    " \t",
    "null",
    "42",
    "[1, 2]",
    "{",
    "{}",
    '{"id": 5, "time": 1.5}',
    '{"id": "x"} trailing',
]


def _random_event(rng: random.Random, persons: list[str]) -> tuple:
    person = rng.choice([persons[0]] * 15 + persons + [None, "stranger"])
    event = rng.choice(
        [TRANSACTION] * 9 + [RECEIVED, VIEWED] * 5 + [COMPLETED, None, "TRANSACTION"]
    )
    max_time = 90 if event == RECEIVED else 130 if event == VIEWED else 400
    time = rng.choice([rng.randrange(0, max_time, 6)] * 20 + [None, -1])
    value = rng.choice(
        AMOUNTS
        if event == TRANSACTION
        else [row[0] for row in PORTFOLIO_ROWS[:-1]] + ["unknown", None]
    )
    return person, event, time, rng.choice([{"z": value, "a": "1"}] * 25 + [{}, None])


def _random_profile(rng: random.Random, person: str) -> tuple:
    return (
        person,
        rng.choice(["F", "M"] * 3 + ["O", "None", "f", None]),
        rng.choice([30, 31, 32, 33, 0, 118, None]),
        rng.choice(
            [50_000.0, 50_001.0, 50_003.0, 51_000.0, -2.0, 900_000.0, math.nan, None]
        ),
        rng.choice(
            [20230101, 20230131, 20230302, 20240229] * 4
            + [10000101, 99991231, 20230229, 2023111, None]
        ),
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    persons = ["house card", "", "P1", *(f"p{i}" for i in range(40))]
    transcript = [(*_random_event(rng, persons), 7 * i - 20) for i in range(2_000)]
    profiles = [_random_profile(rng, person) for person in persons]
    update_keys = sorted(
        {(rng.randrange(0, 15_000, 7) + 1, rng.randint(1, 3)) for _ in range(25)}
        | {(1, 1), (1, 3)}
    )
    event_updates = [(*_random_event(rng, persons), *key) for key in update_keys]
    profile_updates = [
        (*_random_profile(rng, person), revision)
        for person in ["p1", "p2", "p3", "new"]
        for revision in (2, 1)
    ]

    offers = [*PORTFOLIO_ROWS[:7], ("a", "bogo", 1, 1, 4.0, [])]
    rows_by_feed = {"portfolio": offers, "profile": profiles, "transcript": transcript}
    feed_lines = [("surprise", "notes.txt", text) for text in MALFORMED_LINES]
    for feed, rows in rows_by_feed.items():
        texts = [
            json.dumps(dict(zip(FEED_SCHEMAS[feed].names, row))).replace(
                ": NaN", ": null"
            )
            for row in rows
        ] + MALFORMED_LINES
        feed_lines += [
            (feed, rng.choice(["a.json", "A.json", "_x/ü 1%.json", "", "007"]), text)
            for text in texts
        ]

    scores = [0.1, 0.5, 0.5, 0.9, None, math.nan]
    forecasts = [
        (
            i,
            rng.choice(["m1", "M1", None]),
            rng.choice(persons),
            rng.choice(PORTFOLIO_ROWS)[0],
        )
        + (rng.choice(scores), rng.choice([*scores, math.inf]))
        for i in range(1_500)
    ]
    return {
        "portfolio": PORTFOLIO_ROWS,
        "draft_offers": DRAFT_OFFER_ROWS,
        "member_profiles": profiles,
        "profile_updates": profile_updates + profile_updates[:2],
        "prospects": [
            (*_random_profile(rng, f"p{i}"), rng.choice([None, 0.0, 9.0]))
            for i in range(30)
        ],
        "transcript": transcript,
        "transcript_updates": event_updates + event_updates[:3],
        "feed_lines": [(i, *line) for i, line in enumerate(feed_lines)],
        "past_forecasts": forecasts,
        "member_economics": [
            (i, rng.choice([*persons, None]), *rng.choices(ASSUMPTIONS, k=3))
            for i in range(120)
        ],
    }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each input table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
