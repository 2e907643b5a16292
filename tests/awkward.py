"""Small synthetic test tables with many ties, nulls, duplicates and boundary values.

The data spans a daylight saving time transition and is skewed toward one door, caller and door-day.
"""

import math
from datetime import date, timedelta
from random import Random

from tests.support import make_timestamp, make_success_json

FIRST_DATE = date(2024, 2, 26)
DAYS = [FIRST_DATE + timedelta(offset) for offset in range(38)]
DOORS = [
    "a",
    "A",
    "a ",
    "é",
    "é",
    'q"\\/[]',
    "入口",
    "🚪",
    "x" * 260,
    "",
    "twin-1",
    "twin-2",
    "twin-3",
]
UNKNOWN_DOORS = [
    "b",
    " A\t",
    "twin-",
    "TWIN-12",
    "x" * 258 + "yy",
    "入",
    "🚪🚪",
    "line\nbreak",
    "nothing like it",
]
EDGE_CASE_COUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -3.0,
    -0.0,
    0.0,
    0.1 * 3,
    19.1,
    0.25,
    -0.4,
    12_345_678.5,
]
BAD_DATES = [
    "",
    "2024-02-30",
    "2024-3-1",
    "2024-03-01\n",
    "2024-W53-1",
    "0000-01-01",
    "２０２４-03-01",
    "2024-0301",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    stores = [
        (1, "One, Inc.", "north", "station", 100),
        (2, "Deux é", "north", None, 100),
        (3, "Three", None, "station", 0),
        (4, "Four", "", "", 50),
        (5, "No doors", "south", "high_street", None),
    ]
    rates = [None, 0.0, 0.3, 0.6, 1.0, 10.0, -1.0, math.nan]
    doors = [
        (
            name,
            [1, 2, 1, 3, None, 4, 99][i % 7],
            rng.choice([0, 8, 20]),
            rng.choice([0, 2, 5, -1]),
        )
        + (rates[i % 8], rates[(3 * i + 2) % 8])
        for i, name in enumerate([*DOORS, "silent"])
    ]
    return {
        "stores": stores,
        "doors": doors,
        "door_changes": _generate_door_changes(rng),
        "passages": _generate_passages(rng),
        "measurements": _generate_measurements(rng),
        "readings": _generate_readings(rng),
        "payloads": _generate_payloads(rng),
        "requests": _generate_requests(rng),
        "inspections": _generate_inspections(rng),
    }


def _assign_random_ids(
    rows: list[tuple], rng: Random, copies: float = 0.0
) -> list[tuple]:
    """Assign ids uncorrelated with time, add a ``copies`` fraction of duplicates, and shuffle the rows."""
    rows = [(i - 5, *row) for i, row in enumerate(rng.sample(rows, len(rows)))]
    rows += rng.choices(rows, k=int(copies * len(rows)))
    return rng.sample(rows, len(rows))


def _random_door_name(rng: Random) -> str:
    return rng.choice([DOORS[0], rng.choice(DOORS), rng.choice(DOORS + UNKNOWN_DOORS)])


def _random_date_text(rng: Random) -> str:
    day = rng.choice(
        [DAYS[0], rng.choice(DAYS[:9]), rng.choice([date.min, date.max, *DAYS[:9]])]
    )
    year, week, weekday = day.isocalendar()
    iso_variants = [
        str(day),
        str(day).replace("-", ""),
        f"{year:04}-W{week:02}-{weekday}",
        f"{year:04}W{week:02}",
    ]
    return rng.choice([*iso_variants, str(day), rng.choice(BAD_DATES)])


def _generate_door_changes(rng: Random) -> list[tuple]:
    rows = [
        (
            _random_door_name(rng),
            make_timestamp(rng.choice(DAYS[::6]), rng.choice([0, 0, 23])),
        )
        + (
            rng.choice(["put", "put", "put", "drop", "PUT", ""]),
            rng.choice([1, 2, None]),
        )
        + (
            rng.choice([5, 30, None]),
            rng.choice([0, 1, 4, None]),
            rng.choice([None, 0.5]),
            None,
        )
        for _ in range(80)
    ]
    return _assign_random_ids(rows, rng, copies=0.3)


def _generate_passages(rng: Random) -> list[tuple]:
    gaps_micros = [
        0,
        1,
        199_999,
        200_000,
        3_000_000,
        3_000_001,
        2_000_000,
        899_999_999,
        900_000_000,
        7_200_000_000,
    ]
    delays_seconds = [
        0,
        1,
        -1,
        1200,
        1200.000001,
        -1200,
        3600,
        3600.000001,
        86_400,
        5,
        5,
        5,
    ]
    rows = []
    for _ in range(260):
        name = rng.choice([_random_door_name(rng)] * 9 + [None])
        ts = make_timestamp(
            rng.choice(DAYS[32:37]),
            rng.choice([0, 2, 3, 8, 10, 12, 18, 20]),
            seconds=-rng.choice([0, 3]),
        )
        for _ in range(rng.randint(1, 14)):
            rows.append(
                (
                    name,
                    rng.choice([ts] * 20 + [None]),
                    ts + timedelta(seconds=rng.choice(delays_seconds)),
                )
            )
            ts += timedelta(microseconds=rng.choice(gaps_micros))
    received_at = make_timestamp(DAYS[33], 9)
    for ts in (
        received_at - timedelta(30),
        received_at - timedelta(30, 1),
        make_timestamp(date(1969, 12, 31), 9, microseconds=-1),
    ):
        rows.append((DOORS[0], ts, received_at))
    return _assign_random_ids(rows, rng, copies=0.3)


def _generate_measurements(rng: Random) -> list[tuple]:
    values = [
        *EDGE_CASE_COUNTS,
        100.5,
        101.5,
        100.6,
        -2.5,
        3.4e38,
        1e15,
        1.000001e15,
        7.0,
    ]
    rows = [
        (
            _random_door_name(rng),
            rng.choice(DAYS[4:8]),
            rng.choice([-1, 24, 99, *range(7, 21)]),
        )
        + (rng.choice(values), make_timestamp(DAYS[9]))
        for _ in range(600)
    ]
    return _assign_random_ids(rows, rng)


def _generate_readings(rng: Random) -> list[tuple]:
    rows = []
    shared_counts = {
        day: [float(rng.randint(0, 40)) for _ in range(12)] for day in DAYS
    }
    for door_index, name in enumerate(DOORS + UNKNOWN_DOORS[:2]):
        history = [[7.0] * 12, [0.0] * 12, [None] * 12]
        for day in DAYS[door_index % 4 : len(DAYS) - door_index % 3]:
            max_count = (2, 20, 40)[door_index % 3] * (
                2 if day > DAYS[20] and door_index % 2 else 1
            )
            random_counts = [
                float(rng.randint(max_count // 2, max_count)) for _ in range(12)
            ]
            values = shared_counts[day] if name.startswith("twin") else random_counts
            history.append(
                rng.choice([values] * 9 + [rng.choice(history), history[-1]])
            )
            corruption_rate = rng.choice([0, 0, 0, 0, 0, 0.1, 0.5])
            for hour, value in zip(range(7, 21), [1.0, *history[-1], 1.0], strict=True):
                if day != DAYS[door_index + 5] and rng.random() >= corruption_rate / 2:
                    revisions = [
                        rng.choice(EDGE_CASE_COUNTS)
                        for _ in range(2)
                        if rng.random() < corruption_rate
                    ]
                    for visit_count in [value] * (
                        6 if door_index == 0 else 1
                    ) + revisions:
                        loaded_at = make_timestamp(
                            day,
                            6,
                            days=rng.choice([1] * 9 + [8]),
                            seconds=-rng.choice([0, 1, 1, 1]),
                        )
                        rows.append((name, day, hour, visit_count, loaded_at))
    return _assign_random_ids(
        [*rows, ("b", FIRST_DATE - timedelta(3), 99, -1.0, make_timestamp(FIRST_DATE))],
        rng,
    )


def _generate_payloads(rng: Random) -> list[tuple]:
    # Synthetic payloads that are intentionally invalid.
    invalid_payloads = [
        None,
        "",
        "[-1]",
        "<html>",
        "null",
        "{}",
        '{"responseCode":200}',
        '{"responseCode":"200"}',
    ]
    invalid_payloads += [
        '{"responseCode":400,"errorMessage":"n\\u00f6"}',
        '{"responseCode":503,"errorMessage":5}',
    ]
    invalid_payloads += [
        '{"responseCode":400.0}',
        '{"responseCode":4000000000}',
        "{'responseCode':400}",
    ]
    edge_case_entries = [
        {"hour": 9},
        {"hour": 8, "visits_nb": 19.0},
        {"hour": 30, "visits_nb": 1, "extra": [1]},
    ] * 3
    edge_case_entries += [
        {"hour": 8.0},
        {"hour": "8"},
        {"hour": 2**31},
        {"hour": 8, "visits_nb": "3"},
        -1,
        None,
        {},
    ]
    edge_case_entries += [
        {"hour": 8, "visits_nb": True},
        {"hour": 8, "visits_nb": [1]},
        {"hour": 8, "visits_nb": "NaN"},
    ]
    rows = []
    for _ in range(500):
        entries = [
            {"hour": hour, "visits_nb": rng.choice([19] * 12 + [None, 1.9, -2, 0])}
            for hour in range(8, 20)
        ]
        entries = rng.choice(
            [entries] * 4
            + [[*entries, rng.choice(edge_case_entries)]] * 4
            + [[], entries[::-2], None, {}]
        )
        text = make_success_json(
            rng.choice([_random_door_name(rng)] * 15 + [None, 7]),
            _random_date_text(rng),
            entries,
        )
        invalid_text = rng.choice(
            [
                *invalid_payloads,
                text[:-1],
                text + "}",
                text + " x",
                f"{text},{text}",
                f"[{text}]",
            ]
        )
        fetched_at = make_timestamp(
            rng.choice(DAYS[:11:2]), 6, days=1, seconds=-rng.choice([0, 1, 5, 5000])
        )
        rows.append((fetched_at, rng.choice([text, text, f" {text}\n", invalid_text])))
    return _assign_random_ids(rows, rng)


def _generate_requests(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(300):
        request = (
            rng.choice([_random_door_name(rng)] * 9 + [None]),
            rng.choice([_random_date_text(rng)] * 9 + [None]),
        )
        caller_id = rng.choice([1, 1, 2, None, rng.randint(3, 60)])
        requested_at = make_timestamp(
            FIRST_DATE,
            6,
            days=rng.choice([-6, 0, 1, 2, 10]),
            seconds=-rng.choice([0, 1, 300, 600.5]),
        )
        for _ in range(rng.randint(1, 5)):
            rows.append((*request, caller_id, requested_at))
            requested_at += timedelta(seconds=rng.choice([0, 1, 300, 300.000001]))
    return _assign_random_ids(
        [
            *rows,
            (
                DOORS[0],
                str(FIRST_DATE),
                None,
                make_timestamp(date(2024, 3, 31), 2, minutes=30),
            ),
        ],
        rng,
    )


def _generate_inspections(rng: Random) -> list[tuple]:
    verdicts = ["ok", "ok", "dysfunction", "breakdown", "OK", None]
    rows = [
        (
            _random_door_name(rng),
            rng.choice(DAYS),
            rng.randint(7, 20),
            rng.choice(verdicts),
        )
        for _ in range(900)
    ]
    return _assign_random_ids([*rows, (DOORS[0], FIRST_DATE, 40, "ok")], rng)
