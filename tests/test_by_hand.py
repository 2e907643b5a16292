"""Jobs on a few rows made up for the tests, against results worked out by hand, edges included."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from doortally.jobs import JOBS
from doortally.operators.doors import apply_changes
from tests.support import (
    MONDAY,
    assert_same_rows,
    make_timestamp,
    door,
    create_df,
    open_dates,
    make_readings,
    collect_sorted_rows,
    make_success_json,
    write_tables,
)

MON, TUE, WED, THU, FRI, SAT, SUN, NEXT_MON = (
    MONDAY + timedelta(offset) for offset in range(8)
)
WEEKS = [MON + timedelta(weeks=week) for week in range(6)]
HOURS = list(range(8, 20))
INCREASING_COUNTS = list(range(1, 13))
DEFAULT_TABLES = {
    "doors": [door("a"), door("b")],
    "stores": [(1, "One", "north", "station", 10)],
}
CASES = {}


def register_case(job, expected, **tables):
    CASES[job] = (DEFAULT_TABLES | tables, expected)


def assign_ids(*rows):
    return [(number, *row) for number, row in enumerate(rows)]


def make_passages(*moments, name="a"):
    return [(name, moment, moment) for moment in moments]


def make_document(name, day, *entries):
    return make_success_json(
        name,
        str(day),
        [{"hour": hour, "visits_nb": visits} for hour, visits in entries],
    )


register_case(
    "door_catalog",
    [
        (*door("default", 1, 0.05, 0.015), 0.015, 0.035),
        (*door("inverted", 1, 0.1, 0.4), 0.4, 0.0),
        (*door("wild", None, 10.0, -1.0), 0.0, 1.0),
    ],
    doors=[
        door("default", 1, None, None),
        door("inverted", 1, 0.1, 0.4),
        door("wild", None, 10.0, -1.0),
    ],
)
MEASUREMENTS = assign_ids(
    *(
        ("a", day, hour, 1.0, make_timestamp(day))
        for day, hour in [(SAT, 7), (SAT, 8), (SUN, 19), (NEXT_MON, 20)]
    )
)
register_case(
    "opening_hours", [(1, "a", SAT, 8), (2, "a", SUN, 19)], measurements=MEASUREMENTS
)
register_case(
    "closed_days",
    [(*row[:4], row[2] != SUN) for row in MEASUREMENTS],
    measurements=MEASUREMENTS,
)
register_case(
    "hourly_counts",
    [
        ("a", SAT, 19, 1, True, True),
        ("a", SAT, 20, 2, True, False),
        ("A", SUN, 8, 1, False, True),
    ],
    passages=2
    * assign_ids(
        *make_passages(
            make_timestamp(SAT, 20, microseconds=-1),
            make_timestamp(SAT, 20),
            make_timestamp(SAT, 20),
        ),
        *make_passages(make_timestamp(SUN, 8), name="A"),
        (None, make_timestamp(SAT), make_timestamp(SAT)),
        ("a", None, make_timestamp(SAT)),
    ),
)
DOOR_CHANGES = assign_ids(
    ("a", make_timestamp(WED), "drop", None, None, None, None, None),
    ("a", make_timestamp(TUE), "put", 1, 5, 5, None, None),
    ("c", make_timestamp(TUE), "put", 1, 1, 1, 0.5, 0.5),
    ("c", make_timestamp(TUE), "put", None, 2, 2, None, None),
    ("c", make_timestamp(WED), "put", 1, None, 3, None, None),
    ("b", make_timestamp(WED), "DROP", None, None, None, None, None),
)
register_case(
    "merge_door_changes",
    [(*door("b"), None), ("c", None, 2, 2, 0.05, 0.015, make_timestamp(TUE))],
    door_changes=DOOR_CHANGES * 2,
)
register_case(
    "consolidate_sources",
    [
        ("a", MON, 8, 0.0, None, 1, 0.0, "reading"),
        ("a", MON, 9, 0.4, 3, None, 3.0, "measurement"),
        ("a", MON, 10, None, -1, 1, 1.0, "passages"),
        ("a", MON, 11, -2.0, None, None, None, "none"),
    ],
    readings=make_readings(
        [("a", MON, [7, 7, 7]), ("a", MON, [0, 0.4, math.nan, -2]), ("x", MON, [1])]
    ),
    measurements=assign_ids(
        ("a", MON, 9, 50.0, make_timestamp(MON)),
        ("a", MON, 9, 6.5, make_timestamp(MON)),
        ("a", MON, 10, -3.0, make_timestamp(MON)),
    ),
    passages=2
    * assign_ids(
        *make_passages(
            make_timestamp(MON, 8), make_timestamp(MON, 10), make_timestamp(MON, 20)
        )
    ),
)

FETCHES = assign_ids(
    (
        make_timestamp(TUE),
        make_document("a", MON, (8, 19), (9, None), (10, None), (11, 4)),
    ),
    (
        make_timestamp(WED),
        make_document(
            "a", "20240101", (8, 1), (8, 19.0), (9, None), (10, 0.5), (20, 9)
        ),
    ),
    (make_timestamp(WED), make_document("b", MON, (8, 7))),
    (make_timestamp(WED), make_document("b", MON)),
    (make_timestamp(WED), '{"responseCode":400,"errorMessage":"no"}'),
    (make_timestamp(WED), '{"responseCode":503}'),
    (make_timestamp(WED), "<html>"),
)
register_case(
    "store_daily_report", [(1, MON, "One", 2, 2, 2, 19.5, 2 / 24)], payloads=FETCHES
)
register_case("feed_restatements", [(1, 10, 0, "a", MON, None, 0.5)], payloads=FETCHES)
register_case(
    "feed_availability",
    [(TUE, 1, 0, 0, 0, 1.0, 1.0), (WED, 3, 1, 1, 1, 2.0, 0.6)],
    payloads=FETCHES,
)
register_case(
    "stream_feed_latest_days",
    [("b", MON, 3, make_timestamp(WED), 2, [])],
    payloads=FETCHES[2:],
)
register_case(
    "upsert_feed_readings",
    [
        ("a", MON, hour, visits, "feed", make_timestamp(WED))
        for hour, visits in [(8, 19.0), (9, None), (10, 0.5)]
    ]
    + [
        ("a", MON, 11, 5.0, "stored", make_timestamp(TUE)),
        ("b", MON, 8, 7.0, "feed", make_timestamp(WED)),
    ],
    payloads=FETCHES,
    readings=make_readings([("a", MON, [5, 5, 5, 5])]),
)
register_case(
    "feed_contract_audit",
    [
        (1, violation, "x", SUN)
        for violation in ("closed_day", "several_faults", "unknown_door", "wrong_hours")
    ],
    payloads=assign_ids(
        (
            make_timestamp(TUE),
            make_document("a", MON, *zip(HOURS, [None, 19.0, -1, *range(9)])),
        ),
        (make_timestamp(TUE), make_document("x", SUN, (9, None), (8, 0.5))),
    ),
)

register_case(
    "backfill_requests",
    [
        ("a", str(NEXT_MON), [18, 19], "partial"),
        *(("b", str(day), HOURS, "absent") for day in (SAT, NEXT_MON)),
    ],
    readings=make_readings([("a", SAT, [None] * 12), ("a", NEXT_MON, [1] * 10)]),
)
register_case(
    "reconcile_readings_passages",
    [("a", MON, 1, 11.0, 10, 1.1, False), ("b", MON, 2, 3.0, 0, None, True)],
    readings=make_readings(
        [("a", MON, [11, None]), ("b", MON, [1, 2]), ("a", TUE, [1])]
    ),
    passages=assign_ids(
        *make_passages(*[make_timestamp(MON, 8)] * 10, make_timestamp(MON, 9))
    ),
)
register_case(
    "restated_store_days",
    [(1, MON, 8.0, 12.0, 1, 1)],
    readings=assign_ids(
        *(
            ("a", MON, hour, visits, make_timestamp(TUE, 6, seconds=-1))
            for hour, visits in [(8, 5.0), (9, None), (10, 3.0)]
        ),
        *(
            ("a", MON, hour, visits, make_timestamp(TUE, 6))
            for hour, visits in [(8, 5.0), (9, math.nan), (10, None), (11, 7.0)]
        ),
    ),
)
CLOCK_SKEW_PASSAGES = assign_ids(
    *(
        ("a", make_timestamp(MON, 12, seconds=lead), make_timestamp(MON, 12))
        for lead in (90, 0, -3600, -3601, -30 * 86_400, -30 * 86_400 - 1)
    ),
    (None, None, make_timestamp(MON, 12)),
    ("a", make_timestamp(TUE, 12, seconds=1), make_timestamp(TUE, 12)),
)
register_case(
    "passage_delivery_audit",
    [
        ("a", MON, True, 6, 2, 0, 1, 2, 1),
        (None, MON, False, 1, 0, 1, 0, 0, 0),
        ("a", TUE, True, 1, 0, 0, 1, 0, 0),
    ],
    passages=CLOCK_SKEW_PASSAGES + CLOCK_SKEW_PASSAGES[:2],
)
register_case(
    "fast_sensor_clocks", [("a", 2, 1, MON, 90.0)], passages=CLOCK_SKEW_PASSAGES
)
register_case(
    "after_hours_activity",
    [
        (
            1,
            SAT,
            "before_opening",
            1,
            1,
            make_timestamp(SAT, 8, seconds=-1),
            make_timestamp(SAT, 8, seconds=-1),
            "b",
        ),
        (
            1,
            SAT,
            "after_closing",
            2,
            2,
            make_timestamp(SAT, 20),
            make_timestamp(SAT, 21),
            "a",
        ),
        (1, SUN, "sunday", 1, 1, make_timestamp(SUN, 12), make_timestamp(SUN, 12), "a"),
    ],
    passages=assign_ids(
        *make_passages(
            make_timestamp(SAT, 8, seconds=-1),
            make_timestamp(SAT, 8),
            make_timestamp(SAT, 20),
            name="b",
        ),
        *make_passages(make_timestamp(SAT, 21), make_timestamp(SUN, 12)),
    ),
)

register_case(
    "detect_reading_faults",
    [
        ("a", THU, 8, 3.0, 20.0, "low"),
        ("a", SAT, 8, None, 20.0, "breakdown"),
        ("a", SAT, 9, -0.5, None, "dysfunction"),
        ("a", SAT, 10, -1.0, None, "negative"),
    ],
    readings=make_readings(
        zip("aaaaaa", open_dates(6), [[20], [20], [30], [3], [4], [None, -0.5, -1]])
    ),
)
FAULTY_READINGS = make_readings(
    [
        ("a", MON, [None, 0.5, None]),
        ("a", TUE, [0.5]),
        ("b", MON, [0.1, 0]),
        ("c", MON, [5]),
    ]
)
register_case(
    "fault_rate_audit",
    [
        ("a", 2, 1, 1, 0.03, 0.07, True),
        ("b", 1, 0, 1, 1.0, 0.0, False),
        ("d", 0, 0, 0, 0.0, 0.0, False),
    ],
    readings=FAULTY_READINGS,
    doors=[door("a", 1, None, None), door("b", 1, 0.5, 2.0), door("d")],
)
register_case(
    "shared_fault_slots",
    [(1, MON, 8, 3, 1, 1, ["a", "b"], False)],
    readings=FAULTY_READINGS,
    doors=list(map(door, "abc")),
)
register_case(
    "outage_runs",
    [("a", SAT, 8, SAT, 8, 1, None), ("a", SAT, 19, NEXT_MON, 9, 3, 10)],
    readings=make_readings(
        [("a", SAT, [None, *[0] * 10, None]), ("a", NEXT_MON, [math.nan, None])]
    ),
)
register_case(
    "stuck_sensor_runs",
    [("a", SAT, 15, NEXT_MON, 10, 8, 3.0)],
    readings=make_readings(
        [("a", SAT, [2] * 7 + [3] * 5), ("a", NEXT_MON, [3] * 3 + [0] * 9)]
    ),
)
register_case(
    "replayed_days",
    [("a", WED, MON, 78.0), ("a", SAT, MON, 78.0)],
    readings=make_readings(
        [
            *(("a", day, INCREASING_COUNTS) for day in (MON, WED, SAT)),
            ("b", TUE, INCREASING_COUNTS),
        ]
        + [("b", day, [1, 2, 3, 4] * 3) for day in (THU, FRI)]
    ),
)
register_case(
    "repair_readings",
    [
        ("a", MON, 8, 4.0, 4, "kept"),
        ("a", MON, 9, 0.25, 2, "rescaled"),
        ("a", MON, 10, -1.0, None, "unfilled"),
    ]
    + [("a", MON, hour, None, None, "unfilled") for hour in HOURS[3:]]
    + [
        ("a", day, hour, None, None, "unfilled")
        for day in (TUE, WED, THU, FRI, SAT)
        for hour in HOURS
    ]
    + [
        ("a", NEXT_MON, 8, None, 4, "imputed"),
        *(("a", NEXT_MON, hour, None, None, "unfilled") for hour in HOURS[1:]),
    ],
    readings=make_readings([("a", MON, [4, 0.25, -1]), ("a", NEXT_MON, [None])]),
)
register_case(
    "profile_deviation",
    [("a", TUE, 9, 125.0, 50.0, 6.0), ("a", WED, 8, 50.0, 5.0, 45.0)],
    readings=make_readings([("a", TUE, [100, 125]), ("a", WED, [50, 9])]),
    door_changes=assign_ids(("a", make_timestamp(TUE), "put", 1, 10, 2, None, None))
    * 2,
)
register_case(
    "door_level_shifts",
    [("a", open_dates(8)[-1], 24.0, 48.0, True), ("b", NEXT_MON, 24.0, 36.0, False)],
    readings=make_readings(
        (name, day, [level] * 12)
        for name, levels in {
            "a": [2] * 7 + [4] * 7,
            "b": [2] * 6 + [3] * 6,
            "c": [1] * 11,
        }.items()
        for day, level in zip(open_dates(14), levels)
    ),
)
VERDICTS = [
    "breakdown",
    "dysfunction",
    "dysfunction",
    "dysfunction",
    "ok",
    "breakdown",
    "unclear",
    None,
    "ok",
]
register_case(
    "inspection_agreement",
    [("breakdown", 1, 0, 1, 1.0, 0.5), ("dysfunction", 2, 2, 1, 0.5, 2 / 3)],
    readings=make_readings(
        zip(
            "aaa",
            open_dates(3),
            [[None, 0.5, 5, 50, 0.5, 0.5, 0.5, None, 50], [50] * 9, [50] * 9],
        )
    ),
    inspections=assign_ids(
        ("a", MON, 8, "ok"), *(("a", MON, *judged) for judged in zip(HOURS, VERDICTS))
    ),
)

TWO_WEEK_READINGS = make_readings(
    [
        ("a", MON, [6, 2]),
        ("b", MON, [2, None]),
        ("a", NEXT_MON, [3, 2]),
        ("b", NEXT_MON, [0.5, 5]),
    ]
)
register_case(
    "visits_rollup",
    [
        (*period, *scope, *totals)
        for period, totals in {
            **dict.fromkeys([("day", MON), ("week", MON)], (10.0, 3, 1, 2)),
            **dict.fromkeys([("day", NEXT_MON), ("week", NEXT_MON)], (10.5, 4, 0, 2)),
            ("month", date(2024, 1, 1)): (20.5, 7, 1, 2),
        }.items()
        for scope in [
            ("store", "north", 1),
            ("territory", "north", None),
            ("chain", None, None),
        ]
    ],
    readings=TWO_WEEK_READINGS,
)
register_case(
    "weekday_hour_profile",
    [(1, 0, 8, 1, 8.0, 8.0, 8), (1, 0, 9, 1, 7.0, 7.0, 7)],
    readings=TWO_WEEK_READINGS,
)
register_case(
    "like_for_like_growth", [(1, NEXT_MON, 2, 5, 8, 0.625)], readings=TWO_WEEK_READINGS
)
register_case(
    "door_shares",
    [("a", MON, 1, 8, 0.8, 1, None), ("b", MON, 1, 2, 0.2, 2, None)]
    + [("a", NEXT_MON, 1, 5, 0.5, 1, 0.8), ("b", NEXT_MON, 1, 5, 0.5, 1, 0.2)],
    readings=TWO_WEEK_READINGS,
)
register_case(
    "store_peak_hours",
    [(1, MON, 34, 8, 5, 11, 12)],
    readings=make_readings(
        [("a", MON, [5, 0, 0, 4, 4, 4, 4, 4, 4, None, 0.5, 5]), ("a", TUE, [0, None])]
    ),
)
register_case(
    "top_stores_by_territory",
    [
        ("north", MON, place, store, 10, 1, 2.0 if store == 6 else 1.0)
        for place, store in enumerate([6, 1, 2, 3, 4], 1)
    ],
    stores=[
        (store, "name", "north", None, {0: 0, 6: 5}.get(store, 10))
        for store in range(7)
    ],
    doors=[door(str(store), store) for store in range(7)],
    readings=make_readings((str(store), MON, [10, 0.5]) for store in range(7)),
)
register_case(
    "calibrate_daypart_weights",
    [
        ("a", start, 1, mean, weight, mean / 6.5)
        for start, mean, weight in [
            (8, 2.5, 0.5),
            (12, 5.5, 1.5),
            (14, 8.5, 0.75),
            (18, 11.5, 2.0),
        ]
    ],
    readings=make_readings([("a", MON, INCREASING_COUNTS), ("a", TUE, [99] * 11)]),
)
register_case(
    "same_weekday_alerts",
    [
        ("a", WEEKS[0], 24.0, 0, None, None, "none"),
        ("a", WEEKS[1], 24.0, 1, 24.0, 1.0, "none"),
        ("a", WEEKS[2], 96.0, 2, 24.0, 4.0, "none"),
        ("a", WEEKS[3], 72.0, 3, 48.0, 1.5, "none"),
        ("a", WEEKS[5], 24.0, 3, 64.0, 0.375, "low"),
    ],
    readings=make_readings(
        ("a", week, [level] * 12) for week, level in zip(WEEKS, [2, 2, 8, 6, None, 2])
    ),
)

register_case(
    "request_retry_chains",
    [
        (
            0,
            1,
            "a",
            None,
            "missing_param",
            3,
            make_timestamp(MON),
            make_timestamp(MON, seconds=300),
        )
    ],
    requests=assign_ids(
        *(
            ("a", None, who, make_timestamp(MON, seconds=when))
            for who in (1, None)
            for when in (0, 0, 300, 601)
        )
    ),
)
TIMED_REQUESTS = assign_ids(
    *(
        ("a", str(MON), 7, make_timestamp(TUE, seconds=-early))
        for early in (7 * 86_400 + 1, 7 * 86_400, 0.5, 0)
    ),
    ("b", str(MON), None, make_timestamp(TUE)),
)
LOADED_READINGS = make_readings([("a", MON, INCREASING_COUNTS), ("b", MON, [1])])
register_case(
    "answer_completeness",
    [
        (MON - timedelta(7), 0, 0, 1),
        (TUE - timedelta(7), 0, 0, 1),
        (MON, 0, 0, 1),
        (TUE, 1, 1, 0),
    ],
    requests=TIMED_REQUESTS,
    readings=LOADED_READINGS,
)
register_case(
    "stream_pending_requests",
    [
        (1, 7, "a", MON, make_timestamp(TUE), 604_800),
        (2, 7, "a", MON, make_timestamp(TUE), 0),
    ],
    requests=TIMED_REQUESTS,
    readings=LOADED_READINGS,
)
RAW_REQUEST_PARAMS = [
    ("b", "2024W011"),
    ("b", "9999-12-31"),
    ("B", "never"),
    (None, str(SUN)),
]
register_case(
    "stream_get_visits",
    [
        (0, "b", "2024W011", "ok", 200, [{"hour": 8, "visits_nb": 1.0}]),
        (1, "b", "9999-12-31", "ok", 200, []),
        (2, "B", "never", "unknown_door", 400, None),
        (3, None, str(SUN), "missing_param", 422, None),
    ],
    requests=assign_ids(
        *((*texts, 1, make_timestamp(MON)) for texts in RAW_REQUEST_PARAMS)
    ),
    readings=LOADED_READINGS,
)
register_case(
    "stream_request_health",
    [
        (make_timestamp(MON, 8), 10, 7, 1, 1, 1, 0, False),
        (make_timestamp(MON, 9), 10, 6, 1, 2, 1, 0, True),
    ],
    requests=assign_ids(
        *(
            (*texts, 1, make_timestamp(MON, hour, minutes=59))
            for hour, bad in [(8, 1), (9, 2)]
            for texts in [("a", str(MON))] * (8 - bad)
            + [("a", "")] * bad
            + [("a", str(SUN)), ("x", "")]
        )
    ),
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs a few at a time, since one small job leaves most cores idle."""
    items = [
        item
        for item in request.session.items
        if item.originalname == test_job_by_hand.__name__
    ]
    folders = {
        job: tmp_path_factory.mktemp(job)
        for job in (item.callspec.params["job"] for item in items)
    }
    pool = ThreadPoolExecutor(4)

    def run(job):
        return collect_sorted_rows(
            JOBS[job](spark.newSession(), write_tables(folders[job], **CASES[job][0]))
        )

    yield {job: pool.submit(run, job) for job in folders}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", CASES)
def test_job_by_hand(results, job):
    assert_same_rows(results[job].result(), CASES[job][1])


def test_applying_the_same_door_changes_again_changes_nothing(spark):
    changes = create_df(spark, "door_changes", DOOR_CHANGES)
    once = apply_changes(create_df(spark, "doors", DEFAULT_TABLES["doors"]), changes)
    assert_same_rows(
        collect_sorted_rows(apply_changes(once, changes)),
        CASES["merge_door_changes"][1],
    )
