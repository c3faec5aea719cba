"""Small synthetic versions of all input tables, covering edge cases.

Timestamps fall on and one microsecond away from every boundary, a third of the rows are skewed
to a single account, and the dump lines are intentionally malformed.
"""

import math
import random
from datetime import timedelta

import pyarrow.parquet as pq

from kpiwatch.clock import DAY, HOUR, MINUTE, QUARTER_HOUR, SECOND, floor_time
from kpiwatch.domain import FEED, MESSAGES
from kpiwatch.queries.dataset import DEFAULT_CLOCK
from kpiwatch.sources import schemas
from tests.helpers import arrow_table, at

TICK = timedelta.resolution
NOW = floor_time(DEFAULT_CLOCK, QUARTER_HOUR)

CITIES = ["Oslo", "oslo", " Oslo ", "", None, "\\N", 'a "b", c']
CITIES += ["two\nlines", "cr\r\nlf", "lone\rcr"]
CITIES += [
    "Malm\xf6",
    "Malmo\u0308",
    "\U0001f3d9",
    "\uff5e",
    "#x",
    "back\\",
    "null",
    "\t",
]
INVALID_TIMES = [
    None,
    at("1969-12-31 23:59:58.5"),
    at("1970-01-01"),
    at("2026-03-24 10:00"),
]
RUN_STARTS = [
    NOW - 11 * HOUR - TICK,
    NOW - 11 * HOUR,
    NOW - 25 * MINUTE,
    NOW + 5 * MINUTE,
]

GOOD_TIME = "2025-02-22 10:00:00"
# Synthetic dump lines as (service, line, expected status). Most are intentionally malformed.
DUMP_LINES = [
    ("feed", f"{GOOD_TIME}\t7\tview\tiOS\tads", "ok"),
    ("feed", f"{GOOD_TIME}\t7\tview\tiOS\tads", "ok"),
    ("feed", f"{GOOD_TIME}\t\\N\t\t\\N\t ads\r", "ok"),
    ("feed", f"{GOOD_TIME}\t7\tview\tiOS\tads\r\r", "ok"),
    ("feed", f"{GOOD_TIME}\t7\tview\tiOS\tads\r\n", "ok"),
    ("messages", f"1970-01-01 00:00:00\t{'0' * 30}9223372036854775807\tiOS\t", "ok"),
    ("messages", "2024-02-29 23:59:59\t0\tiOS\tads", "ok"),
    (None, f"{GOOD_TIME}\t7\tiOS\tads", "bad_service"),
    ("Feed", None, "bad_service"),
    ("feed", None, "empty"),
    ("feed", "", "empty"),
    ("feed", "\r", "empty"),
    ("feed", "time\tuser_id\taction\tos\tsource", "header"),
    ("messages", "time\r", "header"),
    ("feed", " ", "bad_field_count"),
    ("feed", f"{GOOD_TIME}\t7\tview\tiOS\tads\t", "bad_field_count"),
    ("messages", f"{GOOD_TIME}\t7\tview\tiOS\tads", "bad_field_count"),
    *[
        ("messages", f"{time}\tx\tiOS\tads", "bad_time")
        for time in (
            "\\N",
            "2025-02-29 10:00:00",
            "2025-02-22 24:00:00",
            "2025-02-22 23:59:60",
            "1969-12-31 23:59:59",
            "0000-00-00 00:00:00",
            "2025-2-22 10:00:00",
            "2025-02-22T10:00:00",
            f"{GOOD_TIME}\n",
            f" {GOOD_TIME}",
        )
    ],
    *[
        ("messages", f"{GOOD_TIME}\t{user_id}\tiOS\tads", "bad_user")
        for user_id in (
            "",
            "-1",
            "+1",
            " 1",
            "1\n",
            "1.0",
            "1e3",
            "\u0661",
            "9223372036854775808",
        )
    ],
]
EXPORT_LINES = [
    (line_number, service, f"dump {line_number % 2}/a=b.tsv", line)
    for line_number, (service, line, _) in enumerate(DUMP_LINES)
]


def write(output_dir):
    """Write ``<table>.parquet`` for every input table."""
    rng = random.Random(7)
    points = _points(rng)
    extra_columns = ("ingested_at", "city")
    tables = {
        "feed_actions": (
            _make_log_rows(rng, FEED),
            schemas.log_schema(FEED, *extra_columns),
        ),
        "message_actions": (
            _make_log_rows(rng, MESSAGES),
            schemas.log_schema(MESSAGES, *extra_columns),
        ),
        "export_lines": (EXPORT_LINES, schemas.EXPORT_LINES),
        "metric_points": (points, schemas.METRIC_POINTS),
        "metric_revisions": (_revisions(rng, points), schemas.METRIC_REVISIONS),
        "monitor_rules": (_rules(), schemas.MONITOR_RULES),
        "incident_labels": (_incidents(rng, points), schemas.INCIDENT_LABELS),
        "job_runs": (_runs(), schemas.JOB_RUNS),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(arrow_table(rows, schema), output_dir / f"{name}.parquet")


def _make_log_rows(rng, service):
    choice = rng.choice
    missing_day = (NOW - (2 if service == MESSAGES else 3) * DAY).date()
    buckets = [NOW - n * QUARTER_HOUR for n in range(-2, 400)]
    buckets += [at("2025-03-12 13:00") - n * QUARTER_HOUR for n in range(220)]
    buckets += [NOW - QUARTER_HOUR - days * DAY for days in (6, 7, 8)]
    for days in (7, 14, 21, 23):
        buckets += [
            floor_time(NOW, DAY) - days * DAY - n * QUARTER_HOUR for n in (0, 1)
        ]

    def make_row(event_time, ingested_at):
        user_id = choice([1, 1, 1, None, -5, 2**62, *rng.sample(range(2, 40), 3)])
        action = (
            [choice(["view"] * 6 + ["like"] * 2 + ["View", None])]
            if service == FEED
            else []
        )
        os_name = choice(["iOS", "iOS", "Android", "Android", "ios", "", None])
        source = choice(["organic", "organic", "ads", "ads", "Ads", None])
        return (
            event_time,
            user_id,
            *action,
            os_name,
            source,
            ingested_at,
            choice(["Oslo", "Oslo", choice(CITIES)]),
        )

    offsets = [0 * TICK, 7 * MINUTE, QUARTER_HOUR - TICK]
    delays = [
        -HOUR,
        8 * MINUTE,
        8 * MINUTE,
        15 * MINUTE,
        20 * MINUTE,
        25 * MINUTE,
        2 * DAY,
    ]
    rows = [
        make_row(
            bucket + choice(offsets),
            min(bucket + choice(delays) - choice([0, 1]) * TICK, NOW + HOUR),
        )
        for bucket in buckets
        if bucket.date() != missing_day
        for _ in range(choice([0, 6, 7, 8, 9, 10, 11, 25]))
    ]
    rows += [make_row(NOW - MINUTE, NOW - SECOND) for _ in range(60)]
    rows += [
        make_row(event_time, NOW - days * DAY)
        for event_time in INVALID_TIMES
        for days in (0, 20)
    ]
    rows.append((at("2025-03-18 12:00"), None, *make_row(None, NOW)[2:]))
    low_traffic_days = [at(f"2025-03-{day} 09:00") for day in (14, 15, 19)]
    return (
        rows
        + rng.sample(rows, 100)
        + [(ts, *rows[0][1:-2], ts, None) for ts in low_traffic_days]
    )


def _points(rng):
    def make_series(
        metric, count, step=QUARTER_HOUR, end=NOW - QUARTER_HOUR, noise=None
    ):
        noise = noise or [rng.gauss(0, 3) + 40 * (n % 67 < 3) for n in range(count)]
        baseline = [100 + 20 * math.sin(n * math.pi / 48) for n in range(count)]
        return [(metric, end - n * step, baseline[n] + noise[n]) for n in range(count)]

    def override_values(rows, overrides):
        return [
            (m, ts, overrides.get(n, value)) for n, (m, ts, value) in enumerate(rows)
        ]

    shared_noise = [rng.gauss(0, 5) for _ in range(500)]
    rows = [
        *make_series("plain", 900),
        *make_series("PLAIN", 95),
        *make_series("plain ", 96),
        *make_series("", 97),
        *make_series("single", 1),
        *make_series("hourly", 600, HOUR),
        *make_series("off the grid", 700, 450 * SECOND + TICK),
        *make_series("stopped", 300, end=NOW - 3 * DAY),
        *make_series("ahead", 300, end=NOW + DAY),
        *make_series("around 1970", 300, end=at("1970-01-02")),
        *[row for row in make_series("gappy", 600) if rng.random() < 0.8],
        *override_values(
            make_series("holes", 600),
            {0: None, 200: math.nan, 350: math.inf, 351: -math.inf},
        ),
        *override_values(make_series("after zero", 400), {0: 900.0, 1: 0.0}),
        *override_values(make_series("constant", 400), dict.fromkeys(range(400), 0.1)),
        *override_values(make_series("all null", 100), dict.fromkeys(range(100))),
        *make_series(
            "shifted",
            500,
            noise=[value + 60 * (n // 150) for n, value in enumerate(shared_noise)],
        ),
    ]
    for metric in ("\U0001f4c8", "\uff5e", "Z"):
        rows += make_series(
            metric, 500, noise=[value + rng.gauss(0, 1) for value in shared_noise]
        )
    rows += rng.sample(rows, 200) + [rows[5]] * 3000
    rng.shuffle(rows)
    return rows


def _revisions(rng, points):
    choice = rng.choice
    target_keys = [row[:2] for row in rng.sample(points, 30)] + [
        ("new", NOW),
        ("plain", NOW + DAY),
    ]
    values = [1.5, 2.5, None, math.nan, math.inf]
    rows = [
        (
            revision_id,
            *choice(target_keys),
            choice(values),
            rng.random() < 0.3,
            NOW - choice([0, 1, 2]) * HOUR,
        )
        for revision_id in range(120)
    ]
    return rows + rows[:20]


def _rules():
    return [
        ("plain", 24, 100, 2, math.nan, math.inf, ""),
        ("holes", 50, 10, None, 0.5, 1.0, "night"),
        ("gappy", 0, -1, -2, -1.5, 0.0, None),
        ("hourly", 2**31 - 1, 3, 2**31 - 1, None, None, "Night"),
        ("single", 1, None, 1, 1.0, 1.0, None),
        ("stopped", 1, None, 1, 1.0, 1.0, None),
        ("ahead", 2, 1, 1, 0.1, 0.1, None),
        ("no such series", 5, 5, 5, 1.0, 1.0, "nobody"),
    ]


def _incidents(rng, points):
    rows = [("mistyped", NOW - DAY, NOW), ("plain", NOW - DAY, None)]
    rows += [("gappy", at("1900-01-01"), at("9999-01-01"))]
    for metric, ts, _ in rng.sample(points, 150):
        start = ts + rng.choice([-1, 0, 1]) * TICK
        rows.append((metric, start, ts + rng.choice([-1, 0, 1, 2, 8]) * QUARTER_HOUR))
    return [(incident_id, *row) for incident_id, row in enumerate(rows + rows[:10])]


def _runs():
    attempts = [
        (-5, "failed"),
        (-4, None),
        (-3, "Success"),
        (0, "success"),
        (9, "success"),
    ]
    rows = [
        (job, floor_time(start, QUARTER_HOUR), start + offset_minutes * MINUTE, state)
        for job in ("monitor", "report", "Monitor")
        for start in RUN_STARTS
        for offset_minutes, state in attempts
    ]
    for job in ("monitor", "report"):
        rows.append((job, NOW - 5 * DAY, None, "success"))
        rows.append((job, NOW - 4 * DAY, RUN_STARTS[-1], "success"))
        rows.append((job, NOW - 90 * DAY, NOW - 90 * DAY, "success"))
    return rows
