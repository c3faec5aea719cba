"""Synthetic feed and message logs, small enough to compute expected results by hand."""

from datetime import date

from kpiwatch.clock import QUARTER_HOUR
from tests.helpers import at

CLOCK = at("2024-01-10 11:07")
JAN_7, JAN_8, JAN_9 = (date(2024, 1, day) for day in (7, 8, 9))

FEED = [
    (at("2024-01-02 23:59:59"), 1, "view", "iOS", "organic"),
    (at("2024-01-08 10:00:00"), 1, "view", "iOS", "organic"),
    (at("2024-01-08 10:14:59"), 1, "like", "iOS", "organic"),
    (at("2024-01-08 10:15:00"), 2, "view", "Android", "ads"),
    (at("2024-01-09 10:01:00"), 1, "view", "iOS", "organic"),
    (at("2024-01-09 10:02:00"), 1, "view", "Android", "organic"),
    (at("2024-01-09 10:03:00"), 2, "view", "Android", "ads"),
    (at("2024-01-09 10:20:00"), 2, "like", "Android", "ads"),
    (at("2024-01-10 10:59:59"), 3, "view", "iOS", "ads"),
    (at("2024-01-10 11:00:00"), 3, "view", "iOS", "ads"),
]
MESSAGES = [
    (at("2024-01-07 12:00:00"), 2, "Android", "ads"),
    (at("2024-01-08 09:00:00"), 1, "iOS", "organic"),
    (at("2024-01-08 09:05:00"), 4, "iOS", "organic"),
    (at("2024-01-09 09:00:00"), 1, "iOS", "organic"),
    (at("2024-01-09 09:01:00"), 1, "iOS", "organic"),
    (at("2024-01-09 09:30:00"), 2, "Android", "ads"),
]

LAST_BUCKET = at("2024-01-10 10:45")


def view(time, user, arrival=None):
    return (time, user, "view", "iOS", "ads", arrival or time)


def message(time, user, arrival=None):
    return (time, user, "iOS", "ads", arrival or time)


def logs_with_spike():
    """Return four days of constant traffic with a spike in one iOS user's views in the last bucket."""
    buckets = [LAST_BUCKET - n * QUARTER_HOUR for n in range(4 * 96)]
    users = {1: "iOS", 2: "Android"}.items()
    feed = [(ts, user, "view", os, "ads", ts) for ts in buckets for user, os in users]
    messages = [(ts, user, os, "ads", ts) for ts in buckets for user, os in users]
    return feed + [feed[0]] * 50, messages
