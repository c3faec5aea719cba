"""Tests for invalid and late log rows, run replays and drill-down, with hand-computed results."""

from datetime import date

from kpiwatch.clock import DAY, HOUR, MINUTE, QUARTER_HOUR
from kpiwatch.operators import monitoring, quality
from kpiwatch.plans import schedule
from kpiwatch.sources.schemas import JOB_RUNS
from tests.helpers import at, make_dataframe, collect_sorted_rows, write_logs
from tests.small_logs import CLOCK, JAN_9, LAST_BUCKET, message, view

TEN_AM = at("2024-01-09 10:00")
SLOT = at("2024-01-10 11:00")


def events(spark, log_dir, feed, messages=()):
    return write_logs(log_dir, feed, messages).events(
        spark, extra=["ingested_at", "city"]
    )


def attempts(spark, job):
    """Build job runs for a slot that fails, succeeds at 11:05 and is manually rerun at noon."""
    runs = [(SLOT, "failed"), (SLOT + 5 * MINUTE, "success"), (SLOT + HOUR, "success")]
    rows = [(job, SLOT, started_at, state) for started_at, state in runs]
    return make_dataframe(spark, [*rows, ("other", SLOT, SLOT, "success")], JOB_RUNS)


def test_audit_counts_row_under_each_failed_check(spark, tmp_path):
    null_row = (None, None, None, None, None, TEN_AM)
    wrong_case_row = (TEN_AM, 1, "View", "ios", "ads", TEN_AM)
    feed = [
        view(TEN_AM, 1),
        null_row,
        null_row,
        null_row,
        wrong_case_row,
        view(TEN_AM + MINUTE, 2, TEN_AM),
    ]
    assert collect_sorted_rows(
        quality.audit(events(spark, tmp_path, feed, [message(TEN_AM, 1, TEN_AM + DAY)]))
    ) == [
        ("feed", JAN_9, 6, 3, 3, 4, 4, 3, 1, 2),
        ("messages", date(2024, 1, 10), 1, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_row_arriving_exactly_at_cutoff_counts_as_late(spark, tmp_path):
    feed = [view(TEN_AM, 1, TEN_AM + minutes * MINUTE) for minutes in (14, 15, 20)]
    feed.append(view(TEN_AM + QUARTER_HOUR, None, TEN_AM + 31 * MINUTE))
    assert collect_sorted_rows(
        quality.compute_lateness_loss(events(spark, tmp_path, feed), [0, 5, 6])
    ) == [
        ("feed", 0, 3, 0.75, 2),
        ("feed", 5, 1, 0.25, 1),
        ("feed", 6, 0, 0.0, 0),
    ]


def test_report_replay_uses_rows_ingested_by_first_successful_run(spark, tmp_path):
    arrivals = [
        (1, TEN_AM),
        (2, SLOT + 5 * MINUTE),
        (1, SLOT + 6 * MINUTE),
        (3, SLOT + DAY),
    ]
    logs = write_logs(tmp_path, [view(TEN_AM, *arrival) for arrival in arrivals])
    assert collect_sorted_rows(
        schedule.replay_reports(spark, logs, attempts(spark, "report"))
    ) == [
        (SLOT, "feed", JAN_9, 2, 2, 3, 4),
        (SLOT, "messages", JAN_9, 0, 0, 0, 0),
    ]


def test_monitor_replay_scores_latest_ingested_bucket(spark, tmp_path):
    feed = [view(LAST_BUCKET, 1), view(LAST_BUCKET, 2, CLOCK), view(SLOT, 3)]
    messages = [message(TEN_AM, 1), message(TEN_AM, 2), message(LAST_BUCKET, 1, CLOCK)]
    logs = write_logs(tmp_path, feed, messages)
    scores = schedule.replay_monitor(spark, logs, attempts(spark, "monitor"))
    assert collect_sorted_rows(
        scores.where("metric LIKE '%users'"), "metric", "ts", "value"
    ) == [
        ("feed_users", LAST_BUCKET, 1.0),
        ("message_users", TEN_AM, 2.0),
    ]


def test_drilldown_reports_signed_contribution_per_segment(spark, tmp_path):
    def make_android_view(event_time):
        return (event_time, 2, "view", "Android", "ads", event_time)

    feed = [view(LAST_BUCKET, 1)] * 4 + [
        view(LAST_BUCKET - DAY, 1),
        view(LAST_BUCKET - HOUR, 1),
    ]
    feed += [make_android_view(LAST_BUCKET - days * DAY) for days in (1, 2, 2, 3)]
    contributions = monitoring.drilldown(
        events(spark, tmp_path, feed), CLOCK, ["os"], days=2
    )
    assert collect_sorted_rows(
        contributions, "segment", "actions", "baseline", "excess", "contribution"
    ) == [
        ("Android", 0, 1.5, -1.5, -0.75),
        ("iOS", 4, 0.5, 3.5, 1.75),
    ]
