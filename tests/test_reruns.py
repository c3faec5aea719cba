"""Retries are idempotent, reruns publish a new revision, and settings are never silently ignored."""

from pathlib import Path

import pytest

from kpiwatch.clock import DAY, HOUR, MINUTE, QUARTER_HOUR
from kpiwatch.operators.corrections import find_restated_points
from kpiwatch.operators.detector import DetectorSettings
from kpiwatch.plans import report
from kpiwatch.plans.landing import CompletenessCheck, MissingDaysError, StalledLogError
from kpiwatch.plans.monitor import run_monitor
from kpiwatch.sinks.delivery import Destination
from kpiwatch.sinks.revisions import Attempt, Revision, Run, SettingsChanged
from tests.helpers import Stopped, at, collect_sorted_rows, stop, write_logs
from tests.small_logs import CLOCK, LAST_BUCKET, logs_with_spike, message, view

NOON = at("2024-01-09 12:00")
RERUN = Attempt(3, rerun="ticket 17")


def stored_files(destination):
    return {path for path in Path(destination.folder).rglob("*") if path.is_file()}


def test_report_requires_every_day_in_both_logs(spark, tmp_path, destination):
    def run_attempt(attempt_number):
        options = {"attempt": Attempt(attempt_number), "require": CompletenessCheck()}
        return report.run_daily_report(
            spark, CLOCK, logs, destination, days=2, **options
        )

    logs = write_logs(tmp_path)
    with pytest.raises(
        MissingDaysError, match="feed log has no rows on 2024-01-08, 2024-01-09; the m"
    ):
        run_attempt(1)
    write_logs(
        tmp_path, [view(NOON - DAY, 1), view(NOON, None)], [message(NOON - DAY, 1)]
    )
    with pytest.raises(
        MissingDaysError, match="^the messages log has no rows on 2024-01-09$"
    ):
        run_attempt(2)
    assert not stored_files(destination)

    write_logs(tmp_path, messages=[message(NOON, 1)])
    assert (run_attempt(3).revision, run_attempt(4).attempt) == (1, 3)
    assert collect_sorted_rows(destination.outbox(spark).read(), "subject") == [
        ("feed",),
        ("messages",),
    ]


def test_report_sections_check_completeness_of_their_own_inputs_only(
    spark, logs, destination
):
    options = {"days": 3, "require": CompletenessCheck()}
    daily_df = report.run_message_report(
        spark, CLOCK, logs.messages, destination, **options
    )
    assert daily_df.count() == 3
    for job, source in (
        (report.run_feed_report, logs.feed),
        (report.run_share_report, logs),
    ):
        with pytest.raises(
            MissingDaysError, match="^the feed log has no rows on 2024-01-07$"
        ):
            job(spark, CLOCK, source, destination, **options)


def test_report_sections_list_missing_days_for_empty_logs(spark, tmp_path, destination):
    logs = write_logs(tmp_path)
    source_by_job = {
        report.run_message_report: logs.messages,
        report.run_share_report: logs,
    }
    for job, source in source_by_job.items():
        with pytest.raises(
            MissingDaysError, match="the messages log has no rows on 2024-01-09$"
        ):
            job(spark, CLOCK, source, destination, days=1, require=CompletenessCheck())


def test_partially_loaded_day_fails_completeness_check(spark, tmp_path, destination):
    full_day_rows = [
        view(NOON - days_ago * DAY, user_id)
        for days_ago in (1, 2)
        for user_id in range(10)
    ]
    feed = write_logs(
        tmp_path, [*full_day_rows, *(view(NOON, user_id) for user_id in range(3))]
    ).feed
    with pytest.raises(
        MissingDaysError, match="has only 30% of its usual audience on 2024-01-09$"
    ):
        report.run_feed_report(
            spark, CLOCK, feed, destination, 3, require=CompletenessCheck(0.5)
        )
    report.run_feed_report(
        spark, CLOCK, feed, destination, 3, require=CompletenessCheck(0.3)
    )
    assert destination.outbox(spark).read().count() == 1


def test_monitor_fails_on_stalled_log_and_retry_succeeds_once_data_arrives(
    spark, tmp_path, destination
):
    def run_attempt(attempt_number):
        options = {
            "attempt": Attempt(attempt_number),
            "max_lag": 5 * MINUTE,
            "fill_gaps": True,
        }
        overrides = {"ctr": DetectorSettings(period=4)}
        run_monitor(spark, CLOCK, logs, destination, overrides=overrides, **options)

    logs = write_logs(tmp_path)
    ingested_at = LAST_BUCKET + 10 * MINUTE
    with pytest.raises(
        StalledLogError, match="^the feed log has no rows; the messages log has no rows"
    ):
        run_attempt(1)
    feed, messages = logs_with_spike()
    write_logs(tmp_path, [*feed, view(LAST_BUCKET, 1, ingested_at)], messages)
    with pytest.raises(
        StalledLogError, match="^the messages log has stalled at 2024-01-10 10:45:00"
    ):
        run_attempt(2)
    assert not stored_files(destination)

    write_logs(tmp_path, messages=[message(LAST_BUCKET, None, ingested_at)])
    run_attempt(3)
    assert collect_sorted_rows(destination.revisions(spark), "revision", "attempt") == [
        (1, 3)
    ]
    assert collect_sorted_rows(destination.outbox(spark).read(), "subject") == [
        ("actions_ios",),
        ("views",),
    ]


def test_interrupted_rerun_becomes_current_only_after_retry(
    spark, logs, destination, tmp_path, monkeypatch
):
    def get_dau_by_revision():
        dau_df = destination.delivered(destination.charts(spark)).where(
            "chart = 'feed_dau'"
        )
        return collect_sorted_rows(
            dau_df.groupBy("revision", "attempt", "is_current").max("y")
        )

    report.run_daily_report(spark, CLOCK, logs, destination)
    write_logs(tmp_path, [view(NOON, 7)])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Run, "complete", stop)
        report.run_daily_report(
            spark, CLOCK + 3 * HOUR, logs, destination, attempt=RERUN
        )
    assert get_dau_by_revision() == [(1, 1, True, 2.0)]

    write_logs(tmp_path, [view(NOON, 8)])
    report.run_daily_report(
        spark, CLOCK, logs, destination, attempt=Attempt(4, RERUN.rerun)
    )
    assert get_dau_by_revision() == [(1, 1, False, 2.0), (2, 3, True, 3.0)]
    outbox_rows = collect_sorted_rows(
        destination.outbox(spark).read().where("subject = 'feed'"), "revision", "text"
    )
    assert [text.split("\n")[1] for _, text in outbox_rows] == ["DAU: 2", "DAU: 3"]
    assert destination.manifest(spark).read().count() == 2 * (2 + 9)

    files_before = stored_files(destination)
    for attempt in (Attempt(5), RERUN):
        report.run_daily_report(spark, CLOCK, logs, destination, attempt=attempt)
    assert stored_files(destination) == files_before


def test_changed_report_settings_are_rejected_on_retry_and_applied_on_rerun(
    spark, logs, destination
):
    assert report.run_feed_report(spark, CLOCK, logs.feed, destination).count() == 2
    with pytest.raises(SettingsChanged, match="made with days 7, not 14"):
        report.run_feed_report(spark, CLOCK, logs.feed, destination, days=14)
    rerun_df = report.run_feed_report(
        spark, CLOCK, logs.feed, destination, days=14, attempt=RERUN
    )
    assert rerun_df.count() == 3


def test_restatements_list_changed_added_and_removed_points(
    spark, logs, destination, tmp_path
):
    report.run_feed_report(spark, CLOCK, logs.feed, destination, days=14)
    write_logs(tmp_path, [view(NOON, 7), view(NOON - 3 * DAY, 7)])
    report.run_feed_report(spark, CLOCK, logs.feed, destination, attempt=RERUN)
    changes_df = find_restated_points(
        destination.charts(spark).read(), destination.revisions(spark)
    )
    assert collect_sorted_rows(
        changes_df.where("chart = 'feed_dau'"), "revision", "x", "y_before", "y"
    ) == [
        (2, at("2024-01-02"), 1, None),
        (2, at("2024-01-06"), None, 1),
        (2, at("2024-01-09"), 2, 3),
    ]


def test_rerun_supersedes_incomplete_revision(spark, destination):
    run = destination.run(spark, "job-1")
    first_revision = run.open(Attempt(), {"k": 2}, lambda: spark.range(1))
    second_revision = run.open(RERUN, {"k": 3}, lambda: spark.range(2))
    assert run.open(Attempt(4), {"k": 2.0}, stop) == first_revision
    assert (
        run.is_pending(first_revision),
        run.is_pending(second_revision),
        run.current(),
    ) == (False, True, None)
    run.complete(second_revision)
    assert (run.current(), run.figures(first_revision).count()) == (second_revision, 1)
    assert (
        Destination(destination.folder, "others").run(spark, "job-1").recorded() == []
    )


def test_rerun_raises_instead_of_skipping_when_run_records_are_missing(
    spark, destination
):
    run = destination.run(spark, "job-1")
    run.complete(Revision(run.run_id, run.channel))
    with pytest.raises(FileNotFoundError, match="records were removed"):
        run.open(RERUN, {}, stop)


def test_rerun_raises_missed_alerts_and_withdraws_false_positives(
    spark, tmp_path, destination
):
    """The first run's input lacks both the spike and the latest Android messages."""
    feed, messages = logs_with_spike()
    logs = write_logs(tmp_path, feed[:-50], [messages[0], *messages[2:]])
    run_monitor(spark, CLOCK, logs, destination)
    write_logs(tmp_path, feed[-50:], messages[1:2])
    for changed_options in (
        {"settings": DetectorSettings(sigma_k=9)},
        {"zone": "Asia/Tokyo"},
    ):
        with pytest.raises(
            SettingsChanged, match="sigma_k 2.0, not 9|zone UTC, not Asia/Tokyo"
        ):
            run_monitor(spark, CLOCK, logs, destination, **changed_options)
    for _ in range(2):
        run_monitor(
            spark, CLOCK, logs, destination, DetectorSettings(periods=1), attempt=RERUN
        )

    false_positives = ["message_users", "messages_android"]
    false_negatives = ["actions_ios", "views"]
    alert_changes_df = (
        destination.verdicts(spark).read().where("alert_change != 'none'")
    )
    assert collect_sorted_rows(
        alert_changes_df, "revision", "alert_change", "metric"
    ) == [
        *[(1, "raised", metric) for metric in false_positives],
        *[(2, "raised", metric) for metric in false_negatives],
        *[(2, "withdrawn", metric) for metric in false_positives],
    ]
    withdrawals_df = destination.outbox(spark).read().where("kind = 'withdrawal'")
    assert collect_sorted_rows(
        withdrawals_df, "revision", "subject", "ts", "previous", "value"
    ) == [
        (2, "message_users", LAST_BUCKET, 1.0, 2.0),
        (2, "messages_android", LAST_BUCKET, 0.0, 1.0),
    ]
    item_counts_df = (
        destination.manifest(spark).read().groupBy("revision", "item", "points").count()
    )
    assert collect_sorted_rows(item_counts_df.where("item != 'residual'")) == [
        (1, "forecast", 288 * 5, 2),
        (1, "text", None, 2),
        (2, "forecast", 96 * 5, 2),
        (2, "text", None, 4),
    ]


def test_rerun_resends_alert_from_another_run_and_withdraws_it_when_unscored(
    spark, tmp_path, destination
):
    logs = write_logs(tmp_path, *logs_with_spike())
    next_run_time = CLOCK + QUARTER_HOUR
    empty_logs = logs.arrived_before(CLOCK - 99 * DAY)
    run_monitor(spark, CLOCK, logs, destination)
    for rerun, input_logs in (
        (None, empty_logs),
        ("all rows", logs),
        ("no rows", empty_logs),
    ):
        run_monitor(
            spark, next_run_time, input_logs, destination, attempt=Attempt(rerun=rerun)
        )
    outbox_df = destination.outbox(spark).read().where("subject = 'views'")
    assert collect_sorted_rows(outbox_df, "revision", "kind", "value") == [
        (1, "alert", 52.0),
        (2, "alert", 52.0),
        (3, "withdrawal", None),
    ]
