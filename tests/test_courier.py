"""Tests that outbox items are delivered once and in order across rejections, crashes and reruns."""

import pytest
from pyspark.errors import StreamingQueryException

from kpiwatch.clock import MINUTE
from kpiwatch.plans import report
from kpiwatch.plans.monitor import run_monitor
from kpiwatch.sinks.delivery import Destination
from kpiwatch.sinks.revisions import Attempt, Run
from kpiwatch.streaming.courier import OutboxDispatcher
from tests.helpers import Stopped, at, collect_sorted_rows, stop, write_logs
from tests.small_logs import CLOCK, LAST_BUCKET, logs_with_spike
from tests.test_report_job import TEXTS

FEED_ITEMS = ["text", "feed_dau", "feed_views_likes", "feed_ctr"]


class RecordingSender:
    """Fake sender that records each item and accepts it unless the ``answer`` callback rejects it."""

    def __init__(self, answer=lambda item: True):
        self.answer, self.offered = answer, []

    def __call__(self, item):
        self.offered.append(item)
        return self.answer(item)

    def of(self, part):
        return [item for item in self.offered if item.part == part]


def test_failing_part_is_retried_after_delay_without_blocking_others(
    spark, logs, destination, tmp_path
):
    def send_with_failures(item):
        if item.item == "message_dau":
            raise ConnectionError("no route")
        return (item.item, item.offer) != ("feed_dau", 1)

    report.run_daily_report(spark, CLOCK, logs, destination)
    sender = RecordingSender(send_with_failures)
    dispatcher = OutboxDispatcher(
        spark, destination, str(tmp_path / "job"), sender, 1, 3 * MINUTE
    )
    dispatcher.follow(CLOCK + minutes * MINUTE for minutes in (0, 2, 3, 60))

    text, rejected, chart, *_ = attempts = sender.of("feed")
    assert [item.item for item in attempts] == ["text", "feed_dau", *FEED_ITEMS[1:]]
    assert (text.channel, text.text, text.chart) == ("team", TEXTS[0][1], None)
    assert (chart.id, chart.y_label, chart.legend) == (rejected.id, "DAU", "dau")
    assert [(point["x"], point["y"]) for point in chart.chart] == [
        (at("2024-01-08"), 2),
        (at("2024-01-09"), 2),
    ]
    assert collect_sorted_rows(
        dispatcher.read(), "part", "position", "status", "offers", "sent_at"
    ) == [
        ("feed", 1, "sent", 1, CLOCK),
        *[("feed", n, "sent", 1 + (n == 2), CLOCK + 3 * MINUTE) for n in (2, 3, 4)],
        ("messages", 1, "sent", 1, CLOCK),
        ("messages", 2, "failed", 2, None),
        ("messages", 3, "waiting", 0, None),
        *[("shares", n, "sent", 1, CLOCK) for n in (1, 2, 3, 4)],
    ]
    assert collect_sorted_rows(
        dispatcher.failed_parts(), "part", "tries", "item", "error"
    ) == [("messages", 2, "message_dau", "ConnectionError('no route')")]
    assert not dispatcher.queue.partitions()


def test_restart_after_crash_resumes_from_first_unacknowledged_item(
    spark, logs, destination, tmp_path
):
    report.run_feed_report(spark, CLOCK, logs.feed, destination)
    crashing_sender = RecordingSender(lambda item: item.position < 3 or stop())
    healthy_sender = RecordingSender()
    with pytest.raises(StreamingQueryException, match="Stopped"):
        OutboxDispatcher(
            spark, destination, str(tmp_path / "job"), crashing_sender, retries=0
        ).follow([CLOCK])
    for _ in range(2):
        OutboxDispatcher(
            spark, destination, str(tmp_path / "job"), healthy_sender, retries=0
        ).follow([CLOCK])
    assert [
        item.item for item in crashing_sender.offered[:-1] + healthy_sender.offered
    ] == FEED_ITEMS
    assert crashing_sender.offered[-1] == healthy_sender.offered[0]


def test_sends_only_current_revision_for_configured_channel(
    spark, logs, destination, tmp_path, monkeypatch
):
    def rerun():
        report.run_feed_report(
            spark, CLOCK, logs.feed, destination, attempt=Attempt(rerun="again")
        )

    sender = RecordingSender(lambda item: (item.revision, item.position) != (1, 2))
    dispatcher = OutboxDispatcher(spark, destination, str(tmp_path / "job"), sender)
    dispatcher.follow([CLOCK - MINUTE])
    for channel in ("others", destination.channel):
        report.run_feed_report(
            spark, CLOCK, logs.feed, Destination(destination.folder, channel)
        )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Run, "complete", stop)
        rerun()
    dispatcher.follow([CLOCK])
    assert len(sender.offered) == 2

    rerun()
    dispatcher.follow([CLOCK + 10 * MINUTE])
    assert [(item.revision, item.item) for item in sender.offered] == [
        *[(1, name) for name in FEED_ITEMS[:2]],
        *[(2, name) for name in FEED_ITEMS],
    ]
    assert len({item.id for item in sender.offered}) == 6


def test_alert_withdrawal_is_still_sent_after_another_rerun(
    spark, tmp_path, destination
):
    logs = write_logs(tmp_path, *logs_with_spike())
    sender = RecordingSender()
    dispatcher = OutboxDispatcher(spark, destination, str(tmp_path / "job"), sender)
    run_monitor(spark, CLOCK, logs, destination)
    dispatcher.follow([CLOCK])
    pre_spike_logs = logs.arrived_before(LAST_BUCKET)
    for name in ("without the surge", "once more"):
        run_monitor(
            spark, CLOCK, pre_spike_logs, destination, attempt=Attempt(rerun=name)
        )
    dispatcher.follow([CLOCK])
    *alert_items, withdrawal = sender.of("views")
    assert [item.item for item in alert_items] == ["text", "forecast", "residual"]
    assert withdrawal.revision == 2 and withdrawal.text.startswith(
        "Withdrawn: the alert on views at 52.00"
    )


def test_requeued_part_resumes_from_failed_item(spark, logs, destination, tmp_path):
    report.run_feed_report(spark, CLOCK, logs.feed, destination)
    sender = RecordingSender(lambda item: item.item != "feed_dau" or item.offer == 3)
    dispatcher = OutboxDispatcher(
        spark, destination, str(tmp_path / "job"), sender, retries=0
    )
    for minutes, expected_requeued in ((0, 1), (10, 1), (20, 0)):
        dispatcher.follow([CLOCK + minutes * MINUTE])
        assert dispatcher.requeue_failed() == expected_requeued

    attempted_items = [item.item for item in sender.offered]
    assert attempted_items == ["text", "feed_dau", "feed_dau", *FEED_ITEMS[1:]]
    assert collect_sorted_rows(
        dispatcher.read(), "position", "status", "refusals", "excused"
    ) == [
        (1, "sent", 0, 0),
        (2, "sent", 2, 2),
        (3, "sent", 0, 0),
        (4, "sent", 0, 0),
    ]
