import pytest

from kpiwatch.clock import DAY, MINUTE
from kpiwatch.plans import report
from kpiwatch.sinks.delivery import Destination
from tests.helpers import (
    Stopped,
    at,
    collect_sorted_rows,
    stop,
    tables_left,
    write_logs,
)
from tests.small_logs import CLOCK, view

TEXTS = [
    ("feed", "Feed report for 2024-01-09\nDAU: 2\nLikes: 1\nViews: 3\nCTR: 0.33"),
    (
        "messages",
        "Messenger report for 2024-01-09\nDAU: 2 (+0.00%)\nMessages sent: 3 (+50.00%)",
    ),
]


def read_outbox_and_charts(spark, destination):
    return collect_sorted_rows(destination.outbox(spark).read()), collect_sorted_rows(
        destination.charts(spark).read()
    )


def test_retry_completes_interrupted_run(spark, logs, destination, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Destination, "post", stop)
        report.run_daily_report(spark, CLOCK, logs, destination)
    assert destination.outbox(spark).read().isEmpty()

    report.run_daily_report(spark, CLOCK + 5 * MINUTE, logs, destination)
    outbox_df = destination.outbox(spark).read()
    charts_df = destination.charts(spark).read()
    assert collect_sorted_rows(outbox_df, "subject", "text") == TEXTS
    assert set(collect_sorted_rows(outbox_df, "run_id", "channel")) == {
        ("report-20240110", "team")
    }
    assert charts_df.select("chart").distinct().count() == 9
    assert (
        charts_df.count() == charts_df.select("chart", "series", "x").distinct().count()
    )


def test_text_and_charts_stay_consistent_when_rows_arrive_between_attempts(
    spark, logs, destination, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Destination, "post", stop)
        report.run_daily_report(spark, CLOCK, logs, destination)
    write_logs(tmp_path, [view(at("2024-01-09 12:00"), 7, CLOCK)])
    with tables_left(spark) as remaining_tables:
        report.run_daily_report(spark, CLOCK + 5 * MINUTE, logs, destination)
    assert (
        collect_sorted_rows(destination.outbox(spark).read(), "subject", "text")
        == TEXTS
    )
    dau_df = destination.charts(spark).read().where("chart = 'feed_dau'")
    assert collect_sorted_rows(dau_df, "x", "y")[-1] == (at("2024-01-09"), 2.0)
    assert destination.manifest(spark).read().count() == 2 + 9 and not remaining_tables


def test_missing_text_does_not_shift_manifest_positions(spark, tmp_path, destination):
    logs = write_logs(tmp_path, [view(at("2024-01-08 12:00"), 1)])
    report.run_daily_report(spark, CLOCK, logs, destination)
    assert collect_sorted_rows(
        destination.manifest(spark).read(), "position", "item", "y_label", "legend"
    ) == [
        (2, "feed_dau", "DAU", "dau"),
        (3, "feed_views_likes", "Actions", "views,likes"),
        (4, "feed_ctr", "CTR", "ctr"),
    ]


def test_retry_is_idempotent_and_preserves_other_runs(spark, logs, destination):
    report.run_feed_report(spark, CLOCK - DAY, logs.feed, destination)
    report.run_feed_report(spark, CLOCK, logs.feed, destination)
    outbox_rows, chart_points = output_before = read_outbox_and_charts(
        spark, destination
    )
    assert len(outbox_rows) == len({point[0] for point in chart_points}) == 2

    report.run_feed_report(spark, CLOCK, logs.feed, destination)
    assert read_outbox_and_charts(spark, destination) == output_before


def test_sections_run_separately_match_full_report(spark, logs, destination, tmp_path):
    sections_dest = Destination(str(tmp_path / "parts"), destination.channel)
    report.run_feed_report(spark, CLOCK, logs.feed, sections_dest)
    report.run_message_report(spark, CLOCK, logs.messages, sections_dest)
    report.run_share_report(spark, CLOCK, logs, sections_dest)
    report.run_daily_report(spark, CLOCK, logs, destination)
    for get_table in (Destination.outbox, Destination.charts):
        sections_df, full_df = (
            get_table(dest, spark).read().drop("run_id")
            for dest in (sections_dest, destination)
        )
        assert collect_sorted_rows(sections_df) == collect_sorted_rows(full_df)


def test_undefined_metrics_are_formatted_as_na(spark, tmp_path, destination):
    ts = at("2024-01-09 10:00")
    logs = write_logs(tmp_path, [(ts, 1, "like")], [(ts, 1)])
    report.run_daily_report(spark, CLOCK, logs, destination)
    (feed_text,), (messages_text,) = collect_sorted_rows(
        destination.outbox(spark).read(), "text"
    )
    assert feed_text.endswith("CTR: n/a")
    assert messages_text.endswith("DAU: 1 (n/a)\nMessages sent: 1 (n/a)")


def test_empty_logs_produce_no_output(spark, tmp_path, destination):
    report.run_daily_report(spark, CLOCK, write_logs(tmp_path), destination)
    assert read_outbox_and_charts(spark, destination) == ([], [])
