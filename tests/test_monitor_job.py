from concurrent.futures import ThreadPoolExecutor

import pytest

from kpiwatch.clock import HOUR, QUARTER_HOUR
from kpiwatch.operators.detector import DetectorSettings
from kpiwatch.plans.monitor import run_monitor
from kpiwatch.plans.report import run_daily_report
from kpiwatch.sinks.delivery import Destination
from tests.helpers import Stopped, collect_sorted_rows, stop, tables_left, write_logs
from tests.small_logs import CLOCK, LAST_BUCKET, logs_with_spike, view

SPIKING_METRICS = ["actions_ios", "views"]


@pytest.fixture
def logs(tmp_path):
    return write_logs(tmp_path, *logs_with_spike())


def alerts(spark, destination):
    return collect_sorted_rows(
        destination.outbox(spark).read(), "subject", "ts", "direction", "run_id"
    )


def test_only_anomalous_metrics_get_alerts_and_charts(spark, logs, destination):
    scores_df = run_monitor(
        spark, CLOCK, logs, destination, DetectorSettings(periods=1)
    )
    assert scores_df.count() == 9
    assert collect_sorted_rows(scores_df.where("score > 0"), "metric") == [
        (metric,) for metric in SPIKING_METRICS
    ]
    assert alerts(spark, destination) == [
        (metric, LAST_BUCKET, "up", "monitor-20240110T1100")
        for metric in SPIKING_METRICS
    ]
    counts_df = destination.charts(spark).read().groupBy("subject", "chart").count()
    assert collect_sorted_rows(counts_df) == [
        (m, c, 96 * 5) for m in SPIKING_METRICS for c in ("forecast", "residual")
    ]


def test_retries_complete_interrupted_run_without_duplicates(
    spark, logs, destination, monkeypatch
):
    original_post = Destination.post

    def post_one_then_fail(self, texts_df, kind):
        original_post(self, texts_df.limit(1), kind)
        stop()

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Destination, "post", post_one_then_fail)
        run_monitor(spark, CLOCK, logs, destination)
    assert len(alerts(spark, destination)) == 1

    for _ in range(2):
        run_monitor(spark, CLOCK, logs, destination)
    assert [alert[0] for alert in alerts(spark, destination)] == SPIKING_METRICS
    assert destination.charts(spark).read().count() == len(SPIKING_METRICS) * 288 * 10


def test_stale_bucket_is_rescored_without_duplicate_alerts(spark, logs, destination):
    run_monitor(spark, CLOCK, logs, destination)
    alerts_before = alerts(spark, destination)
    rescored_df = run_monitor(spark, CLOCK + QUARTER_HOUR, logs, destination)
    assert set(collect_sorted_rows(rescored_df.where("score > 0"), "ts")) == {
        (LAST_BUCKET,)
    }
    assert alerts(spark, destination) == alerts_before
    for table in (destination.charts(spark), destination.manifest(spark)):
        assert set(collect_sorted_rows(table.read(), "run_id")) == {
            ("monitor-20240110T1100",)
        }


@pytest.mark.parametrize("failing_step", ["post", "manifest"])
def test_retry_after_late_data_delivers_first_attempt_results(
    spark, logs, destination, tmp_path, monkeypatch, failing_step
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Destination, failing_step, stop)
        run_monitor(spark, CLOCK, logs, destination)
    write_logs(
        tmp_path, [view(LAST_BUCKET, user_id, CLOCK) for user_id in range(10, 40)]
    )
    with tables_left(spark) as remaining_tables:
        run_monitor(spark, CLOCK, logs, destination)

    original_values = [("actions_ios", 51.0), ("views", 52.0)]
    assert (
        collect_sorted_rows(destination.outbox(spark).read(), "subject", "value")
        == original_values
    )
    chart_points_df = destination.charts(spark).read().where("series = 'value'")
    assert (
        collect_sorted_rows(chart_points_df.groupBy("subject").max("y"))
        == original_values
    )
    assert collect_sorted_rows(
        destination.manifest(spark).read(), "part", "position", "item", "points"
    ) == [
        (metric, *item)
        for metric in SPIKING_METRICS
        for item in [(1, "text", None), (2, "forecast", 1440), (3, "residual", 1440)]
    ]
    assert not remaining_tables


def test_override_scores_ctr_after_zero_view_bucket_without_affecting_other_metrics(
    spark, tmp_path
):
    def make_like(ts):
        return (ts, 1, "like", "iOS", "ads", ts)

    feed, messages = logs_with_spike()
    zero_view_ts = LAST_BUCKET - HOUR
    feed = [row for row in feed if row[0] != zero_view_ts] + [
        make_like(zero_view_ts),
        *[make_like(LAST_BUCKET)] * 26,
    ]
    logs = write_logs(tmp_path, feed, messages)

    def compute_scores(dir_name, overrides):
        destination = Destination(str(tmp_path / dir_name))
        scores_df = run_monitor(spark, CLOCK, logs, destination, overrides=overrides)
        return {
            row[0]: row[1:]
            for row in collect_sorted_rows(scores_df, "metric", "score", "expected")
        }

    baseline = compute_scores("plain", {})
    tuned = compute_scores("tuned", {"ctr": DetectorSettings(min_periods=48)})
    assert (baseline.pop("ctr"), tuned.pop("ctr")[0]) == ((0, None), 2)
    assert baseline == tuned and len(tuned) == 8


def test_override_for_unknown_metric_is_rejected(spark, logs, destination):
    with pytest.raises(ValueError, match="no such metric: CTR"):
        run_monitor(
            spark, CLOCK, logs, destination, overrides={"CTR": DetectorSettings()}
        )


def test_total_outage_is_detected_with_gap_filling(spark, logs, destination):
    scores_df = run_monitor(
        spark, CLOCK + QUARTER_HOUR, logs, destination, fill_gaps=True
    )
    user_metrics_df = scores_df.where("metric LIKE '%users'")
    assert (
        collect_sorted_rows(user_metrics_df, "value", "filled", "score")
        == [(0.0, True, 2)] * 2
    )


def test_consistent_ingestion_lag_does_not_alert_with_equal_age(spark, tmp_path):
    buckets = [LAST_BUCKET - n * QUARTER_HOUR for n in range(4 * 96)]
    on_time_rows = [view(ts, 1) for ts in buckets]
    late_rows = [view(ts, 2, ts + HOUR) for ts in buckets]
    logs = write_logs(
        tmp_path, on_time_rows + [row for row in late_rows if row[-1] <= CLOCK]
    )
    for equal_age, expected_score in [(False, 2), (True, 0)]:
        destination = Destination(str(tmp_path / f"out-{equal_age}"))
        scores_df = run_monitor(spark, CLOCK, logs, destination, equal_age=equal_age)
        assert collect_sorted_rows(
            scores_df.where("metric = 'views'"), "value", "score"
        ) == [(1.0, expected_score)]


def test_monitor_and_report_can_share_a_destination(spark, logs, destination):
    with ThreadPoolExecutor() as pool:
        jobs = (run_monitor, run_daily_report)
        list(pool.map(lambda job: job(spark, CLOCK, logs, destination), jobs))
    counts_df = destination.outbox(spark).read().groupBy("kind").count()
    assert collect_sorted_rows(counts_df) == [("alert", 2), ("summary", 2)]
    assert destination.charts(spark).read().select("chart").distinct().count() == 2 + 9
