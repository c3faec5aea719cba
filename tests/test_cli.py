import pytest

from kpiwatch.cli import main
from kpiwatch.plans.landing import MissingDaysError, StalledLogError
from tests.helpers import collect_sorted_rows, write_logs
from tests.small_logs import CLOCK, logs_with_spike, message, view


def options(logs, destination):
    source_args = ["--feed", logs.feed.location, "--messages", logs.messages.location]
    return [*source_args, "--to", destination.folder, "--channel", "on call"]


def test_report_and_refresh(spark, logs, destination, capsys):
    main(["report", *options(logs, destination), "--as-of", CLOCK.isoformat()], spark)
    outbox = destination.outbox(spark).read()
    assert collect_sorted_rows(outbox, "subject", "channel") == [
        ("feed", "on call"),
        ("messages", "on call"),
    ]
    main(["refresh", *options(logs, destination), "--as-of", CLOCK.isoformat()], spark)
    assert (
        "report-20240110 drifted by 0.00%: stays at revision 1"
        in capsys.readouterr().out
    )


def test_monitor_rejects_stalled_logs(spark, tmp_path, destination):
    monitor_args = [
        "monitor",
        *options(write_logs(tmp_path, *logs_with_spike()), destination),
    ]
    with pytest.raises(StalledLogError):
        main([*monitor_args, "--as-of", CLOCK.isoformat(), "--max-lag", "14"], spark)


def test_report_is_rerun_in_another_timezone_and_sent(
    spark, logs, destination, tmp_path, capsys
):
    report_args = [
        "report",
        *options(logs, destination),
        "--as-of",
        CLOCK.isoformat(),
        "--part",
        "feed",
    ]
    with pytest.raises(MissingDaysError):
        main([*report_args, "--require-landed"], spark)
    main(report_args, spark)
    main(
        [
            *report_args,
            "--zone",
            "Asia/Tokyo",
            "--rerun",
            "local days",
            "--attempt",
            "3",
        ],
        spark,
    )
    current_revision = destination.revisions(spark).where(
        "is_current and settings LIKE '%Asia/Tokyo%'"
    )
    assert collect_sorted_rows(current_revision, "revision", "attempt", "rerun") == [
        (2, 3, "local days")
    ]

    send_args = ["--outputs", destination.folder, "--channel", "on call", "--once"]
    main(
        [
            "send",
            *send_args,
            "--state",
            str(tmp_path / "state"),
            "--sender",
            "builtins:bool",
        ],
        spark,
    )
    assert "|  sent|    4|" in capsys.readouterr().out


def test_monitor_accepts_detector_settings(spark, tmp_path, destination, capsys):
    logs = write_logs(tmp_path, *logs_with_spike())
    wide_band_args = ["--as-of", "2024-01-10 11:07", "--sigma-k", "1000"]
    rules_path = tmp_path / "rules.json"
    rules_path.write_text('{"views": {"sigma_k": 2}}')
    main(
        [
            "monitor",
            *options(logs, destination),
            *wide_band_args,
            "--rules",
            str(rules_path),
        ],
        spark,
    )
    assert "messages_android" in capsys.readouterr().out
    assert collect_sorted_rows(
        destination.outbox(spark).read(), "subject", "score"
    ) == [
        ("actions_ios", 1),
        ("views", 2),
    ]


def test_follow_once(spark, tmp_path, destination):
    logs = write_logs(tmp_path, *logs_with_spike())
    write_logs(tmp_path, [view(CLOCK, 1)], [message(CLOCK, 1)])
    stream_args = [
        "--state",
        str(tmp_path / "state"),
        "--since",
        "2024-01-10 10:30",
        "--once",
    ]
    main(
        [
            "follow",
            *options(logs, destination),
            *stream_args,
            "--through",
            CLOCK.isoformat(),
        ],
        spark,
    )
    assert collect_sorted_rows(destination.outbox(spark).read(), "subject") == [
        ("actions_ios",),
        ("views",),
    ]


def test_follow_alerts_on_idle_logs(spark, tmp_path, destination):
    logs = write_logs(tmp_path, *logs_with_spike())
    stream_args = ["--state", str(tmp_path / "state"), "--fill-gaps"]
    time_range_args = ["--since", "2024-01-10 11:15", "--through", "2024-01-10 11:20"]
    main(["follow", *options(logs, destination), *stream_args, *time_range_args], spark)
    user_count_alerts = destination.outbox(spark).read().where("subject LIKE '%users'")
    assert (
        collect_sorted_rows(user_count_alerts, "value", "direction")
        == [(0.0, "down")] * 2
    )


def test_load_exports(spark, odd_dir, tmp_path, capsys):
    lines_path = f"{odd_dir}/export_lines.parquet"
    main(["load-exports", "--lines", lines_path, "--to", str(tmp_path)], spark)
    assert "bad_field_count" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "feed")).count() == 5


def test_query_with_explicit_as_of(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "result")
    as_of = "2025-03-04"
    main(
        [
            "query",
            "feed_daily",
            "--data",
            data_dir,
            "--as-of",
            as_of,
            "--to",
            output_path,
        ],
        spark,
    )
    assert spark.read.parquet(output_path).count() == 3


def test_query_as_of_defaults_to_now(spark, data_dir, tmp_path):
    main(
        ["query", "feed_daily", "--data", data_dir, "--to", str(tmp_path / "result")],
        spark,
    )
    assert (
        spark.read.parquet(str(tmp_path / "result"))
        .where("year(event_date) < 2026")
        .isEmpty()
    )


def test_query_rejects_as_of_when_unsupported(spark, data_dir):
    with pytest.raises(SystemExit, match="takes no --as-of"):
        main(
            ["query", "day_over_day", "--data", data_dir, "--as-of", "2025-03-04"],
            spark,
        )
