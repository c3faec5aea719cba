"""Format alert messages, group anomalies into episodes and suppress repeated alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    format_string,
    inline,
    lag,
    lead,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from kpiwatch.clock import HOUR
from kpiwatch.functions.numeric import deviation
from kpiwatch.functions.text import format_signed_percent, two_decimals
from kpiwatch.functions.timegrid import shifted
from kpiwatch.operators.detector import (
    DEFAULTS,
    DetectorSettings,
    judge,
    get_latest_points,
)
from kpiwatch.operators.layout import (
    PER_METRIC,
    Layout,
    MultiTaskLayout,
    SingleTaskLayout,
)
from kpiwatch.runtime import materialize, transient_tables

ALERT_TEXT = "Anomaly in %s: %s to %s, %s against the previous value"


def alert_messages(verdicts: DataFrame) -> DataFrame:
    """Return verdicts with a positive score, adding ``direction``, ``deviation`` and ``text``.

    Direction and deviation are relative to the previous point, regardless of which threshold was
    breached. An unchanged value is reported as ``down``.
    """
    alerts = verdicts.where(col("score") > 0).withColumns(
        {
            "direction": when(col("value") > col("previous"), "up").otherwise("down"),
            "deviation": deviation("value", "previous"),
        }
    )
    format_args = two_decimals("value"), format_signed_percent(col("deviation") * 100)
    return alerts.withColumn(
        "text", format_string(ALERT_TEXT, "metric", "direction", *format_args)
    )


def get_alert_history(
    scored: DataFrame,
    settings: DetectorSettings = DEFAULTS,
    keys: tuple[str, ...] = ("metric",),
) -> DataFrame:
    """Return the recent points to chart for each series whose latest point is flagged."""
    recent = get_latest_points(scored, settings.chart_points)
    with_status = SingleTaskLayout(keys).totals(
        recent, {"alerting": max_by("flagged", "position")}
    )
    return with_status.where("alerting").drop("alerting")


def episodes(
    points: DataFrame,
    settings: DetectorSettings = DEFAULTS,
    layout: Layout = PER_METRIC,
) -> DataFrame:
    """Group consecutive flagged points into episodes with ``start_ts, end_ts, points, peak``.

    ``peak`` is the maximum absolute residual. Only an unflagged point ends an episode; a time gap
    or a sign change does not.
    """
    flagged = judge(points, settings, layout).where("flagged")
    numbered = layout.running(flagged, ["ts"], {"number": lit(1)})
    episode_id = (col("position") - col("number")).alias("episode")
    return (
        numbered.groupBy(*layout.keys, episode_id)
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("points"),
            F.max(F.abs("residual")).alias("peak"),
        )
        .drop("episode")
    )


def count_concurrent_anomalies(scored: DataFrame) -> DataFrame:
    """Count the series that were scored (``judged``), flagged and flagged high per timestamp."""
    return (
        scored.where(col("residual").isNotNull())
        .groupBy("ts")
        .agg(
            count("*").alias("judged"),
            count_if("flagged").alias("flagged"),
            count_if(col("flagged") & (col("residual") > 0)).alias("flagged_high"),
        )
        .withColumn("flagged_share", col("flagged") / col("judged"))
    )


def cooldown(
    points: DataFrame,
    pause: timedelta = HOUR,
    settings: DetectorSettings = DEFAULTS,
    layout: Layout = PER_METRIC,
) -> DataFrame:
    """Return the alerts sent under a per-series cooldown of ``pause``.

    ``held_back`` counts the alerts each one suppressed. Whether an alert is sent depends on the
    last one sent, which a window function cannot express. However, an alert after a gap of at least
    ``pause`` is always sent, so each burst can be processed independently.
    """
    flagged = (
        judge(points, settings, layout)
        .where("flagged")
        .select(*layout.keys, "ts", "value")
    )

    def mark_burst_starts(df: DataFrame, time_window: WindowSpec) -> DataFrame:
        continues_burst = col("ts") < shifted(lag("ts").over(time_window), pause)
        return df.withColumn("opens", when(continues_burst, 0).otherwise(1))

    apply_cooldown = (
        _apply_cooldown_across_tasks
        if isinstance(layout, MultiTaskLayout)
        else _apply_cooldown_in_task
    )
    sent = apply_cooldown(layout.trailing(flagged, 1, mark_burst_starts), pause, layout)
    num_suppressed = (col("next_sent") - col("position") - 1).cast("long")
    return sent.select(*layout.keys, "ts", "value", num_suppressed.alias("held_back"))


def _apply_cooldown_in_task(
    marked: DataFrame, pause: timedelta, layout: SingleTaskLayout
) -> DataFrame:
    """Return the sent alerts, each with the position of the next one as ``next_sent``.

    Each burst is collected into an array, whose size is bounded by the layout.
    """

    def append_unless_suppressed(acc: Column, alert: Column) -> Column:
        in_cooldown = alert["ts"] < shifted(element_at(acc, -1)["ts"], pause)
        return when(in_cooldown, acc).otherwise(concat(acc, array(alert)))

    burst_keys = (*layout.keys, "burst")
    bursts = (
        layout.running(marked, ["ts"], {"burst": col("opens")})
        .groupBy(*burst_keys)
        .agg(
            sort_array(collect_list(struct("ts", "value", "position"))).alias("alerts"),
            (F.max("position") + 1).alias("end"),
        )
    )
    first = F.slice("alerts", 1, 1)
    rest = F.slice("alerts", 2, size("alerts"))
    sent = bursts.select(
        *burst_keys, "end", inline(aggregate(rest, first, append_unless_suppressed))
    )
    next_position = lead("position").over(Window.partitionBy(*burst_keys).orderBy("ts"))
    return sent.withColumn("next_sent", coalesce(next_position, "end"))


def _apply_cooldown_across_tasks(
    marked: DataFrame, pause: timedelta, layout: MultiTaskLayout
) -> DataFrame:
    """Return the sent alerts with ``next_sent`` for bursts of any length, using pointer jumping.

    Each alert points to the first alert after its cooldown. The sent alerts are those reachable
    from the start of a burst. Every iteration doubles the number of hops a pointer covers.
    """
    alert_keys = [*layout.keys, "position"]
    event_ts = when(col("is_alert") == 1, col("ts")).otherwise(shifted("ts", pause))
    with transient_tables(marked.sparkSession) as keep_result:
        timeline = marked.withColumn("is_alert", explode(lit([0, 1]))).withColumn(
            "at", event_ts
        )
        running_counts = layout.running(
            timeline, ["at", "is_alert"], {"passed": col("is_alert")}
        )
        cooldown_ends = running_counts.where("is_alert = 0")
        alerts = materialize(cooldown_ends.withColumn("next_sent", col("passed") + 1))

        sent = alerts.where("opens = 1").select(*alert_keys)
        targets = alerts.where("opens = 0").select(
            *layout.keys, col("position").alias("to")
        )
        pointers = alerts.select(*alert_keys, col("next_sent").alias("to"))
        pointers = materialize(
            pointers.join(targets, targets.columns, "semi").select(*alert_keys, "to")
        )
        while not pointers.isEmpty():
            sent = materialize(
                sent.union(sent.join(pointers, alert_keys).select(*layout.keys, "to"))
            )
            next_hops = pointers.toDF(*layout.keys, "to", "further")
            two_hop_paths = pointers.join(next_hops, [*layout.keys, "to"])
            pointers = materialize(
                two_hop_paths.select(*alert_keys, col("further").alias("to"))
            )
        return keep_result(alerts.join(sent, alert_keys, "semi"))
