"""Compare a rerun with prior results to find raised or withdrawn alerts and restated values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from kpiwatch.functions.numeric import change_pct
from kpiwatch.functions.text import two_decimals

WITHDRAWAL_TEXT = (
    "Withdrawn: the alert on %s at %s no longer holds; its latest value is %s"
)


def with_alert_change(verdicts: DataFrame, previous_verdicts: DataFrame) -> DataFrame:
    """Add an ``alert_change`` column: ``raised``, ``kept``, ``withdrawn`` or ``none``.

    Verdicts are joined on metric, regardless of the time bucket evaluated. A metric with no
    previous verdict is treated as not having alerted.
    """
    previous_alerts = previous_verdicts.where("score > 0").select(
        "metric", lit(True).alias("alerted")
    )
    is_alerting = col("score") > 0
    was_alerting = isnotnull("alerted")
    change = (
        when(is_alerting & was_alerting, "kept")
        .when(is_alerting, "raised")
        .when(was_alerting, "withdrawn")
    )
    joined = verdicts.join(previous_alerts, "metric", "left")
    return joined.withColumn("alert_change", change.otherwise("none")).drop("alerted")


def build_withdrawal_notices(
    verdicts: DataFrame, previous_verdicts: DataFrame
) -> DataFrame:
    """Build a withdrawal notice for each metric that alerted previously but no longer does.

    Each notice keeps the original alert's ``ts``. ``previous`` is the value that raised the
    alert. ``value`` is null if the metric has no data left to evaluate.
    """
    previous_alerts = previous_verdicts.where("score > 0").select(
        "metric", "ts", col("value").alias("previous")
    )
    joined = previous_alerts.join(
        verdicts.select("metric", "value", "score"), "metric", "left"
    )
    text = format_string(
        WITHDRAWAL_TEXT, "metric", *map(two_decimals, ("previous", "value"))
    )
    return joined.where(zeroifnull("score") == 0).withColumn("text", text)


def compute_drift_by_key(
    current: DataFrame,
    previous: DataFrame,
    keys: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Compute ``drift`` and a ``vanished`` flag for each key in either DataFrame.

    Drift is the largest relative change across ``count_cols``: the absolute difference divided by
    the greater of the two values. It ranges from 0 to 1, and a missing row is treated as zeros.
    ``vanished`` is true for keys present only in ``previous``.
    """

    def relative_change(name: str) -> Column:
        new_count = zeroifnull(f"now.{name}")
        old_count = zeroifnull(f"before.{name}")
        return try_divide(F.abs(new_count - old_count), greatest(new_count, old_count))

    dfs_by_alias = {"now": current, "before": previous}
    new_counts, old_counts = (
        df.select(*keys, struct(*count_cols).alias(alias))
        for alias, df in dfs_by_alias.items()
    )
    drift = greatest(lit(0.0), *map(relative_change, count_cols))
    is_removed = isnull("now")
    joined = new_counts.join(old_counts, list(keys), "full")
    return joined.select(*keys, drift.alias("drift"), is_removed.alias("vanished"))


def find_restated_points(charts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return chart points whose ``y`` changed since the previous complete revision.

    ``y_before`` holds the previous value. If a point exists in only one of the two revisions, its
    value for the other is null.
    """
    run_keys = ["run_id", "channel"]
    point_keys = ["subject", "chart", "series", "x"]
    previous_revision = lag("revision").over(
        Window.partitionBy(*run_keys).orderBy("revision")
    )
    reruns = revisions.select(
        *run_keys, "revision", previous_revision.alias("superseded")
    ).dropna()
    exploded_reruns = reruns.withColumn(
        "drawn_in", explode(array("superseded", "revision"))
    )
    points = charts.withColumnRenamed("revision", "drawn_in").join(
        exploded_reruns, [*run_keys, "drawn_in"]
    )
    revision_col_by_alias = {"y_before": "superseded", "y": "revision"}
    agg_exprs = [
        F.max(when(col("drawn_in") == col(revision_col), col("y"))).alias(alias)
        for alias, revision_col in revision_col_by_alias.items()
    ]
    changed = (
        points.groupBy(*run_keys, "revision", *point_keys)
        .agg(*agg_exprs)
        .where("NOT y <=> y_before")
    )
    return changed.withColumn("change_pct", change_pct("y", "y_before"))
