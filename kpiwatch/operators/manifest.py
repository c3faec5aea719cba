"""Manifest of a run's text messages and charts, with delivery order and rendering metadata."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, replace, struct, when

from kpiwatch.domain import APP
from kpiwatch.functions.columns import as_map, alias_columns, union_all
from kpiwatch.operators.charts import SUBJECT_PLACEHOLDER, LineChart
from kpiwatch.operators.shares import ShareChart

TEXT = "text"
SHARES = "shares"


def manifest(
    texts: DataFrame,
    points: DataFrame,
    line_chart_groups: Iterable[Sequence[LineChart]],
    share_charts: Sequence[ShareChart] = (),
) -> DataFrame:
    """Return one row per text and non-empty chart, keyed by ``run_id, revision, part, position``.

    A part covers a service or an alerting metric: its text first, then its line charts. Share
    charts form a separate part. Positions are not renumbered when an item is missing. Only texts
    have a ``ts``, which is taken from their outbox row.
    """
    captions = {
        chart.name: _caption(chart, n) for n, chart in enumerate(share_charts, start=1)
    }
    for group in line_chart_groups:
        captions |= {
            chart.name: _caption(chart, n) for n, chart in enumerate(group, start=2)
        }
    label_cols = {
        name: replace(name, lit(SUBJECT_PLACEHOLDER), "subject")
        for name in ("title", "y_label")
    }
    charts = (
        points.coalesce(1)
        .groupBy("run_id", "revision", "subject", col("chart").alias("item"))
        .agg(count("*").alias("points"))
        .select("*", inline(array(as_map(captions)[col("item")])))
        .withColumns(label_cols)
    )
    text_cols = {"item": lit(TEXT), "position": lit(1), "kind": lit(TEXT)}
    items = union_all(
        [
            charts,
            texts.select(
                "run_id", "revision", "subject", "ts", *alias_columns(text_cols)
            ),
        ]
    )
    subject = col("subject")
    return items.withColumn("part", when(subject == APP, SHARES).otherwise(subject))


def _caption(chart: LineChart | ShareChart, position: int) -> Column:
    fields = {
        "position": position,
        "kind": chart.kind,
        "title": chart.title or chart.name,
        "x_label": chart.x_label,
        "y_label": chart.y_label,
        "legend": ",".join(chart.labels),
    }
    return struct(*[lit(value).alias(name) for name, value in fields.items()])
