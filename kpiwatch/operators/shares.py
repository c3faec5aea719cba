"""Daily shares of the two services, and layer bounds for stacked share charts."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from kpiwatch.domain import FEED, KNOWN_SEGMENTS, SERVICES, TRAFFIC_SOURCES
from kpiwatch.operators.activity import with_event_date, drop_null_users
from kpiwatch.operators.layout import (
    Layout,
    MultiTaskLayout,
    SingleTaskLayout,
    get_max_task_rows,
)
from kpiwatch.runtime import materialize

_PER_DAY = SingleTaskLayout(("event_date",))


def share_layers(by: str | None) -> list[dict[str, str]]:
    """Return the column values that define each layer, ordered from bottom to top."""
    if by is None:
        return [{"service": service} for service in SERVICES]
    return [
        {"service": service, by: value}
        for service in SERVICES
        for value in KNOWN_SEGMENTS[by]
    ]


@dataclass(frozen=True)
class ShareChart:
    """A stacked chart of ``shares(segments, measure, by)`` with one label per layer."""

    name: str
    measure: str
    by: str | None
    labels: tuple[str, ...]
    title: str = ""
    y_label: str = "Actions"
    x_label: str = "Date"
    kind = "stacked"

    def __post_init__(self) -> None:
        num_layers = len(share_layers(self.by))
        if num_layers != len(self.labels):
            raise ValueError(
                f"chart {self.name} has {num_layers} layers but {len(self.labels)} labels"
            )


def shares(
    segments: DataFrame, measure: str, by: str | None = None, *, paired: bool = False
) -> DataFrame:
    """Compute each layer's ``position``, ``amount``, ``share`` and bounds for days in both logs.

    Only known operating systems are counted when ``by`` is ``os``, and only known traffic sources
    otherwise. ``dau`` is summed across segments, so a user is counted once per segment.

    Args:
        segments: Per-segment metrics from both logs, with a ``service`` column.
        measure: ``actions`` or ``dau``.
        by: Optional dimension to break each service down by: ``source`` or ``os``.
        paired: Sum over all same-day pairs of a feed segment and a messenger segment. Each amount
            is multiplied by the other log's segment count, which gives the same result without a
            many-to-many join.
    """
    layers = [
        _layer_struct(layer, position, _layer_amount(layer, measure, paired))
        for position, layer in enumerate(share_layers(by), start=1)
    ]
    return stack(_explode_shared_day_layers(segments, layers))


def build_share_charts(
    segments: DataFrame, charts: Sequence[ShareChart], *, paired: bool
) -> DataFrame:
    """Compute ``chart, event_date, layer, amount, share, y_low, y_high`` for all charts at once."""
    layers = [
        _layer_struct(
            {"chart": c.name, "layer": label},
            position,
            _layer_amount(layer, c.measure, paired),
        )
        for c in charts
        for position, (layer, label) in enumerate(
            zip(share_layers(c.by), c.labels), start=1
        )
    ]
    stacked = stack(
        _explode_shared_day_layers(segments, layers), _PER_DAY.within("chart")
    )
    return stacked.select(
        "chart", "event_date", "layer", "amount", "share", "y_low", "y_high"
    )


def stack(amounts: DataFrame, layout: Layout = _PER_DAY) -> DataFrame:
    """Add ``share``, ``y_low`` and ``y_high`` to rows of ``event_date, position, amount``.

    Bounds come from exact cumulative counts, so layers are contiguous and the top one ends at
    exactly 1. All three columns are null on a day whose total is 0.
    """
    cumulative = layout.running(amounts, ["position"], {"reached": col("amount")})
    share_columns = {
        "share": try_divide("amount", "total"),
        "y_low": try_divide(col("reached") - col("amount"), "total"),
        "y_high": try_divide("reached", "total"),
    }
    with_totals = layout.totals(cumulative, {"total": F.sum("amount")})
    return with_totals.withColumns(share_columns).drop("reached", "total")


def stack_by(events: DataFrame, dimension: str) -> DataFrame:
    """Build stacked chart data for daily actions, with one layer per value of ``dimension``.

    Layers are ordered by total size, with the largest at the bottom. Missing day and layer
    combinations are zero-filled so that the chart has no gaps.
    """
    valid_events = with_event_date(drop_null_users(events)).where(
        col(dimension).isNotNull()
    )
    amounts = materialize(
        valid_events.groupBy("event_date", dimension).agg(count("*").alias("amount"))
    )
    days = amounts.agg(collect_set("event_date")).scalar()
    # Rank layers in a single task only if the row count is within the per-task limit.
    layout_cls = (
        SingleTaskLayout
        if amounts.count() <= get_max_task_rows(events.sparkSession)
        else MultiTaskLayout
    )

    sizes = amounts.groupBy(dimension).agg(F.sum("amount").alias("size"))
    layers = layout_cls(()).running(
        sizes, [desc("size"), dimension], {"position": lit(1)}
    )
    grid = materialize(layers).select(
        days.alias("event_date"), dimension, col("position").cast("int")
    )
    grid = grid.withColumn("event_date", explode("event_date"))
    filled = grid.join(amounts, ["event_date", dimension], "left").fillna(0, "amount")
    return stack(filled, layout_cls(("event_date",)))


def _layer_amount(layer: Mapping[str, str], measure: str, paired: bool) -> Column:
    """Build the expression that aggregates a day's segments into one layer's amount."""
    conditions = [col(column) == value for column, value in layer.items()]
    if layer.keys() == {"service"}:
        conditions.append(col("source").isin(*TRAFFIC_SOURCES))
    amount = F.sum(when(reduce(operator.and_, conditions), col(measure)).otherwise(0))
    return amount * count_if(col("service") != layer["service"]) if paired else amount


def _layer_struct(labels: Mapping[str, str], position: int, amount: Column) -> Column:
    label_columns = [lit(value).alias(column) for column, value in labels.items()]
    return struct(
        *label_columns, lit(position).alias("position"), amount.alias("amount")
    )


def _explode_shared_day_layers(
    segments: DataFrame, layers: Sequence[Column]
) -> DataFrame:
    is_feed = col("service") == FEED
    in_both_logs = (bool_or(is_feed) & bool_or(~is_feed)).alias("in_both")
    daily_layers = segments.groupBy("event_date").agg(
        array(*layers).alias("layers"), in_both_logs
    )
    return daily_layers.where("in_both").select("event_date", inline("layers"))
