"""Exponential smoothing with a level and additive daily seasonality.

The recurrence is sequential, so NumPy vectorizes each step across independent sequences. A series
that fits in one task is a single sequence. The update is linear in the state, so a longer series is
split into blocks, each reduced to a transition matrix in its own task. Only the matrices are then
shuffled and combined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    lit,
    map_from_arrays,
    sequence,
    size,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.types import StructType

from kpiwatch.clock import QUARTER_HOUR, to_micros
from kpiwatch.functions.timegrid import minute_of_day
from kpiwatch.operators.arrays import per_group
from kpiwatch.operators.layout import (
    PER_METRIC,
    Layout,
    MultiTaskLayout,
    get_max_task_rows,
)
from kpiwatch.operators.series import drop_missing_values

SmoothingRates = tuple[float, float]

_STATE = "last_ts long, level double, slots array<int>, seasons array<double>"
_STATE_CELLS = 4_000_000


def smoothed_forecast(
    points: DataFrame,
    level_rate: float = 0.05,
    season_rate: float = 0.3,
    warm_up: int = 96,
    horizon: int = 96,
    layout: Layout = PER_METRIC,
) -> DataFrame:
    """Return a ``forecast`` for the ``horizon`` 15-minute steps after each series' last value.

    The level is initialised to the mean of the first ``warm_up`` values; shorter series are
    excluded. The first point at each time of day initialises its seasonal component. Each later
    point's error updates the level by ``level_rate`` and that component by ``season_rate``.
    """
    timed = drop_missing_values(points).select(
        *layout.keys,
        unix_micros("ts").alias("ts"),
        minute_of_day("ts").alias("slot"),
        "value",
    )
    smooth = (
        _smooth_in_blocks if isinstance(layout, MultiTaskLayout) else _smooth_vectorized
    )
    ts = timestamp_micros(
        col("last_ts") + col("step").cast("long") * to_micros(QUARTER_HOUR)
    )
    seasonal = zeroifnull(try_element_at("by_slot", minute_of_day(ts)))
    return (
        smooth(timed, layout, (level_rate, season_rate), warm_up)
        .withColumn("by_slot", map_from_arrays("slots", "seasons"))
        .withColumn("step", explode(sequence(lit(1), lit(horizon))))
        .select(
            *layout.keys, ts.alias("ts"), (col("level") + seasonal).alias("forecast")
        )
    )


def _update_states(
    states: np.ndarray,
    edges: np.ndarray,
    seasons: np.ndarray,
    values: np.ndarray,
    is_first_in_slot: np.ndarray,
    rates: SmoothingRates,
) -> None:
    """Update ``states`` in place for each sequence, delimited by consecutive offsets in ``edges``.

    A sequence's state holds the level in its last row and the seasonal components in the others.
    Observed values contribute only to the last column; any other column tracks the coefficients of
    one component of an unknown initial state.
    """
    level_gain = np.where(is_first_in_slot, 0, rates[0])
    season_gain = np.where(is_first_in_slot, 1, rates[1])
    lengths = np.diff(edges)
    for step in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > step)
        point_idx = edges[active] + step
        error = -states[active, -1] - states[active, seasons[point_idx]]
        error[:, -1] += values[point_idx]
        states[active, -1] += level_gain[point_idx, None] * error
        states[active, seasons[point_idx]] += season_gain[point_idx, None] * error


def _smooth_vectorized(
    timed: DataFrame, layout: Layout, rates: SmoothingRates, warm_up: int
) -> DataFrame:
    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, lengths = (
                batch["points"].flatten(),
                batch["points"].value_lengths().to_numpy(),
            )
            series_idx = np.repeat(np.arange(len(batch)), lengths)
            edges = np.append(0, lengths.cumsum())
            sort_order = np.lexsort((points.field("ts").to_numpy(), series_idx))
            timestamps, slots, values = (
                column.to_numpy()[sort_order] for column in points.flatten()
            )
            slots, seasons = np.unique(slots, return_inverse=True)
            is_first = np.zeros(len(values), bool)
            is_first[
                np.unique(series_idx * len(slots) + seasons, return_index=True)[1]
            ] = True

            states = np.zeros((len(batch), len(slots) + 1, 1))
            states[:, -1, 0] = values[edges[:-1, None] + np.arange(warm_up)].mean(
                axis=1
            )
            _update_states(states, edges, seasons, values, is_first, rates)

            to_lists = partial(
                pa.ListArray.from_arrays, np.flatnonzero(is_first).searchsorted(edges)
            )
            seasonality = to_lists(slots[seasons[is_first]]), to_lists(
                states[series_idx[is_first], seasons[is_first], 0]
            )
            columns = [
                *batch.columns[:-1],
                timestamps[edges[1:] - 1],
                states[:, -1, 0],
                *seasonality,
            ]
            yield pa.record_batch(columns, names=schema.names)

    schema = StructType(
        [*timed.select(*layout.keys).schema, *StructType.fromDDL(_STATE)]
    )
    points = collect_list(struct("ts", "slot", "value")).alias("points")
    series = timed.groupBy(*layout.keys).agg(points).where(size("points") >= warm_up)
    return series.mapInArrow(smooth_batches, schema)


def _smooth_in_blocks(
    timed: DataFrame, layout: MultiTaskLayout, rates: SmoothingRates, warm_up: int
) -> DataFrame:
    def compute_transition(block: pd.DataFrame) -> dict:
        block = block.sort_values("ts")
        slots, seasons = np.unique(block["slot"], return_inverse=True)
        matrix_size = len(slots) + 2
        num_sequences = max(
            1, min(math.isqrt(len(block)), _STATE_CELLS // matrix_size**2)
        )
        edges = np.arange(num_sequences + 1) * len(block) // num_sequences
        transitions = np.tile(np.eye(matrix_size), (num_sequences, 1, 1))
        values = block["value"].to_numpy()
        is_first = block["opens"].to_numpy()
        _update_states(transitions[:, :-1], edges, seasons, values, is_first, rates)
        return {
            "last_ts": block["ts"].iat[-1],
            "points": len(block),
            "opening": values[block["position"].to_numpy() <= warm_up].sum(),
            "slots": [slots],
            "matrix": [reduce(np.matmul, transitions[::-1])[:-1].tobytes()],
        }

    def apply_transitions(blocks: pd.DataFrame) -> dict:
        slots = np.unique(np.concatenate(blocks["slots"].tolist()))
        state = np.append(np.zeros(len(slots)), blocks["opening"].sum() / warm_up)
        for block in blocks.sort_values("block").itertuples():
            indices = np.append(slots.searchsorted(block.slots), -1)
            state[indices] = np.frombuffer(block.matrix).reshape(len(indices), -1) @ [
                *state[indices],
                1,
            ]
        final_state = {"level": state[-1], "slots": [slots], "seasons": [state[:-1]]}
        return {
            "last_ts": blocks["last_ts"].max(),
            "points": blocks["points"].sum(),
            **final_state,
        }

    numbered = layout.running(timed, ["ts"], {"position": lit(1)})
    with_first_ts = layout.within("slot").totals(numbered, {"opened": F.min("ts")})
    block_id = floor(col("position") / get_max_task_rows(timed.sparkSession))
    blocks = with_first_ts.withColumns(
        {"opens": col("ts") == col("opened"), "block": block_id}
    )
    schema = (
        "last_ts long, points long, opening double, slots array<int>, matrix binary"
    )
    matrices = per_group(blocks, (*layout.keys, "block"), compute_transition, schema)
    states = per_group(
        matrices, layout.keys, apply_transitions, f"{_STATE}, points long"
    )
    return states.where(col("points") >= warm_up)
