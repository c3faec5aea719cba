"""Replay stored tables through a streaming job to backfill it or test a change."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx

from kpiwatch.runtime import PARQUET_TIMESTAMP_SETTINGS, lent_defaults
from kpiwatch.streaming.job import StreamJob


def split_at(
    df: DataFrame, order_col: Column, boundaries: Sequence[object]
) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of a non-null ``order_col`` at ascending ``boundaries``."""
    lower_bounds = [lit(True), *[order_col >= boundary for boundary in boundaries]]
    upper_bounds = [*[order_col < boundary for boundary in boundaries], lit(True)]
    return [df.where(lower & upper) for lower, upper in zip(lower_bounds, upper_bounds)]


def split_evenly(df: DataFrame, order_col: Column, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into similarly sized consecutive ranges of a non-null, numeric ``order_col``."""
    quantiles = [i / num_splits for i in range(1, num_splits)]
    boundaries = df.agg(percentile_approx(order_col, quantiles, 100)).first()[0]
    return split_at(df, order_col, boundaries or [])


def deliver_parts(
    batches_by_folder: Mapping[str, Sequence[DataFrame]],
) -> Iterator[int]:
    """Append one batch at a time to each input folder, yielding the batch index after each round."""
    for batch_index in range(max(map(len, batches_by_folder.values()))):
        for folder, batches in batches_by_folder.items():
            if batch_index < len(batches):
                with lent_defaults(
                    batches[batch_index].sparkSession, PARQUET_TIMESTAMP_SETTINGS
                ):
                    batches[batch_index].write.parquet(folder, mode="append")
        yield batch_index


def replay(
    job: StreamJob, batches_by_folder: Mapping[str, Sequence[DataFrame]]
) -> None:
    """Run the job on all available input after each round of batches is written.

    The job stops between rounds, so every round after the first is read after a restart.
    """
    for _ in deliver_parts(batches_by_folder):
        job.catch_up()
