"""All-pairs vector comparison using tiled matrix multiplication in bounded-size tasks.

Residuals are close to noise, so no index can prune pairs without risking false negatives. The
work is therefore quadratic, and the cost per pair is minimized instead: vectors are packed into
float32 tiles, each task multiplies two tiles as matrices, and only sufficiently large dot products
are emitted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from kpiwatch.operators.arrays import per_group

TILE_SIZE = 40_000

# Number of dot products a task holds in memory at a time (16 MB).
_PRODUCT_CELLS = 4_000_000


@dataclass(frozen=True)
class TilePair:
    """One task's vectors. ``second`` is the second tile's row offset, or 0 for a single tile."""

    names: np.ndarray
    units: np.ndarray
    second: int

    @property
    def error(self) -> float:
        """Upper bound on the rounding error of a float32 dot product."""
        return (self.units.shape[1] + 4) * float(np.finfo(np.float32).eps)

    def screen(
        self, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of row indices and dot products for pairs that may reach ``threshold``."""
        left_rows = np.arange(self.second or len(self.units))
        right_matrix = self.units[self.second :].T
        for rows in np.array_split(
            left_rows, 1 + len(left_rows) * right_matrix.shape[1] // _PRODUCT_CELLS
        ):
            product = self.units[rows] @ right_matrix
            candidates = np.flatnonzero(product >= threshold - self.error)
            i, j = np.divmod(candidates, right_matrix.shape[1])
            upper_mask = rows[i] < self.second + j
            yield rows[i[upper_mask]], self.second + j[upper_mask], product.ravel()[
                candidates[upper_mask]
            ]


def map_tile_pairs(
    unit_vectors: DataFrame,
    map_fn: Callable[[TilePair], Iterable[dict]],
    schema: str,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Apply ``map_fn`` to every tile pair. Each pair of vectors is compared in exactly one task.

    ``unit_vectors`` has ``metric`` and ``unit`` (vector) columns, and is evaluated twice.
    """

    def pack_tile(tile: pd.DataFrame) -> dict:
        packed = np.stack(tile["unit"].to_numpy()).astype(np.float32).tobytes()
        return {"names": [tile["metric"].tolist()], "units": [packed]}

    def process_tile_pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tiles = pd.concat(batches)
        names = np.concatenate(tiles["names"].tolist())
        vectors = np.frombuffer(b"".join(tiles["units"]), np.float32).reshape(
            len(names), -1
        )
        pair = TilePair(names, vectors, len(names) - len(tiles["names"].iat[-1]))
        yield from map(pd.DataFrame, map_fn(pair))

    num_tiles = max(1, math.ceil(unit_vectors.count() / tile_size))
    with_tile_ids = unit_vectors.withColumn(
        "tile", pmod(xxhash64("metric"), lit(num_tiles))
    )
    replicated_tiles = (
        per_group(
            with_tile_ids, ["tile"], pack_tile, "names array<string>, units binary"
        )
        .withColumn("partner", explode(sequence(lit(0), lit(num_tiles - 1))))
        .withColumn(
            "task", least("tile", "partner") * num_tiles + greatest("tile", "partner")
        )
        .repartition(num_tiles * (num_tiles + 1) // 2, "task")
    )
    return replicated_tiles.groupBy("task").applyInPandas(process_tile_pair, schema)
