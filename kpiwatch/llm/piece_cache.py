"""Caches the token ids of the words that a Python worker has already encoded."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from kpiwatch.llm import ragged

# Looking up a block's pieces scans the whole cache, so blocks must not be small. The intermediate
# arrays are many times the size of their block, so an Arrow batch is split in two.
CACHED_BLOCK_BYTES = 2200 * 1024
_CHUNK_PIECES = 1 << 16


class PieceCache:
    """An exact-match cache backed by Arrow arrays that stops growing at ``max_bytes``.

    Frequent words appear early, so no eviction is needed. The arrays are stored in a broadcast
    variable, and each worker reuses its own copy across tasks. Results never depend on cache state.
    """

    def __init__(self, spark: SparkSession, max_bytes: int = 40 * 1024 * 1024) -> None:
        self._per_worker = spark.sparkContext.broadcast({})
        self._max_bytes = max_bytes

    def ids(
        self,
        pieces: pa.Array,
        offsets: np.ndarray,
        encode: Callable[[pa.Array], pa.Array],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``pieces`` and each text's offset into those ids.

        ``offsets`` delimits each text's pieces. ``encode`` returns a list of ids per cache miss.
        """
        cache = self._per_worker.value
        empty = (
            pa.chunked_array([[]], dtype)
            for dtype in (pa.binary(), pa.list_(pa.int32()))
        )
        cached, cached_ids = cache.get("entries", empty)
        dict_array = pieces.cast(pa.binary()).dictionary_encode()
        # The block has fewer distinct pieces than the cache, so build the hash table on the block.
        hits = pc.index_in(cached, dict_array.dictionary)
        hit_indices = hits.drop_null().to_numpy()
        is_miss = np.ones(len(dict_array.dictionary), bool)
        is_miss[hit_indices] = False
        misses = dict_array.dictionary.filter(is_miss)
        miss_ids = encode(misses)
        if (
            sum(part.nbytes for part in (cached, cached_ids, misses, miss_ids))
            <= self._max_bytes
        ):
            cache["entries"] = _append_chunked(cached, misses), _append_chunked(
                cached_ids, miss_ids
            )

        id_lists = pa.concat_arrays(
            [*cached_ids.filter(hits.is_valid()).chunks, miss_ids]
        )
        positions = np.argsort(np.append(hit_indices, np.flatnonzero(is_miss)))
        ids, piece_offsets = ragged.list_parts(
            id_lists.take(positions[dict_array.indices.to_numpy()])
        )
        return ids.to_numpy(), piece_offsets[offsets]


def _append_chunked(column: pa.ChunkedArray, values: pa.Array) -> pa.ChunkedArray:
    """Append ``values`` to ``column``, copying only the last chunk and only if it is not full."""
    *full, last = column.chunks
    tail = (
        [last, values]
        if len(last) >= _CHUNK_PIECES
        else [pa.concat_arrays([last, values])]
    )
    return pa.chunked_array(full + tail)
