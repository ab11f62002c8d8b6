"""Pairwise comparison within hash buckets of any size, using bounded tiles instead of materializing a row per pair.

An *active* member is compared with every other member of its bucket, and a *passive* member only with the active
ones. A small bucket is a single tile. A large bucket is split into chunks, and each pair of chunks to compare forms a
tile, which spreads the work across tasks without dropping pairs. Pairs exist only as index arrays inside a task.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from kerbline.llm.arrays import (
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    slice_by_weight,
)
from kerbline.llm.execution import Batches, map_batches, get_shuffle_partitions

MEMBERS_PER_CHUNK = 512
CHUNK_BYTES = 2 * 2**20
PAIRS_PER_BATCH = 50_000

# A row's side in its tile. Left rows are paired with right rows; a row on both sides is paired with every later row.
_LEFT, _BOTH, _RIGHT = range(3)


def load(member_bytes: Column) -> Column:
    """Return the bytes a member counts toward its chunk, with a minimum that also bounds the members per chunk."""
    return greatest(member_bytes.cast("long"), lit(CHUNK_BYTES // MEMBERS_PER_CHUNK))


def assign_to_tiles(members: DataFrame, id_col: str, *extra_cols: str) -> DataFrame:
    """Return one row per member and tile, with ``tile``, ``side``, the id column and any extra columns.

    ``members`` must have the columns ``bucket`` and ``active``, and each bucket's ``active_load`` and ``passive_load``.
    """
    fits_one_tile = col("active_load") + col("passive_load") <= CHUNK_BYTES
    active_chunks = ceil(col("active_load") / CHUNK_BYTES)
    passive_chunks = when(fits_one_tile, 0).otherwise(
        ceil(col("passive_load") / CHUNK_BYTES)
    )
    member_hash = xxhash64(id_col, "bucket")
    chunk = (
        when(fits_one_tile, 0)
        .when(col("active"), pmod(member_hash, active_chunks))
        .otherwise(active_chunks + pmod(member_hash, passive_chunks))
    )
    chunks_to_compare = active_chunks + when(col("active"), passive_chunks).otherwise(0)
    replicated = members.withColumn("chunk", chunk).withColumn(
        "met", explode(sequence(lit(0), chunks_to_compare - 1))
    )

    tile = xxhash64("bucket", least("chunk", "met"), greatest("chunk", "met"))
    side = (
        when(expr("chunk < met"), _LEFT)
        .when(expr("chunk = met AND active"), _BOTH)
        .otherwise(_RIGHT)
    )
    return replicated.select(
        tile.alias("tile"), side.alias("side"), id_col, *extra_cols
    )


def map_tiles(
    rows: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply a function to batches of complete tiles, sorted by ``tile`` and ``side``."""
    sorted_rows = rows.repartition(
        get_shuffle_partitions(rows), "tile"
    ).sortWithinPartitions("tile", "side")
    return map_batches(sorted_rows, partial(_apply_to_complete_tiles, function), schema)


def iter_tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the pairs to compare, in bounded batches ordered by each pair's first row."""
    sides = tiles["side"].to_numpy()
    offsets = find_run_offsets(tiles["tile"].to_numpy())
    rows = np.arange(len(sides))
    tile_indices = offsets_to_parent_indices(offsets)
    left_ends = offsets[:-1] + np.bincount(
        tile_indices[sides == _LEFT], minlength=len(offsets) - 1
    )
    pair_starts = np.choose(
        sides, [left_ends[tile_indices], rows + 1, offsets[tile_indices + 1]]
    )
    pair_counts = offsets[tile_indices + 1] - pair_starts
    for part in slice_by_weight(pair_counts, PAIRS_PER_BATCH):
        yield np.repeat(rows[part], pair_counts[part]), concat_ranges(
            pair_starts[part], pair_counts[part]
        )


def iter_tile_strips(
    sides: np.ndarray, pairs_per_strip: int
) -> Iterator[tuple[slice, slice]]:
    """Split one tile into row and column slices of about ``pairs_per_strip`` pairs each.

    Within a strip, each row should be compared only with the columns that come after it.
    """
    left_end, right_start = np.searchsorted(sides, [_BOTH, _RIGHT])
    step = max(1, pairs_per_strip // len(sides))
    for start in range(0, right_start, step):
        yield slice(start, min(start + step, right_start)), slice(
            max(start, left_end), len(sides)
        )


def _apply_to_complete_tiles(
    function: Callable[[pa.RecordBatch], pa.RecordBatch], batches: Batches
) -> Batches:
    pending = []
    for batch in batches:
        step = max(1, len(batch) * CHUNK_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), step):
            rows = pa.concat_batches([*pending, batch[start : start + step]])
            last_tile_start = find_run_offsets(rows["tile"].to_numpy())[-2]
            pending = [rows[last_tile_start:]]
            if last_tile_start:
                yield function(rows[:last_tile_start])
    yield from map(function, pending)
