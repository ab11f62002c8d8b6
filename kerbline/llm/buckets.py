"""Partition hashed keys into buckets as typed lists, which are far cheaper to shuffle than one row per key."""

from itertools import islice

import numpy as np
import pyarrow as pa

from kerbline.llm.arrays import to_list_array
from kerbline.llm.execution import Batches

KEYS_PER_BUCKET = 1_000_000

_BUCKETING_BATCH_ROWS = 500_000


def hash_to_range(keys: np.ndarray, range_size: int | np.ndarray) -> np.ndarray:
    """Map keys uniformly to ``[0, range_size)`` using their low 32 bits. Modulo would be several times slower."""
    return ((keys & 0xFFFFFFFF) * range_size) >> 32


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return the bucket id of each key from `hash_to_range`, in the narrowest dtype because it sorts fastest."""
    return hash_to_range(keys, num_buckets).astype(np.min_scalar_type(num_buckets))


def group_by_bucket(
    output_buckets: np.ndarray, bucket_ids: np.ndarray, columns: dict
) -> dict:
    """Collect each column's values into one list per bucket in ``output_buckets``, which is in ascending order."""
    order = np.argsort(bucket_ids, kind="stable")
    offsets = np.append(np.searchsorted(bucket_ids[order], output_buckets), len(order))
    list_columns = {
        name: to_list_array(values.take(order), offsets)
        for name, values in columns.items()
    }
    return {"bucket": output_buckets.astype(np.int64), **list_columns}


def deal(bucket_ids: np.ndarray, columns: dict) -> pa.RecordBatch:
    """Apply `group_by_bucket` and return a record batch with one row per non-empty bucket."""
    return pa.record_batch(
        group_by_bucket(np.flatnonzero(np.bincount(bucket_ids)), bucket_ids, columns)
    )


def coalesce_batches(batches: Batches) -> Batches:
    """Combine batches of narrow rows into larger ones, so that bucketing them produces long lists."""
    for batch in batches:
        yield pa.concat_batches(
            [batch, *islice(batches, _BUCKETING_BATCH_ROWS // max(len(batch), 1))]
        )
