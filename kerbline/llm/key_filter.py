"""A bounded-size Bloom filter for dropping keys that cannot be in a table before they are shuffled."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from kerbline.llm.arrays import to_list_array
from kerbline.llm.buckets import (
    KEYS_PER_BUCKET,
    assign_buckets,
    deal,
    coalesce_batches,
    hash_to_range,
)
from kerbline.llm.execution import Batches, collect_table, map_batches, map_groups

_MAX_SLOTS = 2**23
_KEYS_PER_SLOT = 6
_BIT_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over a set of keys. It has no false negatives; the false positive rate grows with the set."""

    slots: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, num_keys: int) -> "KeyFilter":
        """Build a filter sized for ``num_keys`` 64-bit hashes from the scalar or array column ``key``."""
        buckets = num_keys // KEYS_PER_BUCKET + 1
        width = max(min(num_keys // _KEYS_PER_SLOT, _MAX_SLOTS) // buckets, 1)
        bucketed_keys = map_batches(
            rows.select("key"),
            partial(_partition_keys, buckets),
            "bucket long, key array<long>",
        )
        slots_df = map_groups(
            bucketed_keys,
            ["bucket"],
            partial(_build_bucket_slots, buckets, width),
            "bucket long, slots array<long>",
        )
        slots_table = collect_table(
            slots_df, narrow=rows.schema["key"].dataType == LongType()
        )
        slots = np.zeros((buckets, width), np.int64)
        for bucket, bucket_slots in zip(
            slots_table["bucket"].to_pylist(), slots_table["slots"]
        ):
            slots[bucket] = bucket_slots.values.to_numpy()
        return cls(slots.ravel())

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""
        bitmasks = _key_bitmasks(keys)
        return (
            self.slots.take(hash_to_range(keys, len(self.slots))) & bitmasks == bitmasks
        )


def _key_bitmasks(keys: np.ndarray) -> np.ndarray:
    bitmasks = np.zeros_like(keys)
    for shift in _BIT_SHIFTS:
        bitmasks |= 1 << ((keys >> shift) & 63)
    return bitmasks


def _partition_keys(buckets: int, batches: Batches) -> Batches:
    for batch in coalesce_batches(
        pa.record_batch({"key": _flatten_keys(batch["key"])}) for batch in batches
    ):
        yield deal(
            assign_buckets(batch["key"].to_numpy(), buckets), {"key": batch["key"]}
        )


def _flatten_keys(keys: pa.Array) -> pa.Array:
    return keys.flatten() if pa.types.is_nested(keys.type) else keys


def _build_bucket_slots(buckets: int, width: int, dealt: pa.Table) -> pa.Table:
    """Build one bucket's slots. They are contiguous because bucket and slot are monotonic in the same key bits."""
    keys = pc.list_flatten(dealt["key"]).to_numpy()
    slots = np.zeros(width, np.int64)
    bucket = dealt["bucket"][0].as_py()
    np.bitwise_or.at(
        slots,
        hash_to_range(keys, buckets * width) - bucket * width,
        _key_bitmasks(keys),
    )
    return pa.table(
        {"bucket": [bucket], "slots": to_list_array(slots, np.array([0, width]))}
    )
