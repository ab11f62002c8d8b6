"""Join a very large fact table to a side table of unknown size, on keys that may be heavily skewed."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from kerbline.sources.folders import settle_measured

# Session config key for the maximum size of a broadcast side table, in uncompressed bytes.
BROADCAST_LIMIT_SETTING = "spark.kerbline.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 256 * 2**20

SALT_COLUMN = "_salt"

_BYTES_PER_ROW = 48
_BYTES_PER_FIELD = 12


@dataclass(frozen=True)
class Lookup:
    """A materialized side table with its join keys and measured size.

    Spark's size estimate for a join output is unreliable, and adaptive query execution (AQE) learns the actual size
    only after shuffling the large side. Measuring up front avoids that shuffle whenever broadcasting is safe.
    """

    rows: DataFrame
    keys: list[str]
    row_count: int
    size_bytes: int

    @classmethod
    def of(cls, side: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Materialize a side table and measure its size in the same pass."""
        row_size_sql = " + ".join(
            [f"{_BYTES_PER_ROW}L", *map(_field_size_sql, side.schema)]
        )
        rows, metrics = settle_measured(
            side.dropna(subset=list(keys)),
            "count(*)",
            f"zeroifnull(sum({row_size_sql}))",
        )
        return cls(rows, list(keys), *metrics)

    @property
    def is_small(self) -> bool:
        """Whether the table is within the session's broadcast limit."""
        limit = self.rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        return self.size_bytes <= int(limit)

    def join_to(self, fact_df: DataFrame, how: str = "inner") -> DataFrame:
        """Return the equivalent of ``fact_df.join(rows, keys, how)`` for an inner, left, semi or anti join."""
        if self.is_small:
            return fact_df.join(broadcast(self.rows), self.keys, how)
        return salted_join(fact_df, self.rows, self.keys, how)


def lookup_join(
    fact_df: DataFrame, side: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the side table is small enough, and fall back to `salted_join` otherwise."""
    return Lookup.of(side, keys).join_to(fact_df, how)


def salted_join(
    fact_df: DataFrame, side: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join with hot keys salted, so no key sends a disproportionate share of the output to one task."""
    salting = Salting.of(fact_df, [side], keys)
    return salting.join(salting.deal(fact_df), side, keys, how).drop(SALT_COLUMN)


@dataclass(frozen=True)
class Salting:
    """The hot keys of a skewed join and the number of salts each one needs.

    Fact rows with a hot key, including a null key, are distributed across its salts, and its side rows are replicated
    to each salt. A key is hot if its output exceeds a quarter of an average shuffle partition, so there are fewer than
    four hot keys per partition and they can be broadcast.
    """

    hot: DataFrame
    keys: list[str]

    @classmethod
    def of(
        cls, fact_df: DataFrame, sides: Sequence[DataFrame], keys: Sequence[str]
    ) -> "Salting":
        """Find the hot keys for successive joins to all ``sides``, scanning only the fact table's key columns once."""
        keys = list(keys)
        load_df = fact_df.groupBy(keys).agg(count("*").cast("double").alias("_load"))
        for side in sides:
            side_counts_df = side.groupBy(keys).agg(count("*").alias("_partners"))
            joined_load = expr("_load * coalesce(_partners, 1) AS _load")
            load_df = load_df.join(side_counts_df.hint("merge"), keys, "left").select(
                *keys, joined_load
            )
        load_df, (total_load,) = settle_measured(load_df, "coalesce(sum(_load), 1)")
        num_salts = ceil(
            col("_load") * 4 * _get_shuffle_partitions(fact_df) / total_load
        )
        hot_keys_df = load_df.filter(num_salts > 1).select(
            *(col(key).alias(f"_hot_{key}") for key in keys), num_salts.alias("_salts")
        )
        return cls(hot_keys_df, keys)

    def deal(self, fact_df: DataFrame, spread_by: Sequence[str] = ()) -> DataFrame:
        """Add `SALT_COLUMN` to the fact table and repartition it once for any number of joins.

        The salt depends on a row's input partition and its ``spread_by`` columns but not on its position, so duplicate
        rows are also spread out and a retried task assigns the same salts.
        """
        salt_seed = spark_partition_id() + shiftrightunsigned(
            xxhash64(lit(0), *spread_by), 1
        )
        seeded_df = self._with_salts(fact_df.withColumn("_deal", salt_seed))
        salted_df = seeded_df.select(
            *fact_df.columns, pmod("_deal", "_salts").alias(SALT_COLUMN)
        )
        # An explicit partition count stops AQE from coalescing small partitions that produce a large join output.
        return salted_df.repartition(
            _get_shuffle_partitions(fact_df), *self.keys, SALT_COLUMN
        )

    def join(
        self, salted_df: DataFrame, side: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        """Join the output of `deal` to a side table on the salted keys and any extra keys, without reshuffling it."""
        extra_key_aliases = {
            key: f"_side_{key}" for key in keys if key not in self.keys
        }
        exploded_salt = expr(f"explode(sequence(0, _salts - 1)) AS {SALT_COLUMN}")
        replicated_df = self._with_salts(side).select(*side.columns, exploded_salt)
        partition_key_aliases = {
            key: f"_side_{key}" for key in (*self.keys, SALT_COLUMN)
        }
        # An extra equality condition would trigger a reshuffle, but an equivalent range condition does not.
        conditions = [
            *(
                col(key) == col(side_key)
                for key, side_key in partition_key_aliases.items()
            ),
            *(
                col(key).between(col(side_key), col(side_key))
                for key, side_key in extra_key_aliases.items()
            ),
        ]
        aliases = partition_key_aliases | extra_key_aliases
        return salted_df.join(
            replicated_df.withColumnsRenamed(aliases).hint("merge"), conditions, how
        ).drop(*aliases.values())

    def _with_salts(self, rows: DataFrame) -> DataFrame:
        is_hot = reduce(
            operator.and_,
            (col(key).eqNullSafe(col(f"_hot_{key}")) for key in self.keys),
        )
        return rows.join(broadcast(self.hot), is_hot, "left").withColumn(
            "_salts", coalesce("_salts", lit(1))
        )


def _field_size_sql(field: StructField) -> str:
    """Return a SQL expression that conservatively estimates a field's in-memory size in bytes."""
    if isinstance(field.dataType, StringType | BinaryType):
        return f"{_BYTES_PER_FIELD} + zeroifnull(octet_length(`{field.name}`))"
    if isinstance(field.dataType, AtomicType):
        return str(_BYTES_PER_FIELD)
    return f"{_BYTES_PER_FIELD} + 4 * zeroifnull(octet_length(to_json(`{field.name}`)))"


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
