"""Join group aggregates back to their rows under heavy skew, where one group may hold a third of all rows."""

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from kerbline.llm.execution import checkpoint_and_coalesce, get_shuffle_partitions

# Groups with fewer rows than this are not worth salting.
_MIN_SLICE_SIZE = 64


@dataclass(frozen=True)
class Groups:
    """Materialized aggregates with one row per group: its keys, its row count as ``size``, and any other totals.

    The table grows with the corpus and is never broadcast. Because the group sizes are known, the join back to the
    input rows salts only the groups that need it.
    """

    totals: DataFrame
    keys: list[str]
    members: int
    largest: int

    @classmethod
    def of(cls, totals: DataFrame, *keys: str) -> "Groups":
        """Checkpoint an aggregation grouped by ``keys`` and record its total and maximum group size."""
        totals, size_stats = checkpoint_and_coalesce(
            totals, "zeroifnull(sum(size))", "zeroifnull(max(size))"
        )
        return cls(totals, list(keys), *size_stats)

    def attach(self, df: DataFrame, spread_by: str, how: str = "inner") -> DataFrame:
        """Join rows to their group's totals, salting hot keys by ``spread_by``, a column that varies within a group."""
        num_salts = self._salts()
        salted_df = df.withColumn("salt", pmod(xxhash64(spread_by), num_salts))
        replicated_totals = self.totals.withColumn(
            "salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(
            replicated_totals.hint("merge"), [*self.keys, "salt"], how
        ).drop("salt")

    def _salts(self) -> Column:
        """Return each row's number of salts: the smallest power of four that splits its group into slices.

        A slice is a quarter of the average partition size, so fewer than four keys per partition need salting.
        Only the hashes of those hot keys are collected to the driver.
        """
        slice_size = max(
            self.members // (4 * get_shuffle_partitions(self.totals)) + 1,
            _MIN_SLICE_SIZE,
        )
        hash_expr = f"xxhash64({', '.join(self.keys)})"
        num_salts = lit(1).cast("long")
        if self.largest <= slice_size:
            return num_salts
        hashes_by_power = defaultdict(list)
        for key_hash, size in (
            self.totals.filter(col("size") > slice_size)
            .selectExpr(hash_expr, "size")
            .collect()
        ):
            hashes_by_power[math.ceil(math.log(size / slice_size, 4))].append(
                str(key_hash)
            )
        for power, hashes in hashes_by_power.items():
            num_salts = when(
                expr(f"{hash_expr} IN ({', '.join(hashes)})"), 4**power
            ).otherwise(num_salts)
        return num_salts
