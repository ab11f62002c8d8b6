"""Deterministic random sampling and holdout splits.

Each random value is a hash of the seed and the columns that identify the row. Unlike ``sample`` and
``randomSplit``, the result does not depend on partitioning, so a retried task selects the same rows. Duplicates
are sampled as individual rows; otherwise a large group of them would be kept or dropped as a whole.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnotnull,
    lit,
    shiftrightunsigned,
    stack,
    xxhash64,
)

from kerbline.operators.copies import COPIES_COLUMN, count_duplicates, expand_duplicates
from kerbline.operators.evaluation import isolate_codegen, with_columns_no_pushdown
from kerbline.operators.joins import lookup_join
from kerbline.sources.folders import settle_measured

SEED = 42
HELD_OUT_COLUMN = "held_out"

_SMALL_COPY_COUNT = 5


def deterministic_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) determined by the seed and the key columns."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / float(2**53)


def fingerprint(columns: list[str]) -> Column:
    """Return a 128-bit row hash. The probability of any collision among a trillion rows is about 10^-15."""
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_inputs = [
        expr for name in columns for expr in (f"`{name}`", f"isnull(`{name}`)")
    ]
    hex_hashes = (
        f"lpad(hex(xxhash64({salt}, {', '.join(hash_inputs)})), 16, '0')"
        for salt in (1, 2)
    )
    return F.expr(f"unhex({' || '.join(hex_hashes)})")


def sample_fraction(
    rows: DataFrame, fraction: float, seed: int = SEED, *, most_copies: str = ""
) -> DataFrame:
    """Sample each row with probability ``fraction``, based on its content and not its file, format or position.

    A row with few duplicates is selected only if its random value is high, so most rows are filtered out before the
    shuffle. Rows with many duplicates are found in a separate pass that counts fingerprints. To skip that pass, set
    ``most_copies`` to a column holding an upper bound on each row's duplicate count. That column is excluded from
    both the fingerprint and the result.
    """
    data_cols = [name for name in rows.columns if name != most_copies]
    # The fingerprint's generated method is small enough to JIT-compile only if every column is referenced twice
    # alongside it.
    upper_bound = (
        {most_copies: isolate_codegen(col(most_copies))} if most_copies else {}
    )
    hashed = with_columns_no_pushdown(
        rows, {"_row": fingerprint(data_cols), **upper_bound}
    )
    random_value = deterministic_uniform(seed, "_row")
    sampled_count = _sample_copy_count(fraction, random_value)
    if most_copies:
        hashed = hashed.filter(col(most_copies) * fraction + random_value >= 1).drop(
            most_copies
        )
    elif _SMALL_COPY_COUNT * fraction < 1:
        frequent = count_duplicates(hashed.select("_row")).filter(
            (col(COPIES_COLUMN) >= _SMALL_COPY_COUNT) & (sampled_count > 0)
        )
        is_candidate = isnotnull(COPIES_COLUMN) | (
            random_value >= 1 - _SMALL_COPY_COUNT * fraction
        )
        hashed = (
            lookup_join(hashed, frequent, ["_row"], "left")
            .filter(is_candidate)
            .drop(COPIES_COLUMN)
        )
    sampled = (
        count_duplicates(hashed)
        .withColumn(COPIES_COLUMN, sampled_count)
        .filter(col(COPIES_COLUMN) > 0)
    )
    return expand_duplicates(sampled).select(data_cols)


def sample_exact(rows: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or all rows if there are fewer, regardless of input order.

    Only fingerprints are shuffled. They are first downsampled at a rate expected to leave ten standard deviations
    more than needed, so the single task that applies the final limit sees about ``size`` rows for any table size.
    If too few remain, the downsampling is retried at twice the rate.
    """
    total = rows.count()
    if total <= size:
        return rows
    hashed = with_columns_no_pushdown(rows, {"_row": fingerprint(rows.columns)})

    rate = (size + 10 * math.sqrt(size) + 100) / total
    candidate_count = -1
    while candidate_count < size:
        sampled_count = _sample_copy_count(
            min(rate, 1.0), deterministic_uniform(seed, "_row")
        )
        downsampled = (
            count_duplicates(hashed.select("_row"))
            .select("_row", sampled_count.alias("_kept"))
            .filter("_kept > 0")
        )
        downsampled, (candidate_count,) = settle_measured(
            downsampled, "zeroifnull(sum(_kept))"
        )
        rate *= 2
    candidates = downsampled.selectExpr("_row", "explode(sequence(1, _kept)) AS _copy")
    sampled = candidates.orderBy(
        deterministic_uniform(seed, "_row", "_copy"), "_row"
    ).limit(size)
    sampled_hashes = count_duplicates(sampled.select("_row"))
    return expand_duplicates(
        lookup_join(hashed, sampled_hashes, ["_row"]).drop("_row").distinct()
    )


def split_holdout(
    row_counts: DataFrame, fraction: float, seed: int = SEED
) -> DataFrame:
    """Randomly split deduplicated rows, marking each of their ``copies`` as ``held_out`` with probability ``fraction``.

    A row appears once per split in which it has copies, so estimators can use the counts as sample weights.
    """
    copies = col(COPIES_COLUMN)
    data_cols = [name for name in row_counts.columns if name != COPIES_COLUMN]
    holdout_count = _sample_copy_count(
        fraction, deterministic_uniform(seed, lit(HELD_OUT_COLUMN), *data_cols)
    )
    splits = stack(
        lit(2), lit(True), holdout_count, lit(False), copies - holdout_count
    ).alias(HELD_OUT_COLUMN, COPIES_COLUMN)
    return row_counts.select(*data_cols, splits).filter(copies > 0)


def _sample_copy_count(fraction: float, random_value: Column) -> Column:
    """Scale a row's duplicate count by ``fraction``, using stochastic rounding to keep the result unbiased."""
    return floor(col(COPIES_COLUMN) * fraction + random_value)
