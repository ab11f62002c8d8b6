"""An exact string similarity join for names, implemented with equi-joins.

A name's *key* is its sorted alphanumeric tokens. With ``T`` the combined length of two keys and ``d`` their
indel distance (the minimum number of single-character insertions and deletions), the score is
``100 * (1 - d / T)`` rounded to the nearest integer. Only names that share a signature are compared:

* Keys at most one edit apart are either equal or differ by one deleted character. At a high threshold these
  are the only possible matches, and the signature determines the distance, so no verification is needed.
* When the threshold allows ``k`` > 1 edits, a key is split into ``k + 1`` segments, at least one of which must
  appear unchanged at a nearby position in any match (Li et al., *Pass-Join*, VLDB 2011). These candidate pairs
  are then verified by computing their distance.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    call_function,
    col,
    explode,
    floor,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    sequence,
    sort_array,
    substr,
    try_divide,
    when,
)

from kerbline.operators.evaluation import with_columns_no_pushdown
from kerbline.sources.folders import settle_measured

SIMILARITY_THRESHOLD = 97


def token_sort_key(name: Column) -> Column:
    """Lowercase a name, then sort its alphanumeric tokens (a-z, 0-9) and join them with spaces."""
    return array_join(
        sort_array(regexp_extract_all(lower(name), lit("[a-z0-9]+"), 0)), " "
    )


def similarity_join(
    probes: DataFrame,
    entries: DataFrame,
    probe_col: str,
    entry_col: str,
    blocking_cols: Sequence[str],
    *,
    threshold: int = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return all probe-entry pairs that match on ``blocking_cols`` and have a ``score`` above the threshold.

    Deduplicate ``probes`` before calling this function.
    """
    if not 50 <= threshold < 100:
        raise ValueError("The threshold must be from 50 to 99")
    blocking_cols = list(blocking_cols)
    probes = probes.withColumn("_probe", token_sort_key(col(probe_col)))
    keyed_entries = entries.withColumn("_entry", token_sort_key(col(entry_col)))
    entries, (max_entry_length,) = settle_measured(
        keyed_entries, "zeroifnull(max(length(_entry)))"
    )

    # score > threshold  <=>  200 * d <= tolerance * T
    tolerance = 199 - 2 * threshold
    pairs = _match_within_one_edit(
        probes, entries, blocking_cols, tolerance, max_entry_length
    )
    if max_entry_length >= _min_key_length(2, tolerance):
        pairs = pairs.unionByName(
            _match_multiple_edits(
                probes, entries, blocking_cols, tolerance, max_entry_length
            )
        )

    total_length = F.length("_probe") + F.length("_entry")
    edits = col("_edits")
    score = floor(try_divide(201 * total_length - 200 * edits, 2 * total_length)).cast(
        "int"
    )
    return (
        pairs.withColumn("score", score)
        .filter(col("score") > threshold)
        .drop("_probe", "_entry", "_edits")
    )


def indel_distance(left: Column, right: Column) -> Column:
    """Return the insertion/deletion distance between two strings. Unlike ``levenshtein``, a substitution costs two."""

    def lcs_length(first: str, second: str) -> int:
        # Bit-parallel longest common subsequence (Crochemore et al., 2001). A zero bit marks a matched character
        # of the first string.
        char_masks = {
            char: sum(1 << i for i, other in enumerate(first) if other == char)
            for char in set(first)
        }
        unmatched = full_mask = (1 << len(first)) - 1
        for char in second:
            matches = unmatched & char_masks.get(char, 0)
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
        return len(first) - unmatched.bit_count()

    @arrow_udf("int")
    def lcs_length_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(lcs_length, left_batch.to_pylist(), right_batch.to_pylist()), pa.int32()
        )

    return F.length(left) + F.length(right) - 2 * lcs_length_udf(left, right)


def _min_key_length(edits: int, tolerance: int) -> int:
    """Return the minimum length of the shorter key for a pair to match with the given number of edits."""
    return -(-edits * (200 - tolerance) // (2 * tolerance))


def _max_allowed_edits(length: Column, tolerance: int) -> Column:
    """Return the maximum edit distance between a key of the given length and any key that matches it."""
    return floor(length * 2 * tolerance / (200 - tolerance)).cast("int")


def _match_within_one_edit(
    probes: DataFrame,
    entries: DataFrame,
    blocking_cols: list[str],
    tolerance: int,
    max_length: int,
) -> DataFrame:
    min_length = _min_key_length(1, tolerance) + 1
    probes = _with_deletion_variants(probes, "_probe", min_length, max_length + 1)
    entries = _with_deletion_variants(entries, "_entry", min_length, max_length)
    matches_full_key = (col("_signature") == col("_probe")) | (
        col("_signature") == col("_entry")
    )
    # Spark's size estimates ignore the exploded rows, so force a shuffle hash join to avoid broadcasting either side.
    pairs = (
        probes.join(entries.hint("shuffle_hash"), [*blocking_cols, "_signature"])
        .filter(matches_full_key)
        .drop("_signature")
    )
    return pairs.withColumn("_edits", F.abs(F.length("_probe") - F.length("_entry")))


def _with_deletion_variants(
    df: DataFrame, key_col: str, min_length: int, max_length: int
) -> DataFrame:
    """Emit a row for the full key and, if its length is in range, for each distinct single-character deletion."""
    key, delete_pos = col(key_col), col("_gap")
    max_delete_pos = when(
        F.length(key).between(min_length, max_length), F.length(key)
    ).otherwise(0)
    is_repeated_char = (delete_pos > 1) & (
        substr(key, delete_pos, lit(1)) == substr(key, delete_pos - 1, lit(1))
    )
    signature = when(delete_pos > 0, overlay(key, lit(""), delete_pos, 1)).when(
        key != "", key
    )
    exploded = df.withColumn("_gap", explode(sequence(lit(0), max_delete_pos)))
    return (
        exploded.filter(~is_repeated_char)
        .withColumn("_signature", signature)
        .drop("_gap")
    )


def _match_multiple_edits(
    probes: DataFrame,
    entries: DataFrame,
    blocking_cols: list[str],
    tolerance: int,
    max_length: int,
) -> DataFrame:
    length = col("_length")
    segment_index = col("_piece")
    max_edits = _max_allowed_edits(length, tolerance)
    segment_indices = explode(sequence(lit(0), max_edits))
    segment_start = floor(segment_index * length / (max_edits + 1)).cast("int")
    segment_length = (
        floor((segment_index + 1) * length / (max_edits + 1)).cast("int")
        - segment_start
    )
    is_length_in_range = length.between(_min_key_length(2, tolerance), max_length)

    entry_segments = (
        entries.select(*blocking_cols, "_entry", F.length("_entry").alias("_length"))
        .filter(is_length_in_range)
        .distinct()
        .withColumn("_piece", segment_indices)
        .withColumn("_text", substr("_entry", segment_start + 1, segment_length))
    )
    probe_length = F.length("_probe")
    max_length_diff = _max_allowed_edits(probe_length, tolerance)
    probe_substrings = (
        probes.select(*blocking_cols, "_probe")
        .filter(probe_length - max_length_diff <= max_length)
        .distinct()
        .withColumn(
            "_length",
            explode(
                sequence(probe_length - max_length_diff, probe_length + max_length_diff)
            ),
        )
        .filter(is_length_in_range)
        .withColumn("_piece", segment_indices)
        .withColumn(
            "_start",
            explode(sequence(segment_start - max_edits, segment_start + max_edits)),
        )
        .filter(col("_start").between(0, probe_length - segment_length))
        .withColumn("_text", substr("_probe", col("_start") + 1, segment_length))
    )
    segment_matches = probe_substrings.join(
        entry_segments.hint("shuffle_hash"),
        [*blocking_cols, "_length", "_piece", "_text"],
    )
    # Levenshtein distance is a lower bound on indel distance, so it prunes most pairs in the JVM before the Python UDF.
    is_within_max_edits = (
        call_function("levenshtein", col("_probe"), col("_entry"), max_edits) >= 0
    )
    candidates = (
        segment_matches.filter(is_within_max_edits)
        .select(*blocking_cols, "_probe", "_entry")
        .distinct()
    )
    distances = with_columns_no_pushdown(
        candidates, {"_edits": indel_distance(col("_probe"), col("_entry"))}
    )
    return probes.join(distances.filter("_edits > 1"), [*blocking_cols, "_probe"]).join(
        entries, [*blocking_cols, "_entry"]
    )
