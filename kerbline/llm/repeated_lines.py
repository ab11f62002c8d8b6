"""Removing lines that repeat an earlier line of the corpus, exactly or within a few edits.

Exact repeats are grouped by a 128-bit fingerprint. Near repeats come from a segment-partition edit join: each line is
indexed by its segments, and probes the indexes of the lengths within reach with a few substrings. Only hashes are
shuffled for that; the text of a line travels only if it shares a bucket with a different line.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    isnotnull,
    length,
    lit,
    ltrim,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from kerbline.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    mix64,
    offsets_to_parent_indices,
    find_run_offsets,
)
from kerbline.llm.corpus import deduplicate_by_id, select_texts
from kerbline.llm.edit_distance import bounded_edit_distance, probes
from kerbline.llm.execution import Batches, checkpoint, map_batches
from kerbline.llm.groups import Groups
from kerbline.llm.tiles import (
    MEMBERS_PER_CHUNK,
    assign_to_tiles,
    load,
    map_tiles,
    iter_tile_pairs,
)
from kerbline.llm.words import chunk_text_batches
from kerbline.operators.joins import lookup_join

_FINGERPRINT_COLUMNS = ("line_key", "line_check")
_POSITION_TYPE = "struct<doc_id: long, line_no: int>"
_INDEX_ENTRY_SCHEMA = "bucket long, line_key long, active boolean"
_HISTOGRAM_BINS = 32


def find_repeated_lines(
    docs: DataFrame, *, max_edits: int = 2, min_length: int = 20
) -> DataFrame:
    """``doc_id`` and ``line_no`` of each line that repeats another, and the ``source`` that it repeats.

    Lines end at a line feed, are numbered from 0, and are ordered by document id and number. A line is a repeat if an
    earlier one, in its own document or any other, is equal to it, or if both have at least ``min_length`` characters
    and are within ``max_edits`` insertions, deletions and substitutions. The source is the earliest such line, which
    may itself be a repeat. Blank lines repeat nothing. The documents are read by the rules of `kerbline.llm`.
    """
    if not 0 <= max_edits < min_length:
        raise ValueError("max_edits must be at least 0 and less than min_length")
    lines = _lines(select_texts(docs))
    places = checkpoint(lines.drop("line"))
    near = _find_earlier_matches(lines.filter(length("line") >= min_length), max_edits)

    claims = places.withColumn("size", lit(1)).unionByName(
        near.withColumn("size", lit(0))
    )
    totals = claims.groupBy(*_FINGERPRINT_COLUMNS).agg(
        F.sum("size").alias("size"),
        F.min("place").alias("source"),
        count("*").alias("claims"),
    )
    repeated = Groups.of(totals.filter("claims > 1"), *_FINGERPRINT_COLUMNS).attach(
        places, spread_by="place"
    )
    return repeated.filter("source < place").select(
        "place.doc_id", "place.line_no", "source"
    )


def remove_lines(
    docs: DataFrame, lines: DataFrame, *, report_as: str | None = None
) -> DataFrame:
    """The documents with all their columns, and without the lines that ``doc_id`` and ``line_no`` name.

    A text that loses nothing is unchanged, null included; one that loses every line becomes empty. With ``report_as``
    a column of that name, replacing any there is, lists the other fields of each document's removed lines.
    """
    removal = struct(
        "line_no",
        *(name for name in lines.columns if name not in ("doc_id", "line_no")),
    )
    removed = lines.groupBy("doc_id").agg(
        sort_array(collect_list(removal)).alias("removed")
    )
    # Under numbered names, the documents' own columns cannot clash with those used here.
    numbered = {name: f"column_{at}" for at, name in enumerate(docs.columns)} | {
        "doc_id": "doc_id",
        "text": "text",
    }
    joined = (
        deduplicate_by_id(docs)
        .toDF(*numbered.values())
        .join(checkpoint(removed).hint("merge"), "doc_id", "left")
    )

    # Behind a generator, the text is split once and not again for every line.
    split = joined.withColumn(
        "lines", explode(array(when(isnotnull("removed"), F.split("text", "\n"))))
    )
    kept = array_except(sequence(lit(0), array_size("lines") - 1), "removed.line_no")
    columns = {name: col(number) for name, number in numbered.items()}
    columns["text"] = coalesce(
        array_join(transform(kept, lambda at: get("lines", at)), "\n"), "text"
    )
    if report_as:
        columns[report_as] = coalesce("removed", array())
    return split.select(*(column.alias(name) for name, column in columns.items()))


def is_blank(text: Column) -> Column:
    """Whether a text has nothing but ASCII white space."""
    return ltrim(text, lit(" \t\n\x0b\x0c\r")) == ""


def _lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "doc_id", posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(~is_blank(col("line"))).select(
        xxhash64("line").alias("line_key"),
        xxhash64(lit("check"), "line").alias("line_check"),
        struct("doc_id", "line_no").cast(_POSITION_TYPE).alias("place"),
        "line",
    )


def _find_earlier_matches(lines: DataFrame, max_edits: int) -> DataFrame:
    """Fingerprints of lines, each with the first ``place`` of an earlier, different line within reach."""
    entries = map_batches(
        lines.select("line_key", "line"),
        partial(_emit_index_entries, max_edits),
        _INDEX_ENTRY_SCHEMA,
    )
    members = checkpoint(_filter_matched_entries(entries))

    suspects = lookup_join(
        lines, members.select("line_key").distinct(), ["line_key"], "semi"
    )
    suspects = checkpoint(
        suspects.groupBy(*_FINGERPRINT_COLUMNS, "line").agg(
            F.min("place").alias("place")
        )
    )
    loads = suspects.select("line_key", load(octet_length("line")).alias("load"))
    members = checkpoint(members.join(loads.hint("merge"), "line_key"))

    buckets = _find_candidate_buckets(members)
    if buckets.largest > MEMBERS_PER_CHUNK:
        members = checkpoint(
            _split_skewed_buckets(
                buckets.attach(members, spread_by="line_key"), suspects, max_edits
            )
        )
        buckets = _find_candidate_buckets(members)
    tiles = assign_to_tiles(buckets.attach(members, spread_by="line_key"), "line_key")
    schema = f"line_key long, line_check long, place {_POSITION_TYPE}"
    return map_tiles(
        tiles.join(suspects.hint("merge"), "line_key"),
        partial(_verify_tiles, max_edits),
        schema,
    )


def _find_candidate_buckets(members: DataFrame) -> Groups:
    totals = members.groupBy("bucket").agg(
        count("*").alias("size"),
        F.sum(expr("if(active, load, 0)")).alias("active_load"),
        F.sum(expr("if(active, 0, load)")).alias("passive_load"),
    )
    return Groups.of(totals.filter("size > 1 AND active_load > 0"), "bucket")


def _split_skewed_buckets(
    members: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Divide the buckets that many lines of one template crowd, without parting any two that are within reach.

    Characters fall into ``2 * max_edits + 1`` classes, and an edit touches at most two. So similar lines have exactly
    the same characters in some class, and the crowd can be bucketed anew by each class in turn.
    """
    texts = lines.select("line_key", col("line").alias("text"))
    hashed = map_batches(
        texts,
        partial(_hash_character_classes, 2 * max_edits + 1),
        "line_key long, class_hashes array<long>",
    )
    divided = transform(
        "class_hashes",
        lambda characters, number: xxhash64("bucket", number, characters),
    )
    bucket = explode(
        when(col("size") > MEMBERS_PER_CHUNK, divided).otherwise(array("bucket"))
    )
    return members.join(hashed.hint("merge"), "line_key").select(
        "line_key", "active", "load", bucket.alias("bucket")
    )


def _hash_character_classes(classes: int, batches: Batches) -> Batches:
    for batch in chunk_text_batches(batches):
        characters, lines = _to_code_points(
            batch["text"].to_numpy(zero_copy_only=False)
        )
        sums = np.zeros(len(batch) * classes, np.int64)
        np.add.at(sums, lines * classes + characters % classes, mix64(characters))
        bounds = np.arange(len(batch) + 1) * classes
        yield pa.record_batch(
            {"line_key": batch["line_key"], "class_hashes": to_list_array(sums, bounds)}
        )


def _emit_index_entries(max_edits: int, batches: Batches) -> Batches:
    """A row for each segment, which is ``active``, and each probe of a batch's distinct lines."""
    for batch in batches:
        keys, firsts = np.unique(batch["line_key"].to_numpy(), return_index=True)
        lines = batch["line"].take(firsts).to_numpy(zero_copy_only=False)
        plans = [probes(len(line), max_edits) for line in lines]
        buckets = [
            xxh3_64_intdigest(line[start:stop], index)
            for line, plan in zip(lines, plans)
            for start, stop, index, _ in plan
        ]
        yield pa.record_batch(
            {
                "bucket": np.array(buckets, np.uint64).view(np.int64),
                "line_key": np.repeat(keys, [len(plan) for plan in plans]),
                "active": np.array(
                    [own for plan in plans for _, _, _, own in plan], bool
                ),
            }
        )


def _filter_matched_entries(entries: DataFrame) -> DataFrame:
    """One entry per line in each bucket that has several lines and a segment."""
    buckets = entries.groupBy("bucket").agg(
        expr("max(active) AND min(line_key) < max(line_key) AS shared")
    )
    matched = lookup_join(
        entries, buckets.filter("shared").select("bucket"), ["bucket"], "semi"
    )
    return matched.groupBy("bucket", "line_key").agg(F.max("active").alias("active"))


def _verify_tiles(max_edits: int, tiles: pa.RecordBatch) -> pa.RecordBatch:
    """For each line, the earliest line before it in its tiles that is within reach."""
    lines = tiles["line"].to_numpy(zero_copy_only=False)
    places = np.column_stack([field.to_numpy() for field in tiles["place"].flatten()])
    _, row_of_rank, ranks = np.unique(
        places, axis=0, return_index=True, return_inverse=True
    )
    histograms = _character_histograms(lines)
    sources = np.arange(len(row_of_rank))

    for left, right in iter_tile_pairs(tiles):
        # An edit changes at most two counts of a line's characters.
        close = (
            np.abs(histograms[left] - histograms[right]).view(np.uint8).sum(axis=1)
            <= 2 * max_edits
        )
        earlier, later = np.sort([ranks[left[close]], ranks[right[close]]], axis=0)
        order = np.lexsort([earlier, later])
        earlier, later = earlier[order], later[order]
        for start, stop in pairwise(find_run_offsets(later)):
            rank, partners = later[start], earlier[start:stop]
            for partner in partners[partners < sources[rank]]:
                if (
                    bounded_edit_distance(
                        lines[row_of_rank[rank]], lines[row_of_rank[partner]], max_edits
                    )
                    is not None
                ):
                    sources[rank] = partner
                    break

    found = sources < np.arange(len(sources))
    repeats = tiles.select(_FINGERPRINT_COLUMNS).take(row_of_rank[found])
    return repeats.append_column(
        "place", tiles["place"].take(row_of_rank[sources[found]])
    )


def _character_histograms(lines: np.ndarray) -> np.ndarray:
    """Each line's characters counted in a few bins, modulo 256."""
    characters, numbers = _to_code_points(lines)
    cells = numbers * _HISTOGRAM_BINS + characters % _HISTOGRAM_BINS
    return (
        np.bincount(cells, minlength=len(lines) * _HISTOGRAM_BINS)
        .astype(np.int8)
        .reshape(len(lines), -1)
    )


def _to_code_points(lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all lines, and for each the number of its line."""
    characters = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    return characters, offsets_to_parent_indices(
        lengths_to_offsets([len(line) for line in lines])
    )
