"""Pack tokenized documents into fixed-length training sequences, splitting only documents that are too long."""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from kerbline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
)
from kerbline.llm.bin_packing import best_fit_decreasing, improve_by_swaps
from kerbline.llm.corpus import select_texts
from kerbline.llm.execution import (
    Batches,
    checkpoint,
    checkpoint_with_metrics,
    map_batches,
    map_groups,
)
from kerbline.llm.tokenizing import broadcast_tokenizer, encode_chunks

PIECES_PER_GROUP = 16_384

_PLACEMENT_SCHEMA = "doc_id long, piece int, length long, group long, sequence_id long, offset long, in_lightest boolean"
_PIECE_SORT_KEYS = [("doc_id", "ascending"), ("piece", "ascending")]


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, *, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the tokens into pieces that fit in a sequence.

    Only documents longer than a sequence are split, into full-length pieces and a remainder; an empty text yields just
    ``end_id``. Each row has ``doc_id``, ``piece`` (zero-based), ``start`` (the token offset in the document),
    ``length``, and ``ids`` as little-endian unsigned 32-bit integers. Input documents follow the conventions in
    `kerbline.llm`.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token")
    split_batches = partial(
        _tokenize_and_split,
        broadcast_tokenizer(docs.sparkSession, tokenizer_file),
        end_id,
        sequence_length,
    )
    return map_batches(
        select_texts(docs),
        split_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    *,
    sequence_length: int = 2048,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, heuristically minimizing the sequence count.

    Pieces are hash-partitioned on ``doc_id`` and ``piece`` into groups of about ``pieces_per_group``, so each group is
    a representative sample of lengths. Each group is packed with best-fit decreasing and refined by swaps between its
    underfilled sequences, using only ids and lengths. The least-filled sequences of several groups are then repacked
    together, level by level, so that groups do not each leave a half-empty sequence. Ties are broken by id, so the
    result is independent of input partitioning. Sequence ids are not contiguous.
    """
    pieces, (num_pieces, max_length) = checkpoint_with_metrics(
        pieces.drop("sequence_id", "offset"), "count(*)", "max(length)"
    )
    if num_pieces and max_length > sequence_length:
        raise ValueError(
            f"A piece of {max_length} tokens does not fit a sequence of {sequence_length}"
        )
    groups = max(1, math.ceil(num_pieces / pieces_per_group))
    grouped_pieces = pieces.select(
        "doc_id",
        "piece",
        "length",
        pmod(xxhash64("doc_id", "piece"), groups).alias("group"),
    )
    placements = map_groups(
        grouped_pieces,
        ["group"],
        partial(_pack_group, sequence_length, groups),
        _PLACEMENT_SCHEMA,
    )

    finalized = []
    fan_in = max(2, pieces_per_group // sequence_length)
    while groups > 1:
        placements = checkpoint(placements)
        groups = math.ceil(groups / fan_in)
        finalized.append(placements.filter("NOT in_lightest"))
        least_filled = placements.filter("in_lightest").withColumn(
            "group", col("group") % groups
        )
        placements = map_groups(
            least_filled,
            ["group"],
            partial(_refine_group_packing, sequence_length),
            _PLACEMENT_SCHEMA,
        )
    placements = reduce(DataFrame.union, finalized, placements).select(
        "doc_id", "piece", "sequence_id", "offset"
    )
    return pieces.join(placements.hint("merge"), ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        "length",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def _tokenize_and_split(
    tokenizer: Broadcast, end_id: int, sequence_length: int, batches: Batches
) -> Batches:
    for doc_ids, tokens, doc_token_offsets in encode_chunks(
        tokenizer.value, end_id, batches
    ):
        doc_piece_offsets = lengths_to_offsets(
            -(-np.diff(doc_token_offsets) // sequence_length)
        )
        doc_indices = offsets_to_parent_indices(doc_piece_offsets)
        piece_numbers = np.arange(len(doc_indices)) - doc_piece_offsets[doc_indices]
        piece_token_offsets = np.append(
            doc_token_offsets[doc_indices] + piece_numbers * sequence_length,
            len(tokens),
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[doc_indices],
                "piece": piece_numbers.astype(np.int32),
                "start": piece_numbers * sequence_length,
                "length": np.diff(piece_token_offsets),
                "ids": to_binary_array(tokens, piece_token_offsets),
            }
        )


def _pack_group(sequence_length: int, groups: int, pieces: pa.Table) -> pa.Table:
    pieces = pieces.sort_by(_PIECE_SORT_KEYS)
    sequence_ids = (
        best_fit_decreasing(pieces["length"].to_numpy(), sequence_length) * groups
        + pieces["group"]
    )
    return _refine_group_packing(
        sequence_length, pieces.append_column("sequence_id", [sequence_ids])
    )


def _refine_group_packing(sequence_length: int, pieces: pa.Table) -> pa.Table:
    """Improve a packing by swaps and compute piece offsets. The remaining sequences reuse existing sequence ids."""
    pieces = pieces.sort_by(_PIECE_SORT_KEYS)
    lengths = pieces["length"].to_numpy()
    sequence_ids, bins = np.unique(
        pieces["sequence_id"].to_numpy(), return_inverse=True
    )
    bins = improve_by_swaps(lengths, bins, sequence_length)

    order = np.argsort(bins, kind="stable")
    bins = bins[order]
    piece_starts = lengths_to_offsets(lengths[order])
    sequence_starts = piece_starts[find_run_offsets(bins)]
    return pa.table(
        {
            **{
                name: pieces[name].take(order)
                for name in ("doc_id", "piece", "length", "group")
            },
            "sequence_id": sequence_ids[bins],
            "offset": piece_starts[:-1] - sequence_starts[bins],
            "in_lightest": bins == np.diff(sequence_starts).argmin(),
        }
    )
