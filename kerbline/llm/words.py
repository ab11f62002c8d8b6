"""Vectorized word splitting for batches of texts, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from kerbline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    mix64,
    concat_ranges,
    slice_by_weight,
)
from kerbline.llm.execution import Batches

# The intermediate arrays for a chunk use about 20 times its size in memory.
CHUNK_BYTES = 4 * 2**20

_BLOCK_BYTES = 8
_LONG_WORD_BYTES = 32
_BLOCK_MASKS = np.array(
    [256**size - 1 for size in range(_BLOCK_BYTES + 1)], np.uint64
).view(np.int64)
_LENGTH_FACTOR = 0x2545F4914F6CDD1D


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts: text ``i`` is ``spellings[codes[bounds[i]:bounds[i + 1]]]``."""

    spellings: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray


def chunk_text_batches(batches: Batches, chunk_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches into chunks with a bounded total ``text`` size. Individual texts are never split."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[row_slice]


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(
    data: np.ndarray, text_offsets: np.ndarray, also_at: np.ndarray | None = None
) -> TokenizedTexts:
    """Split UTF-8 texts on ASCII whitespace and before each byte position in ``also_at``."""
    space_mask = is_space(data)
    is_start = np.append(True, space_mask)
    is_start[text_offsets] = True
    if also_at is not None:
        is_start[also_at] = True
    is_start[:-1] &= ~space_mask
    word_offsets = np.flatnonzero(is_start)

    # Trim trailing whitespace only after dictionary encoding to avoid copying the text.
    untrimmed_words = to_binary_array(data, word_offsets).dictionary_encode()
    words = pc.ascii_rtrim_whitespace(
        untrimmed_words.dictionary.view(pa.string())
    ).dictionary_encode()
    codes = words.indices.to_numpy()[untrimmed_words.indices.to_numpy()]
    return TokenizedTexts(
        words.dictionary, codes, np.searchsorted(word_offsets[:-1], text_offsets)
    )


def split_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split the texts on ASCII whitespace."""
    return split_words(*get_bytes_and_offsets(pc.ascii_lower(texts)))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values)).view(
        np.int64
    )


def hash_lowercase_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, as defined by `split_lowercase_words`, and the per-text offsets.

    This is much cheaper than materializing the words as strings.
    """
    data, text_offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    in_word = ~is_space(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    lengths = np.flatnonzero(in_word & is_boundary[1:]) + 1 - starts

    blocks = np.ndarray(len(data), "<i8", np.pad(data, (0, _BLOCK_BYTES)), strides=(1,))
    hashes = lengths * _LENGTH_FACTOR
    pending = slice(None)
    for offset in range(0, _LONG_WORD_BYTES, _BLOCK_BYTES):
        masks = _BLOCK_MASKS.take(lengths[pending] - offset, mode="clip")
        hashes[pending] = mix64(
            hashes[pending] ^ (blocks[starts[pending] + offset] & masks)
        )
        pending = np.flatnonzero(lengths > offset + _BLOCK_BYTES)
    pending_lengths = lengths[pending]
    hashes[pending] = hash_strings(
        to_binary_array(
            data[concat_ranges(starts[pending], pending_lengths)],
            lengths_to_offsets(pending_lengths),
        )
    )
    return hashes, np.searchsorted(starts, text_offsets)
