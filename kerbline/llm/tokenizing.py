"""Encode texts to token ids using a tokenizer file from the ``tokenizers`` library."""

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kerbline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from kerbline.llm.execution import Batches
from kerbline.llm.words import split_words, chunk_text_batches

TOKEN_ID = np.dtype("<u4")
DEFAULT_TOKENIZER = "word_bpe_49k.json"
REMEMBERED_WORDS = 1_500_000

_WORDS_PER_BATCH = 200

# Synthetic text that covers every kind of word boundary.
_PROBE_TEXT = "  It's one,two.  Three...\tFOUR, (five)\r\n\nof the 6.5\x0bnaïve\x0cend.) e.g.,'ll a,b \n"
_PROBE_WORDS = [
    "a",
    "I",
    "the",
    "The",
    "THE",
    "camelCase",
    "s",
    "ll",
    ascii_letters,
    ascii_letters[::-1] * 5,
]


def default_tokenizer_file() -> str:
    """Return the path to `DEFAULT_TOKENIZER` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast the tokenizer definition so executors do not need the file. Its size is bounded by the vocabulary."""
    return spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )


def encode_chunks(
    definition: str, end_id: int, batches: Batches
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the document ids, token ids and offsets for each chunk, appending ``end_id`` to every document."""
    encoder = _get_encoder(definition)
    for chunk in chunk_text_batches(batches):
        tokens, offsets = encoder.encode(chunk["text"])
        yield chunk["doc_id"].to_numpy(), np.insert(
            tokens, offsets[1:], end_id
        ), offsets + np.arange(len(offsets))


class Encoder:
    """A tokenizer wrapper with special tokens, padding and truncation disabled.

    Many tokenizers drop whitespace and never merge across it, or between a letter and a period or comma. If a probe
    text confirms this behavior, each distinct word is encoded once and cached, which is many times faster. If the
    tokenizer's only preprocessing of ASCII alphabetic words is lowercasing, those words go directly to its model.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._folds_plain_words = _folds_plain_words(self._tokenizer)
        self._known = self._encode_words(pa.array([], pa.string()))
        self._uses = np.zeros(0, np.float32)
        probe = pa.array([_PROBE_TEXT])
        self.encodes_by_word = np.array_equal(
            self._by_word(probe)[0], self._by_text(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        return self._by_word(texts) if self.encodes_by_word else self._by_text(texts)

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        tokens = [np.array(encoding.ids, TOKEN_ID) for encoding in encodings]
        return np.concatenate(tokens), lengths_to_offsets([len(ids) for ids in tokens])

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_bytes_and_offsets(texts)
        before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
        split_positions = (
            before_punct[
                (data[before_punct] >= ord("a")) & (data[before_punct] <= ord("z"))
            ]
            + 1
        )
        words = split_words(data, offsets, also_at=split_positions)
        vocab = words.spellings
        normalized = pc.if_else(
            self._is_plain(vocab), pc.ascii_lower(vocab), vocab
        ).dictionary_encode()
        tokens, word_offsets = get_bytes_and_offsets(
            self._recall(normalized.dictionary).take(
                normalized.indices.take(words.codes)
            )
        )
        return tokens.view(TOKEN_ID), word_offsets[words.bounds] // TOKEN_ID.itemsize

    def _is_plain(self, words: pa.StringArray) -> pa.BooleanArray:
        return pc.and_(pc.ascii_is_alpha(words), self._folds_plain_words)

    def _recall(self, words: pa.StringArray) -> pa.BinaryArray:
        """Look up the tokens of distinct words in the cache, encoding and caching any misses."""
        if len(self._known) > REMEMBERED_WORDS:
            self._forget_rare_words()
        indices = pc.index_in(self._known["word"], value_set=words)
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)

        is_hit = indices.is_valid()
        token_tables = [
            self._known.filter(is_hit),
            self._encode_words(words.take(miss_indices)),
        ]
        self._known = pa.concat_tables([self._known, token_tables[1]])
        self._uses = np.append(
            self._uses + is_hit.to_numpy(), np.ones(len(miss_indices), np.float32)
        )
        order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return pa.concat_tables(token_tables)["tokens"].combine_chunks().take(order)

    def _forget_rare_words(self) -> None:
        """Evict the words used by the fewest chunks. Usage counts decay so the cache adapts to a changing corpus."""
        keep_mask = np.zeros(len(self._uses), bool)
        keep_mask[np.argsort(self._uses)[-(REMEMBERED_WORDS // 2) :]] = True
        self._known, self._uses = (
            self._known.filter(keep_mask).combine_chunks(),
            self._uses[keep_mask] / 2,
        )

    def _encode_words(self, words: pa.StringArray) -> pa.Table:
        is_plain = self._is_plain(words).to_numpy(zero_copy_only=False)
        plain_indices = np.flatnonzero(is_plain)
        other_indices = np.flatnonzero(~is_plain)
        tokens = pa.concat_arrays(
            [
                self._by_model(words.take(plain_indices)),
                self._by_tokenizer(words.take(other_indices)),
            ]
        )
        return pa.table(
            {
                "word": words,
                "tokens": tokens.take(
                    np.argsort(np.concatenate([plain_indices, other_indices]))
                ),
            }
        )

    def _by_model(self, words: pa.StringArray) -> pa.BinaryArray:
        ids, offsets = [], [0]
        for tokens in map(
            self._tokenizer.model.tokenize, words.to_numpy(zero_copy_only=False)
        ):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return to_binary_array(np.array(ids, TOKEN_ID), np.array(offsets))

    def _by_tokenizer(self, words: pa.StringArray) -> pa.BinaryArray:
        tokens = [pa.array([], pa.binary())]
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_BATCH):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            tokens.append(
                to_binary_array(
                    np.array(encoding.ids, TOKEN_ID), lengths_to_offsets(lengths)
                )
            )
        return pa.concat_arrays(tokens)


def _folds_plain_words(tokenizer: Tokenizer) -> bool:
    """Check whether encoding an ASCII alphabetic word is equivalent to passing it to the model in lowercase."""
    if any(
        re.fullmatch(r"\w+", token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return False
    model_token_ids = [
        [token.id for token in tokenizer.model.tokenize(word.lower())]
        for word in _PROBE_WORDS
    ]
    return model_token_ids == [
        tokenizer.encode(word, add_special_tokens=False).ids for word in _PROBE_WORDS
    ]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return the per-worker encoder, so all tasks on a worker share its word cache."""
    return Encoder(definition)
