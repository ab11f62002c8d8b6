"""Finding benchmark items inside documents, by size-partitioned MinHash and exact containment. No Python in tasks.

MinHash estimates Jaccard similarity, which is next to nothing between a short item and a long document that quotes
it. As in LSH Ensemble (Zhu et al., 2016), bounds on the sizes of the sets turn a containment threshold into a Jaccard
threshold that MinHash can serve. Documents are cut into windows of a bounded number of shingles, items are
partitioned by size, and each partition is indexed with as many one-row bands as its smallest size needs.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    ceil,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    log2,
    lower,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

from kerbline.llm.corpus import select_texts
from kerbline.llm.execution import checkpoint, checkpoint_with_metrics
from kerbline.operators.joins import lookup_join

WINDOW_SHINGLES = 16


@dataclass(frozen=True)
class ContainmentConfig:
    """When a document holds an item, and how hard to look for it.

    It does if it has at least the share ``threshold`` of the item's distinct ``shingle_words``-word shingles. The
    search misses a document at the threshold with probability below ``miss_rate``, and a full quotation far less often.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "The threshold and the miss rate must lie between 0 and 1, and a shingle needs a word"
            )

    def bands(self, smallest_size: Column) -> Column:
        """The bands for a partition whose items have at least so many shingles.

        An item collides with a window as often as their Jaccard similarity says. Over all windows of a document that
        adds up to at least the bound below, wherever in the document the item's shingles lie.
        """
        collision = (
            self.threshold * smallest_size / (smallest_size + WINDOW_SHINGLES - 1)
        )
        return ceil(math.log(self.miss_rate) / log1p(-collision)).cast("int")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """``doc_id``, ``item_id``, ``shared_shingles`` and ``containment`` for each document and item that it holds.

    Words are runs of letters and digits in lower case, so case, punctuation and line breaks do not hide an item. An
    item shorter than a shingle is one shingle, held by any document that has its words in a row. An item without
    words or without an ``item_id`` is found nowhere; of several texts under one id, the best match counts. The
    documents are read by the rules of `kerbline.llm`.
    """
    texts = select_texts(docs)
    is_short = f"n_words < {containment.shingle_words}"
    all_sets, (most_bands, short_lengths) = checkpoint_with_metrics(
        _build_item_shingle_sets(items, containment),
        f"coalesce(max(if({is_short}, NULL, bands)), 1)",
        f"concat_ws(' ', collect_set(if({is_short}, string(n_words), NULL)))",
    )
    item_sets = all_sets.filter(f"NOT {is_short}")

    signatures = _compute_window_signatures(
        _with_shingles(texts, containment.shingle_words), most_bands
    )
    collisions = lookup_join(signatures, _build_band_index(item_sets), ["band_key"])
    candidates = checkpoint(collisions.select("doc_id", "item_key").distinct())

    suspects = lookup_join(
        texts, candidates.select("doc_id").distinct(), ["doc_id"], "semi"
    )
    present = _with_shingles(suspects, containment.shingle_words).select(
        "doc_id", explode(array_distinct("shingles")).alias("shingle")
    )
    item_shingles = item_sets.select(
        "item_key", "item_id", "size", explode("shingles").alias("shingle")
    )
    wanted = lookup_join(candidates, item_shingles, ["item_key"])
    shared = wanted.join(present.hint("merge"), ["doc_id", "shingle"]).groupBy(
        "doc_id", "item_id", "item_key", "size"
    )
    counts = shared.count()
    if short_lengths:
        lengths = sorted(map(int, short_lengths.split()))
        counts = counts.unionByName(
            _match_short_items(texts, all_sets.filter(is_short), lengths)
        )

    match = struct(
        (col("count") / col("size")).alias("containment"),
        col("count").alias("shared_shingles"),
    )
    best = counts.groupBy("doc_id", "item_id").agg(F.max(match).alias("match"))
    held = best.filter(col("match.containment") >= containment.threshold)
    return held.select(
        "doc_id", "item_id", "match.shared_shingles", "match.containment"
    )


def _match_short_items(
    texts: DataFrame, item_sets: DataFrame, lengths: list[int]
) -> DataFrame:
    """The items shorter than a shingle in each document, by an exact join on its word runs of just their lengths."""
    runs = array_distinct(concat(*map(_shingle_hashes, lengths)))
    present = _with_word_hashes(texts).select("doc_id", explode(runs).alias("shingle"))
    wanted = item_sets.select(
        "item_id", "item_key", "size", explode("shingles").alias("shingle")
    )
    return (
        lookup_join(present, wanted, ["shingle"])
        .drop("shingle")
        .withColumn("count", lit(1))
    )


def _with_word_hashes(rows: DataFrame) -> DataFrame:
    """Replace ``text`` with ``words``, their hashes in order, leaving out the texts without any."""
    words = array_remove(F.split(lower("text"), r"[^\p{L}\p{M}\p{N}]+"), "")
    # Behind a generator, the words are computed once and not again for the filter and for every shingle.
    split = rows.select(
        "*",
        explode(array(transform(words, lambda word: xxhash64(word)))).alias("words"),
    )
    return split.filter(size("words") > 0).drop("text")


def _shingle_hashes(shingle_words: int) -> Column:
    """The hashes of the runs of so many ``words``, in order. Fewer words than that are one run."""
    starts = sequence(lit(0), greatest(size("words") - shingle_words, lit(0)))
    return transform(
        starts,
        lambda at: xxhash64(
            *(get("words", at + step) for step in range(shingle_words))
        ),
    )


def _with_shingles(rows: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with ``shingles`` and ``n_words``, leaving out the texts without words."""
    shingled = _with_word_hashes(rows).withColumn(
        "shingles", explode(array(_shingle_hashes(shingle_words)))
    )
    return shingled.withColumn("n_words", size("words")).drop("words")


def _build_item_shingle_sets(
    items: DataFrame, containment: ContainmentConfig
) -> DataFrame:
    """The items' shingle sets, with the bands of their size partition. A partition spans one power of two."""
    distinct = (
        items.select("item_id", "text")
        .dropna()
        .distinct()
        .withColumn("item_key", xxhash64("item_id", "text"))
    )
    sets = _with_shingles(distinct, containment.shingle_words).withColumn(
        "shingles", array_distinct("shingles")
    )
    smallest_size = F.pow(2, floor(log2(size("shingles"))))
    return sets.withColumns(
        {"size": size("shingles"), "bands": containment.bands(smallest_size)}
    )


def _build_band_index(item_sets: DataFrame) -> DataFrame:
    banded = item_sets.withColumn("band", explode(sequence(lit(0), col("bands") - 1)))
    factor = _band_multiplier(col("band"))
    minimum = array_min(
        transform("shingles", lambda shingle: _permute_hash(shingle, factor))
    )
    return banded.select("item_key", minimum.alias("band_key"))


def _compute_window_signatures(docs: DataFrame, bands: int) -> DataFrame:
    """A ``band_key`` for each window and band. Spelt out shingle by shingle, the minimum runs as generated code."""
    starts = sequence(lit(1), size("shingles"), lit(WINDOW_SHINGLES))
    cut = transform(starts, lambda start: F.slice("shingles", start, WINDOW_SHINGLES))
    names = [f"shingle_{place}" for place in range(WINDOW_SHINGLES)]
    windows = docs.select("doc_id", explode(cut).alias("window")).select(
        "doc_id",
        *(get("window", place).alias(name) for place, name in enumerate(names)),
    )
    banded = windows.withColumn(
        "factor",
        explode(array(*(_band_multiplier(lit(band)) for band in range(bands)))),
    )
    minimum = least(*(_permute_hash(col(name), col("factor")) for name in names))
    return banded.select("doc_id", minimum.alias("band_key"))


def _band_multiplier(band: Column) -> Column:
    """An odd 32-bit number that defines a band's order of the shingles."""
    return shiftrightunsigned(xxhash64(band), 32).bitwiseOR(1)


def _permute_hash(shingle: Column, factor: Column) -> Column:
    """A one-to-one rehash that scrambles the high half of a hash by its low half, and cannot overflow."""
    return shiftleft(shingle.bitwiseAND(0x7FFFFFFF) * factor, 32).bitwiseXOR(shingle)
