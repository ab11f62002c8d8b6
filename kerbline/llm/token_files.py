"""Store a tokenized corpus as ORC files that support parallel scans and lookups by document id.

A store is a directory with two ORC tables:

``documents``
    One row per document, sorted by ``doc_id`` within and across files, with its ``shard`` (one per file), the
    ``offset`` of its first token in that shard, ``n_tokens`` and ``ids``. Integers are run-length encoded. Spark reads
    each stripe in a separate task, and skips stripes and row groups using min/max statistics and Bloom filters.
``shards``
    One row per shard, with ``shard_start``, the total token count of all earlier shards. This table is written last,
    so its presence marks the store as complete.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, zeroifnull

from kerbline.llm.arrays import to_list_array
from kerbline.llm.corpus import select_texts
from kerbline.llm.execution import Batches, map_batches
from kerbline.llm.tokenizing import broadcast_tokenizer, encode_chunks
from kerbline.operators.joins import lookup_join
from kerbline.sources.folders import is_write_complete, join_path

_DOCUMENT_FIELDS = "doc_id long, offset long, n_tokens long, ids array<int>"
_SHARD_FIELDS = "shard int, shard_start long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC layout settings. A stripe is read by one task, and a row group is the smallest unit that can be skipped."""

    stripe_bytes: int = 16 * 2**20
    row_group_documents: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        return {
            "compression": self.compression,
            # Format version 0.12 uses the more compact RLEv2 integer encoding.
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": "1000",
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.row_group_documents),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Write each document's tokens, followed by ``end_id``, to a new store. Fails if the store already exists.

    An empty text is encoded as just ``end_id``. Texts are sorted before tokenization because the tokens are larger,
    and each text is encoded only once. Documents are read using the input conventions of `kerbline.llm`.
    """
    spark = docs.sparkSession
    sorted_texts = (
        select_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    encode = partial(_encode_shard, broadcast_tokenizer(spark, tokenizer_file), end_id)
    encoded = map_batches(sorted_texts, encode, _DOCUMENT_FIELDS).withColumn(
        "shard", spark_partition_id()
    )
    encoded.write.options(**layout.options()).orc(join_path(path, "documents"))

    # An unpartitioned window is safe here because there is only one row per file.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_sizes = (
        _read_documents(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    shard_starts = shard_sizes.select(
        "shard", zeroifnull(F.sum("tokens").over(preceding_shards)).alias("shard_start")
    )
    shard_starts.write.orc(join_path(path, "shards"))


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids`` from a store.

    ``doc_ids``, or any later filter on ``doc_id``, is pushed down so that only row groups that may match are read.
    """
    if not is_write_complete(spark, join_path(path, "shards")):
        raise FileNotFoundError(f"{path} is missing or was not written completely")
    documents = _read_documents(spark, path)
    if doc_ids is not None:
        documents = documents.filter(col("doc_id").isin(list(doc_ids)))
    joined = lookup_join(
        documents,
        spark.read.schema(_SHARD_FIELDS).orc(join_path(path, "shards")),
        ["shard"],
    )
    return joined.select(
        "doc_id", (col("shard_start") + col("offset")).alias("start"), "n_tokens", "ids"
    )


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_DOCUMENT_FIELDS}, shard int").orc(
        join_path(path, "documents")
    )


def _encode_shard(tokenizer: Broadcast, end_id: int, batches: Batches) -> Batches:
    tokens_written = 0
    for doc_ids, tokens, offsets in encode_chunks(tokenizer.value, end_id, batches):
        ids = to_list_array(tokens.astype(np.int32), offsets)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ids,
            }
        )
        tokens_written += len(tokens)
