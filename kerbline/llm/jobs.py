"""Jobs that run each operator with its production settings on the full tables of a data directory.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding).
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    crc32,
    lit,
    size,
    sort_array,
    zeroifnull,
)

from kerbline.llm.arrays import to_binary_array, lengths_to_offsets
from kerbline.llm.corpus import is_in_fold, read_table, select_texts
from kerbline.llm.decontamination import find_contamination
from kerbline.llm.execution import Batches, map_batches
from kerbline.llm.licences import scan_licences
from kerbline.llm.near_duplicates import find_near_duplicates
from kerbline.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from kerbline.llm.repeated_lines import find_repeated_lines, remove_lines
from kerbline.llm.similar_vectors import find_similar_vectors
from kerbline.llm.suffix_tree import fit_suffix_tree
from kerbline.llm.surrogates import replace_personal_data
from kerbline.llm.token_files import read_token_files, write_token_files
from kerbline.llm.tokenizing import TOKEN_ID, default_tokenizer_file
from kerbline.llm.toxicity import fit_toxicity
from kerbline.sources.folders import resolve_output_dir, join_path

log = logging.getLogger(__name__)

# Spark redacts config values from logs when the key contains "secret".
SURROGATE_KEY_CONF = "spark.kerbline.surrogateSecret"
_DEMO_KEY = "a public key, for trials only"


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a suffix tree trained on 90% of them, flagging the rest as ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_in_fold(0, 10)
    model = fit_suffix_tree(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, marking the smallest id in each cluster as kept."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, matching benchmark ``item_ids`` and maximum ``containment``."""
    docs = read_table(spark, data_dir, "documents")
    pairs = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    matches_by_doc = pairs.groupBy("doc_id").agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    return (
        select_texts(docs)
        .join(matches_by_doc.hint("merge"), "doc_id", "left")
        .select(
            "doc_id",
            col("item_ids").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            zeroifnull("containment").alias("containment"),
        )
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, reporting them and their sources in ``removed_lines``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = remove_lines(docs, find_repeated_lines(docs), report_as="removed_lines")
    return cleaned.withColumn("n_removed", size("removed_lines"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens; see `packing_plan`."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def training_sequences(
    spark: SparkSession, data_dir: str, *, end_id: int = 0, length: int = 2048
) -> DataFrame:
    """Return the packed sequences with their token ids and the documents each contains."""
    docs = read_table(spark, data_dir, "documents")
    pieces = split_into_pieces(
        docs, default_tokenizer_file(), end_id=end_id, sequence_length=length
    )
    return assemble_sequences(pack_pieces(pieces, sequence_length=length))


def file_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence. This job also requires a ``path`` column in the table."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data in each document with surrogates, using the secret key set in `SURROGATE_KEY_CONF`."""
    key = spark.conf.get(SURROGATE_KEY_CONF, _DEMO_KEY)
    if key == _DEMO_KEY:
        log.warning(
            "%s is not set, so anyone can test a guess of what a surrogate stands for",
            SURROGATE_KEY_CONF,
        )
    pseudonymized = replace_personal_data(
        read_table(spark, data_dir, "documents"), key.encode()
    )
    return pseudonymized.withColumn("n_replaced", size("replaced"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and extract its offending sentences; see `toxicity_scores`."""
    return toxicity_scores(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's number of neighbours with cosine similarity of at least 0.9, and its cluster."""
    return find_similar_vectors(read_table(spark, data_dir, "embeddings"))


def export_token_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ``token_files`` store, then read it back and return each document's offset and checksum."""
    path = join_path(resolve_output_dir(spark, out_dir), "token_files")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        default_tokenizer_file(),
        end_id=1,
    )
    stored = read_token_files(spark, path)
    return _with_checksum(
        map_batches(
            stored,
            _serialize_token_ids,
            "doc_id long, start long, n_tokens long, ids binary",
        )
    )


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents with a model trained on 75% of the labels; the rest are ``held_out`` for evaluation."""
    held_out = is_in_fold(2, 4)
    scores = fit_toxicity(docs, labels.filter(~held_out)).score(docs)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "offending"
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum in place of its token ids."""
    return pack_pieces(
        _with_checksum(split_into_pieces(docs, default_tokenizer_file(), end_id=0))
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")


def _serialize_token_ids(batches: Batches) -> Batches:
    for batch in batches:
        ids = batch["ids"]
        serialized = to_binary_array(
            ids.flatten().to_numpy().astype(TOKEN_ID),
            lengths_to_offsets(ids.value_lengths().to_numpy()),
        )
        yield batch.drop_columns("ids").append_column("ids", serialized)
