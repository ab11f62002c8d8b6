"""Test that token files round-trip exactly and that their ORC indexes enable data skipping."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException

from kerbline.llm.jobs import export_token_files
from kerbline.llm.token_files import OrcLayout, read_token_files, write_token_files
from kerbline.llm.tokenizing import default_tokenizer_file
from kerbline.session import session_settings
from tests.llm.corpora import collect_by_id, make_corpus, words


def concatenate_tokens(tokens_by_doc):
    expected, start = {}, 0
    for doc_id, ids in sorted(tokens_by_doc.items()):
        expected[doc_id] = {"start": start, "n_tokens": len(ids) + 1, "ids": [*ids, 1]}
        start += len(ids) + 1
    return expected


def count_scanned_rows(df):
    """Return the number of rows output by the file scan of an already executed DataFrame."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_sample_documents_round_trip_through_multiple_files(
    spark, sample_dir, out_dir, encode
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_by_id(export_token_files(spark, sample_dir, out_dir))
    documents = collect_by_id(pq.read_table(f"{sample_dir}/documents.parquet"))
    expected = concatenate_tokens(
        {doc_id: encode(row["text"]) for doc_id, row in documents.items()}
    )
    for row in expected.values():
        row["ids_crc32"] = zlib.crc32(np.array(row.pop("ids"), "<u4"))
    assert actual == expected

    files = sorted(Path(out_dir, "token_files", "documents").glob("*.orc"))
    assert len(files) > 1
    assert [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ] == sorted(documents)


def test_stripes_are_read_in_parallel_and_row_groups_are_skipped(
    spark, out_dir, encode
):
    rng = random.Random(4)
    vocabulary = words(rng, 2000)
    texts = {2 * i: " ".join(rng.choices(vocabulary, k=30)) for i in range(8000)}
    layout = OrcLayout(stripe_bytes=2**17, row_group_documents=1000)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(
            make_corpus(spark, texts),
            out_dir,
            default_tokenizer_file(),
            end_id=1,
            layout=layout,
        )
    (orc_file,) = map(orc.ORCFile, Path(out_dir, "documents").glob("*.orc"))
    assert orc_file.nstripes > 2 and (
        orc_file.row_index_stride,
        orc_file.file_version,
    ) == (1000, "0.12")

    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "64k",
        },
    ):
        partition_ids_df = (
            read_token_files(spark, out_dir)
            .selectExpr("spark_partition_id()")
            .distinct()
        )
        assert partition_ids_df.count() == orc_file.nstripes
        present_df, absent_df = (
            read_token_files(spark, out_dir, [doc_id]) for doc_id in (5000, 5001)
        )
        assert [row.ids for row in present_df.collect()] == [[*encode(texts[5000]), 1]]
        assert 0 < count_scanned_rows(present_df) <= 1000
        # This ID falls within a row group's min/max range, so only the Bloom filter can rule it out.
        assert not absent_df.collect() and count_scanned_rows(absent_df) == 0


def test_edge_case_rows(spark, odd_docs, odd_tokens, out_dir):
    write_token_files(odd_docs, out_dir, default_tokenizer_file(), end_id=1)
    assert collect_by_id(read_token_files(spark, out_dir)) == concatenate_tokens(
        odd_tokens
    )


def test_allows_empty_store_but_rejects_overwrite_and_incomplete_output(
    spark, no_docs, out_dir
):
    write_token_files(no_docs, out_dir, default_tokenizer_file(), end_id=1)
    assert read_token_files(spark, out_dir).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(no_docs, out_dir, default_tokenizer_file(), end_id=1)
    Path(out_dir, "shards", "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, out_dir)
