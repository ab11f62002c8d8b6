"""Tests for the command-line interface of the corpus jobs."""

import numpy as np

from kerbline.cli import build_parser, main
from kerbline.llm.__main__ import JOBS_BY_STAGE
from tests.llm.corpora import make_corpus


def test_cli_passes_options_to_job_and_saves_result(spark, data_dir, out_dir, encode):
    make_corpus(spark, ["red green", "blue"]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    main(
        f"training_sequences --data {data_dir} --end-id 9 --save {out_dir}".split(),
        build_parser(JOBS_BY_STAGE),
    )
    (sequence,) = spark.read.parquet(out_dir).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *encode("red green"),
        9,
        *encode("blue"),
        9,
    ]
