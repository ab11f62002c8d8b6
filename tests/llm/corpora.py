"""Small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    active bucket component_id count directory edits ids kept kind label length licence line line_no lines node own
    piece place removed row rows salt score shingles size source start term toxic weight words a.b
""".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


PLAIN_TEXT = generate_text(random.Random(1), 40)
# Exceeds the text chunk size and contains one word longer than a training sequence.
LONG_TEXT = (
    "\n".join(generate_text(random.Random(seed), 10_000) for seed in range(100, 180))
    + " "
    + "ab" * 5000
)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, PLAIN_TEXT),
    (5, PLAIN_TEXT),
    (6, "one of two texts"),
    (6, "the greater of two texts"),
    (6, None),
    (None, "a row without an id"),
    (-(2**63), PLAIN_TEXT),
    (2**63 - 1, "中文 😀 \x00"),
]
# The text every operator should see for each doc_id after null handling and deduplication.
EDGE_CASE_TEXTS = {
    doc_id: text or "" for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
} | {6: "the greater of two texts"}


def make_corpus(
    spark: SparkSession, texts: Sequence[str | None] | Mapping[int, str | None]
) -> DataFrame:
    """Create a corpus with three partitions, using the given IDs or sequential IDs starting at 0."""
    return make_corpus_from_rows(
        spark, list(texts.items() if isinstance(texts, Mapping) else enumerate(texts))
    )


def make_corpus_from_rows(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    ids, texts = ([row[column] for row in rows] for column in (0, 1))
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit(name if index % 2 else None).cast("string")
        for index, name in enumerate(CONFLICTING_COLUMN_NAMES)
    }
    return df.withColumns({**extra_columns, "tags": create_map(lit("a"), lit(1))})


def collect_by_id(data: DataFrame | pa.Table, key: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict mapping each ID to its remaining columns, asserting that IDs are unique."""
    rows = (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()
    rows_by_id = {row.pop(key): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def folded_words(text: str) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower())


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
