"""Detect each file's licence from its text, falling back to its parent directories. Uses no Python UDFs.

Passages are matched to licence templates by cosine similarity of sparse TF-IDF vectors, with document frequencies
computed over all files. Prefix filtering prunes most passages before vectorization: a passage that contains none of a
template's rarest terms (its prefix terms) cannot reach the threshold.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc_nulls_last,
    exists,
    explode,
    from_json,
    greatest,
    lit,
    log,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    split,
    sqrt,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from kerbline.llm.corpus import deduplicate_by_id
from kerbline.llm.execution import checkpoint
from kerbline.llm.groups import Groups
from kerbline.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES

UNRECOGNISED_LICENCE = "NOASSERTION"

_LICENCE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w.+-]+|\.(txt|md|rst|lesser|lib))?$"
)
# A term is a version number or a run of letters and digits.
_TERM_PATTERN = r"\d++(?:\.\d++)++|[\p{L}\p{M}\p{N}]++"
_BLANK_LINE_PATTERN = r"\n[ \t\r#*/;-]*+\n"
_COMMENT_BLOCK_PATTERN = r"(?md)(?:^[ \t]*+(?:#|//|/?\*|--|;).*+\n?)++"


def scan_licences(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    *,
    threshold: float = 0.75
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``licence``, ``similarity``, ``basis`` and ``granted_by`` for each file.

    Templates are compared with each line, paragraph and comment block of a file, and with the full text of licence
    files such as ``LICENSE`` or ``COPYING``. The best match with cosine similarity of at least ``threshold`` sets the
    file's own licence, with basis ``notice`` or ``licence file``. A licence file with no match gets
    `UNRECOGNISED_LICENCE`. Any other file gets the licence of its nearest ancestor directory with a licence file, with
    basis ``inherited``, or nulls if there is none. ``granted_by`` is the id of the file the licence was detected in.
    Ties are broken by licence, then id, in ascending order.

    Paths are split on slashes and should start with the repository name. A file without a path inherits nothing.
    Otherwise, the input conventions of `kerbline.llm` apply. The templates are broadcast.
    """
    path_parts = array_remove(split("path", "/"), "")
    files = deduplicate_by_id(files).select(
        col("doc_id").cast("long"),
        "path",
        coalesce("text", lit("")).alias("text"),
        F.slice(path_parts, 1, greatest(array_size(path_parts) - 1, lit(0))).alias(
            "directory"
        ),
        coalesce(
            try_element_at(path_parts, lit(-1)).rlike(_LICENCE_FILE_PATTERN), lit(False)
        ).alias("is_licence_file"),
    )
    matched = files.drop("text").join(
        _find_best_matches(files, templates, threshold).hint("merge"), "doc_id", "left"
    )
    licence = coalesce("licence", when(col("is_licence_file"), UNRECOGNISED_LICENCE))
    grant = struct(
        licence.alias("licence"), "similarity", col("doc_id").alias("granted_by")
    )
    own_grant = when(licence.isNotNull(), grant)
    classified = checkpoint(
        matched.select(
            "doc_id", "path", "directory", "is_licence_file", own_grant.alias("own")
        )
    )

    with_directory = classified.filter("directory IS NOT NULL")
    with_inherited = Groups.of(
        _resolve_directory_licences(with_directory), "directory"
    ).attach(with_directory, spread_by="doc_id")
    with_inherited = with_inherited.unionByName(
        classified.filter("directory IS NULL"), allowMissingColumns=True
    )
    basis = (
        when(col("is_licence_file"), "licence file")
        .when(col("own").isNotNull(), "notice")
        .when(col("inherited").isNotNull(), "inherited")
    )
    resolved = with_inherited.select(
        "doc_id",
        "path",
        basis.alias("basis"),
        coalesce("own", "inherited").alias("grant"),
    )
    return resolved.select(
        "doc_id",
        "path",
        "grant.licence",
        "grant.similarity",
        "basis",
        "grant.granted_by",
    )


def _extract_terms(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(_TERM_PATTERN), 0)


def _find_best_matches(
    files: DataFrame, templates: Mapping[str, Sequence[str]], threshold: float
) -> DataFrame:
    """Return the best ``licence`` and its ``similarity`` for each file with a passage that matches a template."""
    file_terms = files.select(
        explode(array_distinct(_extract_terms("text"))).alias("term")
    )
    doc_freqs = checkpoint(file_terms.groupBy("term").agg(count("*").alias("files")))
    idf = 1 + log((files.count() + 1) / (zeroifnull("files") + 1))
    tf_idf = (1 + log("count")) * idf
    template_vectors = checkpoint(
        _build_template_vectors(doc_freqs, templates, tf_idf, threshold)
    )

    prefix_terms = [
        row.term
        for row in template_vectors.filter("is_telltale")
        .select("term")
        .distinct()
        .collect()
    ]
    term_counts = checkpoint(_count_passage_terms(files, prefix_terms))
    term_stats = (
        term_counts.groupBy("term")
        .agg(count("*").alias("size"))
        .join(doc_freqs.hint("merge"), "term", "left")
    )
    weighted = (
        Groups.of(term_stats, "term")
        .attach(term_counts, spread_by="doc_id")
        .withColumn("weight", tf_idf)
    )
    normalized = weighted.withColumn(
        "weight", _l2_normalize(Window.partitionBy("doc_id", "passage"))
    )

    pairs = normalized.join(broadcast(template_vectors), "term").groupBy(
        "doc_id", "passage", "licence", "template"
    )
    # Round so that equal similarities tie regardless of floating-point summation order.
    similarities = pairs.agg(
        F.round(F.sum(col("weight") * col("template_weight")), 9).alias("similarity")
    )
    best_match = min_by(
        struct("licence", "similarity"),
        _match_sort_key(col("licence"), col("similarity")),
    )
    matches = similarities.filter(col("similarity") >= threshold)
    return (
        matches.groupBy("doc_id")
        .agg(best_match.alias("best"))
        .select("doc_id", "best.*")
    )


def _build_template_vectors(
    doc_freqs: DataFrame,
    templates: Mapping[str, Sequence[str]],
    tf_idf: Column,
    threshold: float,
) -> DataFrame:
    """Build L2-normalized template vectors, flagging prefix terms as ``is_telltale``.

    The combined norm of a template's unflagged terms is below the threshold.
    """
    template_map = from_json(
        lit(json.dumps(dict(templates))), "map<string, array<string>>"
    )
    by_licence = doc_freqs.sparkSession.range(1, numPartitions=1).select(
        explode(template_map).alias("licence", "texts")
    )
    texts = by_licence.select("licence", posexplode("texts").alias("template", "text"))
    terms = texts.select(
        "licence", "template", explode(_extract_terms("text")).alias("term")
    )

    template_doc_freqs = doc_freqs.join(broadcast(terms), "term", "semi")
    term_counts = terms.groupBy(*terms.columns).count()
    weighted = term_counts.join(
        broadcast(template_doc_freqs), "term", "left"
    ).withColumn("weight", tf_idf)
    template_window = Window.partitionBy("licence", "template")
    normalized = weighted.withColumn("template_weight", _l2_normalize(template_window))
    cumulative_sq_norm = F.sum(col("template_weight") ** 2).over(
        template_window.orderBy(desc_nulls_last("files"), "term")
    )
    return normalized.select(
        *terms.columns,
        "template_weight",
        (cumulative_sq_norm >= threshold**2 - 1e-6).alias("is_telltale")
    )


def _count_passage_terms(files: DataFrame, prefix_terms: list[str]) -> DataFrame:
    """Return the ``count`` of each ``term`` in each ``passage`` that contains a prefix term."""

    def has_prefix_term(text_col: str) -> Column:
        return exists(_extract_terms(text_col), lambda term: term.isin(prefix_terms))

    passages = concat(
        split("text", "\n"),
        split("text", _BLANK_LINE_PATTERN),
        regexp_extract_all("text", lit(_COMMENT_BLOCK_PATTERN), 0),
        array(when(col("is_licence_file"), col("text"))),
    )
    candidates = files.filter(has_prefix_term("text"))
    exploded = candidates.select(
        "doc_id", posexplode(array_distinct(passages)).alias("passage", "text")
    )
    terms = exploded.filter(has_prefix_term("text")).select(
        "doc_id", "passage", explode(_extract_terms("text")).alias("term")
    )
    return terms.groupBy(*terms.columns).count()


def _l2_normalize(window: Window) -> Column:
    return col("weight") / sqrt(F.sum(col("weight") ** 2).over(window))


def _match_sort_key(
    licence: Column, similarity: Column, *tie_breakers: Column
) -> Column:
    """Return a sort key that orders the preferred match first."""
    return struct(
        licence == UNRECOGNISED_LICENCE,
        licence == ALL_RIGHTS_RESERVED,
        -similarity,
        licence,
        *tie_breakers
    )


def _resolve_directory_licences(files: DataFrame) -> DataFrame:
    """Return each ``directory`` with its file count and its ``inherited`` licence, if any."""
    precedence = _match_sort_key(
        col("own.licence"), col("own.similarity"), col("doc_id")
    )
    licence_files_by_dir = files.filter("is_licence_file").groupBy(
        col("directory").alias("ancestor")
    )
    grants = licence_files_by_dir.agg(min_by("own", precedence).alias("grant"))

    directories = checkpoint(files.groupBy("directory").agg(count("*").alias("files")))
    depths = directories.withColumn(
        "depth", explode(sequence(lit(0), array_size("directory")))
    )
    ancestors = depths.withColumn("ancestor", F.slice("directory", 1, col("depth")))
    ancestor_sizes = ancestors.groupBy("ancestor").agg(count("*").alias("size"))
    ancestor_grants = ancestor_sizes.join(grants.hint("merge"), "ancestor", "left")
    candidate_grants = Groups.of(ancestor_grants, "ancestor").attach(
        ancestors, spread_by="directory"
    )
    nearest_grant = max_by("grant", when(col("grant").isNotNull(), col("depth")))
    return candidate_grants.groupBy("directory").agg(
        F.max("files").alias("size"), nearest_grant.alias("inherited")
    )
