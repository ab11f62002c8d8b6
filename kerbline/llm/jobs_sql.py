"""Brute-force (all-pairs) DuckDB reference queries for the corpus jobs that can be expressed in SQL."""


def _shingles_subquery(table: str, id_column: str, words_expr: str) -> str:
    return f"""(
        SELECT DISTINCT {id_column},
            unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM (SELECT {id_column}, {words_expr} AS words FROM {table}) WHERE len(words) > 0
    )"""


# Connected components: map each node in the symmetric edge table `links` to its smallest reachable node.
_COMPONENTS_CTE = """
    reached(node, other) AS (
        SELECT node, node FROM links
        UNION SELECT reached.node, links.other FROM reached JOIN links ON reached.other = links.node
    ),
    components AS (SELECT node, min(other) AS smallest FROM reached GROUP BY node)
"""

_ASCII_LOWERCASE_WORDS = r"""regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
)"""
_UNICODE_WORDS = r"regexp_extract_all(lower(text), '[\pL\pM\pN]+')"

NEAR_DUPLICATE_DOCUMENTS = f"""
    WITH RECURSIVE shingles AS MATERIALIZED {_shingles_subquery("documents", "doc_id", _ASCII_LOWERCASE_WORDS)},
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
    overlapping AS (
        SELECT a.doc_id AS node, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ),
    links AS (
        SELECT node, other FROM overlapping JOIN sizes a ON a.doc_id = node JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 75 * (a.size + b.size - shared)
    ),
    {_COMPONENTS_CTE}
    SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id,
        doc_id = component_id AS kept
    FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON node = doc_id
"""

CONTAMINATED_DOCUMENTS = f"""
    WITH items AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM {_shingles_subquery("benchmark", "item_id", _UNICODE_WORDS)}
    ),
    short_items AS MATERIALIZED (
        SELECT item_id, ' ' || array_to_string(words, ' ') || ' ' AS phrase
        FROM (SELECT item_id, {_UNICODE_WORDS} AS words FROM benchmark) WHERE len(words) BETWEEN 1 AND 4
    ),
    shares AS (
        SELECT doc_id, item_id, count(*) / size AS share
        FROM {_shingles_subquery("documents", "doc_id", _UNICODE_WORDS)} JOIN items USING (shingle) GROUP BY doc_id, item_id, size
        UNION SELECT doc_id, item_id, 1
        FROM (SELECT doc_id, ' ' || array_to_string({_UNICODE_WORDS}, ' ') || ' ' AS spaced FROM documents)
        JOIN short_items ON contains(spaced, phrase)
    ),
    held AS (
        SELECT doc_id, list(item_id ORDER BY item_id) AS ids, max(share) AS highest
        FROM shares WHERE share >= 0.75 GROUP BY doc_id
    )
    SELECT doc_id, ids IS NOT NULL AS contaminated, coalesce(ids, []) AS item_ids, coalesce(highest, 0) AS containment
    FROM documents LEFT JOIN held USING (doc_id)
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
    WITH RECURSIVE vectors AS MATERIALIZED (
        SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
            AND list_bool_or([x <> 0 FOR x IN embedding])
    ),
    links AS MATERIALIZED (
        SELECT a.vec_id AS node, b.vec_id AS other
        FROM vectors a JOIN vectors b ON len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id
        WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END
    ),
    {_COMPONENTS_CTE}
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.node = vec_id) AS n_links,
        coalesce(smallest, vec_id) AS component_id, vec_id = component_id AS kept
    FROM embeddings LEFT JOIN components ON node = vec_id
"""
