"""Pseudonymize personal data with realistic surrogates, using a one-to-one mapping across the whole corpus."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    sort_array,
    struct,
)

from kerbline.llm.corpus import select_texts
from kerbline.llm.execution import (
    Batches,
    checkpoint,
    checkpoint_with_metrics,
    map_batches,
)
from kerbline.llm.groups import Groups
from kerbline.llm.personal_data import (
    MENTION_PREFILTER_PATTERN,
    find_mentions,
    generate_surrogate,
    format_surrogate,
)
from kerbline.llm.words import chunk_text_batches
from kerbline.operators.joins import lookup_join

_INITIAL_ATTEMPTS = 4
_ENTITY_KEY_COLUMNS = ["kind", "identity"]
_SPAN_DDL = "start long, stop long, kind string"
_SPAN_ARROW_FIELDS = [
    ("start", pa.int64()),
    ("stop", pa.int64()),
    ("kind", pa.string()),
]
_MENTIONS_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), *_SPAN_ARROW_FIELDS, ("identity", pa.string())]
)


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Return each document's pseudonymized ``text``, and the ``replaced`` spans in that new text with their kinds.

    Replaces email addresses, secrets, bank account and card numbers with a valid checksum, social security and
    phone numbers, IPv4 addresses, and names introduced by a title or a common given name. A surrogate preserves
    the original's format, script and case, and a name's gender. The same value gets the same surrogate everywhere,
    different values get different surrogates, and no surrogate collides with a value found in the corpus.

    Surrogates are derived from the secret ``key``. A text with no personal data is unchanged and is not shuffled unless
    the replacements are too large to broadcast. Documents are read using the input conventions of `kerbline.llm`.
    """
    if not key:
        raise ValueError("Surrogates need a key")
    texts = select_texts(docs)
    mentions = checkpoint(
        map_batches(
            texts, _detect_mentions, f"doc_id long, {_SPAN_DDL}, identity string"
        )
    )
    entities = assign_surrogates(
        mentions.groupBy(*_ENTITY_KEY_COLUMNS).agg(count("*").alias("size")), key
    )

    resolved_mentions = Groups.of(entities, *_ENTITY_KEY_COLUMNS).attach(
        mentions, spread_by="doc_id"
    )
    edits = sort_array(
        collect_list(struct("start", "stop", "kind", "surrogate"))
    ).alias("edits")
    texts_with_edits = lookup_join(
        texts, resolved_mentions.groupBy("doc_id").agg(edits), ["doc_id"], "left"
    )
    return map_batches(
        texts_with_edits,
        _rewrite_texts,
        f"doc_id long, text string, replaced array<struct<{_SPAN_DDL}>>",
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct ``kind`` and ``identity`` a ``surrogate`` that is unique within its kind.

    Each round generates several candidates per unassigned entity. Candidates that match a real value or an assigned
    surrogate are rejected. Collisions between candidates go to the earliest attempt, and each entity takes its first
    remaining candidate. Surrogates get longer in later attempts, so the loop terminates even if a format has fewer
    values than there are entities.
    """
    entities = checkpoint(entities.withColumn("surrogate", lit(None).cast("string")))
    attempts = range(_INITIAL_ATTEMPTS)
    unassigned = True
    while unassigned:
        candidates = map_batches(
            entities.filter("surrogate IS NULL").select(_ENTITY_KEY_COLUMNS),
            partial(_generate_candidates, key, attempts),
            "kind string, identity string, attempt int, surrogate string",
        )
        used_values = explode(array_compact(array("identity", "surrogate")))
        reserved = entities.select(
            "kind", lit(-1).alias("attempt"), used_values.alias("surrogate")
        )
        claims = candidates.unionByName(reserved, allowMissingColumns=True)
        earliest_claims = claims.groupBy("kind", "surrogate").agg(
            F.min(struct("attempt", "identity")).alias("claim")
        )
        accepted_by_entity = earliest_claims.filter("claim.attempt >= 0").groupBy(
            "kind", "claim.identity"
        )
        assignments = accepted_by_entity.agg(
            min_by("surrogate", "claim.attempt").alias("won")
        )

        joined = entities.join(assignments.hint("merge"), _ENTITY_KEY_COLUMNS, "left")
        updated = joined.withColumn("surrogate", coalesce("surrogate", "won")).drop(
            "won"
        )
        entities, (unassigned,) = checkpoint_with_metrics(
            updated, "count_if(surrogate IS NULL)"
        )
        attempts = range(attempts.stop, 3 * attempts.stop)
    return entities


def _detect_mentions(batches: Batches) -> Batches:
    for chunk in chunk_text_batches(batches):
        docs = chunk.filter(
            pc.match_substring_regex(chunk["text"], MENTION_PREFILTER_PATTERN)
        ).to_pylist()
        rows = [
            {"doc_id": doc["doc_id"], **mention._asdict()}
            for doc in docs
            for mention in find_mentions(doc["text"])
        ]
        yield pa.RecordBatch.from_pylist(rows, _MENTIONS_SCHEMA)


def _generate_candidates(key: bytes, attempts: range, batches: Batches) -> Batches:
    for batch in batches:
        entities = batch.to_pylist()
        for attempt in attempts:
            surrogates = [
                generate_surrogate(key, entity["kind"], entity["identity"], attempt)
                for entity in entities
            ]
            with_attempt = batch.append_column(
                "attempt", pa.array(np.full(len(batch), attempt, np.int32))
            )
            yield with_attempt.append_column(
                "surrogate", pa.array(surrogates, pa.string())
            )


def _rewrite_texts(batches: Batches) -> Batches:
    for chunk in chunk_text_batches(batches):
        has_edits = chunk["edits"].is_valid()
        texts, spans = [], [[] for _ in range(len(chunk))]
        for row, doc in zip(
            pc.indices_nonzero(has_edits).to_pylist(),
            chunk.filter(has_edits).to_pylist(),
        ):
            text, spans[row] = _apply_edits(doc["text"], doc["edits"])
            texts.append(text)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pc.replace_with_mask(
                    chunk["text"], has_edits, pa.array(texts, chunk["text"].type)
                ),
                "replaced": pa.array(spans, pa.list_(pa.struct(_SPAN_ARROW_FIELDS))),
            }
        )


def _apply_edits(text: str, edits: list[dict]) -> tuple[str, list[tuple]]:
    parts, spans, cursor, shift = [], [], 0, 0
    for start, stop, kind, surrogate in map(dict.values, edits):
        replacement = format_surrogate(text[start:stop], kind, surrogate)
        parts += [text[cursor:start], replacement]
        spans.append((start + shift, start + shift + len(replacement), kind))
        cursor = stop
        shift = shift + len(replacement) - (stop - start)
    return "".join([*parts, text[cursor:]]), spans
