"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. All operators share this input contract:

- Null text is treated as empty. Each text is processed whole, so it must fit in a task's memory.
- Rows with a null id are dropped, since no result could reference them.
- Rows are deduplicated by id, keeping the row whose text sorts last.
- Other columns may have any name and contain nulls; they never affect the result.
- An empty corpus produces an empty result with the usual schema.

Nothing else in the library imports this subpackage.
"""
