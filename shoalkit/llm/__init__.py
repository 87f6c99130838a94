"""Operators that turn a text corpus into training data for language models.

Text operators read the ``doc_id`` (integer) and ``text`` columns and ignore all others, regardless of their names.
Null text is treated as empty, and empty input produces empty output.

Operators that return document ids skip rows with a null id and deduplicate the rest by id
(see ``tables.deduplicate_by_id``). The toxicity and language models score a text column, so every row gets a score.
"""
