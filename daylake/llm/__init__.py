"""Operators that turn a corpus of documents into training data for language models.

Each operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. It selects only
the columns it needs, so extra input columns never collide with its own. Null text is treated as
empty, text is never truncated, and empty input produces an empty result.
"""
