"""Operators that turn a text corpus into training data for language models.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Row-wise operators preserve all input
columns and add their own, replacing any with the same name; the others return new tables. Nothing else in
the library depends on this package.
"""
