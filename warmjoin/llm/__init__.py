"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with ``doc_id`` and ``text`` and returns its rows with result
columns added. A result column overwrites an input column of the same name; all other columns pass
through unchanged, regardless of name. Nothing else in the library depends on this package.
"""
