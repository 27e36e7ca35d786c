"""Operators that prepare a text corpus for training language models.

Each module holds one operator: a function from a DataFrame with ``doc_id`` and ``text``
to a DataFrame. ``queries`` applies them, with production parameters, to a folder of tables.
"""
