"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ...); ``queries`` applies them with their standing parameters to
the tables of a folder.
"""
