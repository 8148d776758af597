"""Operators that prepare a text corpus for language-model training.

Operators read the ``doc_id`` and ``text`` columns of a DataFrame, and some also read ``lang`` and
``source``. Other columns are ignored regardless of name and pass through filters unchanged. Null
text is treated as empty. Nothing else in the library depends on this package.
"""
