"""Operators that prepare text for training language models.

Operators take and return DataFrames. A *document* is a row with ``doc_id`` and ``text``, and a
*word* is a run of characters other than ASCII whitespace. Nothing else in the library depends on
this subpackage.
"""
