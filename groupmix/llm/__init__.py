"""Prepare a text corpus for language model training: filter, deduplicate, tokenize and pack.

The operators take a DataFrame with the columns ``doc_id`` and ``text``. Nothing else in the library
depends on this subpackage.
"""
