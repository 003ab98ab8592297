"""Corpus preparation for LLM training: filtering, deduplication, tokenization and archiving.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Nothing else in the library
depends on this package.
"""
