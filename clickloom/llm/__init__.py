"""Text corpus preparation for language-model training: filtering, deduplication, tokenisation and packing.

Operators take a DataFrame of documents with at least ``doc_id`` and ``text`` columns. Null text is
treated as an empty string, and invalid UTF-8 bytes as replacement characters. Nothing else in the
library depends on this package.
"""
