"""Corpus preparation for language-model training: score, filter, deduplicate, mix and tokenize.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, null text is treated as empty, rows with a null or duplicate ``doc_id`` are processed
normally, empty input gives empty output, and extra columns never affect the result, regardless of
their names. Nothing else in the library depends on this package.
"""
