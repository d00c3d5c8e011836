"""Corpus preparation for language model training: filtering, deduplication, search, tokenization and packing.

A documents table has an integer `doc_id` and a string `text`. Unless an operator says otherwise, null text is treated
as empty, texts are never truncated, empty input produces empty output, and extra columns are ignored regardless of
their names. The rest of the library does not depend on this package.
"""
