"""Prepare a text corpus for language-model training: filter, deduplicate, tokenize and pack.

Operators take a DataFrame of documents with a ``doc_id`` (integer) and a ``text`` column. Those
that return one row per document pass other columns through, overwriting any that share a name
with an output column.
"""
