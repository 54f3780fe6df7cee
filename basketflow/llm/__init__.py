"""Preparation of text corpora for language-model training: deduplication, scoring, scanning, mixing, encoding.

Tables: ``documents`` (doc_id, text, lang, source, ...), ``embeddings``
(vec_id, embedding), ``labels`` (doc_id, quality, toxic).  Every operator takes
DataFrames and returns DataFrames; ``queries`` wires them to a folder of
tables.
"""
