"""Preparing text corpora for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and any further columns) or of embedding vectors: exact, near and substring
deduplication, toxicity scoring, secret detection, tokenization, packing into
training sequences and nearest-neighbour search. Every operator runs as Spark
jobs over whole tables and whole texts.
"""
