"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text`` and
whatever other columns it has) and a query that applies it to a stored corpus.
"""
