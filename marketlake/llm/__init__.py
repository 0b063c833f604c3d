"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (or vectors):
near-duplicate joins, exact nearest vectors, language-model scores, mixing,
sharding, quality rules, packing, token counts, language identification and
SentencePiece encoding. ``queries`` applies them to the tables of a data folder.
"""
