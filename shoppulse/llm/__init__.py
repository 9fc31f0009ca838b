"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames and treats the whole table:
duplicates (``exact``, ``simhash``, ``substrings``, ``passages``), filters
(``quality``, ``toxicity``, ``licenses``), ordering (``mixing``), token ids
(``tokens``) and vector search (``balltree``). ``queries`` applies each one to
the tables of a data folder.
"""
