"""Jaccard similarity between playlists, and between tracks.

The playlist operators work on term sets: rows of ``pid``, ``terms`` (a non-empty, ascending array of distinct
integers) and ``size`` (the set's cardinality, which may include terms that were dropped because no other set
contains them). Both ``Vocabulary.term_sets`` and ``minhash.hashed_sets`` produce this schema.
"""
