"""Operators of a training-data pipeline over tables of documents.

Sharding, fingerprints, quality and toxicity scores, personal data, repeated
text, near duplicates, tokens and their counts, vector search, source mixing,
conversation repair and collocations, each a ``DataFrame -> DataFrame``
function, and for most a query beside it that applies it to a table under a
base folder.
"""
