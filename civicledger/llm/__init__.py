"""Operators that prepare text and embedding corpora for model training.

Each module holds one operator as plain functions from DataFrames to DataFrames,
and a function of ``(spark, data_dir)`` that applies it to a whole table:

- ``sharding``     shards of equal size along a key order
- ``warc``         web archives: writing with revisits, salvage reading
- ``language``     language identification with a recurrent network
- ``lines``        near-duplicate lines
- ``neighbours``   approximate nearest neighbours
- ``embeddings``   near-duplicate embeddings
- ``simhash``      near-duplicate documents by fingerprint
- ``ordering``     token sequences written in training order
- ``bpe``          byte-pair encoding and decoding
- ``mixing``       mixing sources to target weights
- ``search``       ranked search of documents for the terms of many items
- ``urls``         allowing and blocking pages by their addresses
- ``prefixes``     what conversations share from their first turn on

``graph`` and ``blocks`` hold what several of them share.
"""
