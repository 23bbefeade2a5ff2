"""Byte-level byte-pair encoding of whole texts, and decoding.

A pre-token that is in the vocabulary is found by a minimal perfect hash. Any
other is merged from its bytes: they form a linked list, and a heap gives the pair
of neighbours with the lowest rank.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.session import bound_batches
from civicledger.sources.tables import table_path

#: How the vocabulary's texts are split into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Pre-tokens that a task remembers, and rows that it returns at a time.
REMEMBERED, ROWS = 300_000, 256
PRIME = (1 << 31) - 1


class PerfectHash:
    """Gives each of n words its own place from 0 to n - 1.

    Words are dealt to small buckets, and each bucket gets a shift that moves its
    words to free places, the fullest buckets first.
    """

    def __init__(self, words: list[bytes]):
        self.count = len(words)
        self.shifts = [0] * max(1, self.count // 4)
        buckets: dict[int, list[int]] = {}
        for word in words:
            h = xxhash.xxh64_intdigest(word)
            buckets.setdefault(h % len(self.shifts), []).append(h)
        free = np.ones(self.count, bool)
        for bucket, hashes in sorted(buckets.items(), key=lambda b: -len(b[1])):
            if len(hashes) == 1:
                place = int(free.argmax())
                self.shifts[bucket], free[place] = -place - 1, False
                continue
            start = np.array([h >> 32 for h in hashes])
            step = np.array([h & 0xFFFFFFFF for h in hashes])
            for least in range(0, 1 << 22, 256):
                places = (start + np.arange(least, least + 256)[:, None] * step) % PRIME % self.count
                ordered = np.sort(places, axis=1)
                fits = free[places].all(1) & (ordered[:, 1:] != ordered[:, :-1]).all(1)
                if fits.any():
                    self.shifts[bucket] = least + int(fits.argmax())
                    free[places[fits.argmax()]] = False
                    break
            else:
                raise ValueError("two words have the same hash")

    def place(self, word: bytes) -> int:
        h = xxhash.xxh64_intdigest(word)
        shift = self.shifts[h % len(self.shifts)]
        return -shift - 1 if shift < 0 else ((h >> 32) + shift * (h & 0xFFFFFFFF)) % PRIME % self.count


class Vocabulary:
    """Tokens by rank, with the two look-ups that encoding needs."""

    def __init__(self, ranks: dict[bytes, int]):
        self.words = PerfectHash(list(ranks))
        self.placed: list[tuple[bytes, int]] = [(b"", 0)] * len(ranks)
        for word, rank in ranks.items():
            self.placed[self.words.place(word)] = word, rank
        self.tokens = {rank: word for word, rank in ranks.items()}
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        #: For two neighbouring tokens, the token that they make together.
        self.pairs = {(ranks[w[:i]] << 32) | ranks[w[i:]]: rank for w, rank in ranks.items()
                      for i in range(1, len(w)) if w[:i] in ranks and w[i:] in ranks}

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a file of lines with a token in base64 and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)})

    def encode(self, word: bytes) -> list[int]:
        """The token IDs of one pre-token."""
        known, rank = self.placed[self.words.place(word)]
        return [rank] if known == word else self.merge(word)

    def merge(self, word: bytes) -> list[int]:
        """Merge neighbours, the lowest rank and then the leftmost first."""
        pairs, ids, end = self.pairs, [self.bytes[b] for b in word], len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(pairs[key], i, key) for i in range(end - 1) if (key := (ids[i] << 32) | ids[i + 1]) in pairs]
        heapify(heap)
        while heap:
            rank, i, key = heappop(heap)
            j = after[i]
            if j == end or (ids[i] << 32) | ids[j] != key or ids[i] < 0:
                continue
            ids[i], ids[j] = rank, -1
            after[i] = j = after[j]
            if j < end:
                before[j] = i
                if (key := (rank << 32) | ids[j]) in pairs:
                    heappush(heap, (pairs[key], i, key))
            if (j := before[i]) >= 0 and (key := (ids[j] << 32) | rank) in pairs:
                heappush(heap, (pairs[key], j, key))
        return [i for i in ids if i >= 0]


class Memory(dict):
    """The encoded bytes of pre-tokens met before; worked out when missing."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = np.array(self.vocabulary.encode(word.encode()), "<u4").tobytes()
        return found


def decoded(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that token IDs stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(documents: DataFrame, vocabulary: Vocabulary, keep: list[str], back: str | None = None) -> DataFrame:
    """The columns ``keep`` and ``token_ids``, the IDs of the whole ``text`` as
    little-endian unsigned 32-bit integers. ``back`` may name one more column, for
    the bytes decoded from the IDs in the same task.

    A null or empty text has no IDs. There are no special tokens: their names in a
    text are ordinary text. A column named ``token_ids`` is replaced.
    """
    bound_batches(documents.sparkSession)
    keep = [c for c in keep if c != "token_ids"]
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory, split = Memory(shared.value), regex.compile(PATTERN)
        for batch in batches:
            for i in range(0, len(batch), ROWS):
                rows = batch.iloc[i:i + ROWS]
                ids = [b"".join(map(memory.__getitem__, split.findall(text or ""))) for text in rows["_text"]]
                out = rows[keep].assign(token_ids=ids)
                yield out if back is None else out.assign(**{back: [decoded(i, shared.value.tokens) for i in ids]})

    rows = documents.select(*keep, F.col("text").alias("_text"))
    schema = documents.select(*keep, *[F.lit(b"").alias(c) for c in ("token_ids", back) if c]).schema
    return rows.mapInPandas(run, schema)


def decode(vocabulary: Vocabulary, spark: SparkSession):
    """A column function from token IDs, as ``encode`` gives them, to the text's bytes."""
    shared = spark.sparkContext.broadcast(vocabulary.tokens)

    def run(ids: pd.Series) -> pd.Series:
        return pd.Series([None if i is None else decoded(i, shared.value) for i in ids])

    return F.pandas_udf(run, "binary")


def encoded_documents(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Token IDs of every document, and checksums of them and of the decoded text.

    ``ranks_path`` defaults to the ranks file in the folder ``TOKENIZER_DIR``.
    """
    vocabulary = Vocabulary.load(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    encoded = encode(documents, vocabulary, ["doc_id"], "back")
    return encoded.select(
        "doc_id", F.expr("cast(octet_length(token_ids) / 4 AS bigint)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("back", 256).alias("decoded_sha256"), "token_ids")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents and decode them again: token counts and checksums."""
    return encoded_documents(spark.read.parquet(table_path(data_dir, "documents"))).drop("token_ids")
