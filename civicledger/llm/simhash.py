"""Near-duplicate documents by SimHash fingerprints of word shingles.

Fingerprints within ``distance`` bits of each other must agree in one of
``distance + 1`` bands of their bits, so each fingerprint is dealt to one group
per band, and groups are searched on their own. The search index of a group is a
hierarchy over the fingerprints in Gray-code order, where neighbours share most
bits: a node keeps the bits that all fingerprints below it share and no node above
it keeps, so differences add up on the way down, and a whole branch is left as
soon as they exceed the distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.llm.blocks import deal_blocks, merge_labels
from civicledger.llm.graph import connected_components
from civicledger.session import bound_batches, cut_lineage
from civicledger.sources.tables import table_path

SHINGLE_WORDS, DISTANCE = 3, 3
BITS, SEED = 64, 42
#: Fingerprints that a group holds on average, and those compared in one task.
GROUP_ROWS, BLOCK_ROWS = 2048, 8192
#: Fingerprints under a lowest node, nodes under a higher one, searches at a time.
LEAF, FANOUT, SEARCHES = 16, 8, 256


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words
    than a shingle is one shingle; a text without words has fingerprint 0.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = (np.cumsum([len(p) + 1 for p in parts]) - 1).tolist()
    starts = [0, *(e + 1 for e in ends[:-1])]
    ends = ends[words - 1:] or ends[-1:]
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends)),
                         np.uint64, len(ends))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[i:i + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each 64-bit code in Gray-code order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchy over fingerprints that are in Gray-code order."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        patterns, shared = codes, np.full(len(codes), ~np.uint64(0))
        self.levels = []  # from the top: (own bits, their values, children of a node)
        for width in self._widths(len(codes)):
            at = np.arange(0, len(patterns), width)
            first = np.repeat(patterns[at], np.diff(np.append(at, len(patterns))))
            common = np.bitwise_and.reduceat(shared & ~(patterns ^ first), at)
            above = np.repeat(common, np.diff(np.append(at, len(patterns))))
            self.levels.insert(0, (shared & ~above, patterns, width))
            patterns, shared = patterns[at], common
        self.top = shared, patterns

    @staticmethod
    def _widths(count: int):
        width = LEAF
        while True:
            yield width
            count = -(-count // width)
            if count <= FANOUT:
                return
            width = FANOUT

    def search(self, queries: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (query, position in the index) within the distance."""
        own, values = self.top
        query = np.repeat(np.arange(len(queries)), len(own))
        node = np.tile(np.arange(len(own)), len(queries))
        apart = np.bitwise_count((queries[query] ^ values[node]) & own[node])
        for own, values, width in self.levels:
            near = apart <= distance
            query, node, apart = query[near], node[near], apart[near]
            child = (node[:, None] * width + np.arange(width)).ravel()
            query, apart = np.repeat(query, width), np.repeat(apart, width)
            if len(own) % width:
                real = child < len(own)
                query, child, apart = query[real], child[real], apart[real]
            apart = apart + np.bitwise_count((queries[query] ^ values[child]) & own[child])
            node = child
        near = apart <= distance
        return query[near], node[near]


def near_groups(codes: np.ndarray, others: np.ndarray | None, distance: int) -> np.ndarray:
    """For each fingerprint, the position of one that all linked to it share.

    Compares all ``codes`` with each other, or only those with true ``others``
    with the rest.
    """
    order = np.argsort(gray_rank(codes), kind="stable")
    inner = order if others is None else order[~others[order]]
    outer = order if others is None else order[others[order]]
    labels = np.arange(len(codes))
    if len(inner) and len(outer):
        index = GrayIndex(codes[inner])
        for i in range(0, len(outer), SEARCHES):
            asked = outer[i:i + SEARCHES]
            query, found = index.search(codes[asked], distance)
            merge_labels(labels, asked[query], inner[found])
    return labels


def near_duplicates(fingerprints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``fingerprints`` (``doc_id``, ``fingerprint`` as a long) with ``component_id``,
    the smallest ``doc_id`` reachable by links of ``distance`` bits or fewer.

    Rows that share a ``doc_id`` are one document. Rows without one take the
    component of their fingerprint, which is null if no other row has an ID there.
    """
    codes = cut_lineage(fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    linked = codes.filter("node IS NOT NULL")
    width = BITS // (distance + 1)
    used = max(0, min(width, (linked.count() // GROUP_ROWS).bit_length()))
    bands = [F.shiftrightunsigned("fingerprint", BITS - i * width - used).bitwiseAND((1 << used) - 1) + (i << used)
             if used else F.lit(0) for i in range(distance + 1 if used else 1)]
    dealt = deal_blocks(linked.withColumn("group", F.explode(F.array(*bands))), ["group"], "fingerprint", BLOCK_ROWS)

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        across = block["first"].iat[0] != block["second"].iat[0]
        others = (block["part"] == block["first"]).to_numpy() if across else None
        labels = near_groups(block["fingerprint"].to_numpy(np.int64).view(np.uint64), others, distance)
        node = block["node"].to_numpy()
        moved = labels != np.arange(len(labels))
        return pd.DataFrame({"a": node[moved], "b": node[labels[moved]]})

    links = (dealt.groupBy("group", "first", "second")
             .applyInPandas(compare, "a long, b long").distinct())
    parts = codes.join(connected_components(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return fingerprints.join(parts, "fingerprint")


def fingerprints_of(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document, kept for repeated reading."""
    @F.pandas_udf("long")
    def codes(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    bound_batches(documents.sparkSession)
    return cut_lineage(documents.select("doc_id", codes("text").alias("fingerprint")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return near_duplicates(fingerprints_of(documents)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(documents: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """The documents without all but the first of each near-duplicate group."""
    groups = near_duplicates(fingerprints_of(documents, words), distance)
    return documents.join(groups.filter("doc_id <> component_id").select("doc_id").distinct(),
                          "doc_id", "left_anti").select(documents.columns)
