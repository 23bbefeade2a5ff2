"""Ranks documents for the texts of many items, without an index of the documents.

The terms of all items stand in one Aho-Corasick automaton, which is sent to every
task and finds them directly in the text of each document. A space stands at either
end of each term, and any run of other signs becomes spaces in the text, so that only
whole terms match. A first scan counts how many documents hold each term; a second one
scores each document for all items, and each task keeps the best of its own.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicledger.sources.tables import table_path

#: Bytes of item texts whose terms share an automaton. More items are searched in turn.
ITEM_BYTES = 4 << 20
#: Which share of a document's weight follows its length, in percent.
LENGTH_SHARE = 90
#: For each byte of UTF-8 text what stands for it: letters in lower case, digits and all
#: of non-ASCII signs stay, everything else is a space.
TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())
#: Names of the two totals among the counts of terms.
DOCUMENTS, LENGTH = -1, -2


def spaced(text: bytes) -> bytes:
    """The text's terms, each between spaces."""
    return b" " + text.translate(TERM_BYTES) + b" "


def term_count(data: bytes) -> int:
    """How many terms spaced text has, repeats included."""
    inside = np.frombuffer(data, np.uint8) != 32
    return int(np.count_nonzero(inside[1:] > inside[:-1]))


class ItemTerms:
    """The terms of some items: the automaton that finds them, and the items of each term."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.items = sorted({item for item, _ in items})
        place = {item: i for i, item in enumerate(self.items)}
        owners: dict[bytes, set[int]] = {}
        for item, text in items:
            for term in spaced(text).split():
                owners.setdefault(term, set()).add(place[item])
        self.size = np.array([len(o) for o in owners.values()], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.owner = np.array([i for o in owners.values() for i in sorted(o)], np.int64)
        # The automaton takes text, so each byte stands for a character.
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, term in enumerate(owners):
            self.automaton.add_word(f" {term.decode('latin-1')} ", i)
        self.automaton.make_automaton()

    def found(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The terms in spaced text, and how often each occurs."""
        hits = self.automaton.iter(data.decode("latin-1")) if len(self.size) else []
        return np.unique(np.fromiter((term for _, term in hits), np.int64), return_counts=True)

    def scores(self, terms: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Each item's sum of the values of its terms."""
        size = self.size[terms]
        places = np.repeat(self.start[terms] - np.cumsum(size) + size, size) + np.arange(size.sum())
        total = np.zeros(len(self.items), np.int64)
        np.add.at(total, self.owner[places], np.repeat(values, size))
        return total


def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes, int]]:
    """Id, spaced text and number of terms of every document with a term."""
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            data = spaced(text.as_py() or b"")
            if n := term_count(data):
                yield doc_id.as_py(), data, n


def count_terms(documents: DataFrame, terms) -> dict[int, int]:
    """How many documents hold each term; how many hold any, and the length of all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, length = np.zeros(len(terms.value.size), np.int64), 0, 0
        for _, data, n in texts(batches):
            held[terms.value.found(data)[0]] += 1
            count, length = count + 1, length + n
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"term": np.append(found, [DOCUMENTS, LENGTH]),
                                          "n": np.append(held[found], [count, length])})

    return dict(documents.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect())


def best_of_tasks(documents: DataFrame, terms, counts: dict[int, int], best: int) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score`` of each task's ``best`` documents for every item."""
    total, length = counts.get(DOCUMENTS, 0), counts.get(LENGTH, 0)
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * counts.get(t, 0) + 1)))
                        for t in range(len(terms.value.size))], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[list[tuple]] = [[] for _ in terms.value.items]
        least = np.ones(len(kept), np.int64)
        for doc_id, data, n in texts(batches):
            found, times = terms.value.found(data)
            size = 100 - LENGTH_SHARE + LENGTH_SHARE * n * total // length
            scores = terms.value.scores(found, weights[found] * (10 ** 9 * times // (1000 * times + 8 * size)))
            for i in np.flatnonzero(scores >= least).tolist():
                # Of equal scores the smaller id is better, and no id is worst.
                entry = int(scores[i]), doc_id is not None, -(doc_id or 0)
                if len(kept[i]) < best:
                    heapq.heappush(kept[i], entry)
                else:
                    heapq.heappushpop(kept[i], entry)
                    least[i] = kept[i][0][0]
        rows = [(item, -number if known else None, score)
                for item, entries in zip(terms.value.items, kept) for score, known, number in entries]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows
                                         else [pa.array([], pa.int64())] * 3, ["item_id", "doc_id", "score"])

    return documents.mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and
    ``score``.

    ``documents`` have ``doc_id`` and ``text``, ``items`` have ``item_id`` and ``text``;
    other columns are ignored. A term is a run of letters, digits and non-ASCII signs;
    only A to Z match their lower case. Terms count more the fewer documents hold them,
    and repeats in a document add less and less, the more so in short documents. Equal
    scores rank by ascending ``doc_id``, nulls last.

    Null and empty texts have no terms. Items without terms, and items whose terms are
    in no document, give no rows. Rows that share an ``item_id`` are one item; rows that
    share a ``doc_id`` are ranked each for itself. Texts of any length are searched
    whole. Items are dealt into groups of about ``ITEM_BYTES``, each searched with an
    automaton of its own, so the tasks' memory does not grow with the items.
    """
    spark = items.sparkSession
    wanted = items.filter("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
    groups = 1 + (wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    searched = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = []
    for group in range(groups):
        rows = wanted.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        terms = spark.sparkContext.broadcast(ItemTerms([(r.item_id, bytes(r.text)) for r in rows]))
        found.append(best_of_tasks(searched, terms, count_terms(searched, terms), best))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best of all documents for each benchmark item."""
    return rank_documents(spark.read.parquet(table_path(data_dir, "documents")),
                          spark.read.parquet(table_path(data_dir, "benchmark")))
