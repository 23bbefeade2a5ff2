"""Approximate nearest neighbours by small-world graphs.

Vectors are dealt to shards of bounded size. Each shard gets a hierarchical
navigable small-world graph, stored as flat arrays of neighbours. A search walks
the graph of every shard for all queries, and the shards' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicledger.llm.vectors import stacked, usable
from civicledger.session import cut_lineage
from civicledger.sources.tables import table_path

#: Different vectors in a shard on average.
SHARD_ROWS = 8192
#: Links of a node (twice as many on the lowest layer), nearest nodes from which
#: they are chosen, and nodes that a search keeps in view.
LINKS, CHOICE, BREADTH = 16, 96, 96
#: Queries walked together.
QUERIES = 256


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between the rows of ``a`` and of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def choose_links(vectors: np.ndarray, links: int) -> np.ndarray:
    """Neighbours of every vector: (vectors, links) positions, -1 where there are fewer.

    Of the ``CHOICE`` nearest, nearest first, one is linked if it is nearer to the
    vector than to all linked before it, so links lead in different directions;
    free places go to the nearest that were passed over. Half of the places are
    for links back.
    """
    count, half = len(vectors), links // 2
    near = min(CHOICE, count - 1)
    out = np.full((count, links), -1, np.int32)
    if near < 1:
        return out
    for i in range(0, count, 512):
        block = vectors[i:i + 512]
        rows = np.arange(len(block))
        apart = distances(block, vectors)
        apart[rows, i + rows] = np.inf
        found = np.argpartition(apart, near - 1, axis=1)[:, :near]
        order = np.argsort(np.take_along_axis(apart, found, 1), axis=1, kind="stable")
        found = np.take_along_axis(found, order, 1)
        apart = np.take_along_axis(apart, found, 1)
        closest, taken, left = np.full(apart.shape, np.inf), np.zeros(len(block), int), np.ones(apart.shape, bool)
        for k in range(near):
            good = (apart[:, k] < closest[:, k]) & (taken < half)
            if good.any():
                at, new = rows[good], found[good, k]
                out[i + at, taken[good]], left[good, k] = new, False
                taken[good] += 1
                others = vectors[found[good]]
                closest[good] = np.minimum(closest[good], ((others - vectors[new][:, None]) ** 2).sum(2))
        for k in range(near):
            good = left[:, k] & (taken < half)
            out[i + rows[good], taken[good]] = found[good, k]
            taken[good] += 1
    source, slot = np.nonzero(out[:, :half] >= 0)
    target = out[source, slot]
    order = np.lexsort((((vectors[source] - vectors[target]) ** 2).sum(1), target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    fits = place < links - half
    out[target[fits], half + place[fits]] = source[fits]
    out.sort(axis=1)
    out[:, 1:][out[:, 1:] == out[:, :-1]] = -1
    return out


class Graph:
    """Layers of nodes, each a part of the one below, with neighbours in flat arrays."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.vectors = vectors
        heights = np.random.default_rng(seed).geometric(1 - 1 / LINKS, len(vectors))
        self.layers = []
        for height in range(1, heights.max() + 1):
            nodes = np.flatnonzero(heights >= height)
            near = choose_links(vectors[nodes], 2 * LINKS if height == 1 else LINKS)
            self.layers.append((nodes, np.where(near >= 0, nodes[near], -1)))

    def search(self, queries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes found and their squared distances, nearest first; -1
        and infinity where there are fewer than ``count``."""
        rows, view = np.arange(len(queries)), max(BREADTH, count)
        beam = np.full((len(queries), view), -1, np.int64)
        apart = np.full((len(queries), view), np.inf)
        beam[:, 0] = self.layers[-1][0][0]
        apart[:, 0] = ((queries - self.vectors[beam[:, 0]]) ** 2).sum(1)
        for nodes, links in reversed(self.layers):
            lowest = len(nodes) == len(self.vectors)
            place = np.full(len(self.vectors), -1)
            place[nodes] = np.arange(len(nodes))
            width = view if lowest else min(4, view)
            beam[:, width:], apart[:, width:] = -1, np.inf
            seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
            np.put_along_axis(seen, beam, True, 1)
            seen[:, -1] = True
            done = beam < 0
            while not done[:, :width].all():
                waiting = np.where(done, np.inf, apart)
                next_one = waiting.argmin(1)
                active = ~done[rows, next_one]
                at = rows[active]
                done[at, next_one[active]] = True
                found = links[place[beam[at, next_one[active]]]]
                fresh = ~seen[at[:, None], found]
                seen[at[:, None], found] = True
                far = ((queries[at][:, None] - self.vectors[found]) ** 2).sum(2)
                far[~fresh] = np.inf
                all_far = np.concatenate([apart[at, :width], far], 1)
                order = np.argsort(all_far, axis=1, kind="stable")[:, :width]
                apart[at, :width] = np.take_along_axis(all_far, order, 1)
                beam[at, :width] = np.take_along_axis(np.concatenate([beam[at, :width], found], 1), order, 1)
                done[at, :width] = np.take_along_axis(
                    np.concatenate([done[at, :width], ~fresh], 1), order, 1) | np.isinf(apart[at, :width])
            beam[np.isinf(apart)] = -1
        return beam[:, :count], apart[:, :count]


def nearest(vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """Up to ``count`` nearest rows of ``vectors`` for every row of ``queries``.

    Both have ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the Euclidean distance in double precision;
    ties go to the smaller ``vec_id``. A query never finds rows with its own ID.
    Vectors that are null, zero or hold null or non-finite components take no part,
    and only vectors of equal length are compared. Of equal vectors, only those
    that can be in a result, with the ``count + 1`` smallest IDs, are carried along.
    """
    taken = Window.partitionBy("embedding").orderBy("vec_id")
    rows = cut_lineage(
        vectors.filter(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding").distinct()
        .withColumn("copy", F.row_number().over(taken)).filter(F.col("copy") <= count + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    rows = rows.select(F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"),
                       F.lit(0).alias("kind"), "ids", "embedding")
    asked = queries.filter(usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("kind"),
        F.array("vec_id").alias("ids"), "embedding").distinct()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Gets a shard's vectors, then its queries, shard after shard."""
        shard, held, graphs = None, [], {}
        for batch in batches:
            for (own, kind), part in batch.groupby(["shard", "kind"]):
                if own != shard:
                    shard, held, graphs = own, [], {}
                if kind == 0:
                    held.append(part)
                    continue
                if held:
                    members, held = pd.concat(held), []
                    graphs = {size: (Graph(stacked(m["embedding"])), m["ids"].to_numpy())
                              for size, m in members.groupby(members["embedding"].map(len))}
                for size, same in part.groupby(part["embedding"].map(len)):
                    if size not in graphs:
                        continue
                    graph, ids = graphs[size]
                    for i in range(0, len(same), QUERIES):
                        block = same.iloc[i:i + QUERIES]
                        asked = stacked(block["embedding"])
                        nodes, _ = graph.search(asked, count + 1)
                        at, slot = np.nonzero(nodes >= 0)
                        node = nodes[at, slot]
                        exact = np.sqrt(((asked[at] - graph.vectors[node]) ** 2).sum(1))
                        copies = [len(ids[n]) for n in node]
                        query = np.repeat(np.array([q[0] for q in block["ids"]])[at], copies)
                        found = np.concatenate([ids[n] for n in node])
                        out = pd.DataFrame({"query_id": query, "vec_id": found, "score": np.repeat(exact, copies)})
                        out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"])
                        yield out.groupby("query_id").head(count)

    found = (rows.union(asked).repartition(shards, "shard").sortWithinPartitions("shard", "kind")
             .mapInPandas(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest other embeddings of every one whose ID is divisible by 100."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"), 10)
