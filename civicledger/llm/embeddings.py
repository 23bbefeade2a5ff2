"""Near-duplicate embeddings, compared within the cells of spherical k-means.

A vector belongs to the cell of the centroid nearest to it. A link can cross the
border between two cells only if both vectors lie near the border, so vectors near
one also visit the cell beyond it, and no link is lost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.llm.blocks import deal_blocks, merge_labels
from civicledger.llm.graph import connected_components
from civicledger.llm.vectors import stacked, usable
from civicledger.session import cut_lineage
from civicledger.sources.tables import table_path

SIMILARITY = 0.93
#: The k-means sample and its rounds; vectors of a label per cell; the most cells.
SAMPLE_ROWS, ROUNDS, CELL_ROWS, CELLS = 20_000, 10, 4096, 1024
#: Vectors compared in one task, and rows of a product at a time.
BLOCK_ROWS, PRODUCT_ROWS = 8192, 512


def unit(vectors: pd.Series) -> np.ndarray:
    matrix = stacked(vectors)
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(1, keepdims=True))


def spherical_means(sample: np.ndarray, cells: int) -> np.ndarray:
    """Unit centroids that the sample's vectors are nearest to by angle."""
    centroids = sample[np.random.default_rng(0).permutation(len(sample))[:cells]].copy()
    for _ in range(ROUNDS):
        home = (sample @ centroids.T).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, sample)
        length = np.sqrt((sums * sums).sum(1, keepdims=True))
        centroids = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centroids)
    return centroids


def cells_of(vectors: np.ndarray, centroids: np.ndarray, similarity: float) -> list[list[int]]:
    """For each vector its own cell, then the lower-numbered cells that it visits.

    Linked vectors are at most ``reach`` apart, and so is a vector from the border
    to any cell in which it has a link. Of two cells, the lower compares.
    """
    reach = np.sqrt(2 - 2 * similarity) + 1e-9
    near = vectors @ centroids.T
    home = near.argmax(1)
    between = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))
    beyond = near.max(1)[:, None] - near <= reach * between[home] + 1e-9
    beyond &= np.arange(len(centroids)) < home[:, None]
    return [[h, *np.flatnonzero(row)] for h, row in zip(home.tolist(), beyond)]


def cells_column(centroids: np.ndarray, similarity: float):
    """``cells_of`` as a column function."""
    def cells(batch: pd.Series) -> pd.Series:
        return pd.Series(cells_of(unit(batch), centroids, similarity))

    return F.pandas_udf(cells, "array<int>")


def link_block(block: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links within a block: for each linked vector the number of vectors linked to
    it, and one vector to which all of its links lead.

    Each pair is compared once: in a block of two parts, the first part with the second;
    in a block of one, each vector with those after it.
    """
    block = block.sort_values(["part", "node"])
    vectors, copies, home = unit(block["embedding"]), block["copies"].to_numpy(), block["home"].to_numpy()
    across = block["first"].iat[0] != block["second"].iat[0]
    end = int((block["part"] == block["first"]).sum())
    labels, links = np.arange(len(block)), np.zeros(len(block), np.int64)
    for i in range(0, end, PRODUCT_ROWS):
        j = end if across else i
        rows, others = slice(i, min(i + PRODUCT_ROWS, end)), slice(j, None)
        near = vectors[rows] @ vectors[others].T >= similarity
        near &= home[rows, None] | home[others]
        if not across:
            near[:, :len(near)] = np.triu(near[:, :len(near)], 1)
        a, b = np.nonzero(near)
        a, b = a + i, b + j
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        merge_labels(labels, a, b)
    linked, node = links > 0, block["node"].to_numpy()
    return pd.DataFrame({"node": node[linked], "to": node[labels[linked]], "links": links[linked]})


def near_duplicates(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Rows (``vec_id``, ``embedding``, ``label``) link if their labels are equal and
    not null and their cosine is ``similarity`` or more. ``n_links`` counts the
    other rows linked to a row, ``component_id`` is the smallest ID reachable, and
    ``kept`` says whether that is the row's own. Null vectors, zero vectors, those
    with null or non-finite components and those of different lengths link with
    nothing. Equal vectors are compared once. Rows that repeat an ID with an equal
    vector count as rows.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    keys = ["label", "embedding"]
    nodes = cut_lineage(vectors.filter(usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
                        .groupBy(*keys).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    # Only vectors of one label are compared, so the largest label says how many cells are needed.
    sizes = (nodes.groupBy(F.size("embedding").alias("size"), "label").count()
             .groupBy("size").agg(F.max("count")).collect())
    found = []
    for size, count in sizes:
        same = nodes.filter(F.size("embedding") == size)
        sample = same.orderBy(F.xxhash64("node"), "node").limit(SAMPLE_ROWS).select("embedding").toPandas()
        centroids = spherical_means(unit(sample["embedding"]), min(CELLS, max(1, count // CELL_ROWS)))
        placed = (same.withColumn("cells", cells_column(centroids, similarity)("embedding"))
                  .select("*", F.posexplode("cells").alias("visit", "cell"))
                  .withColumn("home", F.col("visit") == 0).drop("cells", "visit"))
        found.append(deal_blocks(placed, ["label", "cell"], "node", BLOCK_ROWS)
                     .groupBy("label", "cell", "first", "second")
                     .applyInPandas(lambda block: link_block(block, similarity), "node long, to long, links long"))
    if not found:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                              F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    links = cut_lineage(links)
    linked = (links.groupBy("node").agg(F.sum("links").alias("links"))
              .join(connected_components(links.select("node", "to")), "node", "left"))
    # Sorting compares the digests, and whole vectors only where these are equal.
    digest = F.xxhash64(*keys).alias("digest")
    return (vectors.select("*", digest).join(nodes.select("*", digest), ["digest", *keys], "left")
            .select("vec_id", "node", "copies").join(linked, "node", "left")
            .withColumn("component_id", F.coalesce("component", "node", "vec_id"))
            .select("vec_id", F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
                    "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "embeddings")))
