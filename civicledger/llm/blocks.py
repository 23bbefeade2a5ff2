"""Bounded pieces: groups compared in blocks, small tables sent to every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sent_if_small(table: DataFrame, rows: int = 200_000) -> DataFrame:
    """The narrow ``table``, marked for broadcast if it has at most ``rows`` rows;
    a larger one is joined by shuffling."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def deal_blocks(rows: DataFrame, keys: list[str], row_id: str, limit: int,
                weight: str | None = None) -> DataFrame:
    """Copy rows into blocks so that any two rows of a group meet in one block.

    A group of up to ``limit`` rows is one block. A larger one is cut into parts
    by the hash of ``row_id``, and each two parts make a block, so no task holds
    a whole large group. With ``weight``, the limit is for the sum of that column. Adds ``part`` (the row's own part), ``first`` and
    ``second`` (the block's parts). A block of two different parts compares rows
    of different parts only; the block of a part with itself does the rest.
    """
    size = F.sum(weight) if weight else F.count("*")
    parts = rows.groupBy(*keys).agg(F.ceil(size / limit).cast("int").alias("parts"))
    return (rows.join(parts, keys)
            .withColumn("part", F.pmod(F.xxhash64(row_id), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("first", F.least("part", "other"))
            .withColumn("second", F.greatest("part", "other"))
            .drop("parts", "other"))


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the label trees of the linked positions ``a`` and ``b``, in place.

    ``labels[i]`` is a position of the same set with a number not above ``i``;
    afterwards it is the smallest position of the set.
    """
    while True:
        left, right = labels[a], labels[b]
        apart = left != right
        if not apart.any():
            return
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root := labels[labels], labels):
            labels[:] = root
