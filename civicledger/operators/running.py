"""Running totals and places within groups that may hold very many rows.

Rows stand in ``block``s along their order. Totals run within each block, and what the
earlier blocks of a group add is known from one sum per block, so no task ever needs
all rows of a group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicledger.session import cut_lineage


def in_blocks(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The rows in ``block``s of bounded size, along ``key`` and then ``order``, kept in
    the shared checkpoint folder. A key with very many rows has several blocks."""
    return cut_lineage(rows.repartitionByRange(key, *order).withColumn("block", F.spark_partition_id()))


def accumulated(rows: DataFrame, key: str, order: list[str], columns: dict[str, Column],
                total: Callable[[Column], Column], join: Callable[[Column, Column], Column]) -> DataFrame:
    """Rows that have a ``block``, with running totals over each key's rows, up to the row itself.

    ``total`` aggregates a column and ``join`` brings two totals together. Only a key that
    goes on from one block to the next gets those of its earlier blocks added, so there
    are no more such totals than blocks. Keys are not null.
    """
    within = Window.partitionBy(key, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(key, "block").agg(*[total(c).alias(name) for name, c in columns.items()])
    earlier = blocks.select(key, "block", *[total(F.col(n)).over(before).alias(f"earlier_{n}") for n in columns])
    earlier = F.broadcast(earlier.filter(F.col(f"earlier_{next(iter(columns))}").isNotNull()))
    running = rows.withColumns({name: total(c).over(within) for name, c in columns.items()})
    return (running.join(earlier, [key, "block"], "left")
            .withColumns({n: F.when(F.col(f"earlier_{n}").isNull(), F.col(n)).otherwise(join(F.col(n), F.col(f"earlier_{n}")))
                          for n in columns})
            .drop(*[f"earlier_{n}" for n in columns]))


def plus(one: Column, other: Column) -> Column:
    return one + other


def numbered(rows: DataFrame, key: str, order: list[str], place: str) -> DataFrame:
    """The rows with their ``place`` (from 1) among those of their key, however many."""
    return accumulated(in_blocks(rows, key, order), key, order, {place: F.lit(1)}, F.sum, plus)
